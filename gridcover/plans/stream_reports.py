"""Streaming jobs run to completion over the stored tables, each a function of ``(spark, root)``.

Each call streams the files of ``root`` through a new checkpoint and output folder under the
cluster's shared checkpoint location, waits until everything available has been processed, and
returns the job's result read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.plans import dashboard_job, readings_load
from gridcover.plans.dashboard_reports import ARCHIVE_NAME, TOPIC
from gridcover.session import run_folder
from gridcover.sources import tables
from gridcover.streaming import jobs
from gridcover.streaming.sources import readings_stream, requests_stream, table_files


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_readings_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream readings into the KEY-partitioned store; return rows per KEY in the store."""
    base = run_folder(spark, "readings-ingest")
    _finish(jobs.start_ingest(readings_stream(spark, table_files(root, "readings")), f"{base}/store", f"{base}/_checkpoint"))
    stored = readings_load.read_store(spark, f"{base}/store")
    return stored.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))


def _counts(spark: SparkSession, root: str, maintain: bool) -> jobs.CountsPaths:
    paths = jobs.CountsPaths(run_folder(spark, "hourly-counts"))
    _finish(jobs.start_hourly_counts(readings_stream(spark, table_files(root, "readings")), tables.source_tables(spark, root),
                                     tables.channel_rules(spark, root), paths, maintain))
    return paths


def streaming_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table, hour and channel counts kept current as readings stream in."""
    paths = _counts(spark, root, maintain=False)
    return jobs.channel_counts_long(spark, paths, tables.source_tables(spark, root),
                                    tables.channel_rules(spark, root))


def streaming_complete_hours(spark: SparkSession, root: str) -> DataFrame:
    """Complete hours maintained as readings stream in."""
    return jobs.complete_hours(spark, _counts(spark, root, maintain=True), tables.channel_rules(spark, root))


def streaming_first_complete_hour(spark: SparkSession, root: str) -> DataFrame:
    """First complete hour of each table maintained as readings stream in."""
    return jobs.first_complete_hour(spark, _counts(spark, root, maintain=True))


def streaming_watermarked_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly channel counts closed two hours after each hour ends, later samples ignored.

    Lateness is judged by each table's own newest sample; hours still open at the end aren't returned.
    """
    base = run_folder(spark, "watermarked-counts")
    _finish(jobs.start_watermarked_counts(readings_stream(spark, table_files(root, "readings")), base))
    return jobs.watermarked_counts(spark, base)


def streaming_request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Requests with redelivered messages dropped: one row per message id."""
    base = run_folder(spark, "request-dedup")
    _finish(jobs.start_request_dedup(requests_stream(spark, table_files(root, "requests")), f"{base}/requests",
                                     f"{base}/_checkpoint"))
    return spark.read.schema(tables.REQUESTS_SCHEMA).parquet(f"{base}/requests")


def dashboard_job_stream(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard job over requests arriving as a stream; returns all outcome rows."""
    base = run_folder(spark, "dashboard-stream")
    config = dashboard_job.JobConfig(archive_path=f"{base}/archive", archive_name=ARCHIVE_NAME,
                                     topic=TOPIC, topic_path=f"{base}/topic",
                                     outcome_path=f"{base}/outcomes")
    _finish(jobs.start_dashboard_job(
        requests_stream(spark, table_files(root, "requests")), lambda: dashboard_job.load_tables(spark, root),
        config, f"{base}/_checkpoint"))
    return dashboard_job.read_outcomes(spark, config.outcome_path)


def first_complete_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a table's first complete hour while readings stream in (refresh triggers)."""
    return jobs.first_complete_changes(spark, _counts(spark, root, maintain=True))
