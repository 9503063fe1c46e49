"""Bring the archive history up to date: render, store and announce only what is missing or out of date.

The wanted dashboards are those of all catalogued tables that have a complete hour. They are compared by
name with the newest stored versions before anything is rendered, so a run over an archive that is up to
date renders, writes and announces nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.constants import DEFAULT_TEMPLATE, KEY
from gridcover.functions.documents import render_documents
from gridcover.operators import dashboards, intake
from gridcover.plans.dashboard_job import JobTables
from gridcover.plans.model import CoverageModel
from gridcover.session import cut_lineage
from gridcover.sources import topic as topic_sink
from gridcover.sources.archive import path_exists
from gridcover.sources.tables import DASHBOARD_ARCHIVE_SCHEMA


@dataclass(frozen=True)
class RefreshConfig:
    """Where new versions and messages go: ``versions_path`` grows by one folder for each run."""

    versions_path: str
    archive_name: str
    topic: str
    topic_path: str
    template_name: str = DEFAULT_TEMPLATE


def added_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions that refreshes have stored under ``path`` so far."""
    if not path_exists(path):
        return spark.createDataFrame([], DASHBOARD_ARCHIVE_SCHEMA)
    return spark.read.schema(DASHBOARD_ARCHIVE_SCHEMA).parquet(f"{path}/run=*").select(*DASHBOARD_ARCHIVE_SCHEMA.names)


def wanted_dashboards(first_complete: DataFrame, source_tables: DataFrame, templates: DataFrame,
                      template_name: str) -> DataFrame:
    """The table that each dashboard name stands for, with its first complete hour and template.

    Of several tables with one name the last in KEY order counts, as in a run of requests for all tables.
    None is wanted if the template can't be filled, which depends on nothing but the template.
    """
    empty = F.lit("")
    usable = (templates.where(F.col("template_name") == template_name)
              .withColumn("trial", render_documents("template", empty, empty, empty, empty))
              .where(F.col("trial.error").isNull()).select("template_name", "template"))
    checked = intake.request_intake(intake.backfill_requests(source_tables).select("request_id", "data"), source_tables)
    attached = dashboards.template_attachment(checked, first_complete, usable, template_name).where(F.col("template").isNotNull())
    named = dashboards.dashboard_names(attached).select("request_id", "dash_id")
    latest = named.groupBy("dash_id").agg(F.max("request_id").alias("request_id"))
    return attached.join(latest, "request_id")


def refresh(history: DataFrame, tables: JobTables, config: RefreshConfig, run: str, written_at) -> DataFrame:
    """Store and announce dashboards that ``history`` lacks or has out of date.

    Returns one row per wanted name: dash_id, action (``created``, ``replaced`` or ``kept``), and for the
    first two also project_id, table_id and document. New versions are newer than every older one of their
    name. A run that failed can be repeated under its name; messages go out only after all is stored.
    """
    model = CoverageModel(tables.readings, tables.source_tables, tables.channel_rules)
    first = cut_lineage(model.first_complete, "first-complete")
    wanted = wanted_dashboards(first, tables.source_tables, tables.templates, config.template_name)
    stored = history.groupBy("dash_id").agg(F.max("archived_at").alias("stored_at"))
    stale = dashboards.dashboard_staleness(history, first).select("dash_id", F.lit(True).alias("stale"))
    judged = cut_lineage(wanted.join(stored, "dash_id", "left").join(stale, "dash_id", "left").withColumn(
        "action", F.when(F.col("stored_at").isNull(), "created").when(F.col("stale"), "replaced").otherwise("kept")),
        "dashboard-actions")
    changed = judged.where(F.col("action") != "kept")
    rendered = dashboards.rendered_dashboards(changed).select("request_id", "document")
    results = cut_lineage(changed.join(rendered, "request_id"), "refreshed-dashboards")

    later = F.greatest(F.lit(written_at).cast("timestamp"), F.col("stored_at") + F.expr("INTERVAL 1 MICROSECOND"))
    (results.select("dash_id", later.alias("archived_at"), "document")
     .write.mode("overwrite").parquet(f"{config.versions_path}/run={run}"))
    topic_sink.publish(dashboards.notification_messages(results, config.archive_name, config.topic), config.topic_path, run)
    kept = judged.where(F.col("action") == "kept").select("dash_id", "action")
    return results.select("dash_id", "action", "project_id", "table_id", "document").unionByName(kept, allowMissingColumns=True)
