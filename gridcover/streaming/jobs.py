"""Streaming jobs over readings and requests.

Hourly counts are kept as Spark streaming state: one group per table, hour and channel name
with its row count and least and greatest time, so state grows with hours, not with samples.
Each micro-batch merges the groups it changed into the stored counts, and from those recomputes the
complete hours and first complete hour. So all three stay current as readings arrive, early or late.
Tables are stored by bucket: a batch reads and rewrites the buckets of the tables it touches, and there
are never more folders than buckets, however many tables send readings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from types import MappingProxyType
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcover.constants import KEY
from gridcover.functions.timecols import floor_hour, micros
from gridcover.operators import counts as count_ops
from gridcover.operators import coverage
from gridcover.operators.rules import RuleLayout, rule_layout
from gridcover.plans import dashboard_job
from gridcover.plans.model import CoverageModel
from gridcover.plans.readings_load import MAX_RECORDS_PER_FILE
from gridcover.sources.archive import path_exists
from gridcover.sources.tables import READINGS_SCHEMA
from gridcover.streaming.versions import TableVersions

if TYPE_CHECKING:
    import pyarrow as pa

GROUP = [*KEY, "hour", "measurement_name"]
#: Parts that the results of all tables are rewritten in.
BUCKETS = 64
_KEY_COLUMNS = "project_id string, dataset_id string, table_id string"
#: Process what has arrived, then stop. Pass ``{"processingTime": "1 minute"}`` to keep a job running.
ALL_AVAILABLE = MappingProxyType({"availableNow": True})


# ---------------------------------------------------------------- readings ingest


def start_ingest(readings: DataFrame, store_path: str, checkpoint: str,
                 trigger: Mapping = ALL_AVAILABLE) -> StreamingQuery:
    """Append arriving readings to the store partitioned by KEY (file sink: exactly once)."""
    return (readings.select(*READINGS_SCHEMA.fieldNames()).writeStream
            .format("parquet").option("path", store_path).option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(*KEY).outputMode("append").trigger(**trigger).start())


# ---------------------------------------------------------------- hourly counts state


@dataclass(frozen=True)
class CountsPaths:
    """Folders of the hourly counts job: maintained results, the log of changes, and checkpoint."""

    root: str

    def counts(self, spark: SparkSession) -> TableVersions:
        return TableVersions(spark, f"{self.root}/hourly_counts", f"{_KEY_COLUMNS}, {COUNTS_COLUMNS}", ["bucket"])

    def complete(self, spark: SparkSession, layout: RuleLayout) -> TableVersions:
        counted = "".join(f", `{name}` bigint" for name in layout.names)
        return TableVersions(spark, f"{self.root}/complete_hours",
                             f"{_KEY_COLUMNS}, ts_datetime timestamp_ntz, data_datetime timestamp_ntz{counted}", ["bucket"])

    def first(self, spark: SparkSession) -> TableVersions:
        return TableVersions(spark, f"{self.root}/first_complete_hour", f"{_KEY_COLUMNS}, first_ts timestamp_ntz", ["bucket"])

    def batch(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` of the batch at hand, computed once into a few files that the next batch replaces.

        What follows reads them instead of going through the streaming state again, and Spark knows how
        small they are.
        """
        path = f"{self.root}/_batch/{name}"
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    @property
    def first_changes(self) -> str:
        return f"{self.root}/first_complete_changes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def hourly_state(readings: DataFrame) -> DataFrame:
    """Streaming aggregate of timed readings per table, hour and channel name."""
    timed = readings.where(F.col("datetime").isNotNull())
    return (timed.groupBy(*KEY, floor_hour("datetime").alias("hour"), "measurement_name")
            .agg(F.count(F.lit(1)).alias("n"), F.min("datetime").alias("first_dt"),
                 F.max("datetime").alias("last_dt")))


COUNTS_COLUMNS = "hour timestamp_ntz, measurement_name string, n bigint, first_dt timestamp_ntz, last_dt timestamp_ntz"
_CHANGES_SCHEMA = f"{_KEY_COLUMNS}, previous_ts timestamp_ntz, first_ts timestamp_ntz, batch_id int"


def with_bucket(rows: DataFrame) -> DataFrame:
    """``rows`` with the bucket that their table is stored in."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("string"))


def merged_counts(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """``stored`` counts with the ``changed`` groups in place of their older versions."""
    same = [stored[c].eqNullSafe(changed[c]) for c in GROUP]
    return stored.join(changed, same, "left_anti").unionByName(changed)


def start_hourly_counts(readings: DataFrame, source_tables: DataFrame, channel_rules: DataFrame,
                        paths: CountsPaths, maintain: bool = True,
                        trigger: Mapping = ALL_AVAILABLE) -> StreamingQuery:
    """Keep hourly counts current, and (``maintain``) the complete and first complete hours."""
    spark = readings.sparkSession
    layout = rule_layout(channel_rules)

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        changed = paths.batch(changed.select(*GROUP, "n", "first_dt", "last_dt"), "changed")
        touched = paths.batch(with_bucket(changed).select("bucket").distinct(), "touched")
        counts = paths.counts(spark)
        stored = counts.read(touched, before=batch_id).select(*changed.columns)
        current = paths.batch(merged_counts(stored, changed), "current")
        counts.write(with_bucket(current), touched, batch_id)
        if maintain:
            _maintain(current, touched, batch_id)

    def _maintain(current: DataFrame, touched: DataFrame, batch_id: int) -> None:
        firsts = paths.first(spark)
        complete = paths.batch(CoverageModel(None, source_tables, channel_rules, name_counts=current).complete, "complete")
        paths.complete(spark, layout).write(with_bucket(complete), touched, batch_id)
        first = paths.batch(coverage.first_complete_hour(complete), "first")
        firsts.write(with_bucket(first), touched, batch_id)
        # Tables whose first complete hour appeared, moved or vanished: the dashboards to refresh.
        before = firsts.read(touched, before=batch_id).withColumnRenamed("first_ts", "previous_ts")
        changes = (before.join(first, KEY, "full_outer")
                   .where(~F.col("previous_ts").eqNullSafe(F.col("first_ts"))))
        if not changes.isEmpty():
            (changes.select(*KEY, "previous_ts", "first_ts").write.mode("overwrite")
             .parquet(f"{paths.first_changes}/batch_id={batch_id}"))

    return (hourly_state(readings).writeStream.outputMode("update")
            .option("checkpointLocation", paths.checkpoint)
            .foreachBatch(each_batch).trigger(**trigger).start())


def channel_counts_long(spark: SparkSession, paths: CountsPaths, source_tables: DataFrame,
                        channel_rules: DataFrame) -> DataFrame:
    """Current per table, hour and channel counts, flagged when the name is a rule channel."""
    model = CoverageModel(None, source_tables, channel_rules, name_counts=paths.counts(spark).read().drop("bucket"))
    return count_ops.channel_counts_long(model.name_counts, model.key_rules, model.rule_channels())


def complete_hours(spark: SparkSession, paths: CountsPaths, channel_rules: DataFrame) -> DataFrame:
    """Current complete hours, as maintained by the stream under these rules."""
    layout = rule_layout(channel_rules)
    return paths.complete(spark, layout).read().select(*KEY, "ts_datetime", "data_datetime", *layout.names)


def first_complete_hour(spark: SparkSession, paths: CountsPaths) -> DataFrame:
    """Current first complete hour of each table, as maintained by the stream."""
    return paths.first(spark).read().select(*KEY, "first_ts")


def first_complete_changes(spark: SparkSession, paths: CountsPaths) -> DataFrame:
    """Every change of a table's first complete hour: ``KEY, previous_ts, first_ts, batch_id``."""
    if not path_exists(paths.first_changes):
        return spark.createDataFrame([], _CHANGES_SCHEMA)
    return spark.read.schema(_CHANGES_SCHEMA).parquet(paths.first_changes)


# ---------------------------------------------------------------- watermarked counts


_PARTIAL_SCHEMA = ("project_id string, dataset_id string, table_id string, hour long, measurement_name string, "
                   "n long, newest long")
_HOUR = 3_600_000_000


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's counts per hour and channel, so that a table's state is not handed single samples."""
    import pyarrow as pa

    held = None
    for batch in batches:
        rows = pa.table(dict(zip(batch.schema.names, batch.columns)))
        rows = rows if held is None else pa.concat_tables([held, rows])
        names = rows.column_names
        held = rows.group_by(names[:5]).aggregate([("n", "sum"), ("newest", "max")]).rename_columns(names)
    if held is not None:
        yield from held.to_batches()


def _close_hours(lateness: int):
    """Add a batch to a table's open hours and return those that its newest sample closes."""
    def run(key, frames, state):
        import pandas as pd

        before, hours, names, counts = state.get if state.exists else (None, [], [], [])
        open_hours = dict(zip(zip(hours, names), counts))
        newest = before
        for frame in frames:
            newest = max(int(frame["newest"].max()), newest if newest is not None else -(1 << 63))
            for hour, name, n in zip(frame["hour"].tolist(), frame["measurement_name"].tolist(), frame["n"].tolist()):
                if before is None or hour + _HOUR + lateness > before:
                    open_hours[hour, name] = open_hours.get((hour, name), 0) + n
        closed = [(*group, n) for group, n in open_hours.items() if group[0] + _HOUR + lateness <= newest]
        still = [(*group, n) for group, n in open_hours.items() if group[0] + _HOUR + lateness > newest]
        state.update((newest, *([row[i] for row in still] for i in range(3))))
        yield pd.DataFrame([(*key, *row) for row in closed], columns=[*GROUP, "n"])

    return run


def start_watermarked_counts(readings: DataFrame, root: str, lateness: str = "2 hours",
                             trigger: Mapping = ALL_AVAILABLE) -> StreamingQuery:
    """Hourly channel counts that close an hour once its own table has a sample ``lateness`` past its end.

    Samples that arrive for a closed hour are ignored, and each hour is written once. Tables don't
    affect each other: Spark keeps the newest time and the open hours of each as streaming state, and a
    batch touches only the tables that it has samples of.
    """
    import pandas as pd

    timed = readings.where(F.col("datetime").isNotNull()).select(
        *KEY, micros(floor_hour("datetime")).alias("hour"), "measurement_name", F.lit(1).cast("long").alias("n"),
        micros("datetime").alias("newest"))
    closed = timed.mapInArrow(_partial_counts, _PARTIAL_SCHEMA).groupBy(*KEY).applyInPandasWithState(
        _close_hours(pd.Timedelta(lateness) // pd.Timedelta("1us")),
        outputStructType="project_id string, dataset_id string, table_id string, hour long, measurement_name string, n long",
        stateStructType="newest long, hours array<long>, names array<string>, counts array<long>",
        outputMode="append", timeoutConf="NoTimeout")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (closed.withColumn("hour", F.timestamp_add("MICROSECOND", F.col("hour"), epoch)).writeStream
            .format("parquet").option("path", f"{root}/closed").option("checkpointLocation", f"{root}/_checkpoint")
            .outputMode("append").trigger(**trigger).start())


def watermarked_counts(spark: SparkSession, root: str) -> DataFrame:
    """All hours closed so far by :func:`start_watermarked_counts`."""
    schema = "project_id string, dataset_id string, table_id string, hour timestamp_ntz, measurement_name string, n bigint"
    return spark.read.schema(schema).parquet(f"{root}/closed").select(*GROUP, "n")


# ---------------------------------------------------------------- requests


def _first_delivery(key, batches, state):
    import pandas as pd
    if state.exists:
        for _ in batches:
            pass
        return
    best = None
    for pdf in batches:
        candidate = pdf.loc[[pdf["request_id"].idxmin()]]
        if best is None or candidate["request_id"].iloc[0] < best["request_id"].iloc[0]:
            best = candidate
    state.update((True,))
    if best is not None:
        yield pd.DataFrame(best)


def start_request_dedup(requests: DataFrame, out_path: str, checkpoint: str,
                        trigger: Mapping = ALL_AVAILABLE) -> StreamingQuery:
    """Pass each message once: the delivery with the least request id, remembered across batches.

    Requests arrive in request id order, so the first batch holding a message holds its least
    request id; the seen message ids live in the checkpointed state.
    """
    deduped = requests.groupBy("message_id").applyInPandasWithState(
        _first_delivery,
        outputStructType="request_id long, message_id string, publish_time timestamp, data string",
        stateStructType="seen boolean", outputMode="append", timeoutConf="NoTimeout")
    return (deduped.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**trigger).start())


def start_dashboard_job(requests: DataFrame, load_tables: Callable[[], dashboard_job.JobTables],
                        config: dashboard_job.JobConfig, checkpoint: str,
                        trigger: Mapping = ALL_AVAILABLE) -> StreamingQuery:
    """Run the dashboard job on each micro-batch of arriving requests.

    ``load_tables`` is called for every batch, so changed rules, templates and readings count for the
    requests that arrive after the change. Outcomes, archive files and messages of batch ``n`` are written
    under its batch id and replaced whole if the batch is retried. A dashboard that a greater request id
    asked for in an earlier batch stays in the archive.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        answer_requests(batch, batch_id, load_tables(), config)

    return (requests.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(each_batch).trigger(**trigger).start())


def answer_requests(batch: DataFrame, batch_id: int, job_tables: dashboard_job.JobTables,
                    config: dashboard_job.JobConfig) -> None:
    """Run the dashboard job on the requests of one batch, knowing the outcomes of the batches before."""
    earlier = dashboard_job.read_outcomes(batch.sparkSession, config.outcome_path, batch_id) if batch_id else None
    dashboard_job.run(batch, *job_tables, config, batch_id, earlier)
