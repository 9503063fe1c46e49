"""Stretches along each table's hourly axis: outages, runs of complete hours, rolling shares.

Windows here are partitioned by table over *hours*, never over samples: a table's axis has one
row per hour it spans, whatever the number of its samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.functions.timecols import micros, one_hour

_HOUR_US = 3_600_000_000


def hour_index(c: str) -> F.Column:
    """Whole hours since 1970-01-01 00:00 of an hour-aligned timestamp."""
    return F.floor(micros(c) / F.lit(_HOUR_US)).cast("bigint")


def islands(hours: DataFrame, time_col: str) -> DataFrame:
    """Label runs of consecutive hours per table: ``island`` is equal within a run."""
    order = Window.partitionBy(*KEY).orderBy(time_col)
    return hours.withColumn("island", hour_index(time_col) - F.row_number().over(order))


def empty_hours(coverage: DataFrame) -> DataFrame:
    """Axis hours without any row, with the length of the outage each belongs to."""
    empty = coverage.where(F.col("data_datetime").isNull()).select(*KEY, "ts_datetime")
    labelled = islands(empty, "ts_datetime")
    run = Window.partitionBy(*KEY, "island")
    return labelled.select(*KEY, "ts_datetime", F.count(F.lit(1)).over(run).alias("run_hours"))


def complete_hour_runs(complete: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive complete hours per table."""
    labelled = islands(complete.select(*KEY, "ts_datetime"), "ts_datetime")
    return (labelled.groupBy(*KEY, "island")
            .agg(F.min("ts_datetime").alias("run_start"), F.max("ts_datetime").alias("run_end"),
                 F.count(F.lit(1)).alias("hours"))
            .drop("island"))


def longest_complete_run(runs: DataFrame) -> DataFrame:
    """Each table's longest run of complete hours; ties go to the earliest."""
    order = Window.partitionBy(*KEY).orderBy(F.desc("hours"), F.asc("run_start"))
    return (runs.withColumn("rank_", F.row_number().over(order)).where("rank_ = 1").drop("rank_")
            .select(*KEY, "run_start", "run_end", "hours"))


def axis_status(spine: DataFrame, flagged_counts: DataFrame) -> DataFrame:
    """``KEY, ts_datetime, status`` for every axis hour: C complete, I incomplete, E empty.

    ``flagged_counts`` holds one row per observed hour with ``passes``, whether its counts meet
    every minimum; the widened counts are therefore computed once for all three states.
    """
    observed = flagged_counts.select(*KEY, F.col("data_datetime").alias("ts_datetime"), "passes")
    joined = spine.join(observed, [*KEY, "ts_datetime"], "left")
    status = (F.when(F.col("passes"), F.lit("C"))
              .when(F.col("passes").isNotNull(), F.lit("I")).otherwise(F.lit("E")))
    return joined.select(*KEY, "ts_datetime", status.alias("status"))


def rolling_completeness(status: DataFrame, hours: int = 24) -> DataFrame:
    """Per axis hour, axis and complete hours in the trailing window ending with it, and the share."""
    idx = status.withColumn("h_", hour_index("ts_datetime"))
    trailing = Window.partitionBy(*KEY).orderBy("h_").rangeBetween(-(hours - 1), 0)
    out = idx.select(*KEY, "ts_datetime",
                     F.count(F.lit(1)).over(trailing).alias("spine_24"),
                     F.sum(F.when(F.col("status") == "C", 1).otherwise(0)).over(trailing)
                     .cast("bigint").alias("complete_24"))
    return out.withColumn("share_24", F.col("complete_24") / F.col("spine_24"))


def daily_hour_grid(status: DataFrame) -> DataFrame:
    """One 24-character strip per table and day: C, I, E per axis hour, '.' off the axis."""
    cells = status.select(*KEY, F.to_date("ts_datetime").alias("day"),
                          F.hour("ts_datetime").alias("h"), "status")
    grouped = cells.groupBy(*KEY, "day").agg(F.map_from_entries(F.collect_list(F.struct("h", "status")))
                                             .alias("cells"))
    strip = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(23)),
                                     lambda i: F.coalesce(F.element_at("cells", i), F.lit("."))), "")
    return grouped.select(*KEY, "day", strip.alias("grid"))


def cross_table_complete_hours(complete: DataFrame, keys: DataFrame) -> DataFrame:
    """Hours complete in every table (at least two) of a site and day at once."""
    tables = (keys.groupBy("project_id", "dataset_id")
              .agg(F.countDistinct("table_id").alias("tables")).where(F.col("tables") >= 2))
    per_hour = (complete.groupBy("project_id", "dataset_id", F.col("ts_datetime").alias("hour"))
                .agg(F.countDistinct("table_id").alias("complete_tables")))
    return (per_hour.join(tables, ["project_id", "dataset_id"])
            .where(F.col("complete_tables") == F.col("tables"))
            .select("project_id", "dataset_id", "hour", "tables"))


def coverage_stretches(axes: DataFrame, flagged: DataFrame) -> DataFrame:
    """Each table's axis as stretches of ``complete``, ``incomplete`` and ``empty`` hours.

    ``axes`` has the ends of each axis and ``flagged`` the hours that hold rows, with ``passes``. Hours
    without rows are never listed: they are what lies between the stretches of the others, so a sample
    dated centuries off costs one row.
    """
    observed = (flagged.join(axes, KEY).where(F.col("data_datetime").between(F.col("first_hour"), F.col("last_hour")))
                .select(*KEY, "last_hour", F.col("data_datetime").alias("hour"),
                        F.when(F.col("passes"), "complete").otherwise("incomplete").alias("status")))
    along = Window.partitionBy(*KEY).orderBy("hour")
    goes_on = (F.lag("status").over(along) == F.col("status")) & (F.lag("hour").over(along) + one_hour() == F.col("hour"))
    numbered = (observed.withColumn("new", F.when(goes_on, 0).otherwise(1))
                .withColumn("stretch", F.sum("new").over(along)))
    held = numbered.groupBy(*KEY, "stretch", "status", "last_hour").agg(
        F.min("hour").alias("stretch_start"), F.max("hour").alias("stretch_end"))
    following = F.coalesce(F.lead("stretch_start").over(Window.partitionBy(*KEY).orderBy("stretch_start")),
                           F.col("last_hour") + one_hour())
    silent = (held.withColumn("next", following).where(F.col("stretch_end") + one_hour() < F.col("next"))
              .select(*KEY, (F.col("stretch_end") + one_hour()).alias("stretch_start"),
                      (F.col("next") - one_hour()).alias("stretch_end"), F.lit("empty").alias("status")))
    whole = held.select(*KEY, "stretch_start", "stretch_end", "status").unionByName(silent)
    return whole.withColumn("hours", F.timestamp_diff("HOUR", "stretch_start", "stretch_end") + 1)
