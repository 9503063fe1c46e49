"""Approximate summaries that stay cheap at any scale: mergeable sketches, no exact distincts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.functions.timecols import floor_hour


def approx_channels_per_hour(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct channel names per table and hour (HyperLogLog++, relative error ``rsd``)."""
    timed = readings.where(F.col("datetime").isNotNull())
    return (timed.groupBy(*KEY, floor_hour("datetime").alias("hour"))
            .agg(F.approx_count_distinct("measurement_name", rsd).cast("double").alias("est_names")))


def heavy_channels(readings: DataFrame, share: float = 0.05) -> DataFrame:
    """Channel names holding at least ``share`` of their project's rows.

    Counts per project and name are a partial aggregate: each task ships one row per name it saw,
    so a name holding most of the rows costs no more than any other. The counts are exact, which
    is within any tolerance an estimate would need.
    """
    per_name = (readings.groupBy("project_id", "measurement_name")
                .agg(F.count(F.lit(1)).alias("rows_")))
    totals = per_name.groupBy("project_id").agg(F.sum("rows_").alias("total_"))
    joined = per_name.where(F.col("measurement_name").isNotNull()).join(totals, "project_id")
    return (joined.where(F.col("rows_") >= F.lit(share) * F.col("total_"))
            .select("project_id", "measurement_name",
                    F.col("rows_").cast("double").alias("est_rows"),
                    (F.col("rows_") / F.col("total_")).alias("est_share")))
