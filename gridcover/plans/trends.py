"""Series of logger channels over weeks, condensed by minute, hour and day.

The readings are read once, for the minutes; hours are summed from the stored minutes and days from the
stored hours. A logger's daily tables form one series. Each resolution is a partition of its own, in which
a series' rows of a day lie together, so a dashboard over weeks reads little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.functions.timecols import floor_hour, floor_minute
from gridcover.operators.levels import finite

SERIES = ("project_id", "table_id", "measurement_name")
_STORED = ("project_id string, table_id string, measurement_name string, start timestamp_ntz, samples bigint, "
           "total double, min_value double, max_value double")


def _start_of_day(time: str) -> Column:
    return F.col(time).cast("date").cast("timestamp_ntz")


def _merged(parts: DataFrame, start: Column) -> DataFrame:
    """Condensed rows (``samples, total, min_value, max_value``) summed up to longer periods."""
    return parts.groupBy(*SERIES, start.alias("start")).agg(
        F.sum("samples").alias("samples"), F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def write_trends(readings: DataFrame, path: str) -> None:
    """Write the series of all channels under ``path``; rows without a time, name or finite value don't count."""
    spark = readings.sparkSession

    def store(rows: DataFrame, resolution: str) -> DataFrame:
        place = f"{path}/resolution={resolution}"
        (rows.repartition(*SERIES, F.col("start").cast("date")).sortWithinPartitions(*SERIES, "start")
         .write.mode("overwrite").parquet(place))
        return spark.read.schema(_STORED).parquet(place)

    used = readings.where(F.col("datetime").isNotNull() & F.col("measurement_name").isNotNull() & finite())
    minutes = store(used.groupBy(*SERIES, floor_minute("datetime").alias("start")).agg(
        F.count("*").alias("samples"), F.sum("value").alias("total"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value")), "minute")
    hours = store(_merged(minutes, floor_hour("start")), "hour")
    store(_merged(hours, _start_of_day("start")), "day")


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """The stored series: one row per channel, ``resolution`` and ``start`` that has samples."""
    return spark.read.schema(f"{_STORED}, resolution string").parquet(path).select(
        *SERIES, "resolution", "start", "samples", "min_value", (F.col("total") / F.col("samples")).alias("mean_value"),
        "max_value")
