"""Time bounds and hourly time spines of each measurement table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.functions.timecols import floor_hour, one_hour


def time_bounds(name_counts: DataFrame) -> DataFrame:
    """``KEY, lo, hi, rows, null_times``: least and greatest non-NULL time, all rows, untimed rows.

    Every row widens the bounds, whatever its channel. Derived from the hourly name counts, so it
    needs no second pass over the readings.
    """
    return name_counts.groupBy(*KEY).agg(
        F.min("first_dt").alias("lo"),
        F.max("last_dt").alias("hi"),
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("hour").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_times"),
    )


def hourly_time_spine(bounds: DataFrame, aligned: bool = False) -> DataFrame:
    """``KEY, ts_datetime``: one row per hour of each table's time axis.

    The standard axis steps one hour at a time from the untruncated earliest time ``lo`` while the
    step is at most ``hi``, and floors each step to its hour. So when ``hi`` lies earlier in its
    hour than ``lo`` does, the hour of ``hi`` is not on the axis. ``aligned=True`` floors ``lo``
    and ``hi`` first and keeps every hour between them. Tables without a timed row get no axis.
    """
    timed = bounds.where(F.col("lo").isNotNull())
    if aligned:
        steps = F.sequence(floor_hour("lo"), floor_hour("hi"), one_hour())
        return timed.select(*KEY, F.explode(steps).alias("ts_datetime"))
    steps = F.sequence(F.col("lo"), F.col("hi"), one_hour())
    return (timed.select(*KEY, F.explode(steps).alias("step"))
            .select(*KEY, floor_hour("step").alias("ts_datetime")))


def axis_range(bounds: DataFrame) -> DataFrame:
    """``KEY, first_hour, last_hour``: the ends of each table's standard axis, without its hours.

    One row per table, however far apart its times lie.
    """
    steps, first = F.timestamp_diff("HOUR", "lo", "hi"), floor_hour("lo")
    return bounds.where(F.col("lo").isNotNull()).select(
        *KEY, first.alias("first_hour"), F.timestamp_add("HOUR", steps, first).alias("last_hour"))
