"""Coverage of each table's hourly axis and its complete hours.

An hour is complete when it lies on the table's time axis, holds at least one timed row, and
every gated channel of the table's rule set has at least its minimum count there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.operators.rules import RuleLayout


def hourly_coverage(spine: DataFrame, wide_counts: DataFrame) -> DataFrame:
    """Every axis hour with that hour's counts; hours without rows keep NULL counts, not zeros."""
    counts = wide_counts.withColumnRenamed("data_datetime", "hour_")
    joined = spine.join(counts, [*[spine[k] == counts[k] for k in KEY],
                                 spine["ts_datetime"] == counts["hour_"]], "left")
    return joined.select(*[spine[k] for k in KEY], "ts_datetime",
                         F.col("hour_").alias("data_datetime"),
                         *[c for c in counts.columns if c not in KEY and c != "hour_"])


def gates_pass(layout: RuleLayout) -> Column:
    """True when every gated count column reaches its minimum, read from ``min_<col>`` columns.

    Built as one SQL expression: a conjunction over all layout positions, evaluated in generated
    code.
    """
    terms = [f"(`min_{n}` IS NULL OR `{n}` >= `min_{n}`)" for _, n in layout.columns]
    return F.expr(" AND ".join(terms) or "true")


def with_thresholds(counted: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Attach the ``min_*`` columns of each row's rule set (a few rows, broadcast)."""
    return counted.join(thresholds, "rule_set", "left")


def complete_hours(spine: DataFrame, wide_counts: DataFrame, thresholds: DataFrame,
                   layout: RuleLayout) -> DataFrame:
    """``KEY, ts_datetime, data_datetime, <counts>``: every complete hour of every table.

    The threshold filter runs on the observed hours before they meet the axis, so the join only
    sees hours that already pass; an axis hour without rows can never be complete.
    """
    passing = (with_thresholds(wide_counts, thresholds).where(gates_pass(layout))
               .select(*KEY, "data_datetime", *layout.names))
    on_axis = passing.join(spine.withColumnRenamed("ts_datetime", "data_datetime"),
                           [*KEY, "data_datetime"], "left_semi")
    return on_axis.select(*KEY, F.col("data_datetime").alias("ts_datetime"), "data_datetime",
                          *layout.names)


def first_complete_hour(complete: DataFrame) -> DataFrame:
    """``KEY, first_ts``: the earliest complete hour of each table that has one."""
    return complete.groupBy(*KEY).agg(F.min("ts_datetime").alias("first_ts"))


def earliest_complete_hours(complete: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earliest complete hours of each table (all of them when fewer).

    Hours are unique per table, so there are no ties. Spark plans the rank filter as a per-task
    group limit before the shuffle, so at most ``k`` rows per table and task move.
    """
    order = Window.partitionBy(*KEY).orderBy("ts_datetime")
    return (complete.withColumn("rank_", F.row_number().over(order))
            .where(F.col("rank_") <= k).drop("rank_"))
