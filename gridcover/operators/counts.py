"""Hourly sample counts.

Everything starts from one aggregate, :func:`hour_name_counts`: rows per table, clock hour and
channel name, with the least and greatest time in each group. Spark computes it with a partial
aggregate on every map task before the shuffle, so only per-hour counts cross the network, and a
table or channel that holds a large share of all rows still yields a handful of rows per hour.
Bounds, spines, long and wide counts are all derived from it, so the readings are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.functions.timecols import floor_hour
from gridcover.operators.rules import RuleLayout
from gridcover.sources.deliveries import UNREADABLE


def bucket_readings(readings: DataFrame) -> DataFrame:
    """Every reading with ``data_datetime``, its datetime floored to the clock hour."""
    return readings.select(*KEY, "datetime", "measurement_name",
                           floor_hour("datetime").alias("data_datetime"))


def hour_name_counts(readings: DataFrame) -> DataFrame:
    """``KEY, hour, measurement_name, n, first_dt, last_dt`` over all rows.

    Rows with a NULL datetime form groups with a NULL ``hour``: they belong to no hour but still
    count as rows of the table. Duplicates count; readings are never inspected. Readings that keep
    the text of unreadable times are also counted by it, as ``unreadable_time``.
    """
    unreadable = [F.count(UNREADABLE).alias(UNREADABLE)] if UNREADABLE in readings.columns else []
    return (readings.groupBy(*KEY, floor_hour("datetime").alias("hour"), "measurement_name")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("datetime").alias("first_dt"),
                 F.max("datetime").alias("last_dt"), *unreadable))


def spoilt_tables(name_counts: DataFrame) -> DataFrame:
    """``KEY, unreadable_time``: the tables that hold unreadable times, and how many.

    One such time spoils its whole table, since the sample could belong to any hour. Only readings with
    text for times can have them.
    """
    if UNREADABLE not in name_counts.columns:
        return name_counts.select(*KEY, F.lit(0).cast("bigint").alias(UNREADABLE)).where(F.lit(False))
    return name_counts.groupBy(*KEY).agg(F.sum(UNREADABLE).alias(UNREADABLE)).where(F.col(UNREADABLE) > 0)


def channel_counts_long(name_counts: DataFrame, key_rules: DataFrame,
                        rule_channels: DataFrame) -> DataFrame:
    """Rows per table, hour and channel name as sent, with whether the name is a rule channel.

    ``key_rules`` maps each KEY to its rule set; ``rule_channels`` lists the names of each rule
    set (a small catalogue, broadcast).
    """
    timed = name_counts.where(F.col("hour").isNotNull())
    flagged = (timed.join(key_rules, KEY, "left")
               .join(rule_channels.withColumn("in_rules", F.lit(True)),
                     ["rule_set", "measurement_name"], "left"))
    return flagged.select(*KEY, "hour", "measurement_name", "n",
                          F.coalesce("in_rules", F.lit(False)).alias("in_rules"))


def hourly_channel_counts(name_counts: DataFrame, key_rules: DataFrame, channel_rules: DataFrame,
                          layout: RuleLayout) -> DataFrame:
    """Widen long counts to one column per rule position: ``KEY, data_datetime, rule_set, <col>...``.

    A row counts for a column when its name equals that position's channel of the table's rule
    set exactly. Every hour holding a timed row appears, with zeros for absent channels.
    """
    positions = (channel_rules.where(F.col("measurement_name").isNotNull())
                 .select("rule_set", "measurement_name", "position").distinct())
    timed = name_counts.where(F.col("hour").isNotNull()).select(*KEY, "hour", "measurement_name", "n")
    matched = (timed.join(key_rules, KEY, "left")
               .join(positions, ["rule_set", "measurement_name"], "left"))
    counts = [F.expr(f"sum(CASE WHEN position = {p} THEN n ELSE 0 END) AS `{name}`")
              for p, name in layout.columns]
    return (matched.groupBy(*KEY, F.col("hour").alias("data_datetime"), "rule_set")
            .agg(*counts))
