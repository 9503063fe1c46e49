"""Coverage reports over the stored tables. Each takes ``(spark, root)``, where ``root`` holds
``readings``, ``source_tables`` and ``channel_rules``, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.operators import counts, coverage, diagnostics, rules, runs, spine
from gridcover.plans.model import CoverageModel
from gridcover.sources import tables


def time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest sample time of each table, its rows and its rows without a time."""
    m = CoverageModel(tables.readings(spark, root))
    return m.bounds.select(*KEY, "lo", "hi", "rows", "null_times")


def hourly_time_spine(spark: SparkSession, root: str) -> DataFrame:
    """The standard hourly axis: from the untruncated earliest time, stepping to the latest."""
    return CoverageModel(tables.readings(spark, root)).spine


def hourly_time_spine_aligned(spark: SparkSession, root: str) -> DataFrame:
    """The hourly axis from the hour of the earliest time through the hour of the latest."""
    return CoverageModel(tables.readings(spark, root)).spine_aligned


def hourly_bucketing(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its clock hour."""
    return counts.bucket_readings(tables.readings(spark, root))


def hourly_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table and observed hour, the count of each rule channel, one column per channel."""
    m = CoverageModel.from_tables(spark, root)
    return m.wide_counts.select(*KEY, "data_datetime", *m.layout.names)


def hourly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every axis hour with its counts; hours without rows have NULL counts."""
    m = CoverageModel.from_tables(spark, root)
    return m.coverage.select(*KEY, "ts_datetime", "data_datetime", *m.layout.names)


def complete_hours(spark: SparkSession, root: str) -> DataFrame:
    """All complete hours of every table, with their counts."""
    return CoverageModel.from_tables(spark, root).complete


def first_five_complete_hours(spark: SparkSession, root: str) -> DataFrame:
    """The five earliest complete hours of each table with every rule channel's count."""
    return coverage.earliest_complete_hours(CoverageModel.from_tables(spark, root).complete, 5)


def first_complete_hour(spark: SparkSession, root: str) -> DataFrame:
    """The earliest complete hour of each table, the hour its dashboard shows."""
    return CoverageModel.from_tables(spark, root).first_complete


def channel_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table, hour and channel name as sent, flagged when the name is a rule channel."""
    m = CoverageModel.from_tables(spark, root)
    return counts.channel_counts_long(m.name_counts, m.key_rules, m.rule_channels())


def rule_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Each rule set's channels with count column names and thresholds."""
    return rules.rule_catalogue(tables.channel_rules(spark, root))


def empty_hours(spark: SparkSession, root: str) -> DataFrame:
    """Axis hours in which no sample arrived (logger outages), with the outage length."""
    return runs.empty_hours(CoverageModel(tables.readings(spark, root)).coverage_rows)


def complete_hour_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of consecutive complete hours in each table."""
    return runs.complete_hour_runs(CoverageModel.from_tables(spark, root).complete)


def longest_complete_run(spark: SparkSession, root: str) -> DataFrame:
    """The longest stretch of consecutive complete hours in each table."""
    m = CoverageModel.from_tables(spark, root)
    return runs.longest_complete_run(runs.complete_hour_runs(m.complete))


def rolling_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour share of complete hours along each table's axis."""
    return runs.rolling_completeness(CoverageModel.from_tables(spark, root).status)


def daily_hour_grid(spark: SparkSession, root: str) -> DataFrame:
    """A day-by-hour status strip of each table: C complete, I incomplete, E empty, '.' off axis."""
    return runs.daily_hour_grid(CoverageModel.from_tables(spark, root).status)


def cross_table_complete_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which every logger table of a site and day is complete at once."""
    m = CoverageModel.from_tables(spark, root)
    return runs.cross_table_complete_hours(m.complete, m.bounds)


def spine_alignment_loss(spark: SparkSession, root: str) -> DataFrame:
    """Hours complete on the aligned axis but dropped by the standard axis."""
    m = CoverageModel.from_tables(spark, root)
    return (m.complete_aligned.select(*KEY, "ts_datetime")
            .join(m.complete.select(*KEY, "ts_datetime"), [*KEY, "ts_datetime"], "left_anti"))


def key_completeness_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per table: hours spanned, observed, empty and complete, and the first complete."""
    m = CoverageModel.from_tables(spark, root)
    axis = m.status.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("spine_hours"),
        F.count(F.when(F.col("status") == "E", True)).alias("empty_hours"),
        F.count(F.when(F.col("status") == "C", True)).alias("complete_hours"),
        F.min(F.when(F.col("status") == "C", F.col("ts_datetime"))).alias("first_complete"))
    observed = (m.name_counts.where(F.col("hour").isNotNull())
                .groupBy(*KEY).agg(F.countDistinct("hour").alias("observed_hours")))
    joined = m.key_rules.join(axis, KEY, "left").join(observed, KEY, "left")
    spine_hours = F.coalesce("spine_hours", F.lit(0)).cast("bigint")
    return joined.select(
        *KEY, "rule_set", spine_hours.alias("spine_hours"),
        F.coalesce("observed_hours", F.lit(0)).cast("bigint").alias("observed_hours"),
        F.coalesce("empty_hours", F.lit(0)).cast("bigint").alias("empty_hours"),
        F.coalesce("complete_hours", F.lit(0)).cast("bigint").alias("complete_hours"),
        "first_complete",
        F.when(spine_hours > 0, F.coalesce("complete_hours", F.lit(0)) / spine_hours)
        .alias("complete_share"))


def channel_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Gated channels below their minimum in observed axis hours, and by how much."""
    return diagnostics.channel_shortfall(CoverageModel.from_tables(spark, root).rule_long)


def hour_blocking_channels(spark: SparkSession, root: str) -> DataFrame:
    """For each observed but incomplete axis hour, the channels that keep it from being complete."""
    return diagnostics.hour_blocking_channels(CoverageModel.from_tables(spark, root).rule_long)


def rule_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per table and channel, the hours that would be complete if only that channel were not required."""
    long = CoverageModel.from_tables(spark, root).rule_long
    return diagnostics.rule_sensitivity(diagnostics.hour_blocking_channels(long))


def channel_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often each gated channel meets its minimum, across all tables of a rule set."""
    return diagnostics.channel_pass_rate(CoverageModel.from_tables(spark, root).rule_long)


def approx_hourly_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each gated channel's hourly count, per rule set."""
    return diagnostics.hourly_count_quantiles(CoverageModel.from_tables(spark, root).rule_long)


# Relaxation factors of the what-if report, as exact fractions: 0.5, 0.75, 0.9 and 1.0.
WHAT_IF_FACTORS = [(1, 2), (3, 4), (9, 10), (1, 1)]


def threshold_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Complete hours per table if every minimum were relaxed to 50%, 75%, 90% and 100%."""
    m = CoverageModel.from_tables(spark, root)
    return diagnostics.threshold_what_if(m.observed_with_thresholds, m.bounds, m.layout,
                                         WHAT_IF_FACTORS)


def threshold_relaxation_search(spark: SparkSession, root: str) -> DataFrame:
    """Per table, the largest factor in steps of 0.05 at which some hour becomes complete."""
    m = CoverageModel.from_tables(spark, root)
    return diagnostics.best_relaxation(m.observed_with_thresholds, m.bounds, m.layout, steps=20)


def coverage_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Each table's timeline as stretches of complete, incomplete and silent hours."""
    model = CoverageModel.from_tables(spark, root)
    return runs.coverage_stretches(spine.axis_range(model.bounds), model.flagged_counts)
