"""Wiring of the coverage operators over one set of tables.

:class:`CoverageModel` builds each derived DataFrame once and hands the same plan to every report
that needs it, so a job that asks for several reports still reads the readings once per action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridcover.constants import DEFAULT_RULE_SET, KEY
from gridcover.operators import counts, coverage, diagnostics, rules, runs, spine
from gridcover.session import cut_lineage
from gridcover.sources import tables


class CoverageModel:
    """Derived DataFrames of the readings, the catalogue and the channel rules."""

    def __init__(self, readings: DataFrame | None, source_tables: DataFrame | None = None,
                 channel_rules: DataFrame | None = None,
                 default_rule_set: str = DEFAULT_RULE_SET,
                 name_counts: DataFrame | None = None):
        """``name_counts`` may replace ``readings`` when hourly name counts are already at hand
        (as kept by the streaming jobs); it then must have ``KEY, hour, measurement_name, n,
        first_dt, last_dt``."""
        self.readings = readings
        self.source_tables = source_tables
        self._given_counts = name_counts
        self.spark: SparkSession = (readings if readings is not None else name_counts).sparkSession
        self.channel_rules = (channel_rules if channel_rules is not None
                              else rules.default_rules(self.spark, default_rule_set))
        self.default_rule_set = default_rule_set

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "CoverageModel":
        """Model over the ``readings``, ``source_tables`` and ``channel_rules`` tables in ``root``."""
        return cls(tables.readings(spark, root), tables.source_tables(spark, root),
                   tables.channel_rules(spark, root))

    @cached_property
    def layout(self) -> rules.RuleLayout:
        return rules.rule_layout(self.channel_rules, self.default_rule_set)

    @cached_property
    def name_counts(self) -> DataFrame:
        """Hourly counts per table, hour and channel name: the one pass over the readings.

        Bounds, spines and widened counts all derive from it, and Spark would otherwise scan the
        readings once per branch (each branch prunes the aggregate differently). It holds one row
        per table, hour and name, and is written to the shared folder for this model alone, so a
        later model over the same tables sees their new rows.
        """
        if self._given_counts is not None:
            return self._given_counts
        return cut_lineage(counts.hour_name_counts(self.readings), "hourly-counts")

    @cached_property
    def bounds(self) -> DataFrame:
        return spine.time_bounds(self.name_counts)

    @cached_property
    def key_rules(self) -> DataFrame:
        return rules.key_rule_sets(self.bounds, self.source_tables, self.default_rule_set)

    @cached_property
    def thresholds(self) -> DataFrame:
        return rules.rule_thresholds(self.channel_rules, self.layout)

    @cached_property
    def spine(self) -> DataFrame:
        return spine.hourly_time_spine(self.bounds)

    @cached_property
    def spine_aligned(self) -> DataFrame:
        return spine.hourly_time_spine(self.bounds, aligned=True)

    @cached_property
    def wide_counts(self) -> DataFrame:
        return counts.hourly_channel_counts(self.name_counts, self.key_rules, self.channel_rules,
                                            self.layout)

    @cached_property
    def coverage(self) -> DataFrame:
        return coverage.hourly_coverage(self.spine, self.wide_counts)

    @cached_property
    def complete(self) -> DataFrame:
        return coverage.complete_hours(self.spine, self.wide_counts, self.thresholds, self.layout)

    @cached_property
    def complete_aligned(self) -> DataFrame:
        return coverage.complete_hours(self.spine_aligned, self.wide_counts, self.thresholds,
                                       self.layout)

    @cached_property
    def first_complete(self) -> DataFrame:
        return coverage.first_complete_hour(self.complete)

    @cached_property
    def coverage_rows(self) -> DataFrame:
        """Axis hours with whether they hold a row, without widening the counts (no rules needed)."""
        observed = (self.name_counts.where("hour IS NOT NULL").select(*KEY, "hour").distinct()
                    .withColumnRenamed("hour", "data_datetime"))
        return self.spine.join(observed, [self.spine[k] == observed[k] for k in KEY]
                               + [self.spine["ts_datetime"] == observed["data_datetime"]], "left") \
            .select(*[self.spine[k] for k in KEY], "ts_datetime", "data_datetime")

    @cached_property
    def flagged_counts(self) -> DataFrame:
        """Widened counts of every observed hour with ``passes``: all minimums met."""
        return (coverage.with_thresholds(self.wide_counts, self.thresholds)
                .withColumn("passes", coverage.gates_pass(self.layout))
                .select(*KEY, "data_datetime", "passes"))

    @cached_property
    def status(self) -> DataFrame:
        return runs.axis_status(self.spine, self.flagged_counts)

    @cached_property
    def observed(self) -> DataFrame:
        return diagnostics.observed_axis_hours(self.spine, self.wide_counts)

    @cached_property
    def observed_with_thresholds(self) -> DataFrame:
        return coverage.with_thresholds(self.observed, self.thresholds)

    @cached_property
    def rule_long(self) -> DataFrame:
        return diagnostics.rule_long(self.observed, self.channel_rules, self.layout)

    def rule_channels(self) -> DataFrame:
        return rules.rule_channels(self.channel_rules)
