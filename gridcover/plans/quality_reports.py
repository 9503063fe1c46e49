"""Data-quality and sampling reports over the stored tables, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcover.constants import KEY
from gridcover.operators import approx, gaps, levels, quality, rules
from gridcover.plans.model import CoverageModel
from gridcover.session import cut_lineage
from gridcover.sources import tables


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent samples: rows repeated exactly within each table."""
    return quality.duplicate_readings(tables.readings(spark, root))


def null_readings(spark: SparkSession, root: str) -> DataFrame:
    """Missing and invalid fields per table."""
    return quality.null_readings(tables.readings(spark, root))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Samples dated outside the day their table stands for."""
    return quality.late_readings(CoverageModel(tables.readings(spark, root)).name_counts)


def unknown_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel names outside each table's rules, with the rule channel each probably meant."""
    m = CoverageModel.from_tables(spark, root)
    return quality.unknown_channels(m.name_counts, m.key_rules, m.channel_rules)


def catalogue_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The table catalogue against the tables that hold readings."""
    m = CoverageModel(tables.readings(spark, root))
    return quality.catalogue_reconcile(tables.source_tables(spark, root), m.bounds)


def _channel_rows(m: CoverageModel) -> DataFrame:
    return gaps.catalogue_channel_rows(m.readings, m.rule_channels())


def _own_channels(m: CoverageModel, df: DataFrame) -> DataFrame:
    return rules.keep_table_channels(df, m.source_tables, m.channel_rules, m.default_rule_set)


def _intervals(m: CoverageModel) -> DataFrame:
    times = gaps.consecutive_times(_channel_rows(m), [*KEY, "measurement_name"])
    return _own_channels(m, gaps.channel_sample_interval(times))


def channel_dropouts(spark: SparkSession, root: str, gap_seconds: float = 300) -> DataFrame:
    """Stretches longer than ``gap_seconds`` in which a rule channel sent nothing."""
    m = CoverageModel.from_tables(spark, root)
    return _own_channels(m, gaps.channel_dropouts(_channel_rows(m), gap_seconds))


def channel_sample_interval(spark: SparkSession, root: str) -> DataFrame:
    """Each rule channel's median sampling interval per table."""
    return _intervals(CoverageModel.from_tables(spark, root))


def capture_sessions(spark: SparkSession, root: str, gap_seconds: float = 600) -> DataFrame:
    """Each table's samples split into sessions separated by more than ``gap_seconds``."""
    return gaps.capture_sessions(tables.readings(spark, root), gap_seconds)


def rule_set_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Tables whose measured sampling interval does not fit their configured rule set."""
    m = CoverageModel.from_tables(spark, root)
    return gaps.rule_set_mismatch(_intervals(m), m.source_tables, m.default_rule_set)


def approx_channels_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct channel names per table and hour."""
    return approx.approx_channels_per_hour(tables.readings(spark, root))


def approx_heavy_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel names carrying at least 5% of their project's rows: the hot keys."""
    return approx.heavy_channels(tables.readings(spark, root))


def voltage_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly imbalance between the three line voltages of each device."""
    return levels.voltage_imbalance(tables.readings(spark, root))


def _shown_channels(m: CoverageModel) -> DataFrame:
    """The channels of every table that a dashboard shows, with the start of the hour that it shows."""
    return m.first_complete.join(m.key_rules.join(m.rule_channels(), "rule_set").drop("rule_set"), KEY)


def baseline_report(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's level in the hour that a table's dashboard shows, beside the logger's previous one."""
    m = CoverageModel.from_tables(spark, root)
    return levels.baseline_report(m.readings, _shown_channels(m))


def baseline_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each channel's hourly level is from the hour that the table's dashboard shows."""
    m = CoverageModel.from_tables(spark, root)
    return levels.baseline_drift(m.readings, cut_lineage(_shown_channels(m), "shown-channels"))
