"""Channel rules: which channels a table counts, in what column order, and their minimums.

A rule set is an ordered list of ``(position, measurement_name, min_count)``; a NULL minimum
means the channel is counted but does not gate completeness. Each measurement table uses the rule
set named in its catalogue row, or the default one when it has none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.constants import DEFAULT_RULE_SET, DEFAULT_RULES, KEY
from gridcover.functions.names import count_column, count_column_text
from gridcover.sources.tables import CHANNEL_RULES_SCHEMA


def default_rules(spark: SparkSession, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """The standard channel catalogue as a ``channel_rules`` DataFrame."""
    rows = [(rule_set, i + 1, name, minimum) for i, (name, minimum) in enumerate(DEFAULT_RULES)]
    return spark.createDataFrame(rows, CHANNEL_RULES_SCHEMA)


def rule_catalogue(channel_rules: DataFrame) -> DataFrame:
    """Each rule row with its count column name and whether it gates completeness."""
    return channel_rules.select(
        "rule_set", "position", "measurement_name",
        count_column("measurement_name").alias("count_column"),
        "min_count",
        F.col("min_count").isNotNull().alias("gated"),
    )


@dataclass(frozen=True)
class RuleLayout:
    """Column order of the widened counts: one ``(position, count column)`` per position."""

    columns: tuple[tuple[int, str], ...]

    @property
    def names(self) -> list[str]:
        return [name for _, name in self.columns]


def rule_layout(channel_rules: DataFrame, default_rule_set: str = DEFAULT_RULE_SET) -> RuleLayout:
    """Fix the widened column order from one row per position, however many rule sets there are.

    Columns follow position. A position's column is named after the default rule set's channel
    there, or after the first rule set that has one.
    """
    first = F.struct(~F.col("rule_set").eqNullSafe(F.lit(default_rule_set)),
                     F.coalesce("rule_set", F.lit("None")), "measurement_name")
    rows = (channel_rules.where(F.col("position").isNotNull() & F.col("measurement_name").isNotNull())
            .groupBy("position").agg(F.min(first)["measurement_name"].alias("name")).collect())
    return RuleLayout(tuple((r["position"], count_column_text(r["name"])) for r in sorted(rows)))


def key_rule_sets(keys: DataFrame, source_tables: DataFrame | None,
                  default_rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """``KEY, rule_set`` for each key: its catalogue rule set, or the default one."""
    keys = keys.select(*KEY).distinct()
    if source_tables is None:
        return keys.withColumn("rule_set", F.lit(default_rule_set))
    catalogued = source_tables.select(*KEY, "rule_set")
    return (keys.join(catalogued, KEY, "left")
            .select(*KEY, F.coalesce("rule_set", F.lit(default_rule_set)).alias("rule_set")))


def rule_thresholds(channel_rules: DataFrame, layout: RuleLayout) -> DataFrame:
    """One row per rule set with ``min_<count column>`` for every layout position (NULL: not gated)."""
    aggs = [F.expr(f"max(CASE WHEN position = {p} THEN min_count END) AS `min_{name}`")
            for p, name in layout.columns]
    return channel_rules.groupBy("rule_set").agg(*aggs)


def rule_channels(channel_rules: DataFrame) -> DataFrame:
    """Distinct ``rule_set, measurement_name`` pairs: the names each rule set counts."""
    return (channel_rules.where(F.col("measurement_name").isNotNull())
            .select("rule_set", "measurement_name").distinct())


def keep_table_channels(df: DataFrame, source_tables: DataFrame | None, channel_rules: DataFrame,
                        default_rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Rows of ``df`` (``KEY, measurement_name, ...``) whose name is a channel of the table's own
    rule set. Meant for small, aggregated rows: it reads ``df`` once and no readings at all."""
    with_set = df
    if source_tables is not None:
        with_set = df.join(source_tables.select(*KEY, F.col("rule_set").alias("rs_")), KEY, "left")
    else:
        with_set = df.withColumn("rs_", F.lit(None).cast("string"))
    with_set = with_set.withColumn("rs_", F.coalesce("rs_", F.lit(default_rule_set)))
    own = rule_channels(channel_rules).withColumnRenamed("rule_set", "rs_")
    return with_set.join(own, ["rs_", "measurement_name"], "left_semi").select(*df.columns)
