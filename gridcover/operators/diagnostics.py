"""Why hours are not complete, and what completeness would be under other minimums.

These work on the *observed axis hours*: hours on a table's axis that hold at least one timed row.
:func:`rule_long` expands each such hour into one row per rule channel of the table, with the
channel's count (0 when absent) and minimum, which is what the per-channel reports aggregate.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.operators.rules import RuleLayout


def observed_axis_hours(spine: DataFrame, wide_counts: DataFrame) -> DataFrame:
    """Widened counts of the hours that are on the axis and hold a row."""
    return wide_counts.join(spine.withColumnRenamed("ts_datetime", "data_datetime"),
                            [*KEY, "data_datetime"], "left_semi")


def rule_long(observed: DataFrame, channel_rules: DataFrame, layout: RuleLayout) -> DataFrame:
    """``KEY, hour, rule_set, position, measurement_name, min_count, n`` per hour and rule channel."""
    cells = F.expr("explode(array({})) AS cell".format(", ".join(
        f"named_struct('position', {p}, 'n', `{name}`)" for p, name in layout.columns)))
    long = observed.select(*KEY, F.col("data_datetime").alias("hour"), "rule_set", cells)
    rules = channel_rules.select("rule_set", "position", "measurement_name", "min_count").distinct()
    return (long.select(*KEY, "hour", "rule_set", "cell.position", "cell.n")
            .join(rules, ["rule_set", "position"], "inner"))


def channel_shortfall(long: DataFrame) -> DataFrame:
    """Gated channels below their minimum in observed axis hours, and by how much."""
    short = long.where(F.col("min_count").isNotNull() & (F.col("n") < F.col("min_count")))
    return short.select(*KEY, "hour", "measurement_name", "n", "min_count",
                        (F.col("min_count") - F.col("n")).alias("missing"))


def hour_blocking_channels(long: DataFrame) -> DataFrame:
    """Per observed but incomplete axis hour, its failing gated channels in rule order.

    A group holds at most one row per rule channel, so collecting it is bounded.
    """
    short = long.where(F.col("min_count").isNotNull() & (F.col("n") < F.col("min_count")))
    grouped = short.groupBy(*KEY, "hour").agg(
        F.sort_array(F.collect_list(F.struct("position", "measurement_name"))).alias("cells"))
    return grouped.select(*KEY, "hour",
                          F.transform("cells", lambda c: c["measurement_name"]).alias("failing"),
                          F.size("cells").alias("n_failing"))


def rule_sensitivity(blocking: DataFrame) -> DataFrame:
    """Per table and gated channel, the hours in which it is the only channel below its minimum."""
    single = blocking.where(F.col("n_failing") == 1)
    return (single.groupBy(*KEY, F.element_at("failing", 1).alias("measurement_name"))
            .agg(F.count(F.lit(1)).alias("blocked_hours")))


def channel_pass_rate(long: DataFrame) -> DataFrame:
    """How often each gated channel of each rule set meets its minimum in observed axis hours."""
    gated = long.where(F.col("min_count").isNotNull())
    return (gated.groupBy("rule_set", "measurement_name")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.count(F.when(F.col("n") >= F.col("min_count"), True)).alias("passing"))
            .withColumn("pass_rate", F.col("passing") / F.col("hours")))


def hourly_count_quantiles(long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of each gated channel's hourly count, per rule set.

    ``percentile_approx`` is a mergeable sketch: each task summarises its rows and only the
    sketches are shuffled. Its rank error is at most ``hours / accuracy``.
    """
    gated = long.where(F.col("min_count").isNotNull())
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (gated.groupBy("rule_set", "measurement_name")
            .agg(F.count(F.lit(1)).alias("hours"), q.alias("q"))
            .select("rule_set", "measurement_name", "hours",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def gates_pass_at(layout: RuleLayout, numerator: str, denominator: str) -> Column:
    """Every gated count reaches ``ceil(numerator / denominator * min_count)``, in exact integers.

    For an integer count n, ``n >= ceil(f * m)`` holds exactly when ``n * den >= num * m``.
    ``numerator`` and ``denominator`` are SQL expressions.
    """
    terms = [f"(`min_{n}` IS NULL OR `{n}` * {denominator} >= `min_{n}` * {numerator})"
             for _, n in layout.columns]
    return F.expr(" AND ".join(terms) or "true")


def threshold_what_if(observed_with_thresholds: DataFrame, keys: DataFrame, layout: RuleLayout,
                      factors: list[tuple[int, int]]) -> DataFrame:
    """Complete hours and first complete hour per table at each relaxed factor ``num/den``.

    One pass: every observed axis hour is paired with each factor, tested, and counted.
    """
    grid = F.array(*[F.struct(F.lit(num).alias("num"), F.lit(den).alias("den"))
                     for num, den in factors])
    tried = observed_with_thresholds.withColumn("f_", F.explode(grid))
    hit = tried.where(gates_pass_at(layout, "f_.num", "f_.den"))
    found = (hit.groupBy(*KEY, (F.col("f_.num") / F.col("f_.den")).alias("factor"))
             .agg(F.count(F.lit(1)).alias("complete_hours"),
                  F.min("data_datetime").alias("first_complete")))
    all_factors = keys.select(*KEY, F.explode(F.array(*[F.lit(num / den) for num, den in factors]))
                              .alias("factor"))
    return (all_factors.join(found, [*KEY, "factor"], "left")
            .select(*KEY, "factor",
                    F.coalesce("complete_hours", F.lit(0)).cast("bigint").alias("complete_hours"),
                    "first_complete"))


def best_relaxation(observed_with_thresholds: DataFrame, keys: DataFrame, layout: RuleLayout,
                    steps: int = 20) -> DataFrame:
    """Largest factor ``k / steps`` (k = steps .. 1) at which a table has a complete hour.

    An hour is complete at ``k / steps`` exactly when, for each gated channel with a positive
    minimum, ``k <= floor(steps * n / min_count)``; so each hour's best k is one integer minimum,
    and each table's best factor is the greatest over its hours.
    """
    caps = ", ".join(f"coalesce(CASE WHEN `min_{n}` > 0 THEN floor(`{n}` * {steps} / `min_{n}`) END, {steps})"
                     for _, n in layout.columns)
    best_k = F.expr(f"least(CAST({steps} AS BIGINT), {caps})" if caps else f"CAST({steps} AS BIGINT)")
    hours = observed_with_thresholds.select(*KEY, "data_datetime", best_k.alias("k"))
    per_key = hours.groupBy(*KEY).agg(F.max("k").alias("best_k"))
    first = (hours.join(per_key, KEY).where((F.col("k") >= F.col("best_k")) & (F.col("best_k") >= 1))
             .groupBy(*KEY).agg(F.min("data_datetime").alias("first_complete")))
    result = (keys.select(*KEY).join(per_key, KEY, "left").join(first, KEY, "left"))
    return result.select(
        *KEY,
        F.when(F.col("best_k") >= 1, F.round(F.col("best_k") / steps, 2)).alias("best_factor"),
        F.when(F.col("best_k") >= 1, F.col("first_complete")).alias("first_complete"))
