"""Gaps between consecutive sample times: dropouts, sampling intervals and capture sessions.

A window ordered by time over a whole table (or channel) would put all its samples into one task,
and one table may hold a large share of all rows. Gaps longer than a limit (dropouts, session
breaks) need only one summary row per time bucket (:func:`bucket_runs`). Every consecutive gap,
needed for the median interval, comes from :func:`consecutive_times`, which works in two levels.
Times are first made distinct per group (a partial aggregate, so re-sent copies collapse on the
map side) and cut into fixed time buckets; within a bucket the previous time comes from a window,
which holds at most one row per distinct time of that bucket. The first time of each bucket takes
the last time of the previous non-empty bucket, found by a window over one summary row per
bucket. Both windows are bounded by the time resolution, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcover.constants import DEFAULT_RULE_SET, KEY, LINE_CHANNEL_SUFFIXES, RULE_SET_INTERVAL_S
from gridcover.functions.timecols import micros, seconds_between
from gridcover.operators.rules import key_rule_sets

DEFAULT_BUCKET_SECONDS = 60


def consecutive_times(df: DataFrame, groups: list[str], time_col: str = "datetime",
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``groups, t, rows, prev_t``: each distinct non-NULL time, its rows and the previous time.

    ``prev_t`` is NULL for the first time of a group.
    """
    bucket_us = int(bucket_seconds * 1_000_000)
    distinct = (df.where(F.col(time_col).isNotNull())
                .groupBy(*groups, F.col(time_col).alias("t"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("bucket", F.floor(micros("t") / F.lit(bucket_us)).cast("bigint")))
    in_bucket = Window.partitionBy(*groups, "bucket").orderBy("t")
    local = distinct.withColumn("prev_local", F.lag("t").over(in_bucket))
    summary = distinct.groupBy(*groups, "bucket").agg(F.max("t").alias("last_t"))
    across = Window.partitionBy(*groups).orderBy("bucket")
    carried = summary.select(*groups, "bucket", F.lag("last_t").over(across).alias("prev_bucket_t"))
    joined = local.join(carried, [*groups, "bucket"], "left")
    return joined.select(*groups, "t", "rows",
                         F.coalesce("prev_local", "prev_bucket_t").alias("prev_t"), "bucket")


def catalogue_channel_rows(readings: DataFrame, rule_channels: DataFrame) -> DataFrame:
    """Timed readings whose name is a channel of some rule set: time, name and KEY only.

    A broadcast semi-join on the name against the (bounded) catalogue filters rows where they
    are read, without moving them. Which of these channels each table counts is decided later,
    on aggregated rows, so no raw row is shuffled by table.
    """
    names = rule_channels.select("measurement_name").distinct()
    rows = readings.select(*KEY, "datetime", "measurement_name").where(F.col("datetime").isNotNull())
    return rows.join(names, "measurement_name", "left_semi")


def bucket_summaries(df: DataFrame, groups: list[str], width_seconds: float,
                     time_col: str = "datetime") -> DataFrame:
    """``groups, bucket, first_t, last_t, rows`` per non-empty time bucket (a partial aggregate)."""
    width_us = max(1, int(width_seconds * 1_000_000))
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(*groups, F.floor(micros(time_col) / F.lit(width_us)).cast("bigint").alias("bucket"))
            .agg(F.min(time_col).alias("first_t"), F.max(time_col).alias("last_t"),
                 F.count(F.lit(1)).alias("rows")))


def with_previous_bucket(summaries: DataFrame, groups: list[str]) -> DataFrame:
    """Bucket summaries with ``prev_last_t``, the last time of the group's previous bucket.

    Two consecutive times inside one bucket are less than a bucket width apart, so every gap of
    at least that width lies between buckets: reports about such gaps need these rows only.
    """
    order = Window.partitionBy(*groups).orderBy("bucket")
    return summaries.withColumn("prev_last_t", F.lag("last_t").over(order))


def bucket_runs(df: DataFrame, groups: list[str], width_seconds: float,
                time_col: str = "datetime") -> DataFrame:
    """``groups, bucket, first_t, last_t, rows, prev_last_t`` per non-empty time bucket."""
    return with_previous_bucket(bucket_summaries(df, groups, width_seconds, time_col), groups)


def channel_dropouts(channel_rows: DataFrame, gap_seconds: float = 300,
                     channels: DataFrame | None = None) -> DataFrame:
    """Consecutive distinct sample times of a channel more than ``gap_seconds`` apart.

    Buckets are ``gap_seconds`` wide, so a dropout is always the step from one bucket's last
    time to the next non-empty bucket's first time. ``channels`` (``KEY, measurement_name``)
    keeps only each table's own channels, applied to the bucket summaries.
    """
    groups = [*KEY, "measurement_name"]
    summaries = bucket_summaries(channel_rows, groups, gap_seconds)
    if channels is not None:
        summaries = summaries.join(channels, groups, "left_semi")
    runs = with_previous_bucket(summaries, groups)
    gap = seconds_between("prev_last_t", "first_t")
    return (runs.where(F.col("prev_last_t").isNotNull() & (gap > gap_seconds))
            .select(*KEY, "measurement_name", F.col("prev_last_t").alias("gap_start"),
                    F.col("first_t").alias("gap_end"), gap.alias("gap_s")))


def channel_sample_interval(channel_times: DataFrame, channels: DataFrame | None = None) -> DataFrame:
    """Distinct sample times and the exact median gap between consecutive ones, per channel.

    The median comes from a histogram of gap values: counts per distinct gap are a partial
    aggregate, and a running sum over the (few) distinct gaps locates the middle one or two.
    ``channels`` (``KEY, measurement_name``) keeps only each table's own channels, applied to the
    per-channel result.
    """
    groups = [*KEY, "measurement_name"]
    gaps = channel_times.where(F.col("prev_t").isNotNull()).select(
        *groups, F.timestamp_diff("MICROSECOND", F.col("prev_t"), F.col("t")).alias("gap_us"))
    hist = gaps.groupBy(*groups, "gap_us").agg(F.count(F.lit(1)).alias("c"))
    order = Window.partitionBy(*groups).orderBy("gap_us")
    whole = Window.partitionBy(*groups)
    ranked = hist.select(*groups, "gap_us",
                         (F.sum("c").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("upto"),
                         F.sum("c").over(whole).alias("total"))
    # The k-th smallest gap (1-based) is the first value whose running count reaches k.
    lower_k = F.floor((F.col("total") + 1) / 2)
    upper_k = F.floor(F.col("total") / 2) + 1
    # Every distinct time but a channel's first has a previous one: samples = gaps + 1, and a
    # channel with at least two samples has at least one gap.
    picks = ranked.groupBy(*groups).agg(
        (F.max("total") + 1).alias("samples"),
        F.min(F.when(F.col("upto") >= lower_k, F.col("gap_us"))).alias("lo_us"),
        F.min(F.when(F.col("upto") >= upper_k, F.col("gap_us"))).alias("hi_us"))
    median = ((F.col("lo_us") + F.col("hi_us")) / 2) / F.lit(1e6)
    result = picks.select(*groups, F.col("samples").cast("bigint").alias("samples"),
                          median.alias("median_gap_s"))
    if channels is not None:
        result = result.join(channels, groups, "left_semi")
    return result


def capture_sessions(readings: DataFrame, gap_seconds: float = 600) -> DataFrame:
    """Split each table's timed rows into sessions separated by more than ``gap_seconds``.

    With buckets ``gap_seconds`` wide, a session break can only fall between buckets, so sessions
    are runs of buckets: a bucket opens a session when it follows the previous non-empty bucket
    by more than the gap. Only one row per bucket is ordered, whatever a table's size.
    """
    runs = bucket_runs(readings, KEY, gap_seconds)
    opens = (F.col("prev_last_t").isNull()
             | (seconds_between("prev_last_t", "first_t") > gap_seconds)).cast("int")
    order = Window.partitionBy(*KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    numbered = runs.withColumn("session", F.sum(opens).over(order))
    return (numbered.groupBy(*KEY, "session")
            .agg(F.min("first_t").alias("session_start"), F.max("last_t").alias("session_end"),
                 F.sum("rows").cast("bigint").alias("rows"))
            .drop("session"))


def rule_set_mismatch(intervals: DataFrame, source_tables: DataFrame | None,
                      default_rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Tables whose line channels sample at a rate far from their rule set's expected interval.

    ``measured_s`` is the median of the channels' median gaps; a table is flagged when the ratio
    to the expected interval lies outside 0.5 to 2, and the rule set whose interval is closest in
    ratio is suggested.
    """
    pattern = "(" + "|".join(LINE_CHANNEL_SUFFIXES) + ")$"
    line = intervals.where(F.col("measurement_name").rlike(pattern))
    measured = line.groupBy(*KEY).agg(F.median("median_gap_s").alias("measured_s"))
    expected = F.create_map(*[x for name, s in RULE_SET_INTERVAL_S.items() for x in (F.lit(name), F.lit(s))])
    ratio_of = {name: F.abs(F.log(F.col("measured_s") / F.lit(s))) for name, s in RULE_SET_INTERVAL_S.items()}
    best = F.lit(None).cast("string")
    best_val = F.lit(None).cast("double")
    for name in RULE_SET_INTERVAL_S:
        better = best_val.isNull() | (ratio_of[name] < best_val)
        best = F.when(better, F.lit(name)).otherwise(best)
        best_val = F.when(better, ratio_of[name]).otherwise(best_val)
    joined = key_rule_sets(measured, source_tables, default_rule_set).join(measured, KEY)
    joined = joined.withColumn("expected_s", F.element_at(expected, F.col("rule_set")))
    ratio = F.col("measured_s") / F.col("expected_s")
    return (joined.where(F.col("expected_s").isNull() | (ratio < 0.5) | (ratio > 2))
            .select(*KEY, "rule_set", "measured_s", best.alias("nearest_rule_set")))
