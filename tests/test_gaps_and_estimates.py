"""Gap-based reports against a direct computation, and the estimates against exact counts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.operators import approx, gaps
from tests.helpers import at, readings


def _times(seed=7):
    rnd = random.Random(seed)
    t = at(0)
    out = []
    for _ in range(400):
        t += dt.timedelta(seconds=rnd.choice([1, 1, 2, 30, 90, 400, 700]), microseconds=rnd.randrange(1000))
        out.append(t)
        if rnd.random() < 0.1:
            out.append(t)
    return out


def _direct_sessions(times, gap):
    times = sorted(times)
    sessions, start, prev, rows = [], times[0], times[0], 1
    for t in times[1:]:
        if (t - prev).total_seconds() > gap:
            sessions.append((start, prev, rows))
            start, rows = t, 0
        rows += 1
        prev = t
    sessions.append((start, prev, rows))
    return sessions


def test_sessions_match_direct_computation_for_any_bucket(spark):
    times = _times()
    df = readings(spark, [(t, "a") for t in times] + [(None, "a")])
    for limit in (600, 45, 1):
        got = gaps.capture_sessions(df, limit)
        assert sorted((r["session_start"], r["session_end"], r["rows"]) for r in got.collect()) == \
            _direct_sessions(times, limit)


def test_gaps_and_median_match_direct_computation(spark):
    times = _times(11)
    df = readings(spark, [(t, "a") for t in times]).withColumn("measurement_name", F.lit("a"))
    distinct = sorted(set(times))
    diffs = [(b - a).total_seconds() for a, b in zip(distinct, distinct[1:])]
    for bucket in (1, 600):
        ct = gaps.consecutive_times(df, [*KEY, "measurement_name"], bucket_seconds=bucket)
        for limit in (300, 20, 1.5):
            drops = sorted(round(r["gap_s"], 6) for r in gaps.channel_dropouts(df, limit).collect())
            assert drops == sorted(round(d, 6) for d in diffs if d > limit)
        row = gaps.channel_sample_interval(ct).collect()[0]
        s = sorted(diffs)
        mid = len(s) // 2
        median = s[mid] if len(s) % 2 else (s[mid - 1] + s[mid]) / 2
        assert row["samples"] == len(distinct) and abs(row["median_gap_s"] - median) < 1e-9


def test_estimates_hold_their_bounds(spark, data_dir):
    import os
    from gridcover.sources import tables
    root = os.path.join(data_dir, "sf0.01")
    r = tables.readings(spark, root)
    est = approx.approx_channels_per_hour(r)
    exact = (r.where(F.col("datetime").isNotNull())
             .groupBy(*KEY, F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("hour"))
             .agg(F.countDistinct("measurement_name").alias("exact")))
    joined = est.join(exact, [*KEY, "hour"], "full_outer").collect()
    assert joined and all(abs(x["est_names"] - x["exact"]) <= 0.1 * x["exact"] for x in joined)
    heavy = {(x["project_id"], x["measurement_name"]): x for x in approx.heavy_channels(r).collect()}
    totals = {x["project_id"]: x["n"] for x in r.groupBy("project_id").agg(F.count("*").alias("n")).collect()}
    for x in r.where(F.col("measurement_name").isNotNull()).groupBy("project_id", "measurement_name").count().collect():
        share = x["count"] / totals[x["project_id"]]
        key = (x["project_id"], x["measurement_name"])
        if share >= 0.05:
            assert key in heavy and abs(heavy[key]["est_rows"] - x["count"]) <= 0.02 * x["count"]
        if share < 0.04:
            assert key not in heavy
