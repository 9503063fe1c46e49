"""Random small tables: completeness equals a direct Python computation of its definition."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridcover.plans.model import CoverageModel
from tests.helpers import readings, rules

DAY = dt.datetime(2024, 3, 5)
NAMES = ["a", "b", "c", "A", None]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["k1", "k2"]),
              st.one_of(st.none(), st.integers(min_value=0, max_value=6 * 3600 - 1)),
              st.sampled_from(NAMES)),
    min_size=1, max_size=60)


def direct_complete(rows, minimums):
    """Complete hours per key, straight from the definition."""
    out = set()
    for key in {k for k, _, _ in rows}:
        times = [DAY + dt.timedelta(seconds=s) for k, s, _ in rows if k == key and s is not None]
        if not times:
            continue
        lo, hi = min(times), max(times)
        axis = set()
        step = lo
        while step <= hi:
            axis.add(step.replace(minute=0, second=0, microsecond=0))
            step += dt.timedelta(hours=1)
        counts = {}
        for k, s, name in rows:
            if k != key or s is None:
                continue
            hour = (DAY + dt.timedelta(seconds=s)).replace(minute=0, second=0)
            counts.setdefault(hour, {}).setdefault(name, 0)
            counts[hour][name] += 1
        for hour, per_name in counts.items():
            if hour in axis and all(m is None or per_name.get(c, 0) >= m for c, m in minimums):
                out.add((key, hour))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, ma=st.integers(min_value=0, max_value=4), mb=st.integers(min_value=1, max_value=3))
def test_complete_hours_match_definition(spark, rows, ma, mb):
    minimums = [("a", ma), ("b", mb), ("c", None)]
    frames = None
    for key in sorted({k for k, _, _ in rows}):
        part = readings(spark, [(None if s is None else DAY + dt.timedelta(seconds=s), n)
                                for k, s, n in rows if k == key], key=("p", key, "t"))
        frames = part if frames is None else frames.unionByName(part)
    model = CoverageModel(frames, None, rules(spark, minimums))
    got = {(r["dataset_id"], r["ts_datetime"]) for r in model.complete.collect()}
    assert got == direct_complete(rows, minimums)
    spark.catalog.clearCache()
