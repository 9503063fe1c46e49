"""Hour axis, counts and completeness on small tables built here."""

from gridcover.plans.model import CoverageModel
from gridcover.operators import coverage
from tests.helpers import at, readings, rules


def _model(spark, rows, rule_pairs=(("a", 1),)):
    return CoverageModel(readings(spark, rows), None, rules(spark, list(rule_pairs)))


def _hours(df, col="ts_datetime"):
    return sorted(r[col].hour for r in df.collect())


def test_axis_loses_last_hour_when_latest_is_earlier_in_its_hour(spark):
    m = _model(spark, [(at(0, 30), "a"), (at(2, 10), "a")])
    assert _hours(m.spine) == [0, 1]
    assert _hours(m.spine_aligned) == [0, 1, 2]
    assert _hours(m.complete) == [0]
    assert _hours(m.complete_aligned) == [0, 2]


def test_axis_end_is_inclusive(spark):
    m = _model(spark, [(at(0, 30), "a"), (at(2, 30), "a")])
    assert _hours(m.spine) == [0, 1, 2]


def test_single_row_gives_one_hour(spark):
    m = _model(spark, [(at(0, 30), "a")])
    assert _hours(m.spine) == [0]


def test_ungated_absent_channel_counts_zero_and_does_not_block(spark):
    m = _model(spark, [(at(0, 5), "a")], [("a", 1), ("b", None)])
    rows = m.complete.collect()
    assert len(rows) == 1 and rows[0]["b_count"] == 0 and rows[0]["a_count"] == 1


def test_empty_hour_has_null_counts_and_is_not_complete(spark):
    m = _model(spark, [(at(0), "a"), (at(2), "a")], [("a", 0)])
    cov = {r["ts_datetime"].hour: r for r in m.coverage.collect()}
    assert cov[1]["data_datetime"] is None and cov[1]["a_count"] is None
    assert _hours(m.complete) == [0, 2]


def test_duplicates_count_and_values_are_ignored(spark):
    m = _model(spark, [(at(0, 1), "a", None), (at(0, 1), "a", None)], [("a", 2)])
    assert _hours(m.complete) == [0]


def test_names_are_compared_exactly(spark):
    m = _model(spark, [(at(0, 45), "A"), (at(1, 10), "a")])
    assert _hours(m.spine) == [0]
    cov = m.coverage.collect()
    assert cov[0]["a_count"] == 0
    assert m.complete.count() == 0


def test_null_times_widen_nothing_and_count_as_rows(spark):
    m = _model(spark, [(at(0, 45), "a"), (None, "a"), (None, None)])
    b = m.bounds.collect()[0]
    assert b["rows"] == 3 and b["null_times"] == 2 and b["lo"] == b["hi"] == at(0, 45)


def test_unknown_names_still_create_all_zero_hours(spark):
    m = _model(spark, [(at(0, 1), "a"), (at(1, 1), "zz"), (at(2, 1), "a")])
    wide = {r["data_datetime"].hour: r["a_count"] for r in m.wide_counts.collect()}
    assert wide == {0: 1, 1: 0, 2: 1}
    assert _hours(m.complete) == [0, 2]


def test_earliest_five_and_first(spark):
    m = _model(spark, [(at(h), "a") for h in (0, 2, 4, 6, 8, 10)])
    five = coverage.earliest_complete_hours(m.complete, 5)
    assert _hours(five) == [0, 2, 4, 6, 8]
    assert m.first_complete.collect()[0]["first_ts"] == at(0)


def test_raising_a_minimum_never_adds_hours(spark):
    rows = [(at(h, m), "a") for h in range(6) for m in range(h + 1)]
    counts = [len(_model(spark, rows, [("a", k)]).complete.collect()) for k in range(1, 8)]
    assert counts == sorted(counts, reverse=True)
    assert counts[0] == 6 and counts[-1] == 0


def test_keyed_run_equals_separate_runs(spark):
    one = readings(spark, [(at(0, 1), "a"), (at(1, 1), "b")], key=("p", "d1", "t"))
    two = readings(spark, [(at(0, 1), "b"), (at(1, 1), "a"), (at(2, 1), "a")], key=("p", "d2", "t"))
    r = rules(spark, [("a", 1)])
    together = CoverageModel(one.unionByName(two), None, r).complete.collect()
    apart = (CoverageModel(one, None, r).complete.collect()
             + CoverageModel(two, None, r).complete.collect())
    key = lambda row: (row["dataset_id"], row["ts_datetime"])
    assert sorted(map(key, together)) == sorted(map(key, apart))


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = [(at(h, m), n) for h in range(4) for m in range(0, 60, 7) for n in ("a", "b")]
    r = [("a", 5), ("b", 5)]
    base = _model(spark, rows, r).complete.collect()
    shuffled = CoverageModel(readings(spark, list(reversed(rows))).repartition(7), None,
                             rules(spark, r)).complete.collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, shuffled))


def test_default_catalogue_columns(spark):
    m = CoverageModel(readings(spark, [(at(3, 1), "DT1-B_VAB")]))
    assert m.layout.names[0] == "DT1_B_VAB_count" and m.layout.names[-1] == "DT3_B_W_Total_count"
    assert len(m.layout.names) == 46


def test_results_do_not_depend_on_the_session_time_zone(spark):
    import datetime as dt
    from gridcover.operators import dashboards
    # 02:30 on 2024-03-10 does not exist in New York (clocks jump from 02:00 to 03:00).
    rows = [(dt.datetime(2024, 3, 10, 2, 30), "a"), (dt.datetime(2024, 3, 10, 4, 10), "a"),
            (dt.datetime(2024, 3, 10, 5, 45), "a")]
    seen = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            m = _model(spark, rows)
            seen.append((sorted(tuple(r) for r in m.complete.collect()),
                         [tuple(r) for r in dashboards.display_range(m.first_complete).collect()]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]
    assert seen[0][1][0][-2:] == ("2024-03-10T02:00:00.000Z", "2024-03-10T03:00:00.000Z")
