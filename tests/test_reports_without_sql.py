"""Reports with no reference SQL, checked against direct computations or round trips."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.operators import dashboards
from gridcover.plans import dashboard_reports, stream_reports
from gridcover.plans.model import CoverageModel
from gridcover.sources import archive, tables


def test_quantiles_lie_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    m = CoverageModel.from_tables(spark, root)
    long = m.rule_long.where(F.col("min_count").isNotNull())
    exact = {}
    for r in long.select("rule_set", "measurement_name", "n").collect():
        exact.setdefault((r["rule_set"], r["measurement_name"]), []).append(r["n"])
    from gridcover.operators.diagnostics import hourly_count_quantiles
    rows = hourly_count_quantiles(long).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = sorted(exact[(r["rule_set"], r["measurement_name"])])
        n = len(values)
        assert r["hours"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (q, got, values)


def test_archive_write_keeps_the_greatest_request(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    written = dashboard_reports.archive_write(spark, root).collect()
    ok = dashboard_reports._results(spark, root).where("status = 'ok'").collect()
    winners = {}
    for r in ok:
        winners[r["dash_id"]] = max(winners.get(r["dash_id"], 0), r["request_id"])
    docs = {r["request_id"]: r["document"] for r in ok}
    assert {r["dash_id"]: r["request_id"] for r in written} == winners
    for r in written:
        assert r["bytes"] == len(docs[r["request_id"]].encode("utf-8"))


def test_archive_upsert_prefers_the_run_and_keeps_the_rest(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    merged = {r["dash_id"]: r for r in dashboard_reports.dashboard_archive_upsert(spark, root).collect()}
    ok = dashboard_reports._results(spark, root).where("status = 'ok'").collect()
    run_names = {r["dash_id"] for r in ok}
    stored = tables.dashboard_archive(spark, root).collect()
    assert set(merged) == run_names | {r["dash_id"] for r in stored}
    for name, row in merged.items():
        if name in run_names:
            assert row["origin"] == "run"
        else:
            newest = max(r["archived_at"] for r in stored if r["dash_id"] == name)
            assert row["origin"] == "archive" and row["archived_at"] == newest


def test_staleness_reasons(spark):
    first = spark.createDataFrame(
        [("p", "2024_03_01", "t", dt.datetime(2024, 3, 1, 5))],
        "project_id string, dataset_id string, table_id string, first_ts timestamp_ntz")
    doc = lambda start: '{"time": {"from": "%s", "to": "x"}}' % start
    t = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    archive_rows = spark.createDataFrame([
        ("2024_03_01_SW_Grid_Base_Line_VTND_Bus_B.json", t, doc("2024-03-01T05:00:00.000Z")),
        ("2024_03_01_SW_Grid_Base_Line_VTND_Bus_B.json", t - dt.timedelta(days=1), doc("old")),
        ("2024_03_02_SW_Grid_Base_Line_VTND_Bus_B.json", t, doc("2024-03-02T01:00:00.000Z")),
        ("other.json", t, "{}"),
    ], "dash_id string, archived_at timestamp, document string")
    out = {r["dash_id"]: r["reason"] for r in dashboards.dashboard_staleness(archive_rows, first).collect()}
    assert out == {"2024_03_02_SW_Grid_Base_Line_VTND_Bus_B.json": "no_complete_hour",
                   "other.json": "unreadable"}


def test_watermarked_counts_close_hours_exactly(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = stream_reports.streaming_watermarked_counts(spark, root)
    r = tables.readings(spark, root).where(F.col("datetime").isNotNull())
    latest = r.groupBy(*KEY).agg(F.max("datetime").alias("latest"))
    exact = (r.groupBy(*KEY, F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("hour"),
                       "measurement_name").agg(F.count("*").alias("n")).join(latest, KEY)
             .where("hour + INTERVAL 3 HOURS <= latest").drop("latest"))
    assert got.exceptAll(exact).count() == 0 and exact.exceptAll(got).count() == 0


def test_stale_dashboard_requests_target_changed_ranges(spark, data_dir):
    from gridcover.functions.envelope import decode_envelope
    root = os.path.join(data_dir, "sf0.01")
    rows = dashboard_reports.stale_dashboard_requests(spark, root).collect()
    m = CoverageModel.from_tables(spark, root)
    stale = dashboards.dashboard_staleness(tables.dashboard_archive(spark, root), m.first_complete)
    changed = {r["dataset_id"] for r in stale.collect() if r["reason"] == "range_changed"}
    firsts = {(r["project_id"], r["dataset_id"], r["table_id"]) for r in m.first_complete.collect()}
    assert sorted(r["request_id"] for r in rows) == list(range(1, len(rows) + 1))
    assert {(r["project_id"], r["dataset_id"], r["table_id"]) for r in rows} == \
        {k for k in firsts if k[1] in changed}
    for r in rows:
        assert decode_envelope(r["data"]) == (True, r["project_id"], r["dataset_id"], r["table_id"])
