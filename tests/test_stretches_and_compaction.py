"""Stretches of hours against the whole axis, and the compacted store against the old one."""

import datetime as dt
import os
from itertools import groupby

import pytest

from gridcover.constants import KEY
from gridcover.plans import coverage_reports, readings_load
from gridcover.plans.model import CoverageModel
from gridcover.sources import tables


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stretches_equal_runs_along_the_whole_axis(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    model, hour = CoverageModel.from_tables(spark, root), dt.timedelta(hours=1)
    complete = {tuple(r) for r in model.complete.select(*KEY, "ts_datetime").collect()}
    axis = sorted((*r[:4], "complete" if tuple(r[:4]) in complete else "empty" if r.data_datetime is None else "incomplete")
                  for r in model.coverage_rows.collect())
    want = []
    for (*key, status), hours in groupby(axis, key=lambda r: (*r[:3], r[4])):
        hours = [h[3] for h in hours]
        assert hours[-1] - hours[0] == (len(hours) - 1) * hour
        want.append((*key, hours[0], hours[-1], status, len(hours)))
    assert sorted(map(tuple, coverage_reports.coverage_stretches(spark, root).collect())) == want != []


def test_compaction_keeps_every_row_in_few_even_files(spark, data_dir, tmp_path):
    raw = tables.readings(spark, os.path.join(data_dir, "sf0.01"))
    # Ids made up for the test: empty, and with characters that folders can't have.
    odd = raw.limit(50).selectExpr("'' as project_id", "'a/b=c %' as dataset_id", "table_id", "datetime", "measurement_name", "value")
    raw = raw.unionByName(odd)
    store, limit = str(tmp_path / "store"), 3000
    readings_load.write_store(raw.repartition(16), store, str(tmp_path / "quarantine"))
    found = readings_load.compact_store(spark, store, str(tmp_path / "new"), limit).collect()
    rows = {tuple(r[:3]): r["count"] for r in raw.groupBy(*KEY).count().collect()}
    assert {tuple(r[:3]): r.rows for r in found} == rows and max(rows.values()) > limit
    for r in found:
        assert r.largest_file <= limit and r.files <= (1 if r.rows <= limit else 2 * r.rows / limit + 1)
    new = readings_load.read_store(spark, str(tmp_path / "new"))
    assert new.exceptAll(raw).isEmpty() and raw.exceptAll(new).isEmpty()


def test_compaction_shuffles_the_store_once(spark, data_dir, tmp_path, capsys):
    raw, store = tables.readings(spark, os.path.join(data_dir, "sf0.01")), str(tmp_path / "store")
    readings_load.write_store(raw, store, str(tmp_path / "quarantine"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Less than the store, more than its list of tables.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        readings_load.evenly_dealt(readings_load.read_store(spark, store), 3000).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
