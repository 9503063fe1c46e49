"""Physical plans: readings stay in the JVM, scans read only needed columns, one pass over readings."""

import os

import pytest

from gridcover.operators.counts import hour_name_counts
from gridcover.plans.catalog import REPORTS
from gridcover.sources import tables
from tests.helpers import at, readings

JVM_ONLY = ["time_bounds", "hourly_channel_counts", "hourly_coverage", "complete_hours",
            "first_five_complete_hours", "first_complete_hour", "channel_counts_long",
            "key_completeness_summary", "threshold_what_if", "channel_dropouts", "capture_sessions",
            "channel_sample_interval", "duplicate_readings", "approx_channels_per_hour"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_stage_touches_readings(spark, data_dir, name):
    plan = _plan(REPORTS[name](spark, os.path.join(data_dir, "sf0.01")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_readings_scan_prunes_the_value_column(spark, data_dir):
    plan = _plan(hour_name_counts(tables.readings(spark, os.path.join(data_dir, "sf0.01"))))
    scans = [line for line in plan.splitlines() if "readings.parquet" in line]
    assert scans and all("value" not in line.split("ReadSchema:")[-1] for line in scans)


def test_coverage_branches_read_only_the_hourly_aggregate(spark, data_dir):
    plan = _plan(REPORTS["complete_hours"](spark, os.path.join(data_dir, "sf0.01")))
    assert "FileScan parquet" in plan and "readings.parquet" not in plan


def test_a_later_call_sees_new_rows_and_nothing_stays_cached(spark, tmp_path):
    root = str(tmp_path)
    readings(spark, [(at(1), "a")]).write.parquet(f"{root}/readings.parquet")
    assert REPORTS["time_bounds"](spark, root).first()["rows"] == 1
    readings(spark, [(at(2), "a")]).toPandas().to_parquet(f"{root}/readings.parquet/more.parquet", coerce_timestamps="us")
    assert REPORTS["time_bounds"](spark, root).first()["rows"] == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("name", ["duplicate_readings", "null_readings",
                                  "capture_sessions", "approx_channels_per_hour"])
def test_readings_are_aggregated_before_any_shuffle(spark, data_dir, name):
    spark.catalog.clearCache()
    plan = _plan(REPORTS[name](spark, os.path.join(data_dir, "sf0.01")))
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "readings.parquet" in line]
    assert scans
    for i in scans:
        # Walk up from the scan to the first exchange: a partial aggregate must come first.
        above = lines[:i][::-1]
        first_exchange = next((j for j, line in enumerate(above) if "Exchange" in line), len(above))
        assert any("partial_" in line or "merge_" in line for line in above[:first_exchange]), name
