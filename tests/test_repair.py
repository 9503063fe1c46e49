"""The repaired copy of the readings, by hand and repaired again."""

import os

from pyspark.sql import functions as F

from gridcover.operators import quality
from gridcover.plans import load_reports
from gridcover.sources import tables
from tests.helpers import at, readings, rules


def test_repair_mends_names_and_drops_repeats(spark, tmp_path):
    # Made up for the test: two spellings of "Volt - A", a repeat in each, and a name that fits nothing.
    rows = readings(spark, [(at(1, 1), "Volt - A"), (at(1, 1), " volt – a "), (at(1, 2), "VOLT - A"),
                            (at(1, 2), "VOLT - A"), (at(2), "other"), (None, None), (None, None)])
    root = str(tmp_path)
    rows.write.parquet(f"{root}/readings.parquet")
    rules(spark, [("Volt - A", 2)]).write.parquet(f"{root}/channel_rules.parquet")
    spark.createDataFrame([("p", "2024_01_10", "t", "rate_1s", None)], tables.SOURCE_TABLES_SCHEMA).write.parquet(
        f"{root}/source_tables.parquet")
    row, = load_reports.readings_repair(spark, root).collect()
    assert (row.rows, row.renamed, row.dropped) == (7, 3, 3)
    store = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    newest = max((f.path for f in os.scandir(store) if f.name.startswith("readings-repair-")), key=os.path.getmtime)
    kept = spark.read.schema(tables.READINGS_SCHEMA).parquet(f"{newest}/readings").collect()
    assert sorted((str(r.datetime), str(r.measurement_name)) for r in kept) == sorted(
        [(str(at(1, 1)), "Volt - A"), (str(at(1, 2)), "Volt - A"), (str(at(2)), "other"), ("None", "None")])


def test_repaired_rows_of_a_tables_hour_stay_in_one_task(spark):
    rows = readings(spark, [(at(hour, minute), "x") for hour in range(2) for minute in range(60)])
    none = spark.createDataFrame([], "project_id string, dataset_id string, table_id string, measurement_name string, channel string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = quality.repaired(rows, none).select(F.hour("datetime"), F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(found) == 120 and len(set(map(tuple, found))) == 2


def test_repaired_rows_are_sorted_once_for_finding_repeats_and_for_storing(spark):
    # Made up for the test: equal rows far apart, among them zeros of either sign, NaN and NULL.
    values = [0.0, float("nan"), None, 1.0]
    rows = spark.createDataFrame([("p", "d", "t", at(1, minute), "x", value) for minute in (3, 2, 1) for value in values]
                                 + [("p", "d", "t", at(1, minute), "x", value) for minute in (1, 2, 3) for value in [-0.0, *values]],
                                 tables.READINGS_SCHEMA)
    none = spark.createDataFrame([], "project_id string, dataset_id string, table_id string, measurement_name string, channel string")
    found = quality.repaired(rows, F.broadcast(none))
    assert [r.datetime for r in found.collect()] == [at(1, minute) for minute in (1, 2, 3) for _ in values]
    plan = found.sortWithinPartitions("project_id", "dataset_id", "table_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
