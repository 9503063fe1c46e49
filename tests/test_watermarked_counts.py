"""Hours close by their own table's samples, once, whatever other tables hold."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gridcover.plans.model import CoverageModel
from gridcover.sources.tables import READINGS_SCHEMA, SOURCE_TABLES_SCHEMA
from gridcover.streaming import jobs
from gridcover.streaming.sources import readings_stream
from gridcover.streaming.versions import TableVersions
from tests.helpers import at, readings, rules


def _arrive(spark, folder, number, rows):
    rows.coalesce(1).write.parquet(f"{folder}/part={number}")
    # A stream takes files by age; these are written within one second of each other.
    for name in os.listdir(f"{folder}/part={number}"):
        os.utime(f"{folder}/part={number}/{name}", (1_700_000_000 + number,) * 2)


def test_a_future_sample_closes_only_its_own_tables_hours(spark, tmp_path):
    folder, key_b = str(tmp_path / "in"), ("p", "2024_01_10", "b")
    for hour in range(8):
        rows = readings(spark, [(at(hour, 5), "x"), (at(hour, 50), "x")])
        if hour == 2:
            rows = rows.union(readings(spark, [(dt.datetime(2031, 1, 1), "x"), (at(1), "x")], key_b))
        if hour == 6:
            # Late for both tables: their hours are closed.
            rows = rows.union(readings(spark, [(at(1, 30), "x")])).union(readings(spark, [(at(1, 30), "x")], key_b))
        _arrive(spark, folder, hour, rows)
    root = str(tmp_path / "job")
    stream = readings_stream(spark, f"{folder}/*", max_files_per_trigger=1)
    jobs.start_watermarked_counts(stream, root).awaitTermination()
    got = sorted((r.table_id, r.hour, r.n) for r in jobs.watermarked_counts(spark, root).collect())
    # The newest sample is at 7:50, so hours that ended by 5:50 are closed.
    assert got == [("b", at(1), 1), *(("t", at(h), 2) for h in range(5))]


def test_readings_without_times_give_no_complete_hours(spark, tmp_path):
    folder = str(tmp_path / "in")
    _arrive(spark, folder, 0, readings(spark, [(None, "x")]))
    paths = jobs.CountsPaths(str(tmp_path / "job"))
    tables = spark.createDataFrame([("p", "2024_01_10", "t", "rate_1s")],
                                   "project_id string, dataset_id string, table_id string, rule_set string")
    rules = spark.createDataFrame([("rate_1s", 1, "x", 1)],
                                  "rule_set string, position int, measurement_name string, min_count int")
    jobs.start_hourly_counts(readings_stream(spark, f"{folder}/*"), tables, rules, paths).awaitTermination()
    assert jobs.complete_hours(spark, paths, rules).count() == 0
    assert jobs.first_complete_hour(spark, paths).count() == 0


def test_further_batches_leave_no_further_folders_and_equal_results(spark, tmp_path):
    folder, keys = str(tmp_path / "in"), [("p", "2024_01_10", t) for t in "ab"]
    for batch in range(4):
        rows = readings(spark, [(at(batch % 3, batch), "x"), (at(batch % 2, batch), None)], keys[batch % 2])
        _arrive(spark, folder, batch, rows)
    paths = jobs.CountsPaths(str(tmp_path / "job"))
    tables = spark.createDataFrame([(*k, "rate_1s") for k in keys],
                                   "project_id string, dataset_id string, table_id string, rule_set string")
    rules = spark.createDataFrame([("rate_1s", 1, "x", 1)],
                                  "rule_set string, position int, measurement_name string, min_count long")
    stream = readings_stream(spark, f"{folder}/*", max_files_per_trigger=1)
    jobs.start_hourly_counts(stream, tables, rules, paths).awaitTermination()
    model = CoverageModel(spark.read.parquet(f"{folder}/*"), tables, rules)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(jobs.complete_hours(spark, paths, rules)) == rows(model.complete) != []
    assert rows(paths.counts(spark).read().select(*model.name_counts.columns)) == rows(model.name_counts)
    for name in ("hourly_counts", "complete_hours", "first_complete_hour"):
        slots = [d for d, _, _ in os.walk(f"{paths.root}/{name}") if "slot=" in d]
        assert len(slots) == 4


def test_a_retried_batch_starts_from_the_version_before_it(spark, tmp_path):
    store = TableVersions(spark, str(tmp_path / "store"), "n long")
    keys = spark.createDataFrame([("p", "d", "a"), ("p", "d", "b")], "project_id string, dataset_id string, table_id string")
    rows = lambda n: keys.where("table_id = 'a'").withColumn("n", F.lit(n).cast("long"))
    store.write(rows(1), keys, 0)
    store.write(rows(2), keys.where("table_id = 'a'"), 4)
    for n in (3, 4):
        assert [r.n for r in store.read(before=5).collect()] == [2]
        store.write(rows(n), keys, 5)
        assert [r.n for r in store.read().collect()] == [n]
    store.write(rows(0).limit(0), keys, 6)
    assert store.read().count() == 0 and store.read(keys, before=6).count() == 1


def _counts_job(spark, tmp_path, batches):
    """Run the counts job over batches of ``(table, datetime)``, one file each; an hour with a sample is complete."""
    folder = str(tmp_path / "in")
    for number, rows in enumerate(batches):
        _arrive(spark, folder, number, spark.createDataFrame(
            [("p", "2024_01_10", table, time, "x", 1.0) for table, time in rows], READINGS_SCHEMA))
    paths = jobs.CountsPaths(str(tmp_path / "job"))
    tables = spark.createDataFrame([], SOURCE_TABLES_SCHEMA)
    channel_rules = rules(spark, [("x", 1)])
    stream = readings_stream(spark, f"{folder}/*", max_files_per_trigger=1)
    jobs.start_hourly_counts(stream, tables, channel_rules, paths).awaitTermination()
    return paths, channel_rules


def test_many_tables_share_a_bounded_number_of_folders(spark, tmp_path):
    paths, _ = _counts_job(spark, tmp_path, [[(f"t{i}", at(1)) for i in range(150)]])
    assert paths.counts(spark).read().count() == 150
    for name in ("hourly_counts", "complete_hours", "first_complete_hour"):
        assert len([d for d, _, _ in os.walk(f"{paths.root}/{name}") if "slot=" in os.path.basename(d)]) <= jobs.BUCKETS


def test_a_batch_keeps_the_complete_hours_of_other_tables_in_its_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "BUCKETS", 1)
    paths, channel_rules = _counts_job(spark, tmp_path, [[("a", at(2)), ("b", at(3))], [("b", at(1)), ("b", at(3))]])
    got = sorted((r.table_id, r.ts_datetime, r.x_count) for r in jobs.complete_hours(spark, paths, channel_rules).collect())
    assert got == [("a", at(2), 1), ("b", at(1), 1), ("b", at(3), 2)]
    # Only the table whose first complete hour moved is listed for the second batch.
    changes = sorted((r.batch_id, r.table_id, r.previous_ts, r.first_ts) for r in jobs.first_complete_changes(spark, paths).collect())
    assert changes == [(0, "a", None, at(2)), (0, "b", None, at(3)), (1, "b", at(3), at(1))]
