"""The batch dashboard job end to end, and the streaming jobs across stops and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.plans import dashboard_job, readings_load
from gridcover.plans.model import CoverageModel
from gridcover.sources import archive, tables, topic
from gridcover.streaming import jobs
from gridcover.streaming.sources import readings_stream, requests_stream


def _config(base):
    return dashboard_job.JobConfig(archive_path=f"{base}/archive", archive_name="arch",
                                   topic="dash", topic_path=f"{base}/topic",
                                   outcome_path=f"{base}/outcomes")


def _split_parquet(src, folder, prefix, parts, sort_by=None):
    """Copy a Parquet table into ``parts`` files named in arrival order."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    n = table.num_rows
    step = (n + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"{prefix}{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_batch_job_writes_archive_messages_and_outcomes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    base = tempfile.mkdtemp(prefix="gridcover-job-")
    config = _config(base)
    outcomes = dashboard_job.run_on_tables(spark, root, config)
    rows = outcomes.collect()
    assert len(rows) == tables.requests(spark, root).count()
    ok = [r for r in rows if r["status"] == "ok"]
    files = {r["dash_id"]: r for r in archive.read_archive(spark, config.archive_path).collect()}
    assert set(files) == {r["dash_id"] for r in ok}
    msgs = topic.read_messages(spark, config.topic_path).collect()
    assert len(msgs) == len(ok)
    winners = {}
    for r in ok:
        winners[r["dash_id"]] = max(winners.get(r["dash_id"], 0), r["request_id"])
    results = dashboard_job.evaluate(
        tables.requests(spark, root), tables.readings(spark, root), tables.source_tables(spark, root),
        tables.channel_rules(spark, root), tables.templates(spark, root))
    docs = {r["request_id"]: r["document"] for r in results.where("status = 'ok'").collect()}
    for dash_id, request_id in winners.items():
        assert files[dash_id]["document"] == docs[request_id]


def test_stream_job_equals_batch_across_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    base = tempfile.mkdtemp(prefix="gridcover-stream-")
    incoming = f"{base}/incoming"
    names = _split_parquet(tables.table_path(root, "requests"), f"{base}/all", "requests", 4,
                           sort_by="request_id")
    os.makedirs(incoming)
    config = _config(f"{base}/out")
    checkpoint = f"{base}/_checkpoint"

    def run_once():
        q = jobs.start_dashboard_job(
            requests_stream(spark, incoming, max_files_per_trigger=1),
            lambda: dashboard_job.load_tables(spark, root), config, checkpoint)
        q.awaitTermination()

    for name in names[:2]:
        os.link(name, os.path.join(incoming, os.path.basename(name)))
    run_once()
    for name in names[2:]:
        os.link(name, os.path.join(incoming, os.path.basename(name)))
    run_once()
    run_once()
    streamed = sorted((tuple(r) for r in dashboard_job.read_outcomes(spark, config.outcome_path).collect()), key=repr)
    batch_config = _config(f"{base}/batch")
    batch = dashboard_job.run_on_tables(spark, root, batch_config)
    assert streamed == sorted((tuple(r) for r in batch.collect()), key=repr)
    ok = [r for r in streamed if r[4] == "ok"]
    assert len(topic.read_messages(spark, config.topic_path).collect()) == len(ok)
    files = lambda path: sorted(tuple(r) for r in archive.read_archive(spark, path).collect())
    assert files(config.archive_path) == files(batch_config.archive_path)


def test_streaming_counts_and_complete_hours_across_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    base = tempfile.mkdtemp(prefix="gridcover-counts-")
    incoming = f"{base}/incoming"
    os.makedirs(incoming)
    names = _split_parquet(tables.table_path(root, "readings"), f"{base}/all", "readings", 5)
    paths = jobs.CountsPaths(f"{base}/state")
    st, rules = tables.source_tables(spark, root), tables.channel_rules(spark, root)
    for batch in (names[:2], names[2:]):
        for name in batch:
            os.link(name, os.path.join(incoming, os.path.basename(name)))
        jobs.start_hourly_counts(readings_stream(spark, incoming, max_files_per_trigger=2), st, rules,
                                 paths).awaitTermination()
    model = CoverageModel.from_tables(spark, root)
    want = sorted((tuple(r) for r in model.complete.collect()), key=repr)
    assert sorted((tuple(r) for r in jobs.complete_hours(spark, paths, rules).collect()), key=repr) == want
    assert sorted(tuple(r) for r in jobs.first_complete_hour(spark, paths).collect()) == \
        sorted(tuple(r) for r in model.first_complete.collect())
    changes = jobs.first_complete_changes(spark, paths).collect()
    final = {}
    for row in sorted(changes, key=lambda r: r["batch_id"]):
        key = (row["project_id"], row["dataset_id"], row["table_id"])
        assert row["previous_ts"] != row["first_ts"] and final.get(key) == row["previous_ts"]
        final[key] = row["first_ts"]
    assert {k: v for k, v in final.items() if v is not None} == {
        (r["project_id"], r["dataset_id"], r["table_id"]): r["first_ts"]
        for r in model.first_complete.collect()}
    from gridcover.operators import counts
    long = counts.channel_counts_long(model.name_counts, model.key_rules, model.rule_channels())
    assert sorted(map(tuple, jobs.channel_counts_long(spark, paths, st, rules).collect()), key=repr) == \
        sorted(map(tuple, long.collect()), key=repr)


def test_ingest_and_dedup_across_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    base = tempfile.mkdtemp(prefix="gridcover-ingest-")
    incoming = f"{base}/incoming"
    os.makedirs(incoming)
    readings_parts = _split_parquet(tables.table_path(root, "readings"), f"{base}/r", "readings", 3)
    request_parts = _split_parquet(tables.table_path(root, "requests"), f"{base}/q", "requests", 3,
                                   sort_by="request_id")
    for i in range(3):
        for name in (readings_parts[i], request_parts[i]):
            os.link(name, os.path.join(incoming, os.path.basename(name)))
        jobs.start_ingest(readings_stream(spark, f"{incoming}/readings*.parquet"), f"{base}/store",
                          f"{base}/_ck_ingest").awaitTermination()
        jobs.start_request_dedup(requests_stream(spark, f"{incoming}/requests*.parquet"), f"{base}/dedup",
                                 f"{base}/_ck_dedup").awaitTermination()
    stored = readings_load.read_store(spark, f"{base}/store")
    cols = tables.READINGS_SCHEMA.fieldNames()
    raw = tables.readings(spark, root)
    assert stored.select(*cols).exceptAll(raw).count() == 0
    assert raw.exceptAll(stored.select(*cols)).count() == 0
    deduped = spark.read.schema(tables.REQUESTS_SCHEMA).parquet(f"{base}/dedup").collect()
    requests = tables.requests(spark, root)
    firsts = requests.groupBy("message_id").agg(F.min("request_id").alias("request_id"))
    assert sorted(r["request_id"] for r in deduped) == sorted(r["request_id"] for r in firsts.collect())


def test_readings_load_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    base = tempfile.mkdtemp(prefix="gridcover-load-")
    summary = readings_load.load(spark, tables.table_path(root, "readings"), f"{base}/store",
                                 f"{base}/quarantine")
    raw = tables.readings(spark, root)
    assert summary.agg(F.sum("rows")).collect()[0][0] == raw.count()
    quarantined = spark.read.parquet(f"{base}/quarantine").count()
    assert quarantined == raw.where(F.col("datetime").isNull()).count()
    stored = readings_load.read_store(spark, f"{base}/store").select(*KEY, "datetime", "measurement_name", "value")
    assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0


def test_unwritable_archive_fails_the_job_and_publishes_nothing(spark, data_dir):
    import pytest
    root = os.path.join(data_dir, "sf0.01")
    base = tempfile.mkdtemp(prefix="gridcover-fail-")
    blocker = f"{base}/archive"
    with open(blocker, "w") as f:
        f.write("a file where the archive folder should be")
    config = _config(base)
    with pytest.raises(Exception):
        dashboard_job.run_on_tables(spark, root, config)
    assert not os.path.exists(config.topic_path)
    assert not os.path.exists(config.outcome_path)
