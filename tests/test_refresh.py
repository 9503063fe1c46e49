"""Refreshing the archive: only what is missing or out of date is rendered, stored and announced."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from gridcover.constants import DASH_SUFFIX
from gridcover.operators import dashboards, intake
from gridcover.plans import dashboard_job, dashboard_refresh
from gridcover.plans.model import CoverageModel
from gridcover.sources import tables, topic

NOW = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_refresh_equals_its_parts_and_a_second_run_changes_nothing(spark, data_dir, tmp_path, size):
    root = os.path.join(data_dir, size)
    stored, history = dashboard_job.load_tables(spark, root), tables.dashboard_archive(spark, root)
    config = dashboard_refresh.RefreshConfig(str(tmp_path / "versions"), "archive", "topic", str(tmp_path / "topic"))
    found = {r.dash_id: r for r in dashboard_refresh.refresh(history, stored, config, "a", NOW).collect()}

    ok = dashboard_job.evaluate(intake.backfill_requests(stored.source_tables).select("request_id", "data"), *stored).where("status = 'ok'")
    winners = {r.dash_id: r for r in sorted(ok.collect(), key=lambda r: r.request_id)}
    assert set(found) == set(winners)
    names = {r.dash_id for r in history.select("dash_id").collect()}
    first = CoverageModel(*stored[:3]).first_complete
    stale = {r.dash_id for r in dashboards.dashboard_staleness(history, first).collect()}
    for name, row in found.items():
        want = "created" if name not in names else "replaced" if name in stale else "kept"
        assert row.action == want
        document = None if want == "kept" else winners[name].document
        assert (row.document, row.table_id) == (document, None if want == "kept" else winners[name].table_id)
    changed = sorted(name for name, row in found.items() if row.action != "kept")
    assert changed
    messages = [json.loads(r.value)["dash_id"] for r in topic.read_messages(spark, config.topic_path).collect()]
    assert sorted(messages) == changed

    whole = history.unionByName(dashboard_refresh.added_versions(spark, config.versions_path))
    again = dashboard_refresh.refresh(whole, stored, config, "b", NOW).collect()
    assert {(r.dash_id, r.action) for r in again} == {(name, "kept") for name in found}
    assert topic.read_messages(spark, config.topic_path).count() == len(changed)


def test_new_versions_are_the_newest_and_a_bad_template_wants_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    stored = dashboard_job.load_tables(spark, root)
    dataset = CoverageModel(*stored[:3]).first_complete.join(stored.source_tables, ["project_id", "dataset_id", "table_id"]).first().dataset_id
    future = NOW + dt.timedelta(days=900)
    history = spark.createDataFrame([(dataset + DASH_SUFFIX, future, "{}")], tables.DASHBOARD_ARCHIVE_SCHEMA)
    config = dashboard_refresh.RefreshConfig(str(tmp_path / "versions"), "archive", "topic", str(tmp_path / "topic"))
    dashboard_refresh.refresh(history, stored, config, "a", NOW)
    new = dashboard_refresh.added_versions(spark, config.versions_path).where(F.col("dash_id") == dataset + DASH_SUFFIX)
    assert new.where(F.col("archived_at") > F.lit(future)).count() == 1
    broken = stored._replace(templates=stored.templates.withColumn("template", F.lit('{"panels": []}')))
    assert dashboard_refresh.refresh(history, broken, config, "b", NOW).count() == 0
