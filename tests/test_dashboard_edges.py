"""Display range across a year end, and two tables that share one dashboard name."""

import base64
import datetime as dt
import json
import os
import tempfile

from gridcover.operators import dashboards
from gridcover.plans import dashboard_job
from gridcover.sources import archive, topic
from gridcover.sources.tables import REQUESTS_SCHEMA, SOURCE_TABLES_SCHEMA, TEMPLATES_SCHEMA
from tests.helpers import readings, rules

TEMPLATE = json.dumps({"title": "t", "time": {"from": "a", "to": "b"},
                       "panels": [{"targets": [{"rawSql": "SELECT * FROM dataset_id_place_holder.x"}]}]})


def test_display_range_rolls_over_the_year(spark):
    first = spark.createDataFrame([("p", "d", "t", dt.datetime(2024, 12, 31, 23))],
                                  "project_id string, dataset_id string, table_id string, first_ts timestamp_ntz")
    row = dashboards.display_range(first).collect()[0]
    assert row["time_from"] == "2024-12-31T23:00:00.000Z"
    assert row["time_to"] == "2025-01-01T00:00:00.000Z"


def _envelope(project, dataset, table):
    text = json.dumps({"project_id": project, "dataset_id": dataset, "table_id": table})
    return base64.b64encode(text.encode()).decode()


def test_shared_name_keeps_the_greatest_request(spark):
    day = dt.datetime(2024, 3, 5, 4)
    one = readings(spark, [(day + dt.timedelta(minutes=1), "a")], key=("p", "2024_03_05", "t1"))
    two = readings(spark, [(day + dt.timedelta(hours=1, minutes=2), "a")], key=("p", "2024_03_05", "t2"))
    catalogue = spark.createDataFrame([("p", "2024_03_05", "t1", "rate_1s", None),
                                       ("p", "2024_03_05", "t2", "rate_1s", None)], SOURCE_TABLES_SCHEMA)
    t0 = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    # Made-up requests for two tables of one day.
    requests = spark.createDataFrame([(10, "m10", t0, _envelope("p", "2024_03_05", "t2")),
                                      (7, "m7", t0, _envelope("p", "2024_03_05", "t1"))], REQUESTS_SCHEMA)
    templates = spark.createDataFrame([("bus_b_baseline.json", TEMPLATE, None)], TEMPLATES_SCHEMA)
    base = tempfile.mkdtemp(prefix="gridcover-shared-")
    config = dashboard_job.JobConfig(archive_path=f"{base}/archive", archive_name="arch", topic="dash",
                                     topic_path=f"{base}/topic", outcome_path=f"{base}/outcomes")
    outcomes = dashboard_job.run(requests, one.unionByName(two), catalogue, rules(spark, [("a", 1)]),
                                 templates, config).collect()
    assert sorted(r["status"] for r in outcomes) == ["ok", "ok"]
    files = archive.read_archive(spark, config.archive_path).collect()
    assert [f["dash_id"] for f in files] == ["2024_03_05_SW_Grid_Base_Line_VTND_Bus_B.json"]
    # Request 10 (table t2, first complete hour 05:00) outranks request 7 (t1, 04:00).
    assert json.loads(files[0]["document"])["time"]["from"] == "2024-03-05T05:00:00.000Z"
    assert len(topic.read_messages(spark, config.topic_path).collect()) == 2
    collisions = dashboards.archive_name_collisions(
        spark.createDataFrame([(r["request_id"], r["project_id"], r["dataset_id"], r["table_id"], r["dash_id"])
                               for r in outcomes],
                              "request_id long, project_id string, dataset_id string, table_id string, dash_id string"))
    row = collisions.collect()[0]
    assert (row["keys"], row["requests"], row["winner_request_id"]) == (2, 2, 10)
    assert os.path.exists(f"{base}/archive/2024_03_05_SW_Grid_Base_Line_VTND_Bus_B.json")
