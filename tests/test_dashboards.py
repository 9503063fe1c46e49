"""Template filling, panel queries, template checks and messages."""

import json

from gridcover.constants import PLACEHOLDER
from gridcover.functions.documents import render_document, template_shape
from gridcover.operators import dashboards
from gridcover.sources.tables import TEMPLATES_SCHEMA

TEMPLATE = """{
  "uid": "dataset_id_place_holder",
  "title": "untitled",
  "time": {"from": "now-6h", "to": "now", "zone": "utc"},
  "panels": [
    {
      "id": 1,
      "unit": "°",
      "scale": 1.0,
      "links": null,
      "targets": [
        {"rawSql": "SELECT * FROM dataset_id_place_holder.a JOIN dataset_id_place_holder.b USING (t)"},
        {"expr": "dataset_id_place_holder"}
      ]
    },
    {
      "id": 2,
      "targets": [],
      "panels": [{"targets": [{"rawSql": "SELECT 1 FROM dataset_id_place_holder.c"}]}]
    }
  ]
}"""

EXPECTED = """{
    "uid": "dataset_id_place_holder",
    "title": "SW Grid Base Line - VT&D - Bus B 2024-01-10",
    "time": {
        "from": "2024-01-10T03:00:00.000Z",
        "to": "2024-01-10T04:00:00.000Z",
        "zone": "utc"
    },
    "panels": [
        {
            "id": 1,
            "unit": "\\u00b0",
            "scale": 1.0,
            "links": null,
            "targets": [
                {
                    "rawSql": "SELECT * FROM 2024_01_10.a JOIN 2024_01_10.b USING (t)"
                },
                {
                    "expr": "dataset_id_place_holder"
                }
            ]
        },
        {
            "id": 2,
            "targets": [],
            "panels": [
                {
                    "targets": [
                        {
                            "rawSql": "SELECT 1 FROM dataset_id_place_holder.c"
                        }
                    ]
                }
            ]
        }
    ]
}"""


def _render(template, dataset_id="2024_01_10"):
    return render_document(template, dataset_id, "2024-01-10T03:00:00.000Z",
                           "2024-01-10T04:00:00.000Z", "SW Grid Base Line - VT&D - Bus B 2024-01-10")


def test_golden_document():
    document, error = _render(TEMPLATE)
    assert error is None
    assert document == EXPECTED


def test_bad_templates():
    doc = json.loads(TEMPLATE)
    no_time = dict(doc)
    del no_time["time"]
    no_targets = json.loads(TEMPLATE)
    del no_targets["panels"][0]["targets"]
    null_sql = json.loads(TEMPLATE)
    null_sql["panels"][0]["targets"][0]["rawSql"] = None
    for bad in [None, "", "[]", "{", json.dumps(no_time), json.dumps(no_targets), json.dumps(null_sql)]:
        assert _render(bad) == (None, "bad_template")
        assert template_shape(bad)[0] == "bad_template"


def test_missing_title_is_added_last():
    doc = json.loads(TEMPLATE)
    del doc["title"]
    document, error = _render(json.dumps(doc))
    assert error is None and list(json.loads(document))[-1] == "title"
    assert template_shape(json.dumps(doc)) == ("ok", False, 1)


def test_literal_replacement_keeps_special_characters():
    document, _ = _render(TEMPLATE, "a_b$1")
    rendered = json.loads(document)
    assert rendered["panels"][0]["targets"][0]["rawSql"].count("a_b$1") == 2


def test_panel_queries_agree_with_documents(spark):
    attached = spark.createDataFrame(
        [(1, "p", "a_b$1", "t", None, "x.json", TEMPLATE)],
        "request_id long, project_id string, dataset_id string, table_id string, "
        "first_ts timestamp_ntz, template_name string, template string")
    queries = dashboards.panel_queries(attached).collect()
    assert [(q["panel_index"], q["target_index"]) for q in queries] == [(0, 0)]
    document, _ = _render(TEMPLATE, "a_b$1")
    assert queries[0]["raw_sql"] == json.loads(document)["panels"][0]["targets"][0]["rawSql"]
    assert PLACEHOLDER not in queries[0]["raw_sql"]


def test_template_check_rows(spark):
    templates = spark.createDataFrame([("good.json", TEMPLATE, None), ("empty.json", "", None)],
                                      TEMPLATES_SCHEMA)
    out = {r["template_name"]: r for r in dashboards.template_check(templates).collect()}
    assert out["good.json"]["status"] == "ok" and out["good.json"]["placeholder_targets"] == 1
    assert out["empty.json"]["status"] == "bad_template" and out["empty.json"]["has_title"] is None


def test_notification_keys_in_order(spark):
    ok = spark.createDataFrame([(1, "p", "d_SW.json")], "request_id long, project_id string, dash_id string")
    value = dashboards.notification_messages(ok, "arch", "top").collect()[0]["value"]
    assert list(json.loads(value)) == ["project_id", "archive_bucket", "dash_id"]
    assert json.loads(value) == {"project_id": "p", "archive_bucket": "arch", "dash_id": "d_SW.json"}


def test_panel_queries_and_documents_agree_on_odd_templates(spark):
    from gridcover.functions.documents import panel_query_list
    # Made-up templates: text after the object, and a repeated key (the last value counts).
    trailing = TEMPLATE + " trailing"
    repeated = ('{"panels": [], "time": {"from": "x"}, '
                '"panels": [{"targets": [{"rawSql": "SELECT dataset_id_place_holder"}]}]}')
    assert _render(trailing) == (None, "bad_template") and panel_query_list(trailing, "d") == []
    document, error = _render(repeated, "d")
    assert error is None
    listed = panel_query_list(repeated, "d")
    assert [q["raw_sql"] for q in listed] == [json.loads(document)["panels"][0]["targets"][0]["rawSql"]]
    attached = spark.createDataFrame(
        [(1, "p", "d", "t", None, "x.json", repeated), (2, "p", "d", "t", None, "x.json", trailing)],
        "request_id long, project_id string, dataset_id string, table_id string, "
        "first_ts timestamp_ntz, template_name string, template string")
    rows = dashboards.panel_queries(attached).collect()
    assert [(r["request_id"], r["raw_sql"]) for r in rows] == [(1, "SELECT d")]


def test_command_leaves_a_file_outcomes_and_messages_for_each_dashboard(spark, data_dir):
    from gridcover.plans import dashboard_reports
    root = f"{data_dir}/sf0.001"
    got = {r.dash_id: r for r in dashboard_reports.dashboard_job_command(spark, root).collect()}
    attached = dashboard_reports._attached(spark, root, "bus_b_baseline_fr.json")
    want = {}
    for r in sorted(dashboard_reports.dashboards.rendered_dashboards(attached).where("error IS NULL").collect(),
                    key=lambda r: r.request_id):
        want[r.dash_id] = (r.document, want.get(r.dash_id, (None, 0))[1] + 1)
    assert want
    assert {k: (r.document, r.requests) for k, r in got.items()} == want
    assert all(r.requests == r.messages for r in got.values())
