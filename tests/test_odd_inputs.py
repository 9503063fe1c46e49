"""Payloads, names and table layouts that are rare but must not lose or stop anything."""

import base64
import os

import pytest

from gridcover.functions.documents import panel_query_list, render_document, template_shape
from gridcover.functions.envelope import decode_envelope
from gridcover.operators.levels import baseline_report, voltage_imbalance
from gridcover.plans.catalog import REPORTS
from gridcover.sources import archive, tables, topic
from tests.helpers import at, readings

DEEP = "[" * 100_000 + "]" * 100_000


def test_odd_payloads_are_judged_not_raised():
    encode = lambda text: base64.b64encode(text.encode()).decode()
    assert decode_envelope(encode(DEEP)) == (False, None, None, None)
    half = encode('{"project_id": "\\ud800", "dataset_id": "d", "table_id": "t"}')
    assert decode_envelope(half) == (True, None, "d", "t")


def test_odd_templates_are_judged_not_raised():
    assert render_document(DEEP, "d", "a", "b", "t") == (None, "bad_template")
    assert template_shape(DEEP)[0] == "bad_template" and panel_query_list(DEEP, "d") == []
    half = '{"panels": [{"targets": [{"rawSql": "x\\ud800"}]}]}'
    assert panel_query_list(half, "d")[0]["raw_sql"] == "x�"


def test_topic_returns_project_ids_unchanged(spark, tmp_path):
    ids = ["a:b", "a+b", "a%b", "x=y", "a b", "é", "007"]
    messages = spark.createDataFrame([(i, "t", f"m{i}") for i in ids], "project_id string, topic string, value string")
    topic.publish(messages, str(tmp_path), 1)
    found = topic.read_messages(spark, str(tmp_path)).collect()
    assert sorted((r.project_id, r.value) for r in found) == sorted((i, f"m{i}") for i in ids)


def test_archive_names_may_start_with_any_character(spark, tmp_path):
    names = ["_x.json", ".y.json", "z.json"]
    archive.write_archive(spark.createDataFrame([(n, "{}") for n in names], "dash_id string, document string"), str(tmp_path))
    assert sorted(r.dash_id for r in archive.read_archive(spark, str(tmp_path)).collect()) == sorted(names)


@pytest.mark.parametrize("name", ["streaming_hourly_counts", "streaming_request_dedup"])
def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path, name):
    root = os.path.join(data_dir, "sf0.001")
    for table in ("readings", "requests", "source_tables", "channel_rules"):
        tables.read_table(spark, root, table).repartition(3).write.parquet(tables.table_path(str(tmp_path), table))
    key = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    assert key(REPORTS[name](spark, str(tmp_path))) == key(REPORTS[name](spark, root))


def test_voltage_imbalance_by_hand(spark):
    rows = [(at(1, m), f"D-B_{line}", v) for line, values in
            {"VAB": (99.0, 100.0, 5000.0), "VBC": (110.0,), "VCA": (90.0, float("nan"))}.items() for m, v in enumerate(values)]
    rows += [(at(2), "D-B_VAB", 1.0), (at(1), "-B_VAB", 1.0), (None, "D-B_VBC", 1.0)]
    found = voltage_imbalance(readings(spark, rows)).collect()
    assert [(r.device, r.hour, r.median_vab, r.median_vbc, r.median_vca, round(r.imbalance_pct, 9)) for r in found] == [
        ("D", at(1), 100.0, 110.0, 90.0, 10.0)]


def test_baseline_report_by_hand(spark):
    first = readings(spark, [(at(1), "a", 1.0), (at(1, 5), "a", 4.0), (at(2), "a", 9.0)], ("p", "2024_01_10", "t"))
    second = readings(spark, [(at(1), "a", None)], ("p", "2024_01_11", "t"))
    third = readings(spark, [(at(1), "a", 7.0)], ("p", "2024_01_12", "t"))
    shown = spark.createDataFrame([("p", f"2024_01_{d}", "t", "a", at(1)) for d in (10, 11, 12)],
                                  "project_id string, dataset_id string, table_id string, measurement_name string, "
                                  "first_ts timestamp_ntz")
    found = sorted(baseline_report(first.union(second).union(third), shown).collect())
    assert [tuple(r)[5:] for r in found] == [(2, 1.0, 2.5, 2.5, 4.0, None, None),
                                             (0, None, None, None, None, "2024_01_10", 2.5),
                                             (1, 7.0, 7.0, 7.0, 7.0, "2024_01_10", 2.5)]
