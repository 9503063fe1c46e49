"""Drift from baselines, and delivery of announced dashboards."""

import json
import math
import os
import statistics
from collections import defaultdict

import pytest

from gridcover.plans import quality_reports
from gridcover.sources import archive, tables, topic
from gridcover.streaming import delivery


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_drift_equals_medians_counted_by_hand(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    shown = {tuple(r[:4]): r for r in quality_reports.baseline_report(spark, root).collect() if r.samples}
    values = defaultdict(list)
    for r in tables.readings(spark, root).collect():
        if r.datetime and r.value is not None and math.isfinite(r.value):
            values[(*r[:3], r.measurement_name), r.datetime.replace(minute=0, second=0, microsecond=0)].append(r.value)
    want = {}
    for (channel, hour), found in values.items():
        if channel in shown:
            want[*channel, hour] = (len(found), statistics.median(found), shown[channel].median_value)
    got = {tuple(r[:5]): r for r in quality_reports.baseline_drift(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for key, row in got.items():
        samples, median, baseline = want[key]
        assert (row.samples, row.median_value, row.baseline_median) == (samples, pytest.approx(median), baseline)
        assert row.ratio == (pytest.approx(median / baseline) if baseline else None)


def test_each_announcement_counts_once_across_a_restart_and_a_retried_batch(spark, tmp_path):
    place = lambda name: str(tmp_path / name)
    document = lambda title: json.dumps({"title": title, "time": {"from": "a", "to": "b"}})
    archive.write_archive(spark.createDataFrame([("x y", document("one")), ("z", document("two")), ("quiet", "{}")],
                                                "dash_id string, document string"), place("archive"))

    def announce(batch, *values):
        rows = [(f"p{i % 2}", "t", v) for i, v in enumerate(values)]
        topic.publish(spark.createDataFrame(rows, "project_id string, topic string, value string"), place("topic"), batch)

    def run():
        query = delivery.start_delivery(topic.messages_stream(spark, place("topic"), 1), place("archive"), place("viewer"))
        query.awaitTermination()

    # Made up for the test: two messages that can't be used, one of them naming a folder outside the archive.
    announce(0, '{"dash_id": "x y"}', '{"dash_id": "x y"}', '{"dash_id": "z"}', "[1]", '{"dash_id": "../archive/z"}')
    run()
    archive.write_archive(spark.createDataFrame([("z", document("new"))], "dash_id string, document string"), place("archive"))
    announce(1, '{"dash_id": "z"}')
    run()
    want = {("x y", 2, "one", "a", "b"), ("z", 2, "new", "a", "b")}
    assert {tuple(r[:5]) for r in delivery.read_catalogue(spark, place("viewer")).collect()} == want
    assert {r.value for r in delivery.messages_set_aside(spark, place("viewer")).collect()} == {
        "[1]", '{"dash_id": "../archive/z"}'}

    again = spark.createDataFrame([('{"dash_id": "z"}',)], "value string")
    for _ in range(2):
        delivery.deliver(again, 99, place("archive"), place("viewer"))
    assert {r.dash_id: r.messages for r in delivery.read_catalogue(spark, place("viewer")).collect()} == {"x y": 2, "z": 3}
