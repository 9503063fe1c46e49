"""Archive files, the file-backed topic and the batch job's ordering guarantees."""

import os
import tempfile

import pytest

from gridcover.sources import archive, topic
from gridcover.sources.template_files import read_template_files


def _fresh():
    return tempfile.mkdtemp(prefix="gridcover-sink-")


def test_archive_writes_replaces_and_leaves_no_staging(spark):
    folder = os.path.join(_fresh(), "archive")
    first = spark.createDataFrame([("a.json", "old"), ("b.json", "ü\n")], "dash_id string, document string")
    archive.write_archive(first, folder)
    second = spark.createDataFrame([("a.json", "new")], "dash_id string, document string")
    archive.write_archive(second, folder)
    assert sorted(os.listdir(folder)) == ["_staging", "a.json", "b.json"] or \
        sorted(os.listdir(folder)) == ["a.json", "b.json"]
    assert os.listdir(os.path.join(folder, "_staging")) == [] if os.path.exists(
        os.path.join(folder, "_staging")) else True
    with open(os.path.join(folder, "a.json"), encoding="utf-8") as f:
        assert f.read() == "new"
    with open(os.path.join(folder, "b.json"), "rb") as f:
        assert f.read() == "ü\n".encode("utf-8")
    back = {r["dash_id"]: r for r in archive.read_archive(spark, folder).collect()}
    assert back["b.json"]["document"] == "ü\n" and back["b.json"]["bytes"] == 3


def test_archive_refuses_names_outside_the_folder(spark):
    folder = os.path.join(_fresh(), "archive")
    bad = spark.createDataFrame([("ok.json", "x"), ("../escape.json", "y")], "dash_id string, document string")
    with pytest.raises(Exception):
        archive.write_archive(bad, folder)
    assert not os.path.exists(os.path.join(os.path.dirname(folder), "escape.json"))
    assert not os.path.exists(os.path.join(folder, "ok.json"))


def test_topic_retry_does_not_duplicate(spark):
    folder = os.path.join(_fresh(), "topic")
    msgs = spark.createDataFrame([("p", "t", '{"a":1}'), ("q", "t", '{"b":2}')],
                                 "project_id string, topic string, value string")
    topic.publish(msgs, folder, 0)
    topic.publish(msgs, folder, 0)
    topic.publish(msgs.limit(1), folder, 1)
    got = sorted(tuple(r) for r in topic.read_messages(spark, folder).collect())
    assert got == sorted([("p", "t", '{"a":1}'), ("q", "t", '{"b":2}'), ("p", "t", '{"a":1}')])


def test_template_files_round_trip(spark):
    folder = os.path.join(_fresh(), "templates")
    rows = [("x.json", '{\n  "a": 1\n}'), ("empty.json", ""), ("fr.json", '{"t": "été"}')]
    archive.write_archive(spark.createDataFrame(rows, "dash_id string, document string"), folder)
    got = sorted(tuple(r) for r in read_template_files(spark, folder).collect())
    assert got == sorted(rows)


def test_envelope_lines_batch_and_stream(spark):
    import datetime as dt
    from gridcover.sources.envelopes import read_request_envelopes
    folder = os.path.join(_fresh(), "envelopes")
    os.makedirs(folder)
    # Made-up envelopes; the payloads are placeholders, not real requests.
    lines = [(1, "m1", "2024-03-01T00:00:00.5+02:00", "eyJhIjoxfQ=="),
             (2, "m1", "2024-03-01T00:00:00Z", None),
             (3, "m2", "2024-03-27T16:50:27.036742+00:00", "")]
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as f:
        for rid, mid, ts, data in lines[:2]:
            f.write('{"request_id": %d, "message_id": "%s", "publish_time": "%s", "data": %s}\n'
                    % (rid, mid, ts, "null" if data is None else f'"{data}"'))
    batch = read_request_envelopes(spark, folder).orderBy("request_id").collect()
    assert [r["publish_time"] for r in batch] == [dt.datetime(2024, 2, 29, 22, 0, 0, 500000),
                                                   dt.datetime(2024, 3, 1, 0, 0)]
    assert batch[1]["data"] is None
    out = os.path.join(_fresh(), "out")
    stream = read_request_envelopes(spark, folder, streaming=True)

    def drain():
        q = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", out + "_ck").trigger(availableNow=True).start())
        q.awaitTermination()

    drain()
    with open(os.path.join(folder, "part-1.json"), "w", encoding="utf-8") as f:
        rid, mid, ts, data = lines[2]
        f.write('{"request_id": %d, "message_id": "%s", "publish_time": "%s", "data": "%s"}\n'
                % (rid, mid, ts, data))
    drain()
    drain()
    got = sorted(r["request_id"] for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3]


def test_archive_from_many_tasks(spark):
    folder = os.path.join(_fresh(), "archive")
    rows = [(f"d{i:03d}.json", f'{{"i": {i}}}') for i in range(60)]
    archive.write_archive(spark.createDataFrame(rows, "dash_id string, document string").repartition(6), folder)
    names = sorted(n for n in os.listdir(folder) if not n.startswith("_"))
    assert names == [name for name, _ in rows]
    for name, doc in rows[::7]:
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            assert f.read() == doc
    staging = os.path.join(folder, "_staging")
    assert not os.path.exists(staging) or os.listdir(staging) == []
