"""Envelope decoding, validation and request bookkeeping on requests built here."""

import base64
import datetime as dt

from pyspark.sql import functions as F

from gridcover.functions.envelope import decode_envelope
from gridcover.operators import intake
from gridcover.sources.tables import REQUESTS_SCHEMA, SOURCE_TABLES_SCHEMA

# Every envelope in this file is made up for the tests; some are deliberately corrupted.
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def b64(text: str | bytes) -> str:
    raw = text.encode("utf-8") if isinstance(text, str) else text
    return base64.b64encode(raw).decode("ascii")


GOOD = '{"project_id":"p","dataset_id":"2024_03_01","table_id":"t"}'


def test_decode_envelope_cases():
    assert decode_envelope(b64(GOOD)) == (True, "p", "2024_03_01", "t")
    assert decode_envelope(None)[0] is False
    assert decode_envelope("")[0] is False
    assert decode_envelope("%%%")[0] is False
    assert decode_envelope(b64(b"\xff\xfe{}"))[0] is False
    assert decode_envelope(b64("{'project_id': 'p'}"))[0] is False
    assert decode_envelope(b64("[1, 2]"))[0] is False
    assert decode_envelope(b64(GOOD + " trailing"))[0] is False
    assert decode_envelope(b64('{"a": NaN}'))[0] is False
    assert decode_envelope(b64(GOOD)[:-4])[0] is False
    assert decode_envelope(b64(' {"project_id": 0, "dataset_id": false, "table_id": null} ')) == (
        True, None, None, None)
    assert decode_envelope(b64('{"project_id": " p", "dataset_id": "x", "table_id": "y", "z": 1}')) == (
        True, " p", "x", "y")


def _requests(spark, payloads):
    rows = [(i + 1, f"m{i}", T0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def test_intake_statuses(spark):
    payloads = [
        b64(GOOD),                                                              # ok
        None,                                                                   # bad_envelope
        b64('{"project_id":"p","dataset_id":"../x","table_id":"t"}'),          # bad_envelope
        b64('{"project_id":"p","dataset_id":"","table_id":"t"}'),              # missing_parameter
        b64('{"project_id":"p","dataset_id":"2024_03_01"}'),                   # missing_parameter
        b64('{"project_id":"p","dataset_id":"2024_03_01","table_id":"T"}'),   # source_not_found
        b64('{"project_id":"p","dataset_id":" ","table_id":"t"}'),             # source_not_found
    ]
    catalogue = spark.createDataFrame([("p", "2024_03_01", "t", "rate_1s", None)], SOURCE_TABLES_SCHEMA)
    out = {r["request_id"]: r for r in intake.request_intake(_requests(spark, payloads), catalogue).collect()}
    assert [out[i]["intake_status"] for i in range(1, 8)] == [
        None, "bad_envelope", "bad_envelope", "missing_parameter", "missing_parameter",
        "source_not_found", "source_not_found"]
    assert out[1]["table_name"] == "p.2024_03_01.t"
    assert out[6]["table_name"] == "p.2024_03_01.T"
    assert out[2]["table_name"] is None


def test_redelivered_and_latest(spark):
    rows = [(1, "a", T0, b64(GOOD)), (2, "a", T0, b64(GOOD)), (3, "b", T0, None), (4, "b", T0, None),
            (5, "c", T0, b64(GOOD))]
    req = spark.createDataFrame(rows, REQUESTS_SCHEMA)
    red = {r["message_id"]: r for r in intake.redelivered_requests(req).collect()}
    assert set(red) == {"a", "b"}
    assert red["a"]["request_ids"] == [1, 2] and red["a"]["same_data"] is True
    assert red["b"]["same_data"] is True
    latest = intake.latest_request_per_key(intake.validate_requests(intake.decode_requests(req))).collect()
    assert len(latest) == 1 and latest[0]["request_id"] == 5 and latest[0]["requests"] == 3


def test_backfill_round_trip(spark):
    catalogue = spark.createDataFrame(
        [("p", "2024_03_02", "t", None, None), ("p", "2024_03_01", "t", "rate_10s", None),
         ("Q", "ü_1", "x\"y", None, None)], SOURCE_TABLES_SCHEMA)
    back = intake.backfill_requests(catalogue).orderBy("request_id").collect()
    assert [r["request_id"] for r in back] == [1, 2, 3]
    assert [r["dataset_id"] for r in back] == ["ü_1", "2024_03_01", "2024_03_02"]
    for r in back:
        assert decode_envelope(r["data"]) == (True, r["project_id"], r["dataset_id"], r["table_id"])
    req = intake.backfill_requests(catalogue).select(
        "request_id", F.lit("m").alias("message_id"), F.lit(T0).alias("publish_time"), "data")
    statuses = [r["intake_status"] for r in intake.request_intake(req, catalogue).collect()]
    assert statuses == [None, None, None]


def test_consecutive_ids_across_many_partitions(spark):
    import random
    rnd = random.Random(3)
    keys = [(f"p{rnd.randrange(50)}", f"d{rnd.randrange(1000)}", f"t{i}") for i in range(2000)]
    df = spark.createDataFrame(keys, "project_id string, dataset_id string, table_id string").repartition(13)
    # Keep the range partitions apart (adaptive execution would merge such small ones into one).
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "false")
    try:
        numbered = intake.consecutive_ids(df, ["project_id", "dataset_id", "table_id"], "n").collect()
    finally:
        spark.conf.set(conf, before)
    ordered = sorted(keys, key=lambda k: tuple(x.encode("utf-8") for x in k))
    got = sorted(((r["project_id"], r["dataset_id"], r["table_id"]), r["n"]) for r in numbered)
    assert sorted(r["n"] for r in numbered) == list(range(1, 2001))
    assert dict(got) == {k: i + 1 for i, k in enumerate(ordered)}
