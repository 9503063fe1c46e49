"""Request intake: decode envelopes, validate ids, resolve tables, and request bookkeeping.

Intake statuses, first match wins: ``bad_envelope`` (undecodable, or an id containing a slash,
backslash or backtick, which could escape the archive folder or a query), ``missing_parameter``
(an id NULL or empty; spaces are not empty) and ``source_not_found`` (no catalogue row with
exactly these ids). A NULL status means the request goes on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.functions.envelope import decode_envelopes
from gridcover.session import cut_lineage


def decode_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``decoded`` and the three ids from its payload."""
    return (requests.withColumn("payload_", decode_envelopes("data"))
            .select(*[c for c in requests.columns if c not in KEY],
                    "payload_.decoded", *[F.col("payload_." + k).alias(k) for k in KEY]))


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def validation_status(decoded: Column | None = None) -> Column:
    """``bad_envelope``, ``missing_parameter`` or NULL for decoded requests."""
    decoded = F.col("decoded") if decoded is None else decoded
    unsafe = _any([F.coalesce(F.col(k).rlike(r"[/\\`]"), F.lit(False)) for k in KEY])
    missing = _any([F.col(k).isNull() | (F.col(k) == "") for k in KEY])
    return (F.when(~decoded | unsafe, F.lit("bad_envelope"))
            .when(missing, F.lit("missing_parameter")))


def validate_requests(decoded: DataFrame) -> DataFrame:
    """Decoded requests with ``status``: why a request goes no further, or NULL."""
    return decoded.withColumn("status", validation_status())


def resolve_tables(valid: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Valid requests with ``table_name`` and whether the table is catalogued (exact ids)."""
    catalogued = source_tables.select(*KEY).distinct().withColumn("exists", F.lit(True))
    return (valid.join(catalogued, KEY, "left")
            .withColumn("exists", F.coalesce("exists", F.lit(False)))
            .withColumn("table_name", F.concat_ws(".", *KEY)))


def request_intake(requests: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Every request with its ids, ``intake_status`` and ``table_name``.

    ``table_name`` is set when the request goes on or its table is missing.
    """
    checked = validate_requests(decode_requests(requests))
    catalogued = source_tables.select(*KEY).distinct().withColumn("exists", F.lit(True))
    joined = checked.join(catalogued, KEY, "left")
    status = F.coalesce(F.col("status"),
                        F.when(F.col("exists").isNull(), F.lit("source_not_found")))
    named = F.when(status.isNull() | (status == "source_not_found"), F.concat_ws(".", *KEY))
    return joined.select(*requests.columns, *KEY, status.alias("intake_status"),
                         named.alias("table_name"))


def going_on(status: str = "intake_status") -> F.Column:
    """Requests whose status is NULL, written as an equality.

    Spark plans dynamic partition pruning only when the filtering side has a predicate it deems
    selective (a comparison, not an IS NULL test), so the NULL test is phrased as one.
    """
    return F.coalesce(F.col(status), F.lit("")) == F.lit("")


def requested_keys(intake: DataFrame) -> DataFrame:
    """Distinct KEYs of requests that passed intake."""
    return intake.where(going_on()).select(*KEY).distinct()


def restrict_to_keys(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Readings of ``keys`` only: a semi-join on the KEY columns.

    Over a table partitioned by KEY, Spark prunes the other tables' partitions at run time.
    """
    return readings.join(keys.select(*KEY), KEY, "left_semi")


def scan_measurements(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Time and channel columns of the readings of ``keys`` only, duplicates kept."""
    return restrict_to_keys(readings.select(*KEY, "datetime", "measurement_name"), keys)


def redelivered_requests(requests: DataFrame) -> DataFrame:
    """Messages delivered more than once, with the request ids they produced."""
    same = ((F.count("data") == 0)
            | ((F.count("data") == F.count(F.lit(1))) & (F.min("data") == F.max("data"))))
    grouped = requests.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sort_array(F.collect_list("request_id")).alias("request_ids"),
        F.min("request_id").alias("first_request_id"),
        same.alias("same_data"))
    return grouped.where(F.col("deliveries") > 1)


def latest_request_per_key(checked: DataFrame) -> DataFrame:
    """Per KEY of valid requests: the greatest request id, its publish time, and all requests."""
    valid = checked.where(F.col("status").isNull())
    return valid.groupBy(*KEY).agg(
        F.max("request_id").alias("request_id"),
        F.max_by("publish_time", "request_id").alias("publish_time"),
        F.count(F.lit(1)).alias("requests"))


def consecutive_ids(df: DataFrame, order: list[str], name: str = "row_id") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` without gathering them into one task.

    Rows are range-partitioned and sorted; each partition numbers its own rows and adds the sizes
    of the partitions before it. The sorted rows are materialised once, so both passes see the
    same partitions.
    """
    ordered = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("part_", F.spark_partition_id()))
    sizes = ordered.groupBy("part_").agg(F.count(F.lit(1)).alias("size_"))
    before = Window.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part_", F.coalesce(F.sum("size_").over(before), F.lit(0)).alias("offset_"))
    local = F.row_number().over(Window.partitionBy("part_").orderBy(*order))
    return (ordered.join(F.broadcast(offsets), "part_")
            .withColumn(name, (F.col("offset_") + local).cast("bigint"))
            .drop("part_", "offset_"))


def backfill_requests(source_tables: DataFrame) -> DataFrame:
    """One well-formed request envelope per catalogued table, numbered in KEY order."""
    payload = F.to_json(F.struct(*KEY))
    data = F.regexp_replace(F.base64(F.encode(payload, "UTF-8")), r"[\r\n]", "")
    numbered = consecutive_ids(source_tables.select(*KEY), KEY, "request_id")
    return numbered.select("request_id", data.alias("data"), *KEY)
