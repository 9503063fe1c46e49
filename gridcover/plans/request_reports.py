"""Request reports over the stored tables, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.operators import intake
from gridcover.session import cut_lineage
from gridcover.sources import tables


def request_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each envelope's payload decoded into the three table ids."""
    return intake.decode_requests(tables.requests(spark, root)).select("request_id", "decoded", *KEY)


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Requests that cannot be decoded or lack an id, flagged so they go no further."""
    checked = intake.validate_requests(intake.decode_requests(tables.requests(spark, root)))
    return checked.select("request_id", *KEY, "status")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    checked = intake.validate_requests(intake.decode_requests(tables.requests(spark, root)))
    return checked.where(F.col("status").isNull())


def source_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each valid request's table name and whether that table is catalogued."""
    resolved = intake.resolve_tables(_valid(spark, root), tables.source_tables(spark, root))
    return resolved.select("request_id", *KEY, "table_name", "exists")


def request_intake(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests with an intake status, before any measurement table is read."""
    checked = intake.request_intake(tables.requests(spark, root), tables.source_tables(spark, root))
    return checked.select("request_id", "message_id", *KEY, "intake_status", "table_name")


def measurement_scan(spark: SparkSession, root: str) -> DataFrame:
    """Time and channel columns of the tables that valid requests ask for, and of no other."""
    # Requests that pass intake are exactly the valid ones whose table is catalogued. The intake
    # table is written first (it is small and decoded by Python), so the semi-join below sees a
    # plain scan with a comparison and Spark prunes unrequested tables' partitions at run time.
    checked = cut_lineage(intake.request_intake(tables.requests(spark, root),
                                                tables.source_tables(spark, root)), "intake")
    return intake.scan_measurements(tables.readings(spark, root), intake.requested_keys(checked))


def redelivered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once and the request ids they produced."""
    return intake.redelivered_requests(tables.requests(spark, root))


def latest_request_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The most recent valid request of each table."""
    checked = intake.validate_requests(intake.decode_requests(tables.requests(spark, root)))
    return intake.latest_request_per_key(checked)


def requests_backfill(spark: SparkSession, root: str) -> DataFrame:
    """One well-formed request envelope per catalogued table, to regenerate every dashboard."""
    return intake.backfill_requests(tables.source_tables(spark, root))
