"""Declared schemas and readers for the tables the jobs work on.

Every reader passes an explicit schema, so nothing is inferred and a column that changes type
fails fast instead of silently changing results. Readers select only their declared columns, so
Parquet scans prune everything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("measurement_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

SOURCE_TABLES_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("rule_set", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

CHANNEL_RULES_SCHEMA = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("measurement_name", T.StringType()),
    T.StructField("min_count", T.LongType()),
])

TEMPLATES_SCHEMA = T.StructType([
    T.StructField("template_name", T.StringType()),
    T.StructField("template", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

DASHBOARD_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("dash_id", T.StringType()),
    T.StructField("archived_at", T.TimestampType()),
    T.StructField("document", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "source_tables": SOURCE_TABLES_SCHEMA,
    "channel_rules": CHANNEL_RULES_SCHEMA,
    "templates": TEMPLATES_SCHEMA,
    "dashboard_archive": DASHBOARD_ARCHIVE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` (file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "requests")


def source_tables(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_tables")


def channel_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "channel_rules")


def templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "templates")


def dashboard_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dashboard_archive")
