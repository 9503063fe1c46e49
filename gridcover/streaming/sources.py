"""Streaming readers of readings and requests stored as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcover.sources.tables import READINGS_SCHEMA, REQUESTS_SCHEMA


def table_files(root: str, name: str) -> str:
    """Stream source path of table ``name`` under ``root``, be it one file or a folder of part files.

    A stream accepts a single file only by a path pattern, so the last letter is given as one.
    """
    return f"{root}/{name}.parque[t]"


def _stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def readings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings files arriving at ``path`` (file order), under the declared schema."""
    return _stream(spark, path, READINGS_SCHEMA, max_files_per_trigger)


def requests_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Request envelope files arriving at ``path`` (file order), under the declared schema."""
    return _stream(spark, path, REQUESTS_SCHEMA, max_files_per_trigger)
