"""Readings delivered with times of differing types, read as one table.

Loggers' exports store the time of a sample as text, with or without an offset, as a zoned timestamp,
as a plain one, or as a date. A delivery is a folder or file of Parquet whose times are of one type.
Deliveries of one type are read by one scan, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcover.functions.timecols import utc_time
from gridcover.sources.tables import READINGS_SCHEMA

#: Column that keeps the text of a time that can't be read.
UNREADABLE = "unreadable_time"


def with_utc_times(readings: DataFrame) -> DataFrame:
    """Readings with their times as UTC wall-clock times, whatever type they have.

    Readings with text for times also get ``unreadable_time``: the text that is no date and time, else
    NULL. A NULL time is not unreadable.
    """
    kind = readings.schema["datetime"].dataType
    others = [c for c in readings.columns if c != "datetime"]
    if isinstance(kind, T.TimestampNTZType):
        return readings
    timed = readings.select(*others, F.col("datetime").alias("sent_"), utc_time("datetime", kind).alias("datetime"))
    if isinstance(kind, T.StringType):
        timed = timed.withColumn(UNREADABLE, F.when(F.col("datetime").isNull(), F.col("sent_")))
    return timed.drop("sent_")


def _typed(kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f.name, kind if f.name == "datetime" else f.dataType) for f in READINGS_SCHEMA])


def read_deliveries(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """All readings of the deliveries, with UTC wall-clock times and ``unreadable_time``."""
    kinds: dict[T.DataType, list[str]] = {}
    for path in paths:
        # Reads one file's footer.
        kinds.setdefault(spark.read.parquet(path).schema["datetime"].dataType, []).append(path)
    whole = spark.createDataFrame([], T.StructType([*READINGS_SCHEMA, T.StructField(UNREADABLE, T.StringType())]))
    for kind, own in kinds.items():
        read = with_utc_times(spark.read.schema(_typed(kind)).parquet(*own))
        whole = whole.unionByName(read, allowMissingColumns=True)
    return whole
