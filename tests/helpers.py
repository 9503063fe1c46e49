"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridcover.sources.tables import CHANNEL_RULES_SCHEMA, READINGS_SCHEMA

DAY = dt.datetime(2024, 1, 10)


def at(hour: int, minute: int = 0, second: int = 0, day: dt.datetime = DAY) -> dt.datetime:
    return day + dt.timedelta(hours=hour, minutes=minute, seconds=second)


def readings(spark: SparkSession, rows, key=("p", "2024_01_10", "t")) -> DataFrame:
    """Rows of ``(datetime, measurement_name)`` or ``(datetime, name, value)`` for one table."""
    full = []
    for r in rows:
        value = r[2] if len(r) > 2 else 1.0
        full.append((*key, r[0], r[1], value))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def rules(spark: SparkSession, pairs, rule_set: str = "rate_1s") -> DataFrame:
    """Rules ``(name, min_count)`` in column order."""
    return spark.createDataFrame([(rule_set, i + 1, n, m) for i, (n, m) in enumerate(pairs)],
                                 CHANNEL_RULES_SCHEMA)
