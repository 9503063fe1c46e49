"""One day with the full 46-channel catalogue at the standard minimums, built with Spark.

In a full hour each gated channel has exactly its minimum and the ungated channel 800 rows;
sample i of a channel falls i seconds into the hour. Hour 00 is one short on G5-B_IC, 01 has no
rows, 02 is one short on DT2-B_W_Total, 03 lacks the ungated DT3-B_W_Total (still complete),
04 holds ten rows of an unknown channel, and 05 to 09 are full.
"""

import datetime as dt

from pyspark.sql import functions as F

from gridcover.constants import DEFAULT_RULES
from gridcover.operators import coverage
from gridcover.plans.model import CoverageModel

DAY = dt.datetime(2024, 1, 10)


def _specs():
    rows = []
    for hour in (0, 2, 3, 5, 6, 7, 8, 9):
        for name, minimum in DEFAULT_RULES:
            n = minimum if minimum is not None else 800
            if (hour, name) in {(0, "G5-B_IC"), (2, "DT2-B_W_Total")}:
                n -= 1
            if (hour, name) == (3, "DT3-B_W_Total"):
                n = 0
            rows.append((hour, name, n))
    rows.append((4, "other", 10))
    return rows


def test_full_catalogue_day(spark):
    specs = spark.createDataFrame(_specs(), "hour int, name string, n int").where("n > 0")
    samples = specs.select("hour", "name", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    readings = samples.select(
        F.lit("demo").alias("project_id"), F.lit("2024_01_10").alias("dataset_id"),
        F.lit("readings").alias("table_id"),
        F.expr("timestampadd(SECOND, hour * 3600 + i, TIMESTAMP_NTZ'2024-01-10 00:00:00')").alias("datetime"),
        F.col("name").alias("measurement_name"), F.lit(1.0).alias("value"))
    assert readings.count() == 944_808
    m = CoverageModel(readings)
    assert sorted(r["ts_datetime"].hour for r in m.spine.collect()) == list(range(10))
    assert m.wide_counts.count() == 9
    complete = sorted(r["ts_datetime"].hour for r in m.complete.collect())
    assert complete == [3, 5, 6, 7, 8, 9]
    five = sorted(r["ts_datetime"].hour for r in coverage.earliest_complete_hours(m.complete, 5).collect())
    assert five == [3, 5, 6, 7, 8]
    assert m.first_complete.collect()[0]["first_ts"] == DAY + dt.timedelta(hours=3)
    hour3 = [r for r in m.complete.collect() if r["ts_datetime"].hour == 3][0]
    assert hour3["DT3_B_W_Total_count"] == 0 and hour3["G5_B_IC_count"] == 3000
