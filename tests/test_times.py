"""Times of every type as UTC wall-clock times, whatever the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcover.functions.timecols import utc_time

TEXTS = {
    "2024-03-10 02:30:00.25": dt.datetime(2024, 3, 10, 2, 30, 0, 250000), "2024-03-05T12:30:00.250000+05:30": dt.datetime(2024, 3, 5, 7, 0, 0, 250000),
    "2024-03-05": dt.datetime(2024, 3, 5), " 2024-3-5 7:00 ": dt.datetime(2024, 3, 5, 7), "2024-03-05T07:00:00Z": dt.datetime(2024, 3, 5, 7),
    "2024-01-01 00:30:00-09:00": dt.datetime(2024, 1, 1, 9, 30), "2024-13-05 01:00:00": None, "12:30": None, "n/a": None,
    "": None, "2024": None, "2024-03-05 07:00:00 bogus": None, None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_times_of_every_type(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
        assert {r.t: r.u for r in df.select("t", utc_time("t", df.schema["t"].dataType).alias("u")).collect()} == TEXTS
        typed = spark.sql("select timestamp_micros(1710037800000000) as instant, date'2024-03-10' as day, "
                          "timestamp_ntz'2024-03-10 02:30:00' as plain, 5 as number")
        found = typed.select(*(utc_time(c, typed.schema[c].dataType).alias(c) for c in ("instant", "day", "plain"))).first()
        assert tuple(found) == (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 10, 2, 30))
        with pytest.raises(TypeError):
            utc_time(F.col("number"), typed.schema["number"].dataType)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
