"""Levels of channels within an hour, from their finite values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.functions.timecols import floor_hour


def finite(value: str = "value"):
    """Whether a value is a number other than NaN and the infinities."""
    return F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(F.col(value)) < float("inf"))


def voltage_imbalance(readings: DataFrame) -> DataFrame:
    """Per table, device and hour, the medians of the three line voltages and their imbalance.

    The imbalance is the greatest distance of a median from their mean, in percent of the mean's
    size; it is NULL when the mean is 0. Hours that lack one of the three channels are left out.
    """
    part = r"(?s)^(.+)-B_(VAB|VBC|VCA)$"
    lines = (readings.where(F.col("datetime").isNotNull() & finite() & F.col("measurement_name").rlike(r"(?s)^.+-B_V(AB|BC|CA)\z"))
             .select(*KEY, F.regexp_extract("measurement_name", part, 1).alias("device"), floor_hour("datetime").alias("hour"),
                     F.right("measurement_name", F.lit(3)).alias("line"), "value"))
    medians = lines.groupBy(*KEY, "device", "hour", "line").agg(F.median("value").alias("median"))
    one = lambda line: F.max(F.when(F.col("line") == line, F.col("median"))).alias(f"median_{line.lower()}")
    names = ["median_vab", "median_vbc", "median_vca"]
    hours = medians.groupBy(*KEY, "device", "hour").agg(one("VAB"), one("VBC"), one("VCA")).dropna(subset=names)
    mean = (F.col(names[0]) + F.col(names[1]) + F.col(names[2])) / 3
    off = F.greatest(*(F.abs(F.col(n) - F.col("mean")) for n in names))
    return hours.withColumn("mean", mean).withColumn(
        "imbalance_pct", F.when(F.col("mean") != 0, 100 * off / F.abs("mean"))).drop("mean")


def baseline_report(readings: DataFrame, shown: DataFrame) -> DataFrame:
    """Levels of each channel of ``shown`` (KEY, measurement_name, first_ts) in the hour from first_ts.

    Beside them stands the median of the same logger's latest earlier dataset with samples of the channel.
    """
    hour = [*KEY, "measurement_name", "first_ts"]
    samples = (readings.where(finite()).withColumn("first_ts", floor_hour("datetime"))
               .join(shown.select(*hour), hour, "left_semi").groupBy(*hour).agg(
                   F.count("*").alias("samples"), F.min("value").alias("min_value"), F.median("value").alias("median_value"),
                   F.avg("value").alias("mean_value"), F.max("value").alias("max_value")))
    rows = shown.select(*hour).join(samples, hour, "left").withColumn("samples", F.coalesce("samples", F.lit(0).cast("long")))
    earlier = (Window.partitionBy("project_id", "table_id", "measurement_name").orderBy("dataset_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    latest = F.last(F.when(F.col("samples") > 0, F.struct("dataset_id", "median_value")), ignorenulls=True).over(earlier)
    return rows.withColumn("previous", latest).select(
        *hour, "samples", "min_value", "median_value", "mean_value", "max_value",
        F.col("previous.dataset_id").alias("previous_dataset_id"), F.col("previous.median_value").alias("previous_median"))


def baseline_drift(readings: DataFrame, shown: DataFrame) -> DataFrame:
    """Hourly medians of each channel of ``shown`` (KEY, measurement_name, first_ts) against the hour from first_ts.

    Medians ignore single spikes. ``ratio`` is NULL where the baseline's median is 0. Channels without
    finite values in their baseline hour are left out.
    """
    channel = [*KEY, "measurement_name"]
    medians = (readings.where(finite() & F.col("datetime").isNotNull()).join(shown.select(*channel), channel, "left_semi")
               .groupBy(*channel, floor_hour("datetime").alias("hour"))
               .agg(F.count("*").alias("samples"), F.median("value").alias("median_value")))
    # One row per hour of a day's table: a channel's window stays small.
    baseline = F.max(F.when(F.col("hour") == F.col("first_ts"), F.col("median_value"))).over(Window.partitionBy(*channel))
    return (medians.join(shown.select(*channel, "first_ts"), channel).withColumn("baseline_median", baseline)
            .where(F.col("baseline_median").isNotNull())
            .select(*channel, "hour", "samples", "median_value", "baseline_median",
                    F.when(F.col("baseline_median") != 0, F.col("median_value") / F.col("baseline_median")).alias("ratio")))
