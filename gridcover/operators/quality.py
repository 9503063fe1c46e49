"""Data-quality reports on the readings and the table catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.functions.names import loose_channel
from gridcover.functions.timecols import floor_hour


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Per table with re-sent rows: groups of identical rows, surplus rows, and all rows.

    Rows are grouped on all six columns, where NULL equals NULL and NaN equals NaN. The group-by
    is partially aggregated on the map side, so a burst of copies collapses before the shuffle.
    """
    cols = [*KEY, "datetime", "measurement_name", "value"]
    groups = readings.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("size"))
    per_key = groups.groupBy(*KEY).agg(
        F.count(F.when(F.col("size") >= 2, True)).alias("dup_groups"),
        F.sum(F.col("size") - 1).alias("extra_rows"),
        F.sum("size").alias("rows"))
    return per_key.where(F.col("dup_groups") > 0).select(*KEY, "dup_groups", "extra_rows", "rows")


def null_readings(readings: DataFrame) -> DataFrame:
    """Per table: all rows and those with a NULL time, name or value, or a NaN value."""
    return readings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("datetime").isNull(), True)).alias("null_datetime"),
        F.count(F.when(F.col("measurement_name").isNull(), True)).alias("null_name"),
        F.count(F.when(F.col("value").isNull(), True)).alias("null_value"),
        F.count(F.when(F.isnan("value"), True)).alias("nan_value"))


def dataset_day(dataset_id: str = "dataset_id") -> F.Column:
    """The day a ``yyyy_MM_dd`` dataset id names, or NULL when it is not such a date."""
    well_formed = F.col(dataset_id).rlike(r"^[0-9]{4}_[0-9]{2}_[0-9]{2}$")
    return F.when(well_formed, F.try_to_date(F.col(dataset_id), "yyyy_MM_dd"))


def late_readings(name_counts: DataFrame) -> DataFrame:
    """Tables with rows dated before or after the day their dataset id names.

    All rows of one hour share a date, so the hourly name counts carry everything needed.
    """
    dated = (name_counts.where(F.col("hour").isNotNull())
             .withColumn("day", dataset_day()).where(F.col("day").isNotNull())
             .withColumn("row_day", F.to_date("hour")))
    before = F.col("row_day") < F.col("day")
    after = F.col("row_day") > F.col("day")
    per_key = dated.groupBy(*KEY).agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("before"),
        F.sum(F.when(after, F.col("n")).otherwise(0)).alias("after"),
        F.min(F.when(before | after, F.col("first_dt"))).alias("earliest"),
        F.max(F.when(before | after, F.col("last_dt"))).alias("latest"))
    return per_key.where((F.col("before") + F.col("after")) > 0)


def _near_matches(name_counts: DataFrame, key_rules: DataFrame, channel_rules: DataFrame) -> DataFrame:
    """Names outside a table's rules with their rows, once for each channel that they may mean."""
    names = name_counts.groupBy(*KEY, "measurement_name").agg(F.sum("n").alias("rows"))
    rules = channel_rules.where(F.col("measurement_name").isNotNull()).select("rule_set", "measurement_name").distinct()
    with_set = names.join(key_rules, KEY, "left")
    unknown = with_set.join(rules, ["rule_set", "measurement_name"], "left_anti")
    loose = rules.select("rule_set", F.col("measurement_name").alias("near_match"),
                                     loose_channel("measurement_name").alias("loose_"))
    return unknown.withColumn("loose_", loose_channel("measurement_name")).join(
        loose, ["rule_set", "loose_"], "left")


def unknown_channels(name_counts: DataFrame, key_rules: DataFrame, channel_rules: DataFrame) -> DataFrame:
    """Names outside a table's rules (NULL included), their rows, and the channel probably meant."""
    return (_near_matches(name_counts, key_rules, channel_rules).groupBy(*KEY, "measurement_name")
            .agg(F.first("rows").alias("rows"), F.min("near_match").alias("near_match")))


def misspelt_channels(name_counts: DataFrame, key_rules: DataFrame, channel_rules: DataFrame) -> DataFrame:
    """Names outside a table's rules that can only mean one channel: ``KEY, measurement_name, rows, channel``."""
    return (_near_matches(name_counts, key_rules, channel_rules).groupBy(*KEY, "measurement_name")
            .agg(F.first("rows").alias("rows"), F.min("near_match").alias("channel"),
                 F.count_distinct("near_match").alias("channels"))
            .where(F.col("channels") == 1).drop("channels"))


def repaired(readings: DataFrame, misspelt: DataFrame) -> DataFrame:
    """``readings`` with misspelt names mended, then one row kept of those equal in all columns.

    Equal rows meet by table and hour, so that a table's rows end up in few tasks, and in few files when stored.
    They are sorted there, which puts equal ones side by side and is the order that the store is written in.
    """
    columns = readings.columns
    mended = readings.join(misspelt.select(*KEY, "measurement_name", "channel"), [*KEY, "measurement_name"], "left")
    mended = mended.withColumn("measurement_name", F.coalesce("channel", "measurement_name")).select(
        *columns, floor_hour("datetime").alias("hour_"))
    equal = Window.partitionBy(*KEY, "hour_", *(c for c in columns if c not in KEY)).orderBy("hour_")
    return (mended.repartition(*KEY, "hour_").withColumn("copy_", F.row_number().over(equal))
            .where(F.col("copy_") == 1).select(*columns))


def catalogue_reconcile(source_tables: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every KEY in the catalogue or the readings, where it was found, and what is wrong."""
    catalogue = source_tables.select(*KEY).distinct().withColumn("in_catalogue", F.lit(True))
    present = bounds.select(*KEY, "rows").withColumn("has_rows", F.lit(True))
    both = catalogue.join(present, KEY, "full_outer")
    in_cat = F.coalesce("in_catalogue", F.lit(False))
    has_rows = F.coalesce("has_rows", F.lit(False))
    issue = (F.when(in_cat & ~has_rows, F.lit("empty_table"))
             .when(has_rows & ~in_cat, F.lit("uncatalogued")))
    return both.select(*KEY, in_cat.alias("in_catalogue"), has_rows.alias("has_rows"),
                       F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), issue.alias("issue"))
