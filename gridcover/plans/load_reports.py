"""Loading readings into the KEY-partitioned measurement store, as a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.operators import quality
from gridcover.plans import readings_load, trends
from gridcover.plans.model import CoverageModel
from gridcover.session import cut_lineage, run_folder
from gridcover.sources import tables
from gridcover.sources.tables import table_path


def readings_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load ``root``'s readings into a new store and quarantine; summarise the stored rows per KEY."""
    base = run_folder(spark, "readings-load")
    return readings_load.load(spark, table_path(root, "readings"), f"{base}/readings",
                              f"{base}/quarantine")


def readings_repair(spark: SparkSession, root: str) -> DataFrame:
    """Store a repaired copy of ``root``'s readings; return what changed per KEY.

    Misspelt channel names are mended and re-sent rows dropped. Per KEY: its rows before, rows
    renamed, repeats dropped, and its number of complete hours before and after.
    """
    base = run_folder(spark, "readings-repair")
    before = CoverageModel.from_tables(spark, root)
    misspelt = cut_lineage(quality.misspelt_channels(before.name_counts, before.key_rules, before.channel_rules),
                           "misspelt-channels")
    readings_load.write_store(quality.repaired(before.readings, misspelt), f"{base}/readings", f"{base}/quarantine")
    after = CoverageModel(readings_load.read_store(spark, f"{base}/readings"), before.source_tables,
                          before.channel_rules)

    def per_key(rows: DataFrame, value, name: str) -> DataFrame:
        return rows.groupBy(*KEY).agg(value.cast("bigint").alias(name))

    counted = per_key(before.name_counts, F.sum("n"), "rows")
    for part in (per_key(misspelt, F.sum("rows"), "renamed"), per_key(after.name_counts, F.sum("n"), "left"),
                 per_key(before.complete, F.count(F.lit(1)), "hours_before"),
                 per_key(after.complete, F.count(F.lit(1)), "hours_after")):
        counted = counted.join(part, KEY, "left")
    filled = counted.na.fill(0, ["renamed", "left", "hours_before", "hours_after"])
    return filled.select(*KEY, "rows", "renamed", (F.col("rows") - F.col("left")).alias("dropped"),
                         "hours_before", "hours_after")


def channel_trends(spark: SparkSession, root: str) -> DataFrame:
    """Store one continuous series per logger channel, by minute, hour and day, and return it."""
    path = f"{run_folder(spark, 'channel-trends')}/trends"
    trends.write_trends(tables.readings(spark, root), path)
    return trends.read_trends(spark, path)
