"""Load raw readings into the measurement store: one table partitioned by KEY.

Every row is kept, duplicates included, since completeness counts rows. Rows without a time are
also copied to a quarantine table, as they belong to no hour. Rows are sorted by KEY within each
task before writing, so a task keeps one file open at a time and no shuffle is needed; a table
holding a large share of the rows is written by every task that read some of it, in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.functions.timecols import floor_hour
from gridcover.session import cut_lineage
from gridcover.sources.deliveries import UNREADABLE, read_deliveries
from gridcover.sources.tables import READINGS_SCHEMA

# Upper bound on rows per written file, so a large table is split into files of bounded size.
MAX_RECORDS_PER_FILE = 5_000_000


def write_store(readings: DataFrame, store_path: str, quarantine_path: str,
                mode: str = "overwrite") -> None:
    """Write ``readings`` partitioned by KEY, and its rows without a time to the quarantine.

    Where ``readings`` keep the text of unreadable times, the quarantine does too.
    """
    ordered = readings.select(*READINGS_SCHEMA.fieldNames()).sortWithinPartitions(*KEY)
    (ordered.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*KEY).parquet(store_path))
    set_aside = [c for c in readings.columns if c in (*READINGS_SCHEMA.fieldNames(), UNREADABLE)]
    (readings.where(F.col("datetime").isNull()).select(*set_aside)
     .write.mode(mode).parquet(quarantine_path))


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The measurement store under the declared schema (KEY columns come from the folders).

    Spark stores an empty id in the folder for NULL; ids are never NULL, so it is read back as empty.
    """
    df = (spark.read.schema(READINGS_SCHEMA).option("basePath", store_path)
          .parquet(store_path))
    return df.select(*(F.coalesce(k, F.lit("")).alias(k) for k in KEY),
                     *(c for c in READINGS_SCHEMA.fieldNames() if c not in KEY))


def load_summary(stored: DataFrame) -> DataFrame:
    """Per KEY: rows, rows without time or name, and the least and greatest time."""
    return stored.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("datetime").isNull(), True)).alias("null_times"),
        F.count(F.when(F.col("measurement_name").isNull(), True)).alias("null_names"),
        F.min("datetime").alias("first_ts"),
        F.max("datetime").alias("last_ts"))


def load(spark: SparkSession, source_path: str, store_path: str, quarantine_path: str) -> DataFrame:
    """Read raw readings under the declared schema, store them, and summarise the stored table."""
    raw = spark.read.schema(READINGS_SCHEMA).parquet(source_path)
    write_store(raw, store_path, quarantine_path)
    return load_summary(read_store(spark, store_path))


def stored_hours(stored: DataFrame) -> DataFrame:
    """Per KEY and hour (NULL for rows without a time): rows, and the least and greatest time."""
    return stored.groupBy(*KEY, floor_hour("datetime").alias("data_datetime")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("first_ts"), F.max("datetime").alias("last_ts"))


def load_deliveries(spark: SparkSession, paths: Iterable[str], store_path: str, quarantine_path: str) -> DataFrame:
    """Store readings whose times arrive in differing types; summarise the stored rows per KEY and hour."""
    write_store(read_deliveries(spark, paths), store_path, quarantine_path)
    return stored_hours(read_store(spark, store_path))


def evenly_dealt(stored: DataFrame, max_rows: int) -> DataFrame:
    """``stored`` readings with each table in as many tasks as it needs files of ``max_rows``, shuffled once."""
    # Written first, so that Spark knows how few rows these are and doesn't shuffle the store to join them.
    pieces = cut_lineage(stored.groupBy(*KEY).agg(F.ceil(F.count(F.lit(1)) / max_rows).alias("pieces_")), "pieces")
    return (stored.withColumn("row_", F.monotonically_increasing_id()).join(pieces, KEY)
            .withColumn("piece_", F.col("row_") % F.col("pieces_")).drop("row_", "pieces_")
            .repartition(*KEY, "piece_").select(*READINGS_SCHEMA.fieldNames()))


def compact_store(spark: SparkSession, store_path: str, compacted_path: str, max_rows: int = 250_000) -> DataFrame:
    """Write the measurement store anew in few files of even size, and list each table's files.

    Rows of a table that fits into one file of ``max_rows`` go to one task; a larger table is dealt out
    evenly over as many tasks as it needs files, so none of them takes a whole large table. The new store
    is another folder: readers move to it once the job has succeeded, and a failed run leaves the old
    store as it was. Returns KEY, rows, files and largest_file (rows in it).
    """
    (evenly_dealt(read_store(spark, store_path), max_rows).sortWithinPartitions(*KEY).write.mode("overwrite").option("maxRecordsPerFile", max_rows)
     .partitionBy(*KEY).parquet(compacted_path))
    per_file = (read_store(spark, compacted_path).groupBy(*KEY, F.input_file_name().alias("file"))
                .agg(F.count(F.lit(1)).alias("rows")))
    return per_file.groupBy(*KEY).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                      F.max("rows").alias("largest_file"))
