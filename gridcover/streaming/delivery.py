"""Delivery of announced dashboards: a stream of messages becomes the viewer's catalogue.

Every message names a dashboard by ``dash_id``. Its document is loaded from the archive and stored in the
catalogue with the number of messages that named it. Messages that are no JSON objects, or whose dashboard
isn't in the archive, are set aside. The catalogue is kept in buckets of names, so a batch rewrites only the
buckets of the names it brings, and a batch that is retried counts once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcover.session import cut_lineage
from gridcover.sources.archive import read_documents
from gridcover.streaming.jobs import ALL_AVAILABLE
from gridcover.streaming.versions import TableVersions

#: Parts that the catalogue is rewritten in.
BUCKETS = 64


def _catalogue(spark: SparkSession, path: str) -> TableVersions:
    return TableVersions(spark, f"{path}/catalogue", "dash_id string, messages bigint, document string", ["bucket"])


def deliver(batch: DataFrame, batch_id: int, archive_path: str, path: str) -> None:
    """Bring the catalogue under ``path`` up to date with one batch of messages (``value``)."""
    spark = batch.sparkSession
    named = cut_lineage(batch.select("value", F.try_variant_get(F.try_parse_json("value"), "$.dash_id", "string").alias("dash_id")),
                        "messages")
    counted = named.where(F.col("dash_id").isNotNull()).groupBy("dash_id").agg(F.count("*").alias("new"))
    found = cut_lineage(counted.join(read_documents(counted, archive_path), "dash_id").withColumn(
        "bucket", F.pmod(F.xxhash64("dash_id"), F.lit(BUCKETS)).cast("string")), "announced")
    (named.join(found, "dash_id", "left_anti").select(F.coalesce("value", F.lit("")).alias("value"))
     .write.mode("overwrite").text(f"{path}/set_aside/batch_id={batch_id}"))

    catalogue, touched = _catalogue(spark, path), found.select("bucket").distinct()
    before = catalogue.read(touched, batch_id).withColumnRenamed("document", "stored")
    merged = before.join(found, ["bucket", "dash_id"], "full").select(
        "bucket", "dash_id", F.coalesce("document", "stored").alias("document"),
        (F.coalesce("messages", F.lit(0)) + F.coalesce("new", F.lit(0))).alias("messages"))
    catalogue.write(cut_lineage(merged, "catalogue"), touched, batch_id)


def start_delivery(messages: DataFrame, archive_path: str, path: str, trigger: Mapping = ALL_AVAILABLE) -> StreamingQuery:
    """Deliver arriving ``messages``; ``path`` keeps the catalogue, the messages set aside and the progress."""
    return (messages.writeStream.option("checkpointLocation", f"{path}/checkpoint")
            .foreachBatch(lambda batch, batch_id: deliver(batch, batch_id, archive_path, path))
            .trigger(**trigger).start())


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Every delivered dashboard: dash_id, messages, title, time_from, time_to and document."""
    parsed = F.try_parse_json("document")
    part = lambda place, name: F.try_variant_get(parsed, place, "string").alias(name)
    return _catalogue(spark, path).read().select(
        "dash_id", "messages", part("$.title", "title"), part("$.time.from", "time_from"), part("$.time.to", "time_to"),
        "document")


def messages_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """All messages so far that could not be used."""
    return spark.read.schema("value string").text(f"{path}/set_aside/batch_id=*")
