"""Rows to learn from: what may be used, and bounded samples of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.llm.texts import filled


def half():
    """Which half of the documents one is in, 0 or 1, by a hash of its id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")


def held_out(doc_id="doc_id"):
    """Whether a document is kept from all learning: a fixed quarter, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and ``label`` (0 or 1), one row per document that may be learnt from."""
    return (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text") -> list:
    """At most ``rows`` training documents of each label (doc_id, label, half, text), picked by a hash of their ids."""
    known = training_labels(labels, label)
    first = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for value in (0, 1)]
    picked = first[0].union(first[1]).withColumn("half", half())
    # At most 2 * rows small rows, whatever the size of the tables.
    found = docs.select("doc_id", filled(docs, text).alias("text")).join(F.broadcast(picked), "doc_id")
    return sorted(found.dropDuplicates(["doc_id"]).collect(), key=lambda row: row.doc_id)
