"""Each operator applied to its whole table, with production parameters.

Every function takes the session and the folder that holds the tables as ``<name>.parquet``.
Tokenizer vocabularies are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.llm import (fingerprints, license_scan, mixing, near_copies, neighbours, packing, quality,
                           ranked_search, repeated_passages, secret_scan, source_divergence, token_counts, toxicity)
from gridcover.llm.texts import read


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents."""
    return quality.quality_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document."""
    return mixing.words_taken(read(spark, root, "documents"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of four words."""
    return near_copies.near_copies(read(spark, root, "documents"), words=4).drop("text_hash", "group")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of all documents without passages that occur twice."""
    return repeated_passages.without_repeats(read(spark, root, "documents"))[0].drop("row")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints.compared_with_next(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.packed(read(spark, root, "documents"), vocabulary("word_bpe_49k.json"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents."""
    return secret_scan.secret_spans(read(spark, root, "documents")).drop("found", "text_hash")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts.token_counts(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxicity.toxicity_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def source_divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, over all documents."""
    return source_divergence.source_divergence(read(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.license_notices(read(spark, root, "documents")).drop("notices")
