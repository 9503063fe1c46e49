"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are encoded in Arrow functions that return lengths only. Batches are balanced by bytes, and
a long text is split where no token can reach across: before a space between two characters that
are not white space.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.llm.texts import filled, steps

#: How byte-level vocabularies of this kind divide a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a long text is split at the next safe boundary.
PIECE_CHARS = 1 << 16
_BOUNDARY = re.compile(r"(?<=[!-~]) (?=[!-~])")


def byte_of_symbol() -> dict[str, int]:
    """The byte that each printable symbol stands for in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encoding(vocabulary: bytes):
    """A fast encoder with the ids of a byte-level ``tokenizers`` file, special tokens included."""
    import tiktoken

    spec, to_byte = json.loads(vocabulary), byte_of_symbol()
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``limit`` characters whose tokens are those of the whole."""
    start = 0
    while len(text) - start > limit and (cut := _BOUNDARY.search(text, start + limit)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def token_counts(docs: DataFrame, vocabulary_path: str, text: str = "text",
                 limit: int = 512) -> DataFrame:
    """Every document's id with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text counts as empty (0 bytes, 0 tokens); a null id stays null; equal rows give equal
    rows; no rows give no rows; other columns are ignored. The vocabulary file is read once, on the
    driver, and travels with the job.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary)
        for batch in steps(batches):
            texts = batch.column("text")
            lengths = [sum(len(encoder.encode(p, allowed_special="all")) for p in pieces(t))
                       for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.compute.binary_length(texts).cast(pa.int64()),
                 pa.array(lengths, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", filled(docs, text).alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
