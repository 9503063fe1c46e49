"""Shared helpers: reading tables, Arrow batches of bounded size, and hashes of byte ranges."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one vectorised step works on; a longer text is a step of its own.
STEP_BYTES = 1 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def filled(docs: DataFrame, text: str = "text"):
    """The text column with null as the empty text."""
    return F.coalesce(docs[text].cast("string"), F.lit(""))


def steps(batches: Iterable[pa.RecordBatch], column: str = "text",
          limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of ``column``, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def random_table(size: int, seed: int) -> np.ndarray:
    """``size`` fixed pseudo-random 64-bit values."""
    return mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


class RangeHash:
    """64-bit hashes of any byte range of one buffer, each in constant time after one pass.

    The hash of ``[start, end)`` depends only on its bytes: a polynomial in an odd base modulo
    2**64 over scrambled byte values, scaled back by the inverse base to position 0.
    """

    BASE = 0x9E3779B97F4A7C15 | 1

    def __init__(self, data: np.ndarray, seed: int = 1):
        n = len(data)
        self._back = powers(pow(self.BASE, -1, 1 << 64), n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(random_table(256, seed)[data] * powers(self.BASE, n), out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self._sums[end] - self._sums[start]) * self._back[start]
        return mixed(value + (end - start).astype(np.uint64))

    @staticmethod
    def lone(row: int, place: np.ndarray) -> np.ndarray:
        """Names for places that have no range of bytes to be named by."""
        return mixed(mixed(place.astype(np.uint64) + np.uint64(1)) ^ np.uint64(row))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1`` modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, STEP_BYTES + 4096), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        _POWERS[base] = known
    return known[:n]


#: Translates bytes of UTF-8 text: A to Z in lower case, ASCII that belongs to no term as a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
LETTERS_AND_DIGITS = bytes(b if 48 <= b <= 57 else LETTERS[b] for b in range(256))


def string_parts(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end of the last."""
    if not len(texts):
        return memoryview(b""), np.zeros(1, np.int32)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return memoryview(data if data is not None else b"")[ends[0]:ends[-1]], ends - ends[0]


def coded_terms(texts: pa.Array, kinds: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of all texts, the place of every occurrence among them, and its text's place.

    ``kinds`` says what a term consists of, as :data:`LETTERS` does. ``texts`` has no nulls.
    """
    data, ends = string_parts(texts)
    spaced = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(bytes(data).translate(kinds)))
    split = pa.compute.split_pattern(spaced, " ")
    coded = split.flatten().dictionary_encode()
    which, rows = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    empty = pa.compute.index(coded.dictionary, "").as_py()
    if empty >= 0:
        some = which != empty
        which, rows = which[some], rows[some]
    return coded.dictionary, which, rows
