"""Remove every byte that lies in a passage occurring more than once in the corpus.

A passage is any string of ``LENGTH`` bytes. Comparing all of them would mean a row for every byte,
so they are settled in ever smaller bundles, all named by 64-bit hashes of byte ranges:

1. A window of ``LENGTH`` bytes is filed under the least of its 64-byte strings, its anchor. Equal
   windows have equal anchors at equal distances. Windows in a row with one anchor are a segment.
   If a segment's anchor occurs nowhere else, no window in it repeats. If the whole stretch that the
   segment covers occurs elsewhere, all of them do.
2. Other segments are cut into blocks of windows at fixed distances from the anchor. If the bytes
   that a block's windows share occur nowhere else, none repeats; if all its bytes do, all repeat.
3. Only windows of the remaining blocks are compared one by one.

Each test is a count by hash, summed before it is shuffled, and a join with the hashes that occur at
two places or more, which Spark splits when one hash is frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.llm.texts import RangeHash, filled, steps
from gridcover.session import cut_lineage

LENGTH = 400
ANCHOR = 64
#: Windows in a block.
BLOCK = 16

_SEGMENT = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("anchor", pa.int32()),
                      ("anchor_hash", pa.int64()), ("hash", pa.int64())])
_SEGMENTS = "array<struct<first: int, last: int, anchor: int, anchor_hash: long, hash: long>>"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima within blocks of that width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of texts laid end to end: first and last window start, anchor, and hashes of anchor and stretch."""
    nothing = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return nothing, nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64)
    range_hash = RangeHash(data)
    places = np.arange(len(data) - ANCHOR + 1)
    names = range_hash(places, places + ANCHOR)
    # Of equal least strings the leftmost counts, so that a window alone decides its anchor.
    least = _sliding_least(names & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64), LENGTH - ANCHOR + 1)
    inside = np.zeros(len(least) + 1, np.int32)
    starts = np.concatenate([[0], ends[:-1]])
    long = ends - starts >= LENGTH
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - LENGTH + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[:-1])
    if not len(windows):
        return nothing, nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64)
    own = least[windows]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (windows[1:] != windows[:-1] + 1)]))
    first, last = windows[new], windows[np.append(new[1:], len(windows)) - 1]
    anchor = (own[new] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return first, last, anchor, names[anchor], range_hash(first, last + LENGTH)


def _laid_out(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return raw, np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(r) for r in raw])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        raw, data, ends = _laid_out(batch.column("text").to_pylist())
        first, last, anchor, anchor_hash, whole = segments(data, ends)
        begin = np.concatenate([[0], ends[:-1]])
        shift = begin[np.searchsorted(ends, first, side="right")]
        columns = [(first - shift).astype(np.int32), (last - shift).astype(np.int32), (anchor - shift).astype(np.int32),
                   anchor_hash.view(np.int64), whole.view(np.int64)]
        offsets = np.searchsorted(first, np.concatenate([[0], ends]))
        offsets[-1] = len(first)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c) for c in columns], fields=list(_SEGMENT)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array([len(r) for r in raw], pa.int64()),
             pa.array([hashlib.sha256(r).hexdigest() for r in raw]), lists],
            names=["row", "doc_id", "n_bytes", "sha256", "segments"])


def _rows(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """Columns collected as lists of arrays; unsigned hashes become signed."""
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64)) for c in columns.values()],
        names=list(columns))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the segments to look closer at: their windows, and hashes of the bytes they share and cover."""
    for batch in steps(batches):
        out = {c: [] for c in ("row", "first", "last", "core_at", "core", "span")}
        for row, text, parts in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "segments"))):
            parts = [p for p in parts if p["asks"]]
            if not parts:
                continue
            data = np.frombuffer(text.encode(), np.uint8)
            range_hash = RangeHash(data)
            first, last, anchor = (np.array([p[c] for p in parts], np.int64) for c in ("first", "last", "anchor"))
            low, high = (anchor - last) // BLOCK, (anchor - first) // BLOCK
            count = high - low + 1
            which = np.repeat(np.arange(len(parts)), count)
            number = low[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            # Windows of block k start k * BLOCK to (k + 1) * BLOCK - 1 bytes before the anchor.
            latest = anchor[which] - number * BLOCK
            earliest = latest - BLOCK + 1
            fits = (earliest >= 0) & (latest + LENGTH <= len(data))
            span = range_hash(np.where(fits, earliest, 0), np.where(fits, latest + LENGTH, 0))
            # A block that reaches over the text's edge gets a name of its own, which repeats nowhere.
            lone = RangeHash.lone(row, latest)
            for name, column in zip(out, (np.full(len(which), row), np.maximum(earliest, first[which]),
                                          np.minimum(latest, last[which]), latest,
                                          range_hash(latest, earliest + LENGTH), np.where(fits, span, lone))):
                out[name].append(column)
        yield _rows(out)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single windows of the blocks to look closer at."""
    for batch in steps(batches):
        out = {c: [] for c in ("row", "first", "hash")}
        for row, text, parts in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "blocks"))):
            range_hash = RangeHash(np.frombuffer(text.encode(), np.uint8))
            start = np.unique(np.concatenate([np.arange(p["first"], p["last"] + 1) for p in parts]))
            for name, column in zip(out, (np.full(len(start), row), start, range_hash(start, start + LENGTH))):
                out[name].append(column)
        yield _rows(out)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the windows' bytes out of each text."""
    for batch in steps(batches):
        made = []
        for row, text, parts in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "spans"))):
            data = np.frombuffer(text.encode(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, [p["first"] for p in parts], 1)
            np.add.at(depth, [p["last"] + LENGTH for p in parts], -1)
            gone = np.cumsum(depth[:-1]) > 0
            runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            made.append((row, int(gone.sum()), runs, data[~gone].tobytes()))
        columns = list(zip(*made))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
             pa.array([hashlib.sha256(k).hexdigest() for k in columns[3]]), pa.array(columns[3], pa.binary())],
            names=["row", "n_removed", "n_spans", "kept_sha256", "kept"])


def _repeating(rows: DataFrame, name: str, at: str) -> DataFrame:
    """Hashes in column ``name`` that occur at two places or more, with the first of the places."""
    place = F.struct("row", F.col(at).alias("at"))
    return rows.groupBy(name).agg(F.min(place).alias("witness"), F.max(place).alias("_last")).where(
        "witness < _last").drop("_last")


def _settled(rows: DataFrame, name: str, at: str) -> DataFrame:
    """Add ``repeats``, whether the bytes named by ``name`` occur twice, and ``asks``, whether to look closer.

    Of bundles that repeat as a whole, the first one is looked at too: it stands for all of them when
    parts of other bundles are compared.
    """
    joined = rows.join(_repeating(rows, name, at), name, "left")
    first = F.col("witness").eqNullSafe(F.struct("row", F.col(at).alias("at")))
    return joined.withColumn("repeats", F.col("witness").isNotNull()).withColumn(
        "asks", ~F.col("repeats") | first).drop("witness")


def without_repeats(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is removed from each document, and the remaining bytes of those that lose any.

    First result: row, doc_id, n_bytes, n_removed, n_spans (runs removed) and kept_sha256. Second:
    row and kept, the remaining bytes.

    A null text is empty; texts under ``LENGTH`` bytes stay whole; a repeated row is a document of
    its own, so its passages occur twice. No rows give no rows; other columns are ignored. ``docs``
    is read twice and must give its rows in the same order, as files do.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", filled(docs, text).alias("text"))
    described = cut_lineage(source.mapInArrow(
        _describe, f"row long, doc_id long, n_bytes long, sha256 string, segments {_SEGMENTS}"), "segments")
    each = described.select("row", F.inline("segments"))
    known = each.join(_repeating(each, "anchor_hash", "anchor").drop("witness"), "anchor_hash")
    judged = _settled(known, "hash", "first").select(
        "row", F.struct("first", "last", "anchor", "repeats", "asks").alias("segment"))
    texts = cut_lineage(source.select("row", "text").join(
        judged.groupBy("row").agg(F.collect_list("segment").alias("segments")), "row"), "shared-texts")

    blocks = cut_lineage(texts.mapInArrow(
        _blocks, "row long, first long, last long, core_at long, core long, span long"), "blocks")
    shared = blocks.join(_repeating(blocks, "core", "core_at").drop("witness"), "core")
    settled = cut_lineage(_settled(shared, "span", "core_at").select("row", "first", "last", "repeats", "asks"), "settled")
    unsettled = settled.where("asks").groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("blocks"))
    windows = cut_lineage(texts.select("row", "text").join(unsettled, "row").mapInArrow(
        _windows, "row long, first long, hash long"), "windows")
    single = windows.join(_repeating(windows, "hash", "first"), "hash")

    spans = (texts.select("row", F.inline("segments")).where("repeats").select("row", F.col("first").cast("long"), F.col("last").cast("long"))
             .unionByName(settled.where("repeats").select("row", "first", "last"))
             .unionByName(single.select("row", "first", F.col("first").alias("last"))))
    cut = cut_lineage(texts.select("row", "text").join(
        spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "row").mapInArrow(
        _removed, "row long, n_removed long, n_spans long, kept_sha256 string, kept binary"), "kept")
    none = F.lit(0).cast("long")
    report = described.drop("segments").join(cut.drop("kept"), "row", "left").select(
        "row", "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
    return report, cut.select("row", "kept")
