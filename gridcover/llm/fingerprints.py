"""Document fingerprints from locally consistent parsing.

A text is parsed into phrases by deterministic coin tossing: every symbol is labelled by the lowest
bit in which its name differs from its left neighbour's, twice over, and phrases begin where labels
are lowest. A phrase is named by its symbols, and the phrase names are parsed again. Where a phrase
begins depends only on a few symbols around it, so equal passages get the same inner phrases at any
offset. The fingerprint keeps, for each of 64 bins, the least phrase name of the upper levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.llm.texts import filled, mixed, random_table
from gridcover.session import cut_lineage

#: Levels of phrases, and the first of them whose names enter the fingerprint.
LEVELS, FIRST_LEVEL = 4, 3
BINS = 64
#: Characters that are parsed in one step.
STEP_CHARS = 1 << 19
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Label symbols by the lowest bit that differs from the left neighbour, and that bit's value."""
    left = np.empty_like(names)
    left[1:] = names[:-1]
    left[first] = ~names[first]
    differ = names ^ left
    lowest = differ & (~differ + np.asarray(1, names.dtype))
    place = np.bitwise_count(lowest - np.asarray(1, names.dtype)).astype(np.uint8)
    return place << 1 | ((names & lowest) != 0)


def _phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each text, and where each text's phrases begin.

    ``first`` holds the place of each text's first symbol; every text has at least one.
    """
    # A run of one repeated symbol is a symbol of its own, so that neighbours always differ.
    new = np.empty(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[first] = True
    begin = np.flatnonzero(new)
    length = np.diff(begin, append=len(names)).astype(np.uint64)
    runs = names[begin]
    long = length > 1
    runs[long] = mixed(runs[long] + length[long] * np.uint64(0x9E3779B97F4A7C15))
    first = np.searchsorted(begin, first)
    # Runs whose names collide by chance with a neighbour's only shift a phrase.
    labels = _toss(_toss(runs, first), first)
    right = np.full(len(labels), 255, np.uint8)
    right[:-1] = labels[1:]
    right[first[1:] - 1] = 255
    cut = np.zeros(len(labels), bool)
    cut[1:] = (labels[1:] < labels[:-1]) & (labels[1:] <= right[1:])
    cut[first] = True
    begin = np.flatnonzero(cut)
    where = np.arange(len(runs)) - np.repeat(begin, np.diff(begin, append=len(runs)))
    weights = random_table(256, 5) | np.uint64(1)
    return mixed(np.add.reduceat(runs * weights[where & 255], begin)), np.searchsorted(begin, first)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``BINS`` least phrase names per text; an empty text has only empty bins."""
    out = np.full((len(texts), BINS), _EMPTY)
    held = np.array([i for i, t in enumerate(texts) if t], np.int64)
    if not len(held):
        return out
    sizes = np.array([len(texts[i]) for i in held])
    points = np.frombuffer("".join(texts[i] for i in held).encode("utf-32-le"), "<u4")
    names, first = mixed(points.astype(np.uint64) + np.uint64(1)), np.cumsum(sizes) - sizes
    for level in range(1, LEVELS + 1):
        names, first = _phrases(names, first)
        if level >= FIRST_LEVEL:
            rows = np.repeat(held, np.diff(first, append=len(names)))
            kept = mixed(names + np.uint64(level))
            np.minimum.at(out.reshape(-1), rows * BINS + (kept >> np.uint64(58)).astype(np.int64),
                          kept & np.uint64(0x3FFFFFFFFFFFFFF))
    return out


def as_text(prints: np.ndarray) -> list[str]:
    """Each fingerprint as four hexadecimal digits a bin; an empty bin is ``ffff``."""
    short = np.where(prints == _EMPTY, 0xFFFF, prints % np.uint64(0xFFFF)).astype(">u2")
    return [row.tobytes().hex() for row in short]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either fingerprint fills; 1 if both are empty."""
    filled_bins = ((a != _EMPTY) | (b != _EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != _EMPTY)).sum(axis=1)
    return np.where(filled_bins == 0, 1.0, equal / np.maximum(filled_bins, 1))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``, or all of them."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compare(ids: list, texts: list[str]) -> pa.RecordBatch:
    """Compare each text but the last with its edited form and with the next text."""
    import hashlib

    changed = [edited(t, n) for t, n in zip(texts, texts[1:])]
    own, new = fingerprints(texts), fingerprints(changed)
    count = len(changed)
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:count], pa.int64()), pa.array([len(t) for t in texts[:count]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        pa.array(as_text(own[:count]), pa.string()), pa.array(as_text(new), pa.string()),
        pa.array(likeness(own[:count], new)), pa.array(likeness(own[:count], own[1:]))], names=_COLUMNS)


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted documents with their successors; the first and last text of a part go along."""
    part = TaskContext.get().partitionId()
    ids, texts, size = [], [], 0

    def row(place, doc, text):
        blank = [pa.nulls(1, pa.int64() if c in ("doc_id", "n_chars") else pa.float64() if "near" in c
                          else pa.string()) for c in _COLUMNS]
        blank[0] = pa.array([doc], pa.int64())
        return pa.RecordBatch.from_arrays(
            [*blank, pa.array([part], pa.int64()), pa.array([place], pa.string()), pa.array([text], pa.string())],
            names=[*_COLUMNS, "part", "edge", "text"])

    def compared():
        made = _compare(ids, texts)
        n = made.num_rows
        return pa.RecordBatch.from_arrays(
            [*made.columns, pa.array([part] * n, pa.int64()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())],
            names=[*_COLUMNS, "part", "edge", "text"])

    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            if not ids:
                yield row("first", doc, text)
            ids.append(doc)
            texts.append(text)
            size += len(text)
            if size > STEP_CHARS and len(ids) > 1:
                yield compared()
                ids, texts, size = ids[-1:], texts[-1:], len(text)
    if len(ids) > 1:
        yield compared()
    if ids:
        yield row("last", ids[-1], texts[-1])


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, following in zip(*(c.to_pylist() for c in batch.columns)):
            yield _compare([doc], [text, following])


def compared_with_next(docs: DataFrame, text: str = "text") -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likenesses.

    Documents are taken in ascending order of doc_id, and the first follows the last. Returns
    doc_id, n_chars (code points), edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (from 0 to 1).

    A null text counts as empty; an empty text has an empty fingerprint, like another empty one (1)
    and unlike all others (0). Null ids come first; rows with one id are ordered by their text's
    hash. A single row is its own successor; no rows give no rows; other columns are ignored.
    """
    rows = docs.select("doc_id", filled(docs, text).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    made = cut_lineage(ordered.mapInArrow(_within, f"{_SCHEMA}, part long, edge string, text string"),
                       "fingerprints")
    # One row per part: its first text completes the last document of the part before it.
    parts = sorted(r.part for r in made.where("edge = 'first'").select("part").collect())
    if not parts:
        return made.select(_COLUMNS)
    after = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part long, next_part long")
    first = made.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    pairs = (made.where("edge = 'last'").select("part", "doc_id", "text").join(after, "part")
             .join(first, "next_part").select("doc_id", "text", "following"))
    return made.where("edge is null").select(_COLUMNS).unionByName(pairs.mapInArrow(_across, _SCHEMA))
