"""The best documents for each item of a query set, found by streaming documents through the items.

The roles are reversed: the items' terms form an inverted index, which is small enough to broadcast,
and the documents pass through it once. Every document keeps only its counts of terms that items hold,
in few bytes. With the corpus statistics known, these counts are scored against the index, and each
task holds the best few documents of every item. Items are taken in blocks of bounded size.

Terms are runs of letters and digits, in any script, with A to Z in lower case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcover.llm.texts import LETTERS_AND_DIGITS, coded_terms, filled, steps
from gridcover.session import cut_lineage

#: Documents that are returned of each item.
BEST = 10
#: Bytes of items in a block.
ITEM_BYTES = 1 << 23
#: Bytes of text that are counted at once, and scores that are added up at once.
STEP_BYTES, STEP_SCORES = 1 << 23, 1 << 22

_MATCHED = "doc_ids array<long>, sizes binary, found binary, term binary, times binary, texts long, terms long"


class ItemIndex:
    """An inverted index of items: for each distinct term, the items that hold it, once for each time."""

    def __init__(self, texts: list[str]):
        self.terms, which, items = coded_terms(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
        order = np.argsort(which, kind="stable")
        self.items = items[order]
        self.ends = np.cumsum(np.bincount(which, minlength=len(self.terms)))
        self.count = len(texts)


def _matched(shared):
    """Each text's length and its counts of indexed terms; a row holds many texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in steps(batches, limit=STEP_BYTES):
            terms, which, rows = coded_terms(batch.column("text"), LETTERS_AND_DIGITS)
            sizes = np.bincount(rows, minlength=batch.num_rows)
            known = pa.compute.index_in(terms, value_set=index.terms).fill_null(-1).to_numpy()[which]
            pairs, times = np.unique((rows * np.int64(len(index.terms)) + known)[known >= 0], return_counts=True)
            found = np.bincount(pairs // max(len(index.terms), 1), minlength=batch.num_rows)
            packed = (sizes.astype("<i8"), found.astype("<i4"), (pairs % max(len(index.terms), 1)).astype("<i4"), times.astype("<i4"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), *(pa.array([c.tobytes()]) for c in packed),
                 pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])],
                names=["doc_ids", "sizes", "found", "term", "times", "texts", "terms"])

    return run


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each indexed term."""
    held = np.zeros(0, np.int64)
    for batch in batches:
        for packed in batch.column("term").to_pylist():
            counts = np.bincount(np.frombuffer(packed, "<i4"), minlength=len(held))
            counts[:len(held)] += held
            held = counts
    some = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "documents"])


def length_share(sizes: np.ndarray, texts: int, terms: int) -> np.ndarray:
    """A text's length against the average, as 25 + floor(75 * size * texts / terms)."""
    scaled = 75 * sizes
    if len(sizes) and int(scaled.max()) * texts >= 1 << 63:
        return 25 + np.array([int(s) * texts // terms for s in scaled])
    return 25 + scaled * texts // max(terms, 1)


class BestOfEach:
    """The best documents of each item so far: higher scores first, then null ids, then smaller ids."""

    def __init__(self, items: int, best: int):
        self._best, self._least = best, np.ones(items, np.int64)
        self.item = self.score = self.doc_id = np.zeros(0, np.int64)
        self.has_id = np.zeros(0, bool)

    def add(self, scores: np.ndarray, doc_id: np.ndarray, has_id: np.ndarray) -> None:
        """Take in a row of scores for each of some documents."""
        row, item = np.nonzero(scores >= self._least)
        if not len(row):
            return
        item, score = np.append(self.item, item), np.append(self.score, scores[row, item])
        doc_id, has_id = np.append(self.doc_id, doc_id[row]), np.append(self.has_id, has_id[row])
        order = np.lexsort((doc_id, has_id, -score, item))
        counts = np.bincount(item, minlength=len(self._least))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        kept = order[rank < self._best]
        last = order[rank == self._best - 1]
        self.item, self.score, self.doc_id, self.has_id = item[kept], score[kept], doc_id[kept], has_id[kept]
        self._least[item[last]] = score[last]


def _scored(shared, weights: np.ndarray, texts: int, terms: int, best: int):
    """The best documents of each item in this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        held = BestOfEach(index.count, best)
        postings = np.diff(index.ends, prepend=0)
        for batch in batches:
            for row in batch.to_pylist():
                sizes, found, term, times = (np.frombuffer(row[c], t).astype(np.int64) for c, t in (
                    ("sizes", "<i8"), ("found", "<i4"), ("term", "<i4"), ("times", "<i4")))
                has_id = np.array([i is not None for i in row["doc_ids"]])
                doc_id = np.array([i or 0 for i in row["doc_ids"]], np.int64)
                share = np.repeat(length_share(sizes, texts, terms), found)
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * share))
                ends = np.cumsum(found)
                # Texts whose scores are added up together: bounded in texts times items, and in postings.
                work = np.cumsum(np.maximum(np.bincount(np.repeat(np.arange(len(found)), found), postings[term], len(found)), index.count))
                start = 0
                while start < len(found):
                    end = max(start + 1, int(np.searchsorted(work, (work[start - 1] if start else 0) + STEP_SCORES, side="right")))
                    own = slice(ends[start] - found[start], ends[end - 1])
                    count = postings[term[own]]
                    place = np.arange(count.sum()) + np.repeat(index.ends[term[own]] - np.cumsum(count), count)
                    doc = np.repeat(np.arange(end - start), found[start:end])
                    scores = np.zeros((end - start) * index.count, np.int64)
                    np.add.at(scores, np.repeat(doc * index.count, count) + index.items[place], np.repeat(value[own], count))
                    held.add(scores.reshape(-1, index.count), doc_id[start:end], has_id[start:end])
                    start = end
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.item), pa.array(held.doc_id, mask=~held.has_id), pa.array(held.score)], names=["item", "doc_id", "score"])

    return run


def _blocks(items: DataFrame, text: str) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items in blocks of about ``ITEM_BYTES``."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", filled(items, text).alias("text")).distinct().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text.encode())
        if size >= ITEM_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _search(rows: DataFrame, ids: list, texts: list[str], best: int) -> DataFrame:
    """The best rows (doc_id, text) for one block of items."""
    spark = rows.sparkSession
    index = ItemIndex(texts)
    shared = spark.sparkContext.broadcast(index)
    matched = cut_lineage(rows.mapInArrow(_matched(shared), _MATCHED), "matched-terms")
    total = matched.agg(F.sum("texts").alias("texts"), F.sum("terms").alias("terms")).first()
    weights = np.zeros(len(index.terms), np.int64)
    # At most a row for each distinct term of the block.
    for row in matched.select("term").mapInArrow(_holders, "term long, documents long").groupBy("term").agg(
            F.sum("documents").alias("documents")).collect():
        weights[row.term] = math.floor(1000 * math.log((2 * total.texts + 2) / (2 * row.documents + 1)))
    scored = matched.mapInArrow(_scored(shared, weights, total.texts or 0, total.terms or 0, best), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    ranked = cut_lineage(scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best), "ranked")
    shared.destroy()
    named = F.broadcast(spark.createDataFrame(list(enumerate(ids)), "item long, item_id long"))
    return ranked.join(named, "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, text: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each item's ``best`` highest-scoring documents.

    A term that ``df`` of the N texts with terms hold weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``.
    A text scores ``w * floor(10**9 * tf / (1000 * tf + 8 * m))`` for each of the item's terms, repeats
    included, where tf is the term's count in it and m its length in percent of the average, three
    quarters of it. Equal scores are ordered by doc_id, null first. Scores of 0 are left out.

    Null and empty texts match nothing and don't count in N; a repeated document is ranked each time;
    an item that is repeated exactly counts once, and items with one id and different texts are ranked
    each on its own. No documents or no items give no rows; other columns are ignored.
    """
    rows = docs.select("doc_id", filled(docs, text).alias("text"))
    found = None
    for ids, texts in _blocks(items, text):
        block = _search(rows, ids, texts, best)
        found = block if found is None else found.unionByName(block)
    return found if found is not None else docs.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long")
