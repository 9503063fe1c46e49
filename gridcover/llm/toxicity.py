"""Toxicity of whole texts by two Kneser-Ney models of words.

One model is counted over all toxic training texts and one over all ordinary ones. Both spell a word
from its beginning, byte by byte, and share the counts that they back off to, so what is rare in
either stays neutral. A word's evidence is the difference of its two log-likelihoods. A word never seen
before has that of its longest known beginning, which finds other endings of a known insult.

The models are a table with a row for each beginning that tells the two apart. It grows with the
training texts and is never held in one place: texts are taken in bundles, and each bundle's distinct
beginnings are looked up in the table. Questions and answers travel as a few bytes for each beginning.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcover.llm.labelled import half, held_out, sample, training_labels
from gridcover.llm.sieve import marked, marks_of, sieve, sifted
from gridcover.llm.texts import RangeHash, filled, steps
from gridcover.session import cut_lineage

DISCOUNT = 0.75
#: Toxic words that must begin alike before the way they go on counts as evidence.
LEAST = 3
#: Steps in which a word is spelt; the last one takes all that is left of a longer word.
SPELT = 32
#: A text's most telling words whose average counts.
TELLING = (1, 3, 10)
#: Most training rows of each label that the evidence is weighed on.
ROWS_A_LABEL = 1500
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Bytes of text in a bundle; words that repeat within it are looked up once.
BUNDLE_BYTES = 1 << 23
#: The table is looked up in 1024 parts, by the upper bits of the names.
PART_SHIFT = 54
#: Bytes of a name that are compared within a part; with the part they make 48 bits.
NAME_BYTES = np.arange(2, 7)
#: Scripts without spaces between words: a word may begin at each character.
UNSPACED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]"
_UNSPACED_RUN = re.compile(re.sub(r"\\x\{(\w+)\}", lambda m: chr(int(m[1], 16)), UNSPACED) + "+")


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for many whole numbers, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]]


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct lower-cased words of all texts, those of each text in a row, and how many each has."""
    if pa.compute.any(pa.compute.match_substring_regex(texts, UNSPACED)).as_py():
        apart = lambda run: " " + " ".join(run[0][i:i + 4] for i in range(len(run[0]))) + " "
        texts = pa.array([_UNSPACED_RUN.sub(apart, t) for t in texts.to_pylist()], pa.string())
    split = pa.compute.split_pattern_regex(pa.compute.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+")
    coded = split.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    which = coded.indices.to_numpy()
    empty = pa.compute.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    pairs = _distinct((rows << 32 | which)[~empty[which]])
    return coded.dictionary, (pairs & 0xFFFFFFFF).astype("<u4"), np.bincount(pairs >> 32, minlength=len(texts))


def beginnings(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All beginnings of each word up to its end: the word's place, the beginning's name, and that of the one before."""
    data = np.frombuffer("".join(f"{w} " for w in words.to_pylist()).encode(), np.uint8)
    sizes = pa.compute.binary_length(words).to_numpy().astype(np.int64) + 1
    spelt = np.minimum(sizes, SPELT)
    word = np.repeat(np.arange(len(words)), spelt)
    length = np.arange(1, len(word) + 1) - np.repeat(np.cumsum(spelt) - spelt, spelt)
    first = length == 1
    length = np.where(length == SPELT, sizes[word], length)
    start = (np.cumsum(sizes) - sizes)[word]
    names = RangeHash(data)(start, start + length).view(np.int64)
    before = np.zeros_like(names)
    before[1:] = names[:-1]
    before[first] = 0
    return word, names, before


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each part hold each beginning, once for each word that begins so."""
    for batch in steps(batches, limit=BUNDLE_BYTES):
        words, which, sizes = distinct_words(batch.column("text"))
        part = np.repeat(np.asarray(batch.column("part")), sizes)
        texts = np.bincount(which * np.int64(4) + part, minlength=4 * len(words)).reshape(-1, 4)
        word, names, before = beginnings(words)
        names, first, same = np.unique(names, return_index=True, return_inverse=True)
        counts = [np.bincount(same, texts[word, i], len(names)).astype(np.int64) for i in range(4)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names, before[first], *counts)],
                                         names=["name", "before", "n0", "n1", "n2", "n3"])


def _log_ratio(ordinary: Column, toxic: Column) -> Column:
    """Log of the toxic over the ordinary probability that a beginning goes on as it does."""
    siblings = Window.partitionBy("before")
    total = lambda n: F.sum(n).over(siblings)
    shared = (ordinary + toxic) / total(ordinary + toxic)

    def smoothed(n: Column) -> Column:
        kinds = F.sum((n > 0).cast("int")).over(siblings)
        return F.when(total(n) > 0, (F.greatest(n - DISCOUNT, F.lit(0)) + DISCOUNT * kinds * shared) / total(n)).otherwise(shared)

    # Where one kind of text hardly ever begins so, it can't tell how it would go on.
    return F.when((total(ordinary) > 0) & (total(toxic) >= LEAST) & (ordinary + toxic > 0),
                  F.log(smoothed(toxic) / smoothed(ordinary))).otherwise(0).cast("float")


def log_ratios(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The models: name, and its log ratio by all training texts (``all``) and by those of each half (``half0``, ``half1``)."""
    texts, learnt = docs.select("doc_id", filled(docs, text).alias("text")), training_labels(labels, "toxic")

    def counted(labelled: DataFrame) -> DataFrame:
        # Only texts that have such a label are shuffled.
        known = sifted(texts, "doc_id", sieve(labelled, "doc_id")).join(labelled, "doc_id")
        return known.select((half() * 2 + F.col("label")).alias("part"), "text").mapInArrow(
            _counted, "name long, before long, n0 long, n1 long, n2 long, n3 long")

    # How words go on is counted only from beginnings that enough toxic words share; 0 is the empty one.
    telling = (counted(learnt.where("label = 1")).groupBy("name").agg(F.sum(F.col("n1") + F.col("n3")).alias("toxic"))
               .where(F.col("toxic") >= LEAST).select("name").union(docs.sparkSession.range(1)))
    counts = sifted(counted(learnt), "before", sieve(telling, "name"))
    n = [F.col(f"n{i}") for i in range(4)]
    # Beginnings that go on from the same one meet in one shuffle, for their sums and for their shares.
    summed = counts.repartition("before").groupBy("before", "name").agg(*(F.sum(c).alias(f"n{i}") for i, c in enumerate(n)))
    found = summed.select("name", _log_ratio(n[0] + n[2], n[1] + n[3]).alias("all"),
                          _log_ratio(n[0], n[1]).alias("half0"), _log_ratio(n[2], n[3]).alias("half1"))
    # A beginning that can go on in one way only tells nothing new.
    return cut_lineage(found.where("abs(all) > 1e-6 or abs(half0) > 1e-6 or abs(half1) > 1e-6"), "log-ratios")


def squeezed(which: np.ndarray, sizes: np.ndarray, words: int) -> tuple[np.ndarray, bytes]:
    """The words by falling frequency, and each text's words as steps in that order, in few bytes."""
    order = np.argsort(-np.bincount(which, minlength=words), kind="stable")
    rank = np.empty(words, np.int64)
    rank[order] = np.arange(words)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    gaps = np.diff(np.sort(rows << 32 | rank[which]) & 0xFFFFFFFF, prepend=0).astype("<u4")
    # Steps are mostly short, so equal places of all numbers go together.
    planes = np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 4).T)
    return order, pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueezed(packed: bytes, count: int) -> np.ndarray:
    """Each text's words, as places in the order of frequency."""
    planes = np.frombuffer(pa.decompress(packed, 4 * count, codec="zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").reshape(-1), dtype=np.uint32)


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bundle of texts: their ids, the distinct words, and which of them each text has."""
    number = TaskContext.get().partitionId() << 33
    for batch in steps(batches, limit=BUNDLE_BYTES):
        words, which, sizes = distinct_words(batch.column("text"))
        order, packed = squeezed(which, sizes, len(words))
        listed = "\n".join(words.take(pa.array(order)).to_pylist()).encode()
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([len(listed).to_bytes(8, "little") + pa.compress(listed, codec="zstd", asbytes=True)]), pa.array([packed]),
             pa.array([sizes.astype("<u4").tobytes()])], names=["bundle", "doc_ids", "words", "which", "sizes"])
        number += 1


def _listed(packed: bytes) -> pa.Array:
    """The words of a bundle."""
    return pa.array(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True).decode().split("\n"))


def _asked(names: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The distinct names that may be in the table, sorted."""
    names = _distinct(names)
    return names[marked(marks, names)]


def _questions(marks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each bundle and part of the table, the names to look up there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, words in zip(*(batch.column(c) for c in ("bundle", "words"))):
                names = _asked(beginnings(_listed(words.as_py()))[1], marks)
                parts, first = np.unique(names >> PART_SHIFT, return_index=True)
                ends = np.append(first, len(names)).astype(np.int32) * NAME_BYTES.size
                packed = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(ends), pa.py_buffer(_short(names))])
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(np.full(len(parts), bundle.as_py())), packed],
                                                 names=["part", "bundle", "names"])

    return run


def _short(names: np.ndarray) -> bytes:
    """Each name in the bytes that tell it from others of its part."""
    return np.ascontiguousarray(names.astype("<i8").view(np.uint8).reshape(-1, 8)[:, NAME_BYTES]).tobytes()


def _long(short: bytes) -> np.ndarray:
    """Numbers in the order of the names that :func:`_short` was given."""
    wide = np.zeros((len(short) // NAME_BYTES.size, 8), np.uint8)
    wide[:, :NAME_BYTES.size] = np.frombuffer(short, np.uint8).reshape(-1, NAME_BYTES.size)
    return wide.view("<i8").reshape(-1)


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ratios of all names asked for. Each part's rows of the table come before its questions."""
    part, rows, known, ratios = None, [], None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        parts, is_row = np.asarray(batch.column("part")), np.asarray(batch.column("bundle").is_null())
        edges = np.flatnonzero((parts[1:] != parts[:-1]) | (is_row[1:] != is_row[:-1])) + 1
        for start, end in zip([0, *edges], [*edges, len(parts)]):
            if parts[start] != part:
                part, rows, known = parts[start], [], None
            run = batch.slice(start, end - start)
            if is_row[start]:
                rows.append((np.asarray(run.column("name")), np.asarray(run.column("ratio"))))
                continue
            if known is None:
                names, ratios = (np.concatenate([r[i] for r in rows] or [np.zeros(0, t)]) for i, t in enumerate((np.int64, np.float32)))
                known = _long(_short(names))
                order = np.argsort(known)
                # A last row that no name equals.
                known, ratios = np.append(known[order], -1), np.append(ratios[order], np.float32(0))
            found = []
            for short in run.column("names"):
                names = _long(short.as_py())
                at = np.searchsorted(known[:-1], names)
                found.append(np.where(known[at] == names, ratios[at], 0).astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([run.column("bundle"), run.column("part"), pa.array(found, pa.binary())],
                                             names=["bundle", "part", "ratios"])


def evidence(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text, from the values of its distinct words: their mean, those of the most telling ones, and the sum of what speaks for toxic."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    values = values[np.lexsort((-values, rows))]
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    add = lambda v: np.bincount(rows, v, len(sizes))
    some = np.maximum(sizes, 1)
    return np.stack([add(values) / some, *(add(values * (place < n)) / n for n in TELLING),
                     add(np.maximum(values, 0)) / np.sqrt(some)], axis=1)


def _weighed(marks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                words = _listed(row.column("words")[0].as_py())
                sizes = np.frombuffer(row.column("sizes")[0].as_py(), "<u4").astype(np.int64)
                which = unsqueezed(row.column("which")[0].as_py(), sizes.sum())
                word, names, _ = beginnings(words)
                # The answers of all parts in a row are in the order of the names asked for.
                found = sorted(row.column("found")[0].as_py() or [], key=lambda part: part["part"])
                ratios = np.append(np.frombuffer(b"".join(part["ratios"] for part in found), "<f4"), np.float32(0))
                asked = _asked(names, marks)
                at = np.searchsorted(asked, names)
                values = np.bincount(word, np.where(np.append(asked, 0)[at] == names, ratios[at], 0), len(words))
                columns = evidence(values[which], sizes)
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids").flatten(), pa.array(list(columns), pa.list_(pa.float64()))], names=["doc_id", "evidence"])

    return run


def weighed_texts(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """doc_id and evidence of each row of ``docs`` (doc_id, text), by a table of name and ratio."""
    marks = marks_of(ratios, "name")
    # Both the questions and the last join read this one shuffle.
    bundles = docs.select("doc_id", "text").mapInArrow(
        _bundled, "bundle long, doc_ids array<long>, words binary, which binary, sizes binary").repartition("bundle")
    questions = bundles.mapInArrow(_questions(marks), "part int, bundle long, names binary")
    table = ratios.select(F.shiftright("name", PART_SHIFT).cast("int").alias("part"), "name", "ratio")
    found = (table.unionByName(questions, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", "bundle")
             .mapInArrow(_answers, "bundle long, part int, ratios binary")
             .groupBy("bundle").agg(F.collect_list(F.struct("part", "ratios")).alias("found")))
    return bundles.join(found, "bundle", "left").mapInArrow(_weighed(marks), "doc_id long, evidence array<double>")


def weigh(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression, by Newton steps with a small penalty."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.c_[(features - mean) / spread, np.ones(len(features))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)),
                             x.T @ (p - labels) + 0.1 * w)
    return w[:-1] / spread, float(w[-1] - (w[:-1] / spread) @ mean)


def learn(docs: DataFrame, labels: DataFrame, text: str = "text") -> tuple[DataFrame, np.ndarray, float]:
    """Log ratios from all training texts, and the weights of the evidence.

    The weights are found on a bounded sample; each sampled text is judged by the counts of the half
    of the documents that it isn't in, as a new text would be.
    """
    ratios = log_ratios(docs, labels, text)
    rows = sample(docs, labels, "toxic", ROWS_A_LABEL, text)
    every = ratios.select("name", F.col("all").alias("ratio")).where("ratio != 0")
    if len({r.label for r in rows}) < 2:
        return every, np.zeros(2 + len(TELLING)), -2.0
    label, features, known = {r.doc_id: r.label for r in rows}, [], []
    for part in (0, 1):
        own = [(r.doc_id, r.text) for r in rows if r.half == part]
        if own:
            other = ratios.select("name", F.col(f"half{1 - part}").alias("ratio")).where("ratio != 0")
            for r in weighed_texts(docs.sparkSession.createDataFrame(own, "doc_id long, text string"), other).collect():
                features.append(r.evidence)
                known.append(label[r.doc_id])
    return every, *weigh(np.array(features), np.array(known))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                    text: str = "text") -> DataFrame:
    """Every document's doc_id, held_out (never learnt from), score and predicted (1 from ``threshold`` on).

    A null text is scored as an empty one; repeated rows get equal scores; null labels are ignored,
    and a document labelled both ways counts as toxic; without labels of both kinds every score is
    the same low one; no rows give no rows; other columns are ignored.
    """
    ratios, weights, offset = learn(docs, labels, text)
    found = weighed_texts(docs.select("doc_id", filled(docs, text).alias("text")), ratios)
    total = sum((F.col("evidence")[i] * float(w) for i, w in enumerate(weights)), F.lit(offset))
    return found.select("doc_id", held_out().alias("held_out"), (1 / (1 + F.exp(-total))).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
