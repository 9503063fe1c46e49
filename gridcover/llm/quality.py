"""Quality of whole texts by a small byte-level convolutional network.

A text's bytes are covered by overlapping chunks of two taps of 16 bytes. Learned filters weigh the
bytes of each tap, and how far back the same four bytes occurred last; each filter keeps its
greatest response over the whole text, and the responses combine into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.llm.labelled import held_out, sample
from gridcover.llm.texts import filled, steps

#: Bytes a tap covers; a chunk is two neighbouring taps, so chunks overlap by half.
TAP = 16
FILTERS = 8
#: Input symbols: byte values, then eight classes of distance to the last same four bytes.
SYMBOLS = 256 + 8
#: Most training rows of each label; training steps, and rows of one step.
ROWS_A_LABEL, TRAINING_STEPS, STEP_ROWS = 600, 480, 32
#: Score from which a text counts as good.
THRESHOLD = 0.7


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte and distance symbols of the texts, each padded to at least two taps, and their first taps."""
    raw = [t.encode() for t in texts]
    taps = np.array([max(2, -(-len(r) // TAP)) for r in raw])
    data = np.frombuffer(b"".join(r.ljust(n * TAP, b"\0") for r, n in zip(raw, taps.tolist())), np.uint8)
    first = np.cumsum(taps) - taps
    four = data.astype(np.uint32)
    four[:-3] = four[:-3] | four[1:-2] << 8 | four[2:-1] << 16 | four[3:] << 24
    key = (four * np.uint32(2654435761) >> 16).astype(np.uint16)
    order = np.argsort(key, kind="stable").astype(np.int32)
    back = np.zeros(len(data), np.int32)
    same = key[order[1:]] == key[order[:-1]]
    back[order[1:]] = np.where(same, order[1:] - order[:-1], 0)
    inside = np.arange(len(data), dtype=np.int32) - np.repeat((first * TAP).astype(np.int32), taps * TAP)
    back[(back > inside) | (back > 127)] = 0
    classes = np.array([0, *(1 + int(np.log2(d)) for d in range(1, 128))], np.uint16)
    return data, 256 + classes[back], first


class Network:
    """Two taps of symbol weights, a threshold per filter, and the output weights."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.3, (2, SYMBOLS, FILTERS)).astype(np.float32),
                        np.zeros(FILTERS, np.float32), draw.normal(0, 0.5, FILTERS).astype(np.float32),
                        np.zeros(1, np.float32)]

    def responses(self, data, back, first) -> tuple[np.ndarray, np.ndarray]:
        """Greatest response of each filter in each text, and the tap where its chunk begins."""
        taps, shift = self.weights[:2]
        # Count of each symbol in a tap times its weight, for both taps at once.
        table = np.concatenate([taps[0], taps[1]], axis=1) / TAP
        sums = np.zeros((len(data) // TAP, 2 * FILTERS), np.float32)
        for place in range(TAP):
            sums += table.take(data[place::TAP], axis=0)
            sums += table.take(back[place::TAP], axis=0)
        chunks = sums[:-1, :FILTERS] + sums[1:, FILTERS:] + shift
        chunks = np.concatenate([chunks, np.full((1, FILTERS), -np.inf, np.float32)])
        chunks[first[1:] - 1] = -np.inf
        return np.maximum.reduceat(chunks, first, axis=0), chunks

    def logits(self, texts: list[str]) -> np.ndarray:
        top, _ = self.responses(*symbols(texts))
        return np.tanh(top) @ self.weights[2] + self.weights[3]

    def fit(self, texts: list[str], labels: np.ndarray) -> None:
        """Minimise the log loss by Adam; only the chunk a filter responds to most is corrected."""
        draw, moments = np.random.default_rng(1), [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        done = 0
        while done < TRAINING_STEPS:
            order = draw.permutation(len(texts))
            for at in range(0, len(order), STEP_ROWS):
                rows = order[at:at + STEP_ROWS]
                data, back, first = symbols([texts[i] for i in rows])
                top, chunks = self.responses(data, back, first)
                ends = np.append(first[1:], len(chunks))
                where = np.array([s + chunks[s:e].argmax(axis=0) for s, e in zip(first, ends)])
                active = np.tanh(top)
                error = 1 / (1 + np.exp(-(active @ self.weights[2] + self.weights[3]))) - labels[rows]
                error = (error / len(rows)).astype(np.float32)
                slope = error[:, None] * self.weights[2] * (1 - active ** 2)
                grads = [np.zeros_like(self.weights[0]), slope.sum(axis=0), active.T @ error, error.sum(keepdims=True)]
                for tap in (0, 1):
                    span = (where + tap)[..., None] * TAP + np.arange(TAP)
                    for source in (data, back):
                        np.add.at(grads[0][tap], (source[span], np.arange(FILTERS)[None, :, None]),
                                  np.broadcast_to(slope[..., None] / TAP, span.shape))
                done += 1
                rate = 0.03 * max(0.0, 1 - done / TRAINING_STEPS)
                for weight, grad, moment in zip(self.weights, grads, moments):
                    grad = grad + 1e-4 * weight
                    moment[0] += 0.1 * (grad - moment[0])
                    moment[1] += 0.01 * (grad ** 2 - moment[1])
                    weight -= rate * (moment[0] / (1 - 0.9 ** done)) / (
                        np.sqrt(moment[1] / (1 - 0.99 ** done)) + 1e-6)


def learn(docs: DataFrame, labels: DataFrame, text: str = "text") -> Network:
    """A network for ``labels.quality``, fitted on at most ``ROWS_A_LABEL`` documents of each label."""
    rows = sample(docs, labels, "quality", ROWS_A_LABEL, text)
    network = Network()
    if rows:
        network.fit([r.text for r in rows], np.array([r.label for r in rows], np.float32))
    return network


def with_quality(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good.

    All rows and columns stay as they are; a null text is scored as an empty one.
    """
    columns = docs.columns
    schema = docs.withColumn("_quality", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            scores = 1 / (1 + np.exp(-network.logits(texts).astype(np.float64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*columns, "_quality"])

    return docs.mapInArrow(run, schema)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   text: str = "text") -> DataFrame:
    """Every document's doc_id, held_out (never learnt from), score and predicted (1 from ``threshold`` on).

    A null text is scored as an empty one; repeated rows get equal scores; null and contradictory
    labels are ignored or count as good; without labels all scores come from the untrained network;
    no rows give no rows; other columns are ignored.
    """
    network = learn(docs, labels, text)
    scored = with_quality(docs.select("doc_id", filled(docs, text).alias("text")), network)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("_quality").alias("score"),
                         (F.col("_quality") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    scored = with_quality(docs, learn(docs, labels, text), text)
    return scored.where(F.col("_quality") >= threshold).select(*docs.columns)
