"""Held-out accuracy of the two classifiers, on texts made up from random syllables."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gridcover.llm import quality, toxicity
from gridcover.llm.sieve import CELLS, marked, marks_of


def texts(bad):
    draw = random.Random(5)
    syllables = ["the", "re", "on", "an", "ti", "er", "ou", "st", "le", "ha"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 3)))
    for i in range(900):
        label = i % 3 == 0
        words = [word() for _ in range(draw.randint(20, 200))]
        yield i, bad(words, draw) if label else " ".join(words), int(label)


def check(spark, module_scores, bad, column, spelt=str):
    rows = [(i, spelt(t), label) for i, t, label in texts(bad)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(2000, None), (2001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label if column == "toxic" else 1 - label) for i, _, label in rows]
                                   + [(2000, None)], f"doc_id long, {column} int")
    found = {r.doc_id: r for r in module_scores(docs, labels).collect()}
    truth = {i: label if column == "toxic" else 1 - label for i, _, label in rows}
    held = [r for r in found.values() if r.held_out and r.doc_id in truth]
    assert len(found) == 902 and 150 < len(held) < 300
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.95
    assert found[2000].score == pytest.approx(found[2001].score) and 0 <= found[2000].score <= 1


def test_quality_network_learns_junk(spark):
    check(spark, quality.quality_scores, lambda words, draw: " | ".join(words), "quality")


def test_toxicity_learns_insults(spark):
    def insult(words, draw):
        words[draw.randrange(len(words))] = "moron"
        return " ".join(words)

    check(spark, toxicity.toxicity_scores, insult, "toxic")


def test_without_labels_every_score_is_equal_and_low(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, "another")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r.predicted for r in toxicity.toxicity_scores(docs, labels).collect()} == {0}
    assert quality.quality_scores(docs, labels).count() == 2


def test_toxicity_learns_insults_in_other_alphabets(spark):
    cyrillic = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшжыз")

    def insult(words, draw):
        words[draw.randrange(len(words))] = "moron"
        return " ".join(words)

    check(spark, toxicity.toxicity_scores, insult, "toxic", lambda t: t.translate(cyrillic))


def test_toxicity_models_grow_with_the_texts(spark):
    def rows(count):
        docs = spark.createDataFrame([(i, f"w{i * 7919}x same w{i}") for i in range(count)], "doc_id long, text string")
        labels = spark.createDataFrame([(i, i % 2) for i in range(count)], "doc_id long, toxic int")
        return toxicity.log_ratios(docs, labels).count()

    assert rows(2000) > 3 * rows(400)


def test_words_of_scripts_without_spaces_begin_at_each_character():
    words, which, sizes = toxicity.distinct_words(pa.array(["你好吗朋友 Ab ab", "", "ab"]))
    assert [words[int(i)].as_py() for i in which[-1:]] == ["ab"] and list(sizes) == [6, 0, 1]
    assert {"你好吗朋", "好吗朋友", "友"} <= set(words.to_pylist())


def test_beginnings_are_looked_up_exactly_and_in_few_bytes():
    words = [f"w{i * 7919}" for i in range(20_000)]
    listed = "\n".join(words).encode()
    packed = len(listed).to_bytes(8, "little") + pa.compress(listed, codec="zstd", asbytes=True)
    names = np.unique(toxicity.beginnings(pa.array(words))[1])
    bundle = pa.RecordBatch.from_arrays([pa.array([5]), pa.array([packed])], names=["bundle", "words"])
    asked = [row for batch in toxicity._questions(np.full(CELLS, -1))(iter([bundle])) for row in batch.to_pylist()]
    assert sum(len(row["names"]) + 12 for row in asked) < 6 * len(names)

    known = dict(zip(names[::2].tolist(), np.arange(1, len(names), dtype=np.float32).tolist()))
    table = [{"part": n >> toxicity.PART_SHIFT, "name": n, "ratio": r} for n, r in known.items()]
    rows = sorted(table + asked, key=lambda row: (row["part"], "bundle" in row))
    schema = pa.schema([("part", pa.int32()), ("name", pa.int64()), ("ratio", pa.float32()), ("bundle", pa.int64()), ("names", pa.binary())])
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 1000], schema) for i in range(0, len(rows), 1000)]
    answers = sorted((row["part"], row["ratios"]) for batch in toxicity._answers(iter(batches)) for row in batch.to_pylist())
    assert np.frombuffer(b"".join(ratios for _, ratios in answers), "<f4").tolist() == [known.get(n, 0) for n in names.tolist()]


def test_known_hashes_are_always_marked(spark):
    hashes = toxicity.beginnings(pa.array([f"v{i}" for i in range(3000)]))[1]
    known = np.unique(hashes)
    marks = marks_of(spark.createDataFrame([(n,) for n in known.tolist()], "name long"), "name")
    assert marked(marks, known).all() and marked(marks, known + 1).mean() < 0.01
