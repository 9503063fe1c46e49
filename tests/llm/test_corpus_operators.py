"""Every operator on small odd rows, against a direct computation or an exact round trip."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridcover.llm import (fingerprints, mixing, near_copies, neighbours, packing, repeated_passages, secret_scan,
                           token_counts)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_word_ids_equal_the_librarys_for_odd_characters():
    path = vocabulary("word_bpe_49k.json")
    draw = random.Random(5)
    # Random texts made up for the test: cases, marks, white space and control characters side by side.
    kinds = "abcXYZ's'll 're\t\n \u3000.,!?>09\u00e9\u0130\u0152\u03a3\u03c3\x01\x02\u4e2d\u00d7\u00aa\u00bd\x0b\x85\xa0"
    texts = ["".join(draw.choices(kinds, k=draw.randint(0, 50))) for _ in range(3000)]
    texts += ["I'LL <|endoftext|>x <|ENDOFTEXT|>", "a" * 5000, "e\u0301. "]
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    library = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for at in range(0, len(texts), 20):
        ids, counts = encoder.ids(pa.array(texts[at:at + 20]))
        want = [i for x in library[at:at + 20] for i in [*x.ids, packing.END_ID]]
        assert ids.tolist() == want
        assert counts.tolist() == [len(x.ids) + 1 for x in library[at:at + 20]]


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, 3)
    along = grid[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_unpatterned_strings_count_only_where_few_own_them(spark):
    # Both strings are made up for this test.
    copied, own = "Zx9Kq2Lm8Np4Rt6Vw1Yb3Cd5", "Qa1Ws2Ed3Rf4Tg5Yh6Uj7Ik8"
    docs = spark.createDataFrame([(i, f"see {copied} here", f"s{i}") for i in range(4)] + [(9, f"use {own}", "s0")],
                                 "doc_id long, text string, source string")
    spans = dict(rows(secret_scan.secret_spans(docs), "doc_id", "spans"))
    assert spans == {0: "", 1: "", 2: "", 3: "", 9: "mixed:4:28"}
    assert dict(rows(secret_scan.redact(docs), "doc_id", "text"))[9] == "use " + secret_scan.MASK


def test_few_texts_without_likely_copies_are_shuffled(spark, monkeypatch):
    passed, possible = [], near_copies._possible
    monkeypatch.setattr(near_copies, "_possible", lambda *a: passed.append(possible(*a)) or passed[-1])
    texts = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(500)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7] + " end", texts[9] + " end"])), "doc_id long, text string")
    found = near_copies.near_copies(docs)
    assert [tuple(r) for r in found.where("not kept").select("doc_id", "component_id").orderBy("doc_id").collect()] == [(500, 7), (501, 9)]
    assert 4 <= passed[0].count() < 20


@pytest.mark.parametrize("most", [2, 3, 256])
def test_only_blocks_of_bands_that_need_several_are_stored(spark, monkeypatch, most):
    monkeypatch.setattr(near_copies, "BLOCK_NODES", most)
    # Nodes 3k and 3k + 1 are near copies, 3k + 2 is another text; all are alike by their registers.
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(1000 * (i // 3) + 500 * (i % 3 == 2) + i % 3) for i in range(6)]
    rows = [(band, i, i, 100, bytes(480), sets[i].tobytes()) for band, nodes in ((5, range(6)), (9, (0, 1))) for i in nodes]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["band", *near_copies.BLOCK])
    stored = [r for b in near_copies._packed(iter([batch])) for r in b.to_pylist() if r["band"] is not None]
    assert [(r["band"], r["block"]) for r in stored] == [(5, i) for i in range(6 // most)]

    columns = ("band long", "node long", "root long")
    apart = spark.createDataFrame([r[:3] for r in rows], ", ".join(columns))
    known = spark.createDataFrame([(i, 100, bytearray(480), bytearray(x.tobytes())) for i, x in enumerate(sets)],
                                  "node long, n long, registers binary, shingles binary")
    links = near_copies._links_apart(apart, known).collect()
    assert sorted(tuple(sorted(link)) for link in links) == [(0, 1), (3, 4)]


def test_a_chain_of_links_is_one_group(spark):
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(k, " ".join(words[15 * k:15 * k + 200])) for k in range(12)],
                                 "doc_id long, text string")
    assert rows(near_copies.near_copies(docs), "component_id") == [(0,)] * 12
    assert near_copies.one_of_each(docs).count() == 1


def test_one_of_each_group_stays_without_ids_or_with_equal_ones(spark):
    text = " ".join(f"w{i}" for i in range(100))
    other = text.replace("w", "v")
    docs = spark.createDataFrame([(None, text), (None, text + " a"), (None, text + " b"), (7, other), (7, other + " a"),
                                  (None, other + " b"), (None, ""), (8, " ")], "doc_id long, text string")
    kept = near_copies.one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text[:1]) for r in kept) == [(0, ""), (0, "w"), (7, "v"), (8, " ")]


def test_texts_alike_only_by_four_words_both_stay(spark):
    words = [f"w{i}" for i in range(100)]
    changed = ["other" if i in (20, 60, 98) else w for i, w in enumerate(words)]
    # 87 of 107 runs of four words are shared, 81 %, and 84 of 108 runs of five, 78 %.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_copies.one_of_each(docs, words=4).count() == 1
    assert near_copies.one_of_each(docs).count() == 2


def test_shares_beyond_a_source_go_to_the_others(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 1000)], "source string, size long")
    # 1815 words by weights 5, 2, 1, 5: a, b and c stop at twice their size, the rest goes to null.
    assert rows(mixing.source_targets(sized), "source", "target") == sorted(
        [("a", 20.0), ("b", 200.0), ("c", 200.0), (None, 1395.0)], key=repr)


def test_nearest_equal_a_full_scan(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 12)).round(2)
    vectors[50:90] = vectors[3]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None, *[1.0] * 11]), (1004, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.vec_id % 20 == 0, k=7).collect()
    for query in range(0, 400, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:7]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == order
    assert {r.query_id for r in found} == set(range(0, 400, 20))


def test_empty_tables_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "none"))
    none = spark.read.parquet(str(tmp_path / "none"))
    assert token_counts.token_counts(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert packing.packed(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert secret_scan.secret_spans(none).count() == 0
    assert near_copies.near_copies(none).count() == 0
    assert repeated_passages.without_repeats(none)[0].count() == 0
    assert mixing.words_taken(none).count() == 0
    assert fingerprints.compared_with_next(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest(vectors, vectors.vec_id % 20 == 0).count() == 0
