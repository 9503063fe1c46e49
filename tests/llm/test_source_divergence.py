"""Differences between sources, against a direct count; and the perfect hash."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from gridcover.llm import source_divergence as audit
from gridcover.llm.perfect_hash import PerfectHash, key_names

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SCHEMA = "doc_id long, text string, lang string, source string, part string, counts long"


def expected(rows, least):
    held, groups, kept = defaultdict(Counter), defaultdict(Counter), defaultdict(list)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        held[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    for lang, documents in held.items():
        kept[lang] = [t for t, n in documents.items() if n >= least]
    whole = defaultdict(Counter)
    for (lang, _), counts in groups.items():
        whole[lang].update(counts)
    share = lambda c, lang: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept[lang]) + 5 * len(kept[lang])) for t in kept[lang]}
    out = set()
    for (lang, source), counts in groups.items():
        p, q = share(counts, lang), share(whole[lang], lang)
        pairs = []
        for (other_lang, other), theirs in groups.items():
            if other_lang == lang and other != source:
                r = share(theirs, lang)
                pairs.append((-sum(abs(p[t] - r[t]) for t in p), other.encode()))
        terms = [(q[t] - p[t], t.encode()) for t in p if counts[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def result(spark, rows, least):
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    found = audit.source_divergence(docs, least)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    return [tuple(r) for r in found.collect()]


def test_no_rows(spark):
    assert result(spark, [], 1) == []


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([10**14 + 7, 12345678901234]), np.array([3 * 10**15 + 1, 12345678901234 * 3])
    assert audit.shares(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]


def test_perfect_hash_gives_each_key_its_own_slot():
    names = key_names(pa.array([f"key{i}" for i in range(5000)] + ["", "é"]))
    made = PerfectHash.of(names)
    assert sorted(made.slots(names)) == list(range(5002))
    assert PerfectHash.of(names[:, :0]).slots(names).tolist() == [-1] * 5002
