"""Ranked search, against a score of every document for every item."""

import math
import re

import numpy as np

from gridcover.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def made_up():
    draw = np.random.default_rng(8)
    words = [f"w{i}" for i in range(60)] + ["É", "straße", "don't", "a-b"]
    texts = [" ".join(draw.choice(words, draw.integers(0, 50))) for _ in range(150)]
    return list(enumerate(texts)), [(i, " ".join(draw.choice(words, 12))) for i in range(20)]


def test_lengths_are_exact_beyond_64_bits():
    sizes = np.array([10**7, 3])
    assert ranked_search.length_share(sizes, 10**12, 7 * 10**14).tolist() == [25 + 75 * int(s) * 10**12 // (7 * 10**14) for s in sizes]
