"""A minimal perfect hash: distinct keys get the slots from 0 on, one each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridcover.llm.texts import RangeHash, mixed, string_parts


def key_names(keys: pa.Array) -> np.ndarray:
    """Two independent 64-bit hashes of each text, as two rows."""
    data, ends = string_parts(keys)
    data = np.frombuffer(data, np.uint8)
    return np.stack([RangeHash(data, seed)(ends[:-1], ends[1:]) for seed in (1, 2)])


class PerfectHash:
    """Slots for keys that are named by :func:`key_names`.

    Each level has twice as many bits as keys are left. A key that falls on a bit alone sets it; the
    others go on to the next level. A key's slot is the number of bits that are set before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        ones = np.bitwise_count(words).astype(np.int64)
        self._before = np.cumsum(ones) - ones

    @classmethod
    def of(cls, names: np.ndarray) -> PerfectHash:
        """The hash of distinct keys."""
        sizes, words = [], [np.zeros(0, np.uint64)]
        while names.shape[1]:
            size = -(-names.shape[1] // 32) * 64
            at = cls._bit(names, len(sizes), size)
            hits = np.bincount(at, minlength=size)
            words.append(np.packbits(hits == 1, bitorder="little").view(np.uint64))
            sizes.append(size)
            names = names[:, hits[at] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate(words))

    @staticmethod
    def _bit(names: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(names[0] + np.uint64(level) * names[1]) % np.uint64(size)).astype(np.int64)

    def slots(self, names: np.ndarray) -> np.ndarray:
        """Each key's slot. A key that isn't in the hash gets -1 or the slot of another one."""
        out, left, first = np.full(names.shape[1], -1), np.arange(names.shape[1]), 0
        for level, size in enumerate(self.sizes):
            at = self._bit(names[:, left], level, size)
            word, bit = first + (at >> 6), np.uint64(1) << (at & 63).astype(np.uint64)
            set_ = (self.words[word] & bit) != 0
            word, bit = word[set_], bit[set_]
            out[left[set_]] = self._before[word] + np.bitwise_count(self.words[word] & (bit - np.uint64(1)))
            left, first = left[~set_], first + size // 64
        return out
