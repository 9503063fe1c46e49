"""Leave out rows that can't match, before they are shuffled for a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of 64 bits each. The table has at most one row per cell, so its size is bounded at about 4 MB.
CELLS = 1 << 18


def _cell(key: Column) -> tuple[Column, Column]:
    mixed = F.xxhash64(key)
    return F.pmod(mixed, F.lit(CELLS)).cast("int"), F.pmod(F.shiftright(mixed, 40), F.lit(64)).cast("int")


def sieve(known: DataFrame, key: str) -> DataFrame:
    """A table of the bits that the values of ``key`` in ``known`` set."""
    cell, bit = _cell(F.col(key))
    return known.select(cell.alias("_cell"), F.expr("1L").alias("_one"), bit.alias("_bit")).groupBy("_cell").agg(
        F.bit_or(F.call_function("shiftleft", F.col("_one"), F.col("_bit"))).alias("_bits"))


def sifted(rows: DataFrame, key: str, bits: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't among the known ones; all known ones stay.

    The more values are known, the more others stay too: a join must still follow. Null keys go.
    """
    cell, bit = _cell(F.col(key))
    return (rows.where(F.col(key).isNotNull()).join(F.broadcast(bits), cell == F.col("_cell"))
            .where(F.call_function("shiftright", F.col("_bits"), bit).bitwiseAND(F.lit(1)) == 1).select(*rows.columns))


def marks_of(known: DataFrame, key: str) -> np.ndarray:
    """The bits that hashes in ``key`` set, for use with :func:`marked` inside tasks: 2 MB, however many are known."""
    place = F.col(key).bitwiseAND(F.lit(64 * CELLS - 1))
    one = F.call_function("shiftleft", F.expr("1L"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = known.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    marks = np.zeros(CELLS, np.int64)
    marks[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return marks


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be known; those that are always may."""
    place = hashes & (64 * CELLS - 1)
    return (marks[place >> 6] >> (place & 63)) & 1 == 1
