"""Near copies by HyperMinHash: groups of texts that share most of their word shingles.

A text is the set of its runs of a few words, five unless told otherwise. For each of many hash functions, a 16-bit register keeps
how many zeros the least hash starts with and the ten bits after them. Registers are compared in
bands; texts that agree in a band are candidates. An estimate from all registers, corrected for
chance collisions, drops poor candidates, and the full sets decide the rest.

Texts with equal sets are one node from the start. In each band, nodes are first held against one
centre, so a large group costs one comparison a node; only nodes that share a band and are still in
different groups are then compared with each other, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.llm.components import components
from gridcover.llm.sieve import sieve, sifted
from gridcover.llm.texts import RangeHash, filled, mixed, random_table, steps
from gridcover.session import cut_lineage

SHINGLE_WORDS = 5
#: Two texts are linked from this percentage of shared shingles on.
PERCENT = 80
#: At a similarity of 0.8, a pair shares no band once in 190,000 times.
BANDS, BAND_REGISTERS = 40, 6
MANTISSA_BITS = 10
#: Most nodes of a block, and bytes of shingles from which it is full.
BLOCK_NODES, BLOCK_BYTES = 256, 1 << 22
#: What a block holds of each of its nodes.
BLOCK = ("node", "root", "n", "registers", "shingles")
#: Estimates this far below the limit are five standard errors off.
ESTIMATE_SLACK = 0.13


def shingles(texts: list[str], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of ``words`` words.

    Words are runs of anything but ASCII white space, with A to Z in lower case. A text of fewer
    words is one run; a text without words has none.
    """
    raw = b"".join(t.encode() + b" " for t in texts)
    data = np.frombuffer(raw, np.uint8)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    hashes = RangeHash(data)(start, end)
    sizes = np.array([len(t.encode()) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(start, np.cumsum(sizes))])
    factors = random_table(words, 21) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i, factor in enumerate(factors):
        runs += hashes[i:i + len(runs)] * factor
    runs = mixed(runs)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            out.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            short = (hashes[a:b] * factors[:b - a]).sum(keepdims=True, dtype=np.uint64)
            out.append(mixed(short + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of non-empty sets, one row each."""
    joined = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    out = np.empty((len(sets), BANDS * BAND_REGISTERS), np.uint16)
    for i, factor in enumerate(random_table(BANDS * BAND_REGISTERS, 31) | np.uint64(1)):
        least = np.minimum.reduceat(joined * factor, first) >> np.uint64(11)
        length = np.frexp(least.astype(np.float64))[1]
        rest = least >> np.maximum(length - 1 - MANTISSA_BITS, 0).astype(np.uint64) & np.uint64((1 << MANTISSA_BITS) - 1)
        out[:, i] = (53 - length).astype(np.uint16) << MANTISSA_BITS | rest.astype(np.uint16)
    return out


def estimated(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Similarity of sets of sizes ``n_a`` and ``n_b`` by their registers, without chance collisions."""
    chance = 0.72 / (1 << MANTISSA_BITS) * n_a * n_b / (n_a + n_b) ** 2.0
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        sets = shingles(batch.column("text").to_pylist(), words)
        sizes = np.array([len(s) for s in sets])
        rows = np.flatnonzero(sizes)
        marks = [b""] * len(sets)
        if len(rows):
            for i, row in zip(rows, registers([sets[i] for i in rows])):
                marks[i] = row.tobytes()
        # Two sums over the set name it, whatever the order of its shingles.
        names = [[int(mixed(s ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for seed in (1, 2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
             pa.array(names[0], pa.int64()), pa.array(names[1], pa.int64()), pa.array(marks, pa.binary())],
            names=["row", "doc_id", "text_hash", "n_shingles", "set_a", "set_b", "registers"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = (random_table(BAND_REGISTERS, 41) | np.uint64(1))
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            marks = np.frombuffer(b"".join(part.column("registers").to_pylist()), np.uint16)
            marks = marks.reshape(part.num_rows, BANDS, BAND_REGISTERS).astype(np.uint64) + np.uint64(1)
            keys = mixed((mixed(marks) * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).astype(np.int64)), pa.array(np.repeat(np.asarray(part.column("node")), BANDS))],
                names=["band", "node"])


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        sets = shingles(batch.column("text").to_pylist(), words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("registers"), pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["node", "registers", "shingles"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share at least ``PERCENT`` of all their shingles."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= PERCENT * (len(both) - shared)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for a, b, x, y in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "shingles_a", "shingles_b"))):
            if similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)):
                kept.append((a, b))
        columns = list(zip(*kept)) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                    for c in ("registers_a", "registers_b"))
            sizes = [np.asarray(batch.column(c), np.float64) for c in ("n_a", "n_b")]
            kept = pa.array(estimated(a, b, *sizes) >= PERCENT / 100 - ESTIMATE_SLACK)
            yield batch.select(["a", "b"]).filter(kept)


def _links_between(one: tuple, other: tuple | None = None) -> list[tuple[int, int]]:
    """Links between the nodes of two blocks, or within one, that are still in different groups."""
    (node_a, root_a, n_a, marks_a, sets_a), (node_b, root_b, n_b, marks_b, sets_b) = (
        (*(np.frombuffer(x, np.int64) for x in block[:3]), np.frombuffer(block[3], np.uint16).reshape(len(block[0]) // 8, -1),
         np.split(np.frombuffer(block[4], np.uint64), np.cumsum(np.frombuffer(block[2], np.int64))[:-1]))
        for block in (one, other or one))
    kept = []
    for k, own in enumerate(marks_a):
        near = estimated(own[None], marks_b, n_a[k], n_b) >= PERCENT / 100 - ESTIMATE_SLACK
        sized = np.minimum(n_a[k], n_b) * 100 >= np.maximum(n_a[k], n_b) * PERCENT
        for j in np.flatnonzero(near & sized & (root_a[k] != root_b)):
            if (other or k < j) and similar(sets_a[k], sets_b[j]):
                kept.append((int(node_a[k]), int(node_b[j])))
    return kept


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the rows of each band, which arrive together, into blocks, and link the nodes within each.

    Returned are the links (a, b) and those blocks that have others of their band to be compared with.
    """
    band, number, held, size = None, 0, [], 0

    def block(alone: bool):
        node, root, n, marks, sets = zip(*held)
        packed = (*(np.array(x, np.int64).tobytes() for x in (node, root, n)), b"".join(marks), b"".join(sets))
        found = [(*link, None, None, *[None] * len(BLOCK)) for link in _links_between(packed)]
        rows = found if alone else [*found, (None, None, band, number, *packed)]
        columns = list(zip(*rows)) or [()] * (4 + len(BLOCK))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i < 4 else pa.binary()) for i, c in enumerate(columns)], names=["a", "b", "band", "block", *BLOCK])

    for batch in batches:
        for key, *row in zip(*(batch.column(c).to_pylist() for c in ("band", *BLOCK))):
            if held and (key != band or len(held) == BLOCK_NODES or size > BLOCK_BYTES):
                yield block(alone=key != band and not number)
                number, held, size = number + 1, [], 0
            if key != band:
                band, number = key, 0
            held.append(row)
            size += len(row[-1])
    if held:
        yield block(alone=not number)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the nodes of two blocks that are still in different groups."""
    for batch in batches:
        for i in range(batch.num_rows):
            one, other = (tuple(batch.column(f"{c}_{end}")[i].as_py() for c in BLOCK) for end in "ab")
            columns = list(zip(*_links_between(one, other))) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])


def _links_apart(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between nodes (band, node, root) that share a band but no root, compared block by block.

    Most bands fit one block, which is compared where it is packed; only blocks of larger bands are stored.
    """
    rows = apart.join(sets, "node").select("band", "node", "root", F.col("n").cast("long").alias("n"), "registers", "shingles")
    packed = cut_lineage(rows.repartition("band").sortWithinPartitions("band").mapInArrow(
        _packed, "a long, b long, band long, block long, " + ", ".join(f"{c} binary" for c in BLOCK)), "blocks")
    blocks = packed.where("band is not null")
    sides = [blocks.select("band", *(F.col(c).alias(f"{c}_{end}") for c in ("block", *BLOCK))) for end in "ab"]
    pairs = sides[0].join(sides[1], "band").where("block_a < block_b").drop("band")
    within = packed.where("band is null").select("a", "b")
    return cut_lineage(within.unionByName(pairs.mapInArrow(_compared, "a long, b long")).distinct(), "links")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes (a, b) whose full sets are similar enough."""
    side = lambda columns, end: sets.select(F.col("node").alias(end), *(
        F.col(c).alias(f"{n}_{end}") for c, n in columns.items()))
    marks = {"registers": "registers", "n": "n"}
    # A smaller set with less than the required share of the larger one's size can't be similar enough.
    likely = (pairs.join(side(marks, "a"), "a").join(side(marks, "b"), "b")
              .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT)
              .select("a", "b", "registers_a", "registers_b", "n_a", "n_b").mapInArrow(_likely, "a long, b long"))
    full = {"shingles": "shingles"}
    return cut_lineage(likely.join(side(full, "a"), "a").join(side(full, "b"), "b")
                       .select("a", "b", "shingles_a", "shingles_b").mapInArrow(_verified, "a long, b long"), "links")


def _possible(source: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``source`` without most of those that aren't asked for, so that few texts are shuffled."""
    return sifted(source, "text_hash", sieve(asked, "text_hash"))


def near_copies(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document's doc_id, n_shingles, component_id and kept, by shingles of ``words`` words.

    component_id is the smallest doc_id among all documents that links lead to, its own included;
    kept tells whether it is the document's own. Also returned: text_hash, to join the result to
    texts, and group, a number that all rows of one group share (null for texts without shingles).

    Null, empty and white texts have no shingles and are linked with nothing. Rows with one id and
    different texts are judged each on its own; a null id is the component only of groups without
    ids. No rows give no rows; other columns are ignored.
    """
    source = docs.select("doc_id", filled(docs, text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    rows = cut_lineage(source.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        partial(_describe, words=words), "row long, doc_id long, text_hash long, n_shingles long, set_a long, set_b long, registers binary"),
        "shingle-sets")
    same = ["set_a", "set_b", "n_shingles"]
    nodes = cut_lineage(rows.where("n_shingles > 0").groupBy(*same).agg(
        F.min("row").alias("node"), F.min("doc_id").alias("least_id"),
        F.min(F.struct("row", "doc_id", "text_hash", "registers")).alias("one")), "nodes")
    bands = nodes.select("node", "one.registers").mapInArrow(_bands, "band long, node long")
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    crowded = cut_lineage(bands.join(sizes, "band"), "bands")
    # The text that a group was copied from agrees with more others than any copy does.
    known = crowded.groupBy("node").agg(F.sum("size").alias("company"))
    centres = crowded.join(known, "node").groupBy("band").agg(F.max(F.struct("company", "node")).alias("centre"))
    shared = cut_lineage(crowded.join(centres, "band").select("band", "node", F.col("centre.node").alias("centre")), "centres")

    asked = nodes.join(shared.select("node").distinct(), "node").select(
        "node", F.col("one.doc_id").alias("doc_id"), F.col("one.text_hash").alias("text_hash"),
        F.col("one.registers").alias("registers"))
    texts = _possible(source, asked).alias("s").join(
        asked.alias("a"), F.col("s.text_hash").eqNullSafe(F.col("a.text_hash"))
        & F.col("s.doc_id").eqNullSafe(F.col("a.doc_id"))).select("node", "registers", "text")
    sets = cut_lineage(texts.mapInArrow(partial(_full_sets, words=words), "node long, registers binary, shingles binary")
                       .dropDuplicates(["node"]), "candidates").withColumn("n", F.length("shingles") / 8)

    star = shared.where("node != centre").select(
        F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct()
    links = _links(star, sets)
    roots = components(links)
    grouped = shared.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    split = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    more = _links_apart(grouped.join(split.select("band"), "band"), sets)
    final = components(links.unionByName(more)) if more.limit(1).count() else roots

    members = nodes.join(final, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = members.join(least, "root").select(*same, "component_id", F.col("root").alias("group"))
    return rows.drop("registers").join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"), "text_hash", "group")


def one_of_each(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the document with the smallest id stays.

    A row without an id stays only if its whole group has none; among equal ids, the text's hash decides.
    Documents without words stay, and a row that occurs again exactly stays once.
    """
    found = near_copies(docs, text, words)
    first = found.where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")).select("first.*")
    kept = first.select("doc_id", "text_hash").unionByName(
        found.where("group is null").select("doc_id", "text_hash").distinct()).toDF("_id", "_hash")
    hashed = docs.withColumn("_hash", F.xxhash64(filled(docs, text)))
    found = hashed.join(kept, hashed["_hash"].eqNullSafe(kept["_hash"]) & F.col("doc_id").eqNullSafe(F.col("_id")),
                        "left_semi")
    return found.dropDuplicates(["doc_id", "_hash"]).select(*docs.columns)
