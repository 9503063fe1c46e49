"""How far the sources of each language differ in the words they use.

A first pass counts, for every term of a language, the documents that hold it, and keeps the frequent
ones. The kept terms get slots by minimal perfect hashes, in parts of bounded size. A second pass has
a few parts at hand at a time, broadcast, and adds up every group's occurrences in dense rows of slots;
the terms stored beside each hash tell known terms from others. Groups are then compared block by
block of slots.

A group is a language and a source. Terms are runs of letters, in any script, with A to Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcover.llm.perfect_hash import PerfectHash, key_names
from gridcover.llm.texts import LETTERS, coded_terms, steps
from gridcover.session import cut_lineage

#: Documents of its language that a term must occur in to be kept.
MIN_DOCUMENTS = 30
#: Terms that are reported of each group.
TOP_TERMS = 50
#: Added to every count, and what shares are multiples of.
ADDED, SCALE_STEPS = 5, 3
#: Bytes of kept terms in one perfect hash, and in all that are broadcast at once.
PART_BYTES, BROADCAST_BYTES = 1 << 22, 1 << 26
#: Slots that are compared at once, sources whose differences one task adds up, and a task's bytes of counts.
BLOCK_SLOTS, STRIPE_SOURCES, COUNT_BYTES = 512, 1024, 1 << 27
#: Bytes of text that are counted at once.
STEP_BYTES = 1 << 23

_HASHES = "lang string, parts long, part int, sizes array<long>, words binary, terms array<string>, bytes long"
_COUNTS = "lang string, part int, block int, source string, total long, counts binary"


def _documents_of_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each language hold each term."""
    for batch in steps(batches, limit=STEP_BYTES):
        terms, which, rows = coded_terms(batch.column("text"), LETTERS)
        pairs = np.sort(rows * np.int64(len(terms)) + which)
        pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)]]
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy()[pairs // len(terms)] if len(pairs) else pairs
        found, documents = np.unique(lang * np.int64(len(terms)) + pairs % max(len(terms), 1), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(found // max(len(terms), 1))), terms.take(pa.array(found % max(len(terms), 1))),
             pa.array(documents)], names=["lang", "term", "documents"])


def part_of(names: np.ndarray, parts: np.ndarray | np.uint64) -> np.ndarray:
    """Which of its language's parts a term is in."""
    return ((names[0] >> np.uint64(20)) % parts).astype(np.int32)


def _parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = part_of(key_names(batch.column("term")), np.asarray(batch.column("parts")).astype(np.uint64))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("parts"), pa.array(part), batch.column("term")],
                                         names=["lang", "parts", "part", "term"])


def _hashed(part: pa.Table) -> pa.Table:
    """The perfect hash of one part's terms, and the terms by slot."""
    terms = part.column("term").combine_chunks()
    names = key_names(terms)
    made = PerfectHash.of(names)
    order = np.argsort(made.slots(names))
    return pa.table({**{c: part.column(c)[:1] for c in ("lang", "parts", "part")},
                     "sizes": pa.array([made.sizes]), "words": pa.array([made.words.tobytes()]),
                     "terms": pa.array([terms.take(pa.array(order)).to_pylist()], pa.list_(pa.string())),
                     "bytes": pa.array([terms.nbytes + made.words.nbytes])})


def perfect_hashes(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Perfect hashes of each language's kept terms in ``parts`` parts, with the terms by slot."""
    kept = cut_lineage(docs.select("lang", "text").mapInArrow(_documents_of_terms, "lang string, term string, documents long")
                       .groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
                       .where(F.col("documents") >= min_documents).select("lang", "term"), "kept-terms")
    parts = kept.groupBy("lang").agg((F.sum(F.octet_length("term") + 8) / PART_BYTES + 1).cast("long").alias("parts"))
    return cut_lineage(kept.join(parts, "lang").mapInArrow(_parted, "lang string, parts long, part int, term string")
                       .groupBy("lang", "part").applyInArrow(_hashed, _HASHES), "perfect-hashes")


def _recounted(shared):
    """Count each group's occurrences of the terms whose hashes are shared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = shared.value, {}, 0

        def out():
            for (lang, part, source), counts in held.items():
                blocks = np.pad(counts, (0, -len(counts) % BLOCK_SLOTS)).reshape(-1, BLOCK_SLOTS)
                totals = blocks.sum(axis=1)
                some = np.flatnonzero(totals)
                count = len(some)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * count, pa.string()), pa.array([part] * count, pa.int32()),
                     pa.array(some, pa.int32()), pa.array([source] * count, pa.string()), pa.array(totals[some], pa.int64()),
                     pa.array([blocks[i].astype("<i8").tobytes() for i in some], pa.binary())],
                    names=["lang", "part", "block", "source", "total", "counts"])
            held.clear()

        for batch in steps(batches, limit=STEP_BYTES):
            terms, which, rows = coded_terms(batch.column("text"), LETTERS)
            names = key_names(terms)
            groups = {}
            for i, group in enumerate(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())):
                groups.setdefault(group, []).append(i)
            number = np.empty(batch.num_rows, np.int64)
            for i, members in enumerate(groups.values()):
                number[members] = i
            table = np.bincount(number[rows] * len(terms) + which, minlength=len(groups) * len(terms)).reshape(len(groups), -1)
            for lang in {lang for lang, _ in groups} & hashes.keys():
                parts, known = hashes[lang]
                in_part = part_of(names, parts)
                for part, (perfect, stored) in known.items():
                    asked = np.flatnonzero(in_part == part)
                    slots = perfect.slots(names[:, asked])
                    asked, slots = asked[slots >= 0], slots[slots >= 0]
                    same = pa.compute.equal(stored.take(pa.array(slots)), terms.take(pa.array(asked))).to_numpy(zero_copy_only=False)
                    asked, slots = asked[same], slots[same]
                    for i, (own, source) in enumerate(groups):
                        if own != lang or not table[i, asked].any():
                            continue
                        key = (lang, part, source)
                        if key not in held:
                            held[key] = np.zeros(len(stored), np.int64)
                            size += held[key].nbytes
                        held[key][slots] += table[i, asked]
            if size > COUNT_BYTES:
                yield from out()
                size = 0
        yield from out()

    return run


def _passes(hashes: DataFrame) -> Iterator[list]:
    """The hashes in groups of at most ``BROADCAST_BYTES``, or of one hash."""
    group, size = [], 0
    for row in hashes.select("lang", "part", "bytes").collect():
        if group and size + row.bytes > BROADCAST_BYTES:
            yield group
            group, size = [], 0
        group.append((row.lang, row.part))
        size += row.bytes
    if group:
        yield group


def group_counts(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Occurrences of kept terms by group and block of slots: lang, part, block, source, total and counts.

    The texts are read once for every ``BROADCAST_BYTES`` of kept terms.
    """
    spark, found = docs.sparkSession, None
    for group in _passes(hashes):
        at_hand = {}
        chosen = F.broadcast(spark.createDataFrame(group, "lang string, part int"))
        for row in hashes.join(chosen, ["lang", "part"]).collect():
            _, own = at_hand.setdefault(row.lang, (np.uint64(row.parts), {}))
            own[row.part] = (
                PerfectHash(np.array(row.sizes, np.int64), np.frombuffer(row.words, np.uint64)), pa.array(row.terms, pa.string()))
        shared = spark.sparkContext.broadcast(at_hand)
        counted = cut_lineage(docs.mapInArrow(_recounted(shared), _COUNTS), "group-counts")
        shared.destroy()
        found = counted if found is None else found.unionByName(counted)
    return spark.createDataFrame([], _COUNTS) if found is None else found


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / totals), exact for totals below 9 * 10**15."""
    out, rest = counts // totals, counts % totals
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        out, rest = out * 1000 + rest // totals, rest % totals
    return out + 1


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences between groups, summed over this task's blocks, and their most telling terms.

    Each block's first row names its terms and all groups of its language; the others hold counts.
    """
    def block(head, counts):
        nonlocal differences, telling
        if differences is None:
            differences, telling = np.zeros((min(STRIPE_SOURCES, len(sources) - first), len(sources)), np.int64), {}
        terms, own = head["terms"] or [], slice(first, first + STRIPE_SOURCES)
        if not terms:
            return
        counts = counts[:, :len(terms)]
        kinds = head["kinds"]
        p = shares(counts + ADDED, (np.array([g["n"] for g in head["groups"]]) + ADDED * kinds)[:, None])
        q = shares(counts.sum(axis=0) + ADDED, np.int64(sum(g["n"] for g in head["groups"]) + ADDED * kinds))
        for i, row in enumerate(p[own]):
            differences[i] += np.abs(row - p).sum(axis=1)
            more = np.flatnonzero((counts[first + i] > 0) & (row > q))
            if len(more):
                found = telling.get(i, []) + [(int(q[t] - row[t]), terms[t].encode()) for t in more]
                telling[i] = sorted(found)[:TOP_TERMS]

    def out():
        count = len(sources)
        for i, row in enumerate(differences):
            others = [j for j in range(count) if j != first + i]
            items = [sources[j] for j in others] + [t.decode() for _, t in telling.get(i, [])]
            values = [int(row[j]) for j in others] + [-v for v, _ in telling.get(i, [])]
            part = ["pair"] * len(others) + ["term"] * (len(items) - len(others))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(items), pa.string()), pa.array([sources[first + i]] * len(items), pa.string()),
                 pa.array(part, pa.string()), pa.array(items, pa.string()), pa.array(values, pa.int64())],
                names=["lang", "source", "part", "item", "value"])

    lang = stripe = head = counts = differences = telling = None
    first, sources, place = 0, [], {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["groups"] is None:
                counts[place[row["source"]]] += np.frombuffer(row["counts"], "<i8")
                continue
            if head:
                block(head, counts)
            if (row["lang"], row["stripe"]) != (lang, stripe):
                if head:
                    yield from out()
                lang, stripe, differences = row["lang"], row["stripe"], None
                first = stripe * STRIPE_SOURCES
                sources = [g["source"] for g in row["groups"]]
                place = {s: i for i, s in enumerate(sources)}
            head, counts = row, np.zeros((len(sources), BLOCK_SLOTS), np.int64)
    if head:
        block(head, counts)
        yield from out()


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, text: str = "text") -> DataFrame:
    """Rows of lang, source, part, item, value and rank (from 1 by falling value, then by item).

    A term's share in a group is ``1 + floor(10**9 * (count + 5) / (N + 5 * V))``, with V kept terms of
    the language and N occurrences of them in the group. Part ``pair`` has every other source of the
    language, valued by the sum of the differences of all shares. Part ``term`` has at most ``TOP_TERMS``
    terms of the group whose share is above that in the whole language, valued by the difference.

    Null texts, languages and sources are read as empty ones. A group without terms is compared like any
    other; a language without kept terms has differences of 0; repeated rows count each time. No rows
    give no rows; other columns are ignored.
    """
    filled = lambda name: F.coalesce(docs[name].cast("string"), F.lit(""))
    rows = docs.select(filled("lang").alias("lang"), filled("source").alias("source"), filled(text).alias("text"))
    hashes = perfect_hashes(rows, min_documents)
    counts = group_counts(rows, hashes)
    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("n"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("groups")))
    kinds = hashes.groupBy("lang").agg(F.sum(F.size("terms")).cast("long").alias("kinds"))
    langs = cut_lineage(groups.join(kinds, "lang", "left").withColumn("stripe", F.explode(F.sequence(
        F.lit(0), F.expr(f"(size(groups) - 1) div {STRIPE_SOURCES}").cast("int")))), "languages")
    blocks = hashes.select("lang", "part", "terms", F.explode(F.sequence(
        F.lit(0), F.expr(f"(size(terms) - 1) div {BLOCK_SLOTS}").cast("int"))).alias("block")).withColumn(
        "terms", F.slice("terms", F.col("block") * BLOCK_SLOTS + 1, BLOCK_SLOTS))
    heads = langs.join(blocks, "lang", "left").select("lang", "stripe", "part", "block", "groups", "kinds", "terms",
                                                      F.lit(None).cast("string").alias("source"), F.lit(None).cast("binary").alias("counts"))
    bodies = counts.join(langs.select("lang", "stripe"), "lang").select("lang", "stripe", "part", "block", "source", "counts")
    found = (heads.unionByName(bodies, allowMissingColumns=True).repartition("lang", "stripe", "part", "block")
             .sortWithinPartitions("lang", "stripe", "part", "block", F.col("source").asc_nulls_first())
             .mapInArrow(_compared, "lang string, source string, part string, item string, value long"))
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (summed.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))
