"""Mix sources to target weights by a low-discrepancy schedule of equal-sized word blocks.

Every source's documents are put in a fixed shuffled order and read as one cyclic stream of words.
A golden-ratio sequence, mapped through the sources' cumulative target shares, deals out slots: at
any point of the schedule each source has had its share, give or take a few slots. A source's k-th
slot takes the k-th block of its stream. Running positions are sums within buckets plus bucket
offsets, so no task orders a whole source. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcover.llm.texts import filled
from gridcover.session import cut_lineage

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a multiple of all words, and most times that a source's words repeat.
TOTAL, REPEATS = 1.5, 2.0
#: Words in a block, and buckets that a source's shuffled order is summed in.
BLOCK_WORDS, BUCKETS = 2048, 4096
GOLDEN = 0.6180339887498949


def with_position(rows: DataFrame, group: str, bucket: str, order: list[str], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` before this one.

    Rows are ordered by ``bucket``, then ``order``; only one bucket's rows are ever sorted together.
    """
    buckets = rows.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(group, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, [group, bucket]).withColumn(name, F.col("_inside") + F.col("_before"))
            .drop("_inside", "_before"))


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per source: source, source_no, source_size and target words.

    Targets share ``TOTAL`` times all words by weight. A source whose share is above ``REPEATS``
    times its size stops there, and the rest is shared again. With the sources ordered by limit over
    weight, words left over weight left is greatest just where the limits cease to bind.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    rows = (sizes.withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", F.get(weights, (F.col("source_no") - 1) % len(WEIGHTS)))
            .withColumn("limit", F.col("source_size") * REPEATS))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * TOTAL - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (rows.withColumn("reached", left / weight_left).withColumn("level", F.max("reached").over(everything))
            .select("source", "source_no", "source_size",
                    F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: slot (its place), source_no, and block, the number of the source's slots before it."""
    spark = targets.sparkSession
    shares = Window.orderBy("source_no")
    ranges = (targets.where("target >= 1")
              .withColumn("high", F.sum("target").over(shares) / F.sum("target").over(Window.partitionBy()))
              .withColumn("low", F.coalesce(F.lag("high").over(shares), F.lit(0.0))))
    total = targets.agg(F.sum("target")).first()[0] or 0
    slots = (spark.range(int(-(-total // block_words)))
             .withColumn("point", (F.col("id") + 0.5) * GOLDEN % 1.0)
             .withColumn("cell", F.floor(F.col("point") * 1024)))
    cells = ranges.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * 1024), F.floor(F.col("high") * 1024))).alias("cell"))
    dealt = (slots.join(cells, "cell").where("point >= low and point < high")
             .select("source_no", F.col("id").alias("slot"), F.expr("id div 65536").alias("stretch"),
                     F.lit(1).alias("one")))
    ranked = with_position(dealt, "source_no", "stretch", ["slot"], "one", "block").select(
        "slot", "source_no", "block")
    # A source too small to be met by any point gets one slot at the end.
    missed = ranges.join(ranked.select("source_no").distinct(), "source_no", "left_anti")
    return ranked.unionByName(missed.select(
        (F.lit(int(-(-total // block_words))) + F.col("source_no")).alias("slot"), "source_no",
        F.lit(0).cast("long").alias("block")))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the pieces of them that the mix takes.

    First result: row, doc_id, size (words), source_size, target. Second: row, slot (place in the
    mix), first_word and words of the piece. A source's pieces add up to its target in whole words;
    no word is taken more often than ``REPEATS`` times.

    Null and empty texts have size 0 and are never taken; a null source is a source of its own,
    ordered last; repeated rows are separate documents; no rows give no rows; other columns are
    ignored. The order within a source depends only on ids and sizes, so reruns agree.
    """
    sized = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string").alias("source"),
        F.regexp_count(filled(docs, text), F.lit(WORD)).cast("long").alias("size")), "mix-sizes")
    targets = cut_lineage(source_targets(sized), "mix-targets")
    slots = schedule(targets, block_words)
    per_source = slots.groupBy("source_no").agg(F.count("*").alias("blocks"))
    known = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
    placed = with_position(
        known.where("size > 0").withColumn("key", F.xxhash64(F.lit("mix"), "doc_id"))
        .withColumn("bucket", F.pmod("key", F.lit(BUCKETS))),
        "source_no", "bucket", ["key", "doc_id", "size", "row"], "size", "begin").join(per_source, "source_no")
    words = F.floor("target")
    edge = lambda block: F.floor(block * words / F.col("blocks"))
    turns = (placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(int(REPEATS) - 1))))
             .withColumn("at", F.col("begin") + F.col("turn") * F.col("source_size"))
             .withColumn("until", F.least(F.col("at") + F.col("size"), words)).where("at < until"))
    block_of = lambda word: F.floor(word * F.col("blocks") / words)
    cut = (turns.withColumn("block", F.explode(F.sequence(
               F.greatest(block_of(F.col("at")) - 1, F.lit(0)), block_of(F.col("until")))))
           .withColumn("start", F.greatest("at", edge(F.col("block"))))
           .withColumn("words", F.least(F.col("until"), edge(F.col("block") + 1)) - F.col("start"))
           .where("words > 0 and block < blocks"))
    pieces = cut.join(slots, ["source_no", "block"]).select(
        "row", "slot", (F.col("start") - F.col("at")).alias("first_word"), "words")
    return known.select("row", "doc_id", "size", "source_size", "target"), pieces


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Each document's doc_id, size, source_size, target and taken, the words that the mix takes of it."""
    known, pieces = mix(docs, **options)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return known.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Only the document in which a source reaches its target is taken in part; it counts as taken
    whole if at least half of it is. ``docs`` is read twice and must give its rows in the same order,
    as files do.
    """
    known, pieces = mix(docs, **options)
    times = (pieces.groupBy("row").agg(F.sum("words").alias("taken")).join(known.select("row", "size"), "row")
             .select(F.col("row").alias("_row"), F.floor(F.col("taken") / F.col("size") + 0.5).cast("int").alias("_times"))
             .where("_times > 0"))
    return (docs.withColumn("_row", F.monotonically_increasing_id()).join(times, "_row")
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))
