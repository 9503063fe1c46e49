"""Exact nearest neighbours by inner product, as a block matrix join.

Queries and candidates are packed into blocks and meet in a grid of cells. In a cell, one product of
8-bit values bounds every inner product from both sides; only pairs whose upper bound reaches the
k-th best lower bound are computed again in double precision. Each task keeps one small heap per
query, and the heaps are merged by a ranked window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of candidates.
QUERY_ROWS, CANDIDATE_ROWS = 512, 8192
#: Candidate blocks that share a cell.
BLOCKS_A_CELL = 8


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, not all of them zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _blocks(rows_a_block: int):
    """Pack rows into blocks: dimension, ids and float32 vectors as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(width, rows):
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([np.array([r[0] for r in rows], np.int64).tobytes()]),
                 pa.array([np.array([r[1] for r in rows], np.float64).tobytes()])], names=["width", "ids", "matrix"])

        for batch in batches:
            for key, vector in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
                rows = waiting.setdefault(len(vector), [])
                rows.append((key, vector))
                if len(rows) == rows_a_block:
                    yield block(len(vector), waiting.pop(len(vector)))
        for width, rows in waiting.items():
            yield block(width, rows)

    return run


def quantised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, scale, length of the rounding error and length of each row."""
    scale = np.abs(matrix).max(axis=1) / 127
    values = np.rint(matrix / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(matrix - values * scale[:, None], axis=1)
    return values, scale, error, np.linalg.norm(matrix, axis=1)


def best(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
         k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its ``k`` best candidates but itself, best first."""
    q, q_scale, q_error, q_norm = quantised(queries)
    c, c_scale, c_error, c_norm = quantised(candidates)
    # float32 holds these sums of products of 8-bit values exactly up to a thousand dimensions.
    kind = np.float32 if q.shape[1] <= 1000 else np.float64
    near = (q.astype(kind) @ c.astype(kind).T) * q_scale[:, None].astype(np.float64) * c_scale
    slack = (q_error[:, None] * c_norm + (q_norm + q_error)[:, None] * c_error) * (1 + 1e-9) + 1e-12 * (
        q_norm[:, None] * c_norm)
    near[query_ids[:, None] == ids] = -np.inf
    low = near - slack
    place = max(0, low.shape[1] - k)
    floor = np.partition(low, place, axis=1)[:, place]
    for i, vector in enumerate(queries):
        kept = np.flatnonzero((near[i] + slack[i] >= floor[i]) & (near[i] > -np.inf))
        scores = (candidates[kept] * vector).sum(axis=1)
        order = np.lexsort((ids[kept], -scores))[:k]
        yield ids[kept][order], scores[order]


def _search(k: int):
    """Best candidates of each query over all block pairs of a cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, heaps = None, {}

        def out():
            made = [(q, i, s) for q, (found, scores) in heaps.items() for i, s in zip(found, scores)]
            columns = list(zip(*made)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                               pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

        for batch in batches:
            for query_cell, width, query_ids, query_matrix, ids, matrix in zip(*(c.to_pylist() for c in batch.columns)):
                if query_cell != cell:
                    if heaps:
                        yield out()
                    cell, heaps = query_cell, {}
                keys, own = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                found = best(np.frombuffer(query_matrix, np.float64).reshape(-1, width), own,
                             np.frombuffer(matrix, np.float64).reshape(-1, width), keys, k)
                for query, (new, scores) in zip(own.tolist(), found):
                    if query in heaps:
                        new = np.concatenate([heaps[query][0], new])
                        scores = np.concatenate([heaps[query][1], scores])
                        order = np.lexsort((new, -scores))[:k]
                        new, scores = new[order], scores[order]
                    heaps[query] = (new, scores)
        if heaps:
            yield out()

    return run


def nearest(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each row for which the column ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision, best
    first and ties to the smaller id. With fewer than ``k`` other rows, all are returned.

    Vectors that are null or zero, or that hold null or non-finite components, take no part, nor do
    null ids. Vectors meet only those of their own length. Rows with an id that a query has are never
    its neighbours; no rows give no rows; other columns are ignored.
    """
    rows = _usable(vectors.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")))
    # Of equal vectors, only the first k + 1 ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    useful = rows.drop("asks").distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    schema = "width int, ids binary, matrix binary"
    asked = rows.where("asks").select("id", "vector").dropDuplicates(["id"])
    candidate_blocks = useful.select("id", "vector").mapInArrow(_blocks(CANDIDATE_ROWS), schema)
    query_blocks = asked.mapInArrow(_blocks(QUERY_ROWS), schema)
    n = vectors.count()
    columns = max(1, round(n / (CANDIDATE_ROWS * BLOCKS_A_CELL)))
    lines = max(1, round(n / (QUERY_ROWS * 256)))
    spread = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts))
    queries = query_blocks.select(
        F.col("width"), F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"),
        spread("ids", lines).alias("line"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"))
    candidates = candidate_blocks.select(
        "width", "ids", "matrix", spread("ids", columns).alias("column"),
        F.explode(F.sequence(F.lit(0), F.lit(lines - 1))).alias("line"))
    pairs = candidates.join(queries, ["width", "line", "column"]).select(
        F.concat_ws("-", "line", "column", "width").alias("cell"), "width", "query_ids", "query_matrix", "ids", "matrix")
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
