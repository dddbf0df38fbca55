"""Exact nearest vectors by inner product, ruling candidates out by segment statistics first.

A vector is cut into equal segments. From the segments' means and deviations follows a lower
bound of the distance between two vectors, and so an upper bound of their inner product. The
bounds are computed for one segment, then for more and shorter ones. For each query, candidates that
cannot reach its best scores so far drop out, and exact products are computed for the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048
SEGMENTS = (1, 4, 16, 32)
# Blocks of queries whose best scores a task remembers; forgetting some costs time, not results.
REMEMBERED = 64
NO_SCORE = -(2**63)


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations by segment; the product of two such rows bounds the vectors' own."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = np.stack([part.mean(axis=1) for part in parts], axis=1)
    spreads = np.stack([np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1)) for part, mean in zip(parts, means.T)], axis=1)
    return np.concatenate([means * np.sqrt([part.shape[1] for part in parts]), spreads], axis=1)


def products(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors; what exceeds a long becomes the nearest long."""
    if queries.size and others.size and np.abs(queries).max() * np.abs(others).max() * queries.shape[1] < 2**53:
        return (queries @ others.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(queries).reshape(queries.shape) @ whole(others).reshape(others.shape).T if queries.size and others.size else np.zeros((len(queries), len(others)))
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def candidates(query: np.ndarray, query_statistics, vectors: np.ndarray, vector_statistics, rows: np.ndarray, slack: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those ``rows`` that can reach the query's ``best`` scores, with their exact scores, and the new best.

    Coarse bounds drop rows first. What is left is taken in order of the finest bound, so that the best
    scores soon rule out the rest.
    """
    bound = np.full(len(rows), np.inf)
    for own, others in zip(query_statistics, vector_statistics):
        rows = rows[~(bound < best[0])]
        bound = others[rows] @ own + slack[rows]
        bound[np.isnan(bound)] = np.inf  # such vectors are too large to rule out
    order = np.argsort(-bound)
    rows, bound, scores, done, step = rows[order], bound[order], [], 0, 8 * len(best)
    while done < len(rows) and not bound[done] < best[0]:
        scores.append(products(query[None], vectors[rows[done : done + step]])[0])
        best = np.sort(np.concatenate([best, scores[-1]]))[-len(best) :]
        done, step = done + step, 2 * step
    return rows[:done], np.concatenate([np.zeros(0, np.int64), *scores]), best


def best_of_block(query_ids, queries, ids, vectors, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, id and score of every vector of a block that is among its query's best so far, ties included.

    ``best`` holds each query's best scores of earlier blocks in ascending order, and is brought up to date.
    """
    found = []
    with np.errstate(over="ignore", invalid="ignore"):
        of_queries, of_vectors = ([statistics(side, segments) for segments in SEGMENTS] for side in (queries, vectors))
        lengths = 1e-9 * np.sqrt((vectors**2).sum(axis=1))
        for row, query in enumerate(queries):
            rows, slack = np.flatnonzero(ids != query_ids[row]), lengths * np.sqrt((query**2).sum()) + 1e-6
            rows, scores, best[row] = candidates(query, [level[row] for level in of_queries], vectors, of_vectors, rows, slack, best[row])
            good = scores >= best[row, 0]
            found.append((np.full(good.sum(), row), ids[rows][good], scores[good]))
    return tuple(np.concatenate(column) for column in zip(*found))


def search(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, over all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. Components
    become whole numbers, ``floor(scale * x)``. Ties go to the smaller id. Vectors that are null, or
    hold a null or a component that is not finite, take no part, nor do rows without an id;
    vectors are compared with those of their own length; rows of the same id count as one vector's.
    Returns ``query_id, rank, vec_id, score``, with fewer ranks where there are fewer vectors.

    Queries and vectors are packed into blocks, and each block of queries meets each block of
    vectors, so that neither side has to fit into a task.
    """

    def pack(batches):
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("embedding")))
            lists = batch.column("embedding")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            good = np.bincount(row, ~np.isfinite(flat), len(sizes)) == 0
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[good]).tolist():
                own = np.flatnonzero(good & (sizes == size))
                table = np.floor(flat[np.isin(row, own)] * scale).reshape(len(own), size)
                for start in range(0, len(own), BLOCK):
                    some = slice(start, start + BLOCK)
                    yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "ids": [ids[own[some]].astype("<i8").tobytes()], "vectors": [table[some].tobytes()]})

    def compare(batches):
        known: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for query_size, query_ids, queries, size, ids, others in zip(*(column.to_pylist() for column in batch.columns)):
                if size == query_size and size:
                    if (query_size, query_ids) not in known and len(known) >= REMEMBERED:
                        known.clear()
                    best = known.setdefault((query_size, query_ids), np.full((len(query_ids) // 8, k), NO_SCORE))
                    query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                    row, found, scores = best_of_block(query_ids, np.frombuffer(queries).reshape(-1, size), ids, np.frombuffer(others).reshape(-1, size), best)
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull())
    blocks = rows.mapInArrow(pack, "size int, ids binary, vectors binary")
    queries = rows.where(is_query).mapInArrow(pack, "size int, ids binary, vectors binary").toDF("query_size", "query_ids", "queries")
    found = queries.crossJoin(blocks).mapInArrow(compare, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
