"""Exact top-k search by inner product, reading sorted component lists without random access.

Vectors are dealt into blocks. A block keeps one sorted list per component.
For a query, every list is read from its favourable end, all lists to the same
depth. What has been read bounds every score from both sides: a component not
yet read contributes at most the list's frontier and at least the list's worst
value. Reading stops once few vectors can still reach the k-th best lower
bound; only their scores are then resolved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024
FIRST_DEPTH = 1 / 8
RESULT = "query_id long, vec_id long, score long"


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Keep rows whose vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """List column of equally long vectors as a (rows, components) array of doubles."""
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks])
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _exact_scores(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; those beyond a signed 64-bit integer stay at its ends."""
    if float(np.abs(rows).max(initial=0)) * float(np.abs(query).sum()) < 2.0**53:
        return (rows @ query).astype(np.int64)
    ends = np.iinfo(np.int64)
    whole = [int(x) for x in query]
    sums = (sum(int(a) * b for a, b in zip(row, whole, strict=True)) for row in rows)
    return np.array([min(max(s, ends.min), ends.max) for s in sums], dtype=np.int64)


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (query id, vector ids, scores) of each query's k best vectors of one block.

    ``queries`` and ``vectors`` hold whole numbers. A query's own id is no
    candidate. Equal scores go to the smaller id.
    """
    n = len(ids)
    order = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.broadcast_to(np.arange(n)[:, None], order.shape), axis=0)
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    slack = 1e-9 * (np.abs(queries) @ np.abs(vectors).max(axis=0))  # rounding of very large sums
    active = np.arange(len(query_ids))
    depth = max(1, int(n * FIRST_DEPTH))
    while len(active):
        up, down = rising[active], falling[active]
        from_top, from_bottom = place >= n - depth, place < depth
        lower = up @ np.where(from_top, vectors, lists[0]).T + down @ np.where(from_bottom, vectors, lists[-1]).T
        upper = up @ np.where(from_top, vectors, lists[n - depth]).T
        upper += down @ np.where(from_bottom, vectors, lists[depth - 1]).T
        lower[ids[None, :] == query_ids[active][:, None]] = -np.inf
        kth = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(active), -np.inf)
        open_ = upper >= (kth - 2 * slack[active])[:, None]
        settled = (open_.sum(axis=1) <= 16 * k) | (depth == n)
        for row in np.flatnonzero(settled):
            own = query_ids[active[row]]
            found = np.flatnonzero(open_[row] & (ids != own))
            scores = _exact_scores(queries[active[row]], vectors[found])
            best = np.lexsort((ids[found], -scores))[:k] if len(found) else found
            yield int(own), ids[found[best]], scores[best]
        active = active[~settled]
        depth = min(n, 2 * depth)


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` best vectors by the inner product of ``floor(256 * x)``.

    Both inputs have ``id_column`` (long) and ``vector`` (array of numbers);
    other columns are ignored. Result: ``query_id, rank, vec_id, score``, ranks
    from 1, equal scores to the smaller id, fewer rows where there are fewer
    candidates. Vectors that are null, empty, or hold a null or non-finite
    component take no part; vectors of different lengths are not compared. An
    id that occurs on several rows stands for the smallest of its vectors.
    Empty inputs give an empty result.
    """

    def one_per_id(df: DataFrame) -> DataFrame:
        kept = usable(df.select(F.col(id_column).alias("id"), F.col(vector).alias("v")), "v").where("id is not null")
        return kept.groupBy("id").agg(F.min("v").alias("v")).withColumn("width", F.size("v"))

    # Every query block meets every vector block, so that memory is that of two blocks.
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    vector_blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = one_per_id(queries).select("*", dealt(query_blocks).alias("q"), every(vector_blocks).alias("b"))
    right = one_per_id(vectors).select("*", dealt(vector_blocks).alias("b"), every(query_blocks).alias("q"))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
        if len(asked) and len(block):
            found = search_block(
                asked["id"].to_numpy(),
                np.floor(SCALE * matrix(asked["v"])),
                block["id"].to_numpy(),
                np.floor(SCALE * matrix(block["v"])),
                k,
            )
            for own, ids, scores in found:
                for column, part in zip(columns, (np.full(len(ids), own), ids, scores), strict=True):
                    column.append(part)
        return pa.table([np.concatenate(c) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ("width", "q", "b")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
