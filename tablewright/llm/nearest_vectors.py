"""Nearest neighbours by Euclidean distance, as a join of vector blocks.

Each task gets one block of queries and one block of candidates. Both are
rounded to 8-bit integers with a scale per vector, and one matrix product per
tile gives every distance up to the two rounding errors, whose norms are known.
Candidates whose least possible distance exceeds the k-th best possible one are
dropped; the others are computed again in double precision. A heap per query
merges the tiles, and a ranked window merges the blocks. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE = 4096


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales and the norms of what rounding lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> Iterator[tuple[int, int, float]]:
    """The k nearest candidates of each query: query id, id and distance."""
    q8, q_scale, q_error = _quantize(queries)
    q_norm = (q8.astype(np.float64) ** 2).sum(axis=1) * q_scale ** 2
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for start in range(0, len(ids), TILE):
        tile_ids, tile = ids[start:start + TILE], vectors[start:start + TILE]
        c8, c_scale, c_error = _quantize(tile)
        c_norm = (c8.astype(np.float64) ** 2).sum(axis=1) * c_scale ** 2
        # Products of 8-bit integers stay exact in single precision while sums are below 2**24.
        step = (1 << 24) // (127 * 127)
        product = np.zeros((len(q8), len(c8)))
        for at in range(0, q8.shape[1], step):
            product += q8[:, at:at + step].astype(np.float32) @ c8[:, at:at + step].astype(np.float32).T
        rough = np.sqrt(np.maximum(q_norm[:, None] + c_norm - 2 * product * np.outer(q_scale, c_scale), 0))
        error = (q_error[:, None] + c_error) * (1 + 1e-9) + 1e-7 * (1 + rough)
        own = query_ids[:, None] == tile_ids
        farthest = np.where(own, np.inf, rough + error)
        limit = np.partition(farthest, k - 1, axis=1)[:, k - 1] if len(tile_ids) > k else np.full(len(q8), np.inf)
        held = np.array([b[-1][0] if len(b) == k else np.inf for b in best])
        rows, columns = np.nonzero((rough - error <= np.minimum(limit, held)[:, None]) & ~own)
        exact = np.empty(len(rows))
        for at in range(0, len(rows), 1 << 16):
            part = slice(at, at + (1 << 16))
            exact[part] = np.sqrt(((queries[rows[part]] - tile[columns[part]]) ** 2).sum(axis=1))
        bounds = np.searchsorted(rows, np.arange(len(q8) + 1))
        for q in np.unique(rows).tolist():
            part = slice(bounds[q], bounds[q + 1])
            new = zip(exact[part].tolist(), tile_ids[columns[part]].tolist())
            best[q] = heapq.nsmallest(k, [*best[q], *new])
    for query_id, found in zip(query_ids.tolist(), best):
        for distance, vec_id in found:
            yield query_id, vec_id, distance


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding", query_block: int = 1024, block: int = 65536) -> DataFrame:
    """The ``k`` nearest rows of every query row: query_id, rank, vec_id and score (the distance).

    Candidates are all rows with another id; equal distances go by smaller id.
    NULL or zero vectors and vectors with a NULL or non-finite component take
    no part, and vectors are compared with those of their own length only.
    Where several query rows share an id, the smallest vector is searched.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.col(id_col).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                                   & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"),
                                        is_query.alias("is_query"), F.size(vector).alias("width"))
    queries = rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector")) \
        .withColumn("width", F.size("vector"))
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    row_blocks, query_blocks = max(1, -(-n_rows // block)), max(1, -(-n_queries // query_block))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("id", "vector", "width", every(row_blocks).alias("row_block"),
                          F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"))
    right = rows.select("id", "vector", "width",
                        F.pmod(F.monotonically_increasing_id(), F.lit(row_blocks)).cast("int").alias("row_block"),
                        every(query_blocks).alias("query_block"))

    def search(query_rows: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if query_rows.num_rows and candidates.num_rows:
            found = list(nearest_in_block(*_matrix(query_rows), *_matrix(candidates), k))
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["width", "row_block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
