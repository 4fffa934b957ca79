"""Exact top-k inner product search using columnar branch-and-bound.

Queries are hash-partitioned into blocks and candidates into shards, and each (block, shard) pair is
one task of bounded size. A task stores its candidates in columnar layout and accumulates scores a
few dimensions at a time. After each step, it prunes the candidates whose remaining norm is too
small to reach a query's k-th best score (de Vries et al., "Efficient k-NN Search on Vertically
Decomposed Data", 2002).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    desc,
    floor,
    lit,
    row_number,
    transform,
    when,
)

from tillhouse.llm.columns import bind, hash_bucket, explode_range
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import materialize

_DIMENSIONS_PER_STEP = 8
# Sized so that a tile's score matrix fits in a CPU core's cache.
_TILE_QUERIES, _TILE_CANDIDATES = 64, 2048
# Below this fraction of unpruned pairs, pairwise scoring is faster than matrix multiplication.
_SPARSE_THRESHOLD = 1 / 32
# By Cauchy-Schwarz, the inner product of two vectors within this limit cannot overflow a long.
_MAX_SQUARED_NORM = 9.2e18


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)` so that scores are exact integers.

    Returns null if the vector is null, contains a null or non-finite component, or has a squared
    norm too large for a long.
    """

    def floor_if_valid(scaled: Column) -> Column:
        squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
        return when(
            squared_norm < _MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x))
        )

    return bind(
        transform(embedding, lambda x: x.cast("double") * scale), floor_if_valid
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 16_384,
    shard_rows: int = 32_768,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, or all if there are fewer.

    Both inputs need `vec_id` and an integer `vector` as produced by `quantize`; other columns are
    ignored. Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Ties are broken by smaller
    `vec_id`, and a query never matches its own id. Rows with a null id or vector are dropped.
    Duplicate ids keep the lexicographically largest vector. Shorter vectors are zero-padded. Empty
    input returns no rows. Each task handles about `block_rows` queries and `shard_rows` candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))
    spark = candidates.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(queries.count() / block_rows), math.ceil(n_cores / n_shards)
    )
    n_partitions = 2 * min(n_blocks * n_shards, max(n_cores, shuffle_partitions(spark)))

    def group_by_cell(
        df: DataFrame, bucket_col: str, n_buckets: int, copy_col: str, n_copies: int
    ):
        return (
            df.withColumn(bucket_col, hash_bucket(lit(n_buckets), "vec_id"))
            .withColumn(copy_col, explode_range(lit(n_copies)))
            # Cells are compute-heavy for their size, so Spark must not coalesce small partitions.
            .repartition(n_partitions, "block", "shard")
            .groupBy("block", "shard")
        )

    local_top_k = (
        group_by_cell(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_cell(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            lambda block, shard: _search_cell(block, shard, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return local_top_k.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    vectors = df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.col("vector").cast("array<long>")).alias("vector")
    )
    return materialize(vectors.dropna())


class _ColumnarVectors:
    """Vectors in columnar layout, with the norm of their remaining dimensions after each step."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.steps = np.ascontiguousarray(matrix.T).reshape(
            -1, _DIMENSIONS_PER_STEP, len(matrix)
        )
        squared_norms = np.square(self.steps, dtype=np.float64).sum(axis=1)
        self.norm_left = np.zeros_like(squared_norms)
        self.norm_left[:-1] = np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0)[::-1])


def _search_cell(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not (block.num_rows and shard.num_rows):
        return pa.table([pa.array([], pa.int64())] * 3, names)
    # Sort by id so that later candidates lose ties and must strictly exceed the k-th score.
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates, tolerance = _to_columnar(block["vector"], shard["vector"])

    results = []
    for query_start in range(0, len(query_ids), _TILE_QUERIES):
        rows = np.arange(query_start, min(query_start + _TILE_QUERIES, len(query_ids)))
        top_k = np.zeros((3, 0), np.int64)
        cutoffs = np.full(len(rows), -np.inf)
        start = 0
        while start < len(candidate_ids):
            # Tiles start small, since nothing can be pruned until there is a k-th score.
            end = min(
                len(candidate_ids), start + min(max(start, 2 * k), _TILE_CANDIDATES)
            )
            pairs = _prune_candidates(
                queries, rows, candidates, np.arange(start, end), cutoffs
            )
            pairs = pairs[:, query_ids[pairs[0]] != candidate_ids[pairs[1]]]
            top_k, (full_rows, _, kth_score) = _top_k_per_row(
                np.hstack([top_k, pairs]), k
            )
            cutoffs[full_rows - query_start] = kth_score + (1 - tolerance)
            start = end
        results.append(top_k)
    row, col, score = np.hstack(results)
    return pa.table([query_ids[row], candidate_ids[col], score], names)


def _to_columnar(
    *sides: pa.ChunkedArray,
) -> tuple[_ColumnarVectors, _ColumnarVectors, float]:
    """Return columnar queries and candidates, plus the rounding tolerance for score bounds.

    Dimensions are ordered by the product of both sides' mean squares, largest first.
    """
    list_arrays = [side.combine_chunks() for side in sides]
    lengths = [side.value_lengths().to_numpy() for side in list_arrays]
    max_length = max(1, *(int(length.max()) for length in lengths))
    n_dims = math.ceil(max_length / _DIMENSIONS_PER_STEP) * _DIMENSIONS_PER_STEP
    matrices = []
    dim_weights = np.ones(n_dims)
    max_score = 1.0
    for side, length in zip(list_arrays, lengths):
        matrix = np.zeros((len(side), n_dims), np.int64)
        matrix[np.arange(n_dims) < length[:, None]] = side.flatten().to_numpy()
        squares = np.square(matrix, dtype=np.float64)
        dim_weights *= squares.mean(axis=0)
        max_score *= math.sqrt(squares.sum(axis=1).max())
        matrices.append(matrix)
    # Doubles multiply much faster than longs and represent integers of up to 53 bits exactly.
    dtype = np.float64 if max_score < 2**52 else np.int64
    order = np.argsort(-dim_weights)
    queries, candidates = (
        _ColumnarVectors(matrix[:, order].astype(dtype)) for matrix in matrices
    )
    return queries, candidates, 0.5 + max_score * 1e-12


def _prune_candidates(
    queries: _ColumnarVectors,
    rows: np.ndarray,
    candidates: _ColumnarVectors,
    cols: np.ndarray,
    cutoffs: np.ndarray,
) -> np.ndarray:
    """Return the rows, columns and scores of the pairs that meet their row's score cutoff."""
    scores = np.zeros((len(rows), len(cols)), queries.steps.dtype)
    steps = iter(range(len(queries.steps)))
    for step in steps:
        scores += queries.steps[step][:, rows].T @ candidates.steps[step][:, cols]
        upper_bounds = np.outer(
            queries.norm_left[step, rows], candidates.norm_left[step, cols]
        )
        upper_bounds += scores
        active = upper_bounds >= cutoffs[:, None]
        if np.count_nonzero(active) <= _SPARSE_THRESHOLD * active.size:
            break
        active_cols = active.any(axis=0)
        if active_cols.mean() < 0.75:
            cols = cols[active_cols]
            scores = scores[:, active_cols]
            active = active[:, active_cols]

    row_idx, col_idx = np.nonzero(active)
    rows = rows[row_idx]
    cols = cols[col_idx]
    scores = scores[active]
    cutoffs = cutoffs[row_idx]
    for step in steps:
        scores += (queries.steps[step][:, rows] * candidates.steps[step][:, cols]).sum(
            axis=0
        )
        max_remaining = queries.norm_left[step, rows] * candidates.norm_left[step, cols]
        active = scores + max_remaining >= cutoffs
        rows = rows[active]
        cols = cols[active]
        scores = scores[active]
        cutoffs = cutoffs[active]
    return np.stack([rows, cols, scores.astype(np.int64)])


def _top_k_per_row(pairs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` pairs per row, and the k-th pair of each row that has at least `k`."""
    row, col, score = pairs
    pairs = pairs[:, np.lexsort((col, -score, row))]
    rank = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
    return pairs[:, rank < k], pairs[:, rank == k - 1]
