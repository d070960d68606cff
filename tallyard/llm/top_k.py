"""Exact maximum inner product search using branch and bound over blocks of dimensions.

Candidates are stored in dimension-major order, and each query scans its largest-magnitude dimensions first.
After each block, a candidate's remaining score is bounded by its remaining norm times the query's
(Cauchy-Schwarz). Candidates that cannot reach the top k are pruned.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyard.llm import arrays
from tallyard.llm.frames import column, checkpoint

_DIMENSIONS_PER_BLOCK = 16
# Bounds are doubles, so widen them by this fraction of the maximum possible score to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector or any component is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _to_dimension_major(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix of shape (n_dimensions, n_vectors)."""
    values, offsets = arrays.from_lists(vectors)
    vector_indices = arrays.offsets_to_parent_indices(offsets)
    matrix = np.zeros((n_dimensions, len(vectors)), np.int64)
    matrix[np.arange(len(values)) - offsets[vector_indices], vector_indices] = (
        values.to_numpy()
    )
    return matrix


def _squared_norms(components: np.ndarray) -> np.ndarray:
    return np.square(components, dtype=float).sum(axis=0)


def _prune_candidates(
    query: np.ndarray,
    matrix: np.ndarray,
    sq_norms: np.ndarray,
    active: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune `active` candidates that cannot reach the top `k`, and return the remaining indices and scores."""
    tail_dims = np.argsort(-np.abs(query))
    scores = np.zeros(len(active), np.int64)
    tail_sq = sq_norms[active] * (1 + _ROUNDING_TOLERANCE)
    cutoff = -math.inf
    max_score = math.sqrt(_squared_norms(query) * tail_sq.max(initial=0))
    # Fall back to arbitrary-precision Python integers if a partial sum could overflow int64.
    weights = query if max_score < 2**63 else query.astype(object)
    while len(tail_dims):
        block_dims, tail_dims = np.split(tail_dims, [_DIMENSIONS_PER_BLOCK])
        block = matrix[block_dims].take(active, axis=1)
        scores = scores + weights[block_dims] @ block
        tail_sq = tail_sq - _squared_norms(block)
        if len(tail_dims) and len(active) > k:
            top_indices = np.argpartition(scores, -k)[-k:]
            full_scores = (
                scores[top_indices]
                + weights[tail_dims] @ matrix[np.ix_(tail_dims, active[top_indices])]
            )
            cutoff = max(cutoff, full_scores.min() - _ROUNDING_TOLERANCE * max_score)
            keep_mask = (
                scores + np.sqrt(_squared_norms(query[tail_dims]) * tail_sq) >= cutoff
            )
            active = active[keep_mask]
            scores = scores[keep_mask]
            tail_sq = tail_sq[keep_mask]
    return active, scores.astype(np.int64)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_same_id: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("id")
        vector_arrays = [
            table["vector"].combine_chunks() for table in (queries, candidates)
        ]
        n_dimensions = max(
            vectors.value_lengths().to_numpy().max() for vectors in vector_arrays
        )
        query_matrix, candidate_matrix = (
            _to_dimension_major(vectors, n_dimensions) for vectors in vector_arrays
        )
        ids = candidates["id"].to_numpy()
        sq_norms = _squared_norms(candidate_matrix)
        for query_id, query in zip(queries["id"].to_pylist(), query_matrix.T):
            active = (
                np.flatnonzero(ids != query_id)
                if exclude_same_id
                else np.arange(len(ids))
            )
            active, scores = _prune_candidates(
                query, candidate_matrix, sq_norms, active, k
            )
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                np.stack(
                    (np.full(len(top_k), query_id), ids[active[top_k]], scores[top_k])
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        column(id_col).cast("long"), column(vector_col).cast("array<long>")
    ).toDF("id", "vector")
    valid_df = typed_df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return checkpoint(valid_df.groupBy("id").agg(F.max("vector").alias("vector")))


def _replicate_to_tiles(
    df: DataFrame, block_col: str, n_blocks: int, copy_col: str, n_copies: int
) -> DataFrame:
    block = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    return df.select(
        "*",
        block.alias(block_col),
        explode(sequence(lit(0), lit(n_copies - 1))).alias(copy_col),
    )


def top_k_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    exclude_same_id: bool = True,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Vectors hold integers, so scores are exact; ties go to the smaller ID. Rows with a null ID, vector or
    component are dropped, shorter vectors are zero-padded, and duplicate IDs keep the greatest vector.
    Other columns are ignored. A top score that overflows int64 raises an error.

    Both inputs are hash-partitioned by ID into blocks of about `block_rows` rows, and a task processes one
    pair of blocks at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries_df, candidates_df = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries_df, candidates_df)
    )
    n_rows, n_columns = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries_df, candidates_df)
    )
    query_tiles = _replicate_to_tiles(
        queries_df, "row", n_rows, "column", n_columns
    ).groupBy("row", "column")
    candidate_tiles = _replicate_to_tiles(
        candidates_df, "column", n_columns, "row", n_rows
    ).groupBy("row", "column")
    tile_top_k_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k, exclude_same_id),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
