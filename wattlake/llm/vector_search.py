"""Exact top-k inner product search, pruned using segment means and standard deviations.

Based on Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding",
CVPR 2012. Over segments of n components, the sum of n * ((mean - mean')^2 + (sd - sd')^2) is a
lower bound on the squared distance, and it tightens as the segments shrink. These statistics
preserve the vector norm, and 2 * dot(x, y) = |x|^2 + |y|^2 - |x - y|^2, so the inner product of
two vectors' statistics is an upper bound on the inner product of the vectors themselves.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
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
)

from wattlake.llm.arrays import positions_in_groups
from wattlake.sources.scratch import materialize

# Ordered from coarse to fine; each length divides the previous one.
SEGMENT_LENGTHS = (32, 8, 2)
# Approximate vector components per block. A task holds one query block and one candidate block.
MAX_VALUES_PER_BLOCK = 2_000_000
QUERY_TILE_ROWS = 256
# Start with small tiles so that every query gets a pruning threshold early.
FIRST_TILE_ROWS, CANDIDATE_TILE_ROWS = 32, 2048
# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
BOUND_TOLERANCE = 1e-9
MAX_SQUARED_NORM = 9e18


def quantize(vector_col: str, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if any component is null, NaN or infinite."""
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    values_per_block: int = MAX_VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector. A row is dropped if its id, its vector or any
    component is null, or if its norm is large enough for scores to overflow 64 bits.

    Each pair of query block and candidate block is searched in one task. Nothing is broadcast.
    """
    queries = materialize(_filter_valid_vectors(queries))
    candidates = materialize(_filter_valid_vectors(candidates))
    (num_queries, query_width), (num_candidates, width) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(candidates)
    width = SEGMENT_LENGTHS[0] * ceil(max(query_width, width, 1) / SEGMENT_LENGTHS[0])
    query_blocks = max(1, ceil(num_queries * width / values_per_block))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        ceil(num_candidates * width / values_per_block),
        ceil(parallelism / query_blocks),
    )

    def assign_block(num_blocks: int) -> Column:
        return pmod(F.hash("vec_id"), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search(block_pair: pa.Table) -> pa.Table:
        return _search_block_pair(block_pair, k, width)

    grid = queries.select(
        "*", lit(True), assign_block(query_blocks), explode_blocks(candidate_blocks)
    ).union(
        candidates.select(
            "*",
            lit(False),
            explode_blocks(query_blocks),
            assign_block(candidate_blocks),
        )
    )
    local_top_k = (
        grid.toDF("vec_id", "vector", "is_query", "query_block", "block")
        .groupBy("query_block", "block")
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = local_top_k.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so their distance is the lower bound."""
    segments = vectors.reshape(len(vectors), -1, segment_length)
    return np.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


class VectorTile:
    """A batch of vectors with their norms and their segment statistics at each resolution."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.levels = [
            segment_statistics(vectors, length) for length in SEGMENT_LENGTHS
        ]


def prune_candidate_pairs(
    queries: VectorTile, candidates: VectorTile, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose upper bounds reach the query threshold.

    Queries and candidates with no remaining pairs are skipped at finer resolutions.
    """
    thresholds = (
        thresholds - BOUND_TOLERANCE * queries.lengths * candidates.lengths.max()
    )
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    pair_mask = queries.ids[:, None] != candidates.ids
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        pair_mask &= (
            query_stats[rows] @ candidate_stats[columns].T >= thresholds[rows, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        pair_mask = pair_mask[row_mask].compress(column_mask, axis=1)
    row_indices, column_indices = np.nonzero(pair_mask)
    return rows[row_indices], columns[column_indices]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<long>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.select(col("vec_id").cast("long"), vector)
        .filter(col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    num_rows, width = df.agg(count("*"), F.max(F.size("vector"))).first()
    return num_rows, width or 0


def _search_block_pair(block_pair: pa.Table, k: int, width: int) -> pa.Table:
    list_array = block_pair["vector"].combine_chunks()
    vectors = np.zeros((len(block_pair), width), np.int64)
    vectors[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten()
    )
    ids = block_pair["vec_id"].to_numpy()
    is_query = block_pair["is_query"].to_numpy()

    def iter_tiles(
        indices: np.ndarray, size: int, max_size: int
    ) -> Iterator[VectorTile]:
        while len(indices):
            yield VectorTile(ids[indices[:size]], vectors[indices[:size]])
            indices = indices[size:]
            size = min(2 * size, max_size)

    candidate_tiles = list(
        iter_tiles(np.flatnonzero(~is_query), FIRST_TILE_ROWS, CANDIDATE_TILE_ROWS)
    )
    query_tiles = iter_tiles(np.flatnonzero(is_query), QUERY_TILE_ROWS, QUERY_TILE_ROWS)
    results = [
        np.empty((3, 0), np.int64),
        *(_find_top_k(tile, candidate_tiles, k) for tile in query_tiles),
    ]
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _find_top_k(
    queries: VectorTile, candidate_tiles: list[VectorTile], k: int
) -> np.ndarray:
    """Return each query's top `k` matches as three rows: query ids, candidate ids and scores."""
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min)
    top_k = np.empty((3, 0), np.int64)
    for tile in candidate_tiles:
        rows, columns = prune_candidate_pairs(queries, tile, thresholds)
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), CANDIDATE_TILE_ROWS):
            batch = slice(start, start + CANDIDATE_TILE_ROWS)
            scores[batch] = np.vecdot(
                queries.vectors[rows[batch]], tile.vectors[columns[batch]]
            )
        new_matches = np.stack([rows, tile.ids[columns], scores])[
            :, scores >= thresholds[rows]
        ]
        top_k = np.hstack([top_k, new_matches])
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = positions_in_groups(np.bincount(top_k[0]))
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])
