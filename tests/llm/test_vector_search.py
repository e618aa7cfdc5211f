"""Tests that vector search returns the exact top k when pruning by segment statistics."""

import numpy as np
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.made_up import add_conflicting_columns
from wattlake.expected_sql import load_expected_sql
from wattlake.llm import queries, vector_search
from wattlake.llm.vector_search import VectorTile, quantize, top_inner_products
from wattlake.operators.frames import literal_frame


def vectors(spark, rows):
    return literal_frame(spark, rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize(("spread", "block_values"), [(2, 2_000_000), (10**8, 3_000)])
def test_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, spread, block_values
):
    matrix = np.random.default_rng(1).integers(-spread, spread + 1, (600, 37))
    matrix[::3], matrix[5] = matrix[0], 0
    scores = matrix @ matrix.T
    expected = [
        (query_id, rank, neighbor_id, scores[query_id, neighbor_id])
        for query_id in range(0, 600, 5)
        for ranked_ids in [
            sorted(
                set(range(600)) - {query_id}, key=lambda n: (-scores[query_id, n], n)
            )
        ]
        for rank, neighbor_id in enumerate(ranked_ids[:4], start=1)
    ]
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 4, block_values
    )
    assert sorted(result_df.collect()) == expected


def test_lower_bounds_tighten_toward_exact_distance():
    pair = np.random.default_rng(2).integers(-99, 99, (2, 64))
    statistics = [
        vector_search.segment_statistics(pair, n) for n in vector_search.SEGMENT_LENGTHS
    ]
    distances = [np.linalg.norm(a - b) for a, b in (*statistics, pair)]
    assert distances == sorted(distances)


def test_tight_threshold_prunes_most_pairs_without_false_negatives():
    matrix = np.random.default_rng(3).normal(0, 30, (5000, 64)).astype(np.int64)
    query_tile = VectorTile(-1 - np.arange(20), matrix[:20])
    corpus_tile = VectorTile(np.arange(4980), matrix[20:])
    scores = query_tile.vectors @ corpus_tile.vectors.T
    thresholds = np.sort(scores)[:, -2]
    candidate_pairs = set(
        zip(*vector_search.prune_candidate_pairs(query_tile, corpus_tile, thresholds))
    )
    assert candidate_pairs >= set(zip(*np.nonzero(scores >= thresholds[:, None])))
    assert len(candidate_pairs) < 0.25 * scores.size


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = add_conflicting_columns(
        vectors(spark, [*rows, (6, [2**40, 0])]), "score", "rank", "block"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (1, 4, 5)"), vectors_df, 5
    )
    assert sorted(result_df.collect()) == [(1, 1, 2, 3), (1, 2, 3, 0)]


def test_returns_no_rows_without_candidate_pairs(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(1, [1])])
    for inputs in (
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert top_inner_products(*inputs, 5).collect() == []


def test_only_finite_vectors_are_quantized(spark):
    rows = [[[-0.001, 0.5]], [[float("nan")]], [[float("-inf")]], [[1.0, None]], [None]]
    quantized_df = literal_frame(spark, rows, "v array<float>").select(
        quantize("v", 256)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [-1, 128],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_expected_sql(spark, small_dir):
    sql = load_expected_sql("wattlake.llm", "nearest_vectors")
    assert_matches_sql(queries.nearest_vectors(spark, small_dir), sql, small_dir)
