"""Tests that BagMinHash is unbiased and that clusters match an all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import find_connected_components
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.made_up import collect_row_counts
from wattlake.llm import queries
from wattlake.llm.bag_minhash import ShingleBags, compute_signatures
from wattlake.llm.corpus import read_table
from wattlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wattlake.llm.overlap import cluster_by_similarity


def brute_force_clusters(rows):
    bags = {}
    for doc_id, text in rows:
        if tokens := (text or "").encode().split():
            bags[doc_id] = Counter(
                tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))
            )
    edges = [(doc_id, doc_id) for doc_id, _ in rows]
    for a, b in combinations(bags, 2):
        intersection_size = sum(
            min(bags[a][s], bags[b][s]) for s in bags[a].keys() & bags[b].keys()
        )
        if 9 * intersection_size >= 4 * (bags[a].total() + bags[b].total()):
            edges.append((a, b))
    return set(find_connected_components(edges))


def collect_clusters(clusters_df):
    clusters = defaultdict(set)
    rows = clusters_df.collect()
    for row in rows:
        clusters[row.class_id].add(row.doc_id)
    for row in rows:
        member_ids = clusters[row.class_id]
        assert row.class_id == min(member_ids)
        assert "class_size" not in row or row.class_size == len(member_ids)
        assert row.is_duplicate == (row.doc_id != row.class_id)
    return set(map(frozenset, clusters.values()))


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


@pytest.mark.parametrize("heaviest", [1, 6, 100_000])
def test_signatures_estimate_weighted_jaccard_similarity(heaviest):
    generator = np.random.default_rng(heaviest)
    errors = []
    for _ in range(150):
        shingles = generator.integers(0, 2**50, 30).astype(np.uint64)
        counts = generator.integers(0, heaviest + 1, (2, 30))
        rows, columns = np.nonzero(counts)
        signatures = compute_signatures(
            ShingleBags(rows, shingles[columns], counts[rows, columns], counts.sum(1)),
            128,
        )
        errors.append(
            (signatures[0] == signatures[1]).mean()
            - counts.min(0).sum() / counts.max(0).sum()
        )
    binomial_error = np.sqrt(0.25 / 128)
    assert abs(np.mean(errors)) < 3 * binomial_error / np.sqrt(len(errors))
    assert np.std(errors) < 1.2 * binomial_error


def test_signatures_are_independent_of_batching(rng):
    texts = [
        "one",
        "ha " * 5000,
        generate_text(rng, 3000),
        "",
        generate_text(rng, 40) * 3,
    ]
    batched = compute_signatures(ShingleBags.of(pa.array(texts), 5), 160)
    unbatched = [
        compute_signatures(ShingleBags.of(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_similarity_is_count_weighted_and_threshold_is_inclusive():
    texts = pa.array(["a " * 100, "a " * 80, "a " * 63, "b " * 63])
    assert cluster_by_similarity(ShingleBags.of(texts, 1), 0.8).tolist() == [0, 0, 2, 3]


@pytest.mark.parametrize("tile_weight", [1_000_000, 3_000])
def test_clusters_match_brute_force_across_tile_sizes(spark, rng, tile_weight):
    base = words(rng, 120)
    boilerplate = words(rng, 70)
    edit_chain = [words(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    variants = [apply_random_edits(rng, base, 3) for _ in range(12)]
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 4])) for _ in range(90)
    ]
    texts += [
        apply_random_edits(rng, variant, num_edits)
        for variant in variants
        for num_edits in (0, 2)
    ]
    texts += [
        boilerplate + words(rng, rng.randrange(3, 40)) for _ in range(40)
    ] + edit_chain
    texts = [*map(" ".join, texts), "\n".join(base), *EDGE_CASE_TEXTS * 2]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(tile_weight=tile_weight)
    )
    assert collect_clusters(clusters_df) == brute_force_clusters(rows)


def test_splitting_large_group_of_short_texts_preserves_clusters(spark, rng):
    base = words(rng, 100)
    texts = [
        apply_random_edits(rng, base, rng.choice([1, 1, 2, 3])) for _ in range(600)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    assert collect_clusters(
        cluster_near_duplicates(create_documents_df(spark, rows))
    ) == brute_force_clusters(rows)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark, rng):
    long_tokens = words(rng, 300_000)
    short_text = generate_text(rng, 30)
    rows = [
        (7, " ".join(long_tokens)),
        (5, " ".join(apply_random_edits(rng, long_tokens, 900))),
        (None, short_text),
        (9, short_text),
    ]
    rows += [
        (9, short_text),
        (9, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (1, None),
        (2, None),
        (3, ""),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "doc", "digest", "node", "_row", "class_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df.select("doc_id", "digest")) == Counter(
        (doc_id, "digest") for doc_id in (5, 9, 9, None, 1, 2, 3)
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert collect_clusters(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_clusters(rows)
