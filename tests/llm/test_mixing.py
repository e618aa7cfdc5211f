"""Tests that source mixing meets its targets using full epochs plus weighted sampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.made_up import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.made_up import collect_row_counts
from wattlake.llm import queries
from wattlake.llm.mixing import assign_cyclic_weights, plan_mix, explode_copies
from wattlake.operators.frames import literal_frame


def create_weights_df(spark, **weights):
    return literal_frame(spark, weights.items(), "source string, weight double")


def compute_expected_targets(sizes, weight_cycle):
    """Allocate targets by weight, redistributing the excess until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    targets, excess = dict.fromkeys(sources, 0.0), sum(sizes.values())
    while excess > 1e-9:
        uncapped = [source for source in sources if targets[source] < 3 * sizes[source]]
        for source in uncapped:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, uncapped))
            )
        excess = sum(max(0, targets[source] - 3 * sizes[source]) for source in sources)
        targets = {
            source: min(targets[source], 3 * sizes[source]) for source in sources
        }
    return targets


def assert_valid_mix_plan(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in docs) for source, docs in by_source.items()
    }
    for source, target in compute_expected_targets(sizes, (5, 2, 1)).items():
        docs = by_source[source]
        assert (
            abs(sum(row.taken for row in docs) - target)
            <= max(row.size for row in docs) / 2
        )
        epochs = (target + 1e-6) // max(sizes[source], 1)
        for row in docs:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.size * row.copies <= 3 * row.size
            assert row.copies in ((epochs, epochs + 1) if row.size else (0,))


def test_plan_handles_cascading_caps_and_edge_case_rows(spark, rng):
    counts = {"B": 3, "a": 45, "b": 700, "c": 110, "é": 200, None: 150}
    sources = list(Counter(counts).elements())
    rows = [
        (i, generate_text(rng, rng.randint(1, 40)), source)
        for i, source in enumerate(sources)
    ]
    rows += [
        (None, "no id", "b"),
        (-1, None, "a"),
        (-2, " ", "z"),
        (-3, "x", "b"),
        (-3, "x", "b"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows, "source string"),
        "key",
        "size",
        "budget",
        "_row",
    )

    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))

    plan_rows = plan_df.collect()
    assert_valid_mix_plan(plan_rows)
    assert Counter(row[:3] for row in plan_rows) == Counter(rows)
    assert all(
        row.size == len((row.text or "").split()) and row.key == "key"
        for row in plan_rows
    )
    assert explode_copies(plan_df).count() == sum(row.copies for row in plan_rows)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark, [(i, "word", "only") for i in range(12_000)], "source string"
    )
    quality = lit([1.0, 3.0, None, float("nan")])[(col("doc_id") % 4).cast("int")]

    def sample_doc_ids(df, seed):
        plan_df = plan_mix(
            df,
            create_weights_df(spark, only=1.0),
            share=0.1,
            quality=quality,
            seed=seed,
        )
        return {row.doc_id for row in explode_copies(plan_df).collect()}

    sample = sample_doc_ids(docs, 1)
    assert sample_doc_ids(docs.repartition(3), 1) == sample != sample_doc_ids(docs, 2)
    bucket_counts = Counter(doc_id % 4 for doc_id in sample)
    assert len(sample) == bucket_counts[0] + bucket_counts[1] == 1200
    # With exponential sampling keys, tripling the quality cubes the exclusion probability.
    assert 1 - bucket_counts[1] / 3000 == pytest.approx(
        (1 - bucket_counts[0] / 3000) ** 3, abs=0.04
    )


def test_excludes_unweighted_source_and_does_not_truncate_long_text(spark):
    docs = create_documents_df(
        spark, [(1, "w " * 500_000, "a"), (2, "x y", "b")], "source string"
    )
    plan_df = plan_mix(docs, create_weights_df(spark, a=1.0), share=10)
    assert set(collect_row_counts(plan_df.select("doc_id", "taken"))) == {
        (1, 1_500_000),
        (2, 0),
    }


def test_empty_input(spark):
    docs = create_documents_df(spark, [], "source string")
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).collect() == []


def test_query_returns_valid_mix_plan(spark, small_dir):
    assert_valid_mix_plan(queries.source_mix(spark, small_dir).collect())
