"""Test distributed operators against brute-force references, forcing the large-data code paths."""

import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, rand, when

from tests.brute_force import (
    find_connected_components,
    fit_day_fixed_effects,
    levenshtein_distance,
)
from tests.comparison import get_physical_plan
from tests.made_up import collect_row_counts, day
from wattlake.operators import components, joins
from wattlake.operators.edit_distance import near_pairs
from wattlake.operators.fixed_effects import fit_day_effects
from wattlake.operators.frames import literal_frame
from wattlake.operators.joins import Lookup, as_of_join, skew_join
from wattlake.operators.medians import exact_median
from wattlake.operators.ranking import rank_with_running_total
from wattlake.operators.sampling import stratified_sample
from wattlake.operators.skew import SALT_COLUMN, salt_hot_keys, add_round_robin_salt
from wattlake.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def rng():
    return random.Random(11)


def create_keyed_df(spark, key_counts, value_col):
    rows = [(key, n % 7) for key, count in key_counts.items() for n in range(count)]
    return literal_frame(spark, rows, f"key string, {value_col} int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_unsalted_join(spark, how):
    left = create_keyed_df(
        spark, {"left": 90, "right": 2, "both": 30, None: 40, "alone": 30, "a": 1}, "x"
    )
    right = create_keyed_df(
        spark, {"left": 2, "right": 90, "both": 40, None: 30, "a": 2, "b": 1}, "y"
    )
    salted_df = skew_join(left, right, ["key"], how, hot_rows=20)
    assert re.search(
        r"xxhash64.* ASC NULLS FIRST", get_physical_plan(salted_df)
    ), "the fixed order was dropped"
    assert collect_row_counts(salted_df) == collect_row_counts(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("partitions", [1, 100])
def test_salting_distributes_hot_key_with_identical_rows(spark, partitions):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    fact_df = spark.range(300_000, numPartitions=partitions).select(key.alias("key"))
    left, right = salt_hot_keys(fact_df, spark.range(-1, 9).toDF("key"), ["key"])
    max_bucket_rows = (
        left.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_rows <= 10_000
    assert right.filter("key >= 0").count() == 9


def test_salting_does_not_replicate_large_uniform_keys(spark):
    def create_uniform_df(num_rows):
        return spark.range(num_rows).select((col("id") % 40).alias("key"))

    left, right = salt_hot_keys(
        create_uniform_df(4_000_000),
        create_uniform_df(2_800),
        ["key"],
        split_right=True,
    )
    assert right.count() == 2_800
    assert "Sort" not in get_physical_plan(left)


def test_salting_scales_with_key_frequency_and_sorts_only_hot_keys(spark):
    remainder = col("id") % 12
    key = (
        when(remainder < 6, -1)
        .when(remainder < 9, -2)
        .otherwise(col("id"))
        .alias("key")
    )
    fact_df = spark.range(2_000_000).select(key)
    dim_df = spark.range(-2, 1).toDF("key")
    left, right = salt_hot_keys(fact_df, dim_df, ["key"])
    salt_counts = dict(right.groupBy("key").count().collect())
    assert salt_counts[0] == 1 and salt_counts[-1] == pytest.approx(
        2 * salt_counts[-2], rel=0.2
    )
    regular_key_plan, hot_key_plan = (
        get_physical_plan(left).partition("\n\n")[0].split("\n+- ")
    )
    assert "Sort" not in regular_key_plan and hot_key_plan.index(
        "Sort"
    ) < hot_key_plan.index("Filter")


def test_round_robin_salt_is_deterministic_when_retry_reorders_rows(spark):
    def collect_salted_rows(seed):
        df = spark.range(500, numPartitions=1).sortWithinPartitions(rand(seed))
        return collect_row_counts(
            add_round_robin_salt(
                materialize(df.select((col("id") % 40).alias("value"))), 7
            )
        )

    assert collect_salted_rows(1) == collect_salted_rows(2)


def test_salting_distributes_high_fanout_key_with_few_input_rows(spark):
    key = when(col("id") < 8_000, -1).otherwise(col("id"))
    df = spark.range(50_000).withColumn("key", key)
    left, right = salt_hot_keys(df, df, ["key"], split_right=True)
    for salted_df in (left, right):
        assert salted_df.filter("key = -1").select(SALT_COLUMN).distinct().count() > 32


def test_salting_is_deterministic_across_runs(spark):
    key = when(col("id") % 9 < 3, col("id")).otherwise(-1 - col("id") % 3).alias("key")
    fact_df = spark.range(200_000).select(key)
    dim_df = spark.range(-3, 0).toDF("key")
    first_run, *reruns = (
        collect_row_counts(salt_hot_keys(fact_df, dim_df, ["key"])[1]) for _ in range(4)
    )
    assert len(first_run) > 3 and all(rerun == first_run for rerun in reruns)


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, max_bytes, is_broadcast):
    lookup = Lookup(create_keyed_df(spark, {"a": 1, None: 1}, "y"), ["key"], max_bytes)
    joined_df = lookup.add_to(
        create_keyed_df(spark, {"a": 2, None: 1, "b": 1}, "x"), "left"
    )
    assert set(collect_row_counts(joined_df)) == {
        ("a", 0, 0),
        ("a", 1, 0),
        (None, 0, 0),
        ("b", 0, None),
    }
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_as_of_join_matches_latest_version_at_or_before_event(spark, rng):
    events = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), rng.randrange(12))
        for _ in range(300)
    ]
    versions = [
        (key, t, rng.choice(["v", None]))
        for key in ("hot", "a", None)
        for t in (2, 3, 9)
    ]

    def get_version_as_of(key, event_time):
        candidates = [
            v[1:]
            for v in versions
            if key is not None and v[0] == key and v[1] <= event_time
        ]
        return candidates[-1] if candidates else (None, None)

    joined_df = as_of_join(
        literal_frame(spark, events, "key string, at int"),
        literal_frame(spark, versions, "key string, since int, value string"),
        *("key", "at", "since"),
        hot_rows=20,
    )
    assert collect_row_counts(joined_df) == Counter(
        (*event, *get_version_as_of(*event)) for event in events
    )


def test_exact_median_matches_statistics_median(spark, rng):
    edge_cases = [0.0, -0.0, 1e-300, -1e300, 5.0, 5.0, 5.001, -2.5]
    rows = [
        (
            group or None,
            rng.choice([rng.choice(edge_cases), rng.gauss(5, 0.05)]),
            rng.randint(1, 3),
        )
        for group in range(40)
        for _ in range(rng.choice([1, 2, 3, 60]))
    ]
    values_by_group = defaultdict(list)
    for group, value, weight in rows:
        values_by_group[group] += [value] * weight
    df = literal_frame(spark, rows, "group int, value double, weight int")
    medians_df = exact_median(df, ["group"], col("value"), col("weight"))
    assert dict(medians_df.collect()) == {
        g: statistics.median(v) for g, v in values_by_group.items()
    }


def test_rank_and_running_total_continue_across_partitions(spark, rng):
    rows = [(n, rng.choice([1.0, rng.random()])) for n in range(500)]
    df = literal_frame(spark, rows, "name int, value double")
    ranked = rank_with_running_total(df, [desc("value"), asc("name")], "value")
    ranked = ranked.orderBy("position").collect()
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert [(row.position, row[:2]) for row in ranked] == list(
        enumerate(expected, start=1)
    )
    expected_totals = list(accumulate(value for _, value in expected))
    assert [row.running_total for row in ranked] == pytest.approx(expected_totals)
    assert ranked[-1].running_total == ranked[-1].grand_total


def test_connected_components_handles_long_paths_and_large_star_graphs(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(components, "HOT_KEY_ROWS", 500)
    edges = [(n, n + 1) for n in range(600)] + [(1000, n) for n in range(1001, 1400)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    edges += [(-1, -1)]
    nodes_by_component = defaultdict(set)
    labels_df = components.connected_components(
        literal_frame(spark, edges, "src int, dst int")
    )
    for node, component in labels_df.collect():
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert set(map(frozenset, nodes_by_component.values())) == {
        c for c in find_connected_components(edges) if len(c) > 1
    }


@pytest.mark.parametrize(
    ("max_distance", "budget"), [(0, 32), (1, 1), (2, 32), (2, 1), (3, 32)]
)
def test_near_pairs_matches_brute_force(spark, rng, max_distance, budget):
    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "🌞"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    suffixes = {"".join(rng.choices("abñ🌞", k=rng.randint(0, 7))) for _ in range(30)}
    targets = sorted(
        suffixes | {f"a long shared start {suffix}" for suffix in suffixes} | {""}
    )
    probes = sorted({add_typos(text) for text in targets * 2})
    distances = {(p, t): levenshtein_distance(p, t) for p in probes for t in targets}

    input_dfs = [
        literal_frame(spark, zip(texts), "text string") for texts in (probes, targets)
    ]
    pairs_df = near_pairs(*input_dfs, max_distance, comparisons_per_text=budget)

    assert collect_row_counts(pairs_df) == {
        (*pair, d): 1 for pair, d in distances.items() if d <= max_distance
    }


def test_nearest_only_pruning_keeps_closest_pairs_for_hot_keys(spark, rng):
    targets = [
        f"Comercial Andina {number:04}" for number in rng.sample(range(3000), 400)
    ]
    probes = {
        f"Comercial Andina {rng.randrange(9999):04}{suffix}"
        for suffix in ["", "x"] * 20
    }
    input_dfs = [
        literal_frame(spark, zip(texts), "text string") for texts in (probes, targets)
    ]

    pairs = set(
        collect_row_counts(
            near_pairs(*input_dfs, 2, nearest_only=True, comparisons_per_text=2)
        )
    )

    all_matches = {
        (p, t, d)
        for p in probes
        for t in targets
        if (d := levenshtein_distance(p[16:], t[16:])) <= 2
    }
    min_distances = {
        probe: distance
        for probe, _, distance in sorted(all_matches, key=lambda pair: -pair[2])
    }
    assert (
        {pair for pair in all_matches if pair[2] == min_distances[pair[0]]}
        <= pairs
        < all_matches
    )


def test_near_pairs_matches_only_within_group(spark):
    texts_df = literal_frame(
        spark, [(1, "abc"), (1, "abd"), (2, "abe")], "group int, text string"
    )
    pairs_df = near_pairs(texts_df, texts_df, 1, within=["group"]).filter(
        "distance > 0"
    )
    assert set(collect_row_counts(pairs_df)) == {
        (1, "abc", "abd", 1),
        (1, "abd", "abc", 1),
    }


def test_day_effects_match_least_squares_and_are_null_for_disconnected_days(spark, rng):
    connected = [
        (rng.randrange(25), day(rng.randrange(8)), rng.gauss(0, 1)) for _ in range(150)
    ]
    connected += [
        (100 + n, day(7 + n + offset), rng.random())
        for n in range(9)
        for offset in (0, 1)
    ]
    disconnected = [(200, day(30), 1.0), (200, day(31), 2.0), (201, day(32), 3.0)]
    df = literal_frame(
        spark, connected + disconnected, "account int, day date, value double"
    )

    fitted = dict(
        fit_day_effects(df, ["account"], "day", "value").drop("row_count").collect()
    )

    expected = fit_day_fixed_effects(connected) | dict.fromkeys(map(day, (30, 31, 32)))
    assert fitted == pytest.approx(expected)


def test_stratified_sample_is_uniform_over_rows_including_duplicates(spark):
    values = (
        ["common"] * 20 + ["pair", "pair", None] + [f"single {n}" for n in range(7)]
    )
    num_strata, sample_size = 600, 5
    rows = [(stratum, value) for stratum in range(num_strata) for value in values]
    df = literal_frame(spark, rows, "stratum int, value string")

    sample = collect_row_counts(
        stratified_sample(df, ["stratum"], sample_size, seed=3).select(
            "stratum", "value"
        )
    )

    assert sample <= Counter(rows)
    sizes_by_stratum = Counter(stratum for stratum, _ in sample.elements())
    assert sizes_by_stratum == dict.fromkeys(range(num_strata), sample_size)
    for value, frequency in Counter(values).items():
        sampled_counts = np.array(
            [sample[stratum, value] for stratum in range(num_strata)]
        )
        proportion = frequency / len(values)
        variance = (
            sample_size
            * proportion
            * (1 - proportion)
            * (len(values) - sample_size)
            / (len(values) - 1)
        )
        assert sampled_counts.mean() == pytest.approx(
            sample_size * proportion, abs=4 * (variance / num_strata) ** 0.5
        )
        assert sampled_counts.var() == pytest.approx(variance, rel=0.3)


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, rng):
    rows = [(n % 2 or None, n // 3) for n in range(300)]

    def draw_sample(seed):
        rng.shuffle(rows)
        df = literal_frame(spark, rows, "stratum int, value int")
        return collect_row_counts(stratified_sample(df, ["stratum"], 10, seed))

    assert draw_sample(1) == draw_sample(1) != draw_sample(2)


def test_near_pairs_keeps_all_matches_for_salted_hot_key(spark, monkeypatch):
    monkeypatch.setattr("wattlake.operators.edit_distance.PAIRS_PER_SALT", 20)
    probes, targets = (
        [f"Lote {suffix}" for suffix in suffixes]
        for suffixes in ("abcdefghij", "0123456789")
    )
    input_dfs = [
        literal_frame(spark, list(zip(texts)), "text string")
        for texts in (probes, targets)
    ]
    pairs_df = near_pairs(*input_dfs, 1, comparisons_per_text=2).select(
        "probe", "target", "distance"
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b, 1) for a in probes for b in targets
    ]


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_filtered_lookup_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    fact_df = spark.range(2_000).selectExpr("id", "string(nullif(id % 700, 0)) AS key")
    lookup_df = fact_df.filter("id % 9 = 0").withColumnRenamed("id", "value")
    joined_df = joins.Lookup(lookup_df, ["key"], max_bytes=0).add_to_few(fact_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        joins.join_null_safe(fact_df, lookup_df, ["key"], "left")
    )
