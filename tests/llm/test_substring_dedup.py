"""Tests for substring deduplication against a brute-force sliding-window search."""

import re

import pytest

from tests.comparison import assert_matches_sql, get_physical_plan
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)
from wattlake.expected_sql import load_expected_sql
from wattlake.llm import queries, substring_dedup
from wattlake.llm.substring_dedup import remove_repeated_spans


def brute_force_dedup(texts, window):
    seen, results = set(), []
    for text in texts:
        tokens, removed_positions = re.findall(r"[^ \t-\r]+", text or ""), set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                len(tokens),
                [word for i, word in enumerate(tokens) if i not in removed_positions],
            )
        )
    return results


def assert_matches_brute_force(spark, texts, window):
    docs = create_documents_df(spark, list(enumerate(texts))).repartition(5)
    rows = sorted(remove_repeated_spans(docs, window).collect())
    actual = [(row.n_words, re.findall(r"[^ \t-\r]+", row.text or "")) for row in rows]
    assert actual == brute_force_dedup(texts, window)
    for row, (num_words, remaining_words) in zip(rows, actual):
        assert (
            row.n_removed
            == num_words - len(remaining_words)
            == sum(end - start for start, end in row.removed_spans)
        )


def generate_overlapping_texts(rng, num_texts):
    """Generate texts from slices of shared sources so that duplicates overlap, nest and branch."""
    sources = [words(rng, 90) for _ in range(num_texts // 3)] + [
        ["ha"] * 60,
        ["a", "b", "c"] * 20,
    ]
    texts = []
    for _ in range(num_texts):
        tokens = []
        for source in rng.choices(sources, k=rng.randint(1, 3)):
            start = rng.choice([0, rng.randrange(50)])
            tokens += source[start : start + rng.choice([19, 20, 21, 45, 90])]
            tokens += words(rng, rng.choice([0, 0, 1, 30]))
        texts.append(rng.choice([" ", "\n", " \t"]).join(tokens))
    return texts


@pytest.mark.parametrize("window", [2, 7, 20])
def test_matches_brute_force(spark, rng, window):
    repetitive_texts = [
        " ".join(rng.choices("xy", k=rng.randrange(80))) for _ in range(20)
    ]
    assert_matches_brute_force(
        spark,
        [*generate_overlapping_texts(rng, 300), *repetitive_texts, *EDGE_CASE_TEXTS],
        window,
    )


def test_handles_long_text_and_high_frequency_passage(spark, rng):
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 300_000)
    texts = [
        f"{generate_text(rng, 30)} {passage if i % 3 == 0 else ''} {i}"
        for i in range(900)
    ]
    assert_matches_brute_force(
        spark, [*texts, f"{long_text} {passage} {long_text[:5000]}"], 20
    )


def test_node_hash_collisions_do_not_affect_results(spark, rng, monkeypatch):
    original_nodes = substring_dedup._DocumentWalks.nodes

    def get_colliding_nodes(walks):
        return original_nodes(walks) % 64

    monkeypatch.setattr(substring_dedup._DocumentWalks, "nodes", get_colliding_nodes)
    assert_matches_brute_force(spark, generate_overlapping_texts(rng, 60), 20)


def test_preserves_whitespace_ids_and_extra_columns(spark):
    rows = [(2, "x  y\na b\tc  z\n"), (1, " a b c"), (1, " a b c")]
    rows += [(None, "a b c!"), (None, "a b c")]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*rows, (3, None)]),
        "doc",
        "_row",
        "repeats",
        "N_WORDS",
    )
    deduped_df = remove_repeated_spans(docs, 3)
    actual = deduped_df.collect()
    assert sorted(str(row[:1] + (row.text,)) for row in actual) == sorted(
        map(str, [(2, "x  y\nz\n"), *rows[1:4], (None, ""), (3, None)])
    )
    assert {(row.doc, row["_row"], row.repeats, row["a.b c"]) for row in actual} == {
        ("doc", "_row", "repeats", "a.b c")
    }
    assert "N_WORDS" not in deduped_df.columns


def test_deduplicates_passage_across_texts_with_same_id(spark):
    docs = create_documents_df(spark, [(1, "a b c d"), (1, "e a b c")])
    assert sorted(
        row.n_removed for row in remove_repeated_spans(docs, 3).collect()
    ) == [0, 3]


def test_duplicate_rows_do_not_duplicate_aggregated_hashes(spark, rng):
    passage = generate_text(rng, 30)
    rows = [(1, f"{passage} between {passage}")] * 400
    texts_df = create_documents_df(spark, rows).toDF("doc", "text").repartition(8)
    unresolved_df = substring_dedup._find_unresolved_minimizers(texts_df, 20)
    for aggregated_df in (
        unresolved_df,
        substring_dedup._find_junctions(texts_df, unresolved_df, 20),
    ):
        ((_, hashes),) = aggregated_df.collect()
        assert len(hashes) == len(set(hashes))


def test_empty_input(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []


@pytest.mark.usefixtures("no_broadcast")
def test_query_matches_reference_sql_and_shuffles_texts_once(spark, small_dir):
    result_df = queries.words_without_repeats(spark, small_dir)
    assert_matches_sql(
        result_df, load_expected_sql("wattlake.llm", "words_without_repeats"), small_dir
    )
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("Scan parquet")
        == 2
    )
