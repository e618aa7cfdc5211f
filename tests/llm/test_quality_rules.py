"""Tests that quality metrics are exact and thresholds respect the false rejection bound."""

import re
from collections import Counter
from math import comb

import numpy as np
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)
from wattlake.expected_sql import load_expected_sql
from wattlake.llm import queries, risk_control
from wattlake.llm.corpus import read_table
from wattlake.llm.quality_rules import (
    calibrate_thresholds,
    apply_quality_rules,
    measure_quality,
)
from wattlake.operators.frames import literal_frame

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def create_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id long, quality int")


def brute_force_metrics(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark, rng):
    fragments = [
        "a",
        "b",
        "é🌞",
        "#|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        " ",
        "long" * 5,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 300_000)]
    metrics_df = measure_quality(create_documents_df(spark, list(enumerate(texts))))
    actual = [
        row[1:]
        for row in sorted(metrics_df.select("doc_id", *BASE_METRIC_COLUMNS).collect())
    ]
    assert actual == [brute_force_metrics(text or "") for text in texts]


def test_binomial_tails_and_bounds_are_exact():
    expected_cdf = sum(comb(300, n) * 0.02**n * 0.98 ** (300 - n) for n in range(5))
    assert risk_control.binomial_cdf(4, 300, 0.02) == pytest.approx(expected_cdf)
    assert risk_control.clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    certified_counts = [
        risk_control.count_certified_candidates([0, 0, 9], n, 0.05, 0.05)
        for n in (0, 58, 59)
    ]
    assert certified_counts == [0, 0, 2]


def test_certified_candidates_rarely_exceed_risk_limit():
    generator = np.random.default_rng(4)
    rates = np.linspace(0.001, 0.101, 51)
    violations = 0
    for _ in range(1000):
        errors = np.searchsorted(np.sort(generator.random(400)), rates)
        violations += (
            rates[
                : risk_control.count_certified_candidates(errors, 400, 0.05, 0.1)
            ].max()
            > 0.05
        )
    assert 0 < violations <= 100


def test_calibrates_thresholds_per_stratum(spark, rng):
    def generate_noisy_text(symbol_rate):
        return " ".join(
            word + "#" * (rng.random() < symbol_rate) for word in words(rng, 80)
        )

    profiles = [("prose", 0.01, 1)] * 4 + [("prose", 0.6, 0)] + [("code", 0.6, 1)] * 4
    doc_profiles = [profiles[i % len(profiles)] for i in range(1800)] + [
        ("rare", 0.9, 0),
        (None, 0.9, 0),
    ]
    rows = [
        (i, generate_noisy_text(rate), lang)
        for i, (lang, rate, _) in enumerate(doc_profiles)
    ]
    metrics_df = measure_quality(create_documents_df(spark, rows, "lang string"))

    thresholds = calibrate_thresholds(
        metrics_df,
        create_labels_df(spark, [(i, doc_profiles[i][2]) for i in range(900)]),
    )

    assert set(thresholds.strata) == {"prose", "code"}
    assert all(0 < s.false_rejection_bound <= 0.05 for s in thresholds.strata.values())
    assert not thresholds.pooled.cutoffs
    held_out = (
        apply_quality_rules(metrics_df, thresholds).filter("doc_id >= 900").collect()
    )
    rejected = Counter(doc_profiles[row.doc_id] for row in held_out if not row.kept)
    assert rejected == {("prose", 0.6, 0): 100}


def test_edge_case_rows_and_labels_fall_back_to_base_rules(spark, rng):
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 49), "same words " * 40]
    rows = [(1, text, None) for text in texts] + [
        (None, generate_text(rng, 50), "en")
    ] * 2
    docs = create_documents_df(spark, rows, "lang string")
    metrics_df = measure_quality(
        add_conflicting_columns(docs, "kept", "n_words", "value", "symbols")
    )
    labels_df = create_labels_df(spark, [(1, 0), (1, 1), (2, None), (None, 0)])
    actual = apply_quality_rules(
        metrics_df, calibrate_thresholds(metrics_df, labels_df)
    ).collect()
    assert [row.kept for row in actual] == [False] * len(texts) + [True] * 2
    assert {row.symbols for row in actual} == {"symbols"}


def test_empty_input(spark):
    metrics_df = measure_quality(create_documents_df(spark, [], "lang string"))
    assert (
        apply_quality_rules(
            metrics_df, calibrate_thresholds(metrics_df, create_labels_df(spark, []))
        ).collect()
        == []
    )


def test_query_matches_reference_sql_and_labels(spark, medium_dir):
    result_df = queries.quality_verdicts(spark, medium_dir)
    sql = load_expected_sql("wattlake.llm", "base_quality_counts")
    assert_matches_sql(result_df.drop("kept", "failed_rules"), sql, medium_dir)
    labelled_rows = result_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept and row.base_failed for row in labelled_rows)
    assert (
        np.mean(
            [row.kept == row.quality for row in labelled_rows if not row.base_failed]
        )
        > 0.97
    )
