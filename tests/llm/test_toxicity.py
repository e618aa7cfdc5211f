"""Tests for weakly supervised toxicity scoring. All insults here are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from wattlake.llm import queries
from wattlake.llm.corpus import read_table
from wattlake.llm.label_model import UNLABELLED, fit_label_model
from wattlake.llm.toxicity import fit_toxicity_model, score_toxicity
from wattlake.llm.voters import ENGLISH_VOTERS, TermMatrix
from wattlake.operators.frames import literal_frame

ENGLISH_LEXICON = "idiot loser disgusting scum moron pathetic".split()
SYNTHETIC_LEXICON = "xorq jyxx qwyl zyxc cyqj".split()


def create_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id long, toxic int")


def generate_corpus(rng, count, *lexicons):
    """Generate documents where every fifth one has three insults from a random lexicon."""
    insults = [
        rng.choices(rng.choice(lexicons), k=3 * (n % 5 == 0)) for n in range(count)
    ]
    return [
        (n, " ".join([generate_text(rng, 60), *terms]))
        for n, terms in enumerate(insults)
    ]


def compute_accuracy(spark, rows, model):
    scored_rows = score_toxicity(create_documents_df(spark, rows), model).collect()
    return np.mean([(row.score >= 0.3) == (row.doc_id % 5 == 0) for row in scored_rows])


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
    ]
    rows = generate_corpus(
        random.Random(1), 1500, ENGLISH_LEXICON, SYNTHETIC_LEXICON
    ) + [(None, None), (7, "")]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "toxic", "ballot"
    )
    return fit_toxicity_model(docs_df, create_labels_df(spark, labels))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    generator = np.random.default_rng(7)
    is_toxic = generator.random(50_000) < 0.2
    vote_rates = np.array([[0.01, 0.02, 0.05, 0.01, 0.3], [0.7, 0.6, 0.5, 0.4, 0.4]])
    votes = generator.random((50_000, 5)) < vote_rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    label_model = fit_label_model(patterns, counts, np.full(len(counts), UNLABELLED))

    assert label_model.priors[1] == pytest.approx(0.2, abs=0.01)
    assert label_model.accuracies == pytest.approx(
        [is_toxic[v].mean() for v in votes.T], abs=0.02
    )
    assert (
        label_model.correlations[4, 5] > 0.99
        and abs(label_model.correlations[0, 1]) < 0.05
    )
    correlated_posterior, accurate_posterior = label_model.posteriors(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior[1] < 0.05 and accurate_posterior[1] > 0.95


def test_voters_match_whole_words_stems_and_patterns():
    expected_voters = {
        "“IDIOT”, shut up": {"stupidity", "dismissal"},
        "f*ck, I hope you die": {"masked_word", "threat"},
        "You're such a shitty cook": {"name_calling", "profanity"},
        "an oxymoron about closers": set(),
        "": set(),
    }
    hits = ENGLISH_VOTERS.hits(TermMatrix(pa.array(expected_voters)))
    assert [set(np.array(ENGLISH_VOTERS.names)[row > 0]) for row in hits] == list(
        expected_voters.values()
    )


def test_mined_lexicons_generalize_to_unseen_texts(spark, rng, model):
    assert (
        compute_accuracy(
            spark, generate_corpus(rng, 500, ENGLISH_LEXICON, SYNTHETIC_LEXICON), model
        )
        > 0.99
    )


def test_model_trains_without_labels(spark, rng):
    model = fit_toxicity_model(
        create_documents_df(spark, generate_corpus(rng, 800, ENGLISH_LEXICON)),
        create_labels_df(spark, []),
    )
    assert (
        compute_accuracy(spark, generate_corpus(rng, 500, ENGLISH_LEXICON), model)
        > 0.99
    )


def test_flags_insults_at_end_of_long_text_but_not_edge_case_texts(spark, rng, model):
    long_text = generate_text(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        f"{long_text} idiot loser scum",
        f"{long_text} xorq jyxx qwyl",
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "score"
    )
    scores = [
        row.score for row in score_toxicity(docs_df, model).select("score").collect()
    ]
    assert all(0 <= score < 0.3 for score in scores[:-2])
    assert all(0.5 < score <= 1 for score in scores[-2:])


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, create_labels_df(spark, []))
        ).collect()
        == []
    )


def test_query_meets_f1_threshold_on_held_out_documents(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    y_true, y_pred = np.array(scored_df.select("toxic", "predicted").collect()).T
    assert 2 * (y_true * y_pred).sum() / (y_true + y_pred).sum() > 0.75
