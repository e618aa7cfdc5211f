"""Tests for language identification accuracy and calibration on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from wattlake.llm import linear, queries
from wattlake.llm.corpus import read_table
from wattlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    count_ngrams,
)
from wattlake.llm.training_sample import SampleLimit

# Three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ta ri mo".split(),
    "bb": "sch ung ei ta".split(),
    "cc": "да не ри".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    languages = ["aa"] * 1500 + ["bb"] * 100 + ["cc"] * 8
    rows = [(None, generate_text(rng, 30, SYLLABLES[lang]), lang) for lang in languages]
    rows += [rows[0]] * 500 + [
        (1, None, "unseen"),
        (2, "123", "unseen"),
        (3, "kaki", None),
    ]
    return fit_language_model(
        create_documents_df(spark, rows, "lang string"), SampleLimit(300, 10**6)
    )


def test_bounded_sample_keeps_rare_languages(spark, rng, model):
    rows = [
        (i, generate_text(rng, 12, SYLLABLES[lang]), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    predictions = identify_languages(
        create_documents_df(spark, rows, "lang string"), model
    ).collect()
    assert model.languages == list(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(
    spark, rng, model
):
    long_text = f"{generate_text(rng, 300, SYLLABLES['aa'][:1])} {generate_text(rng, 200_000, SYLLABLES['bb'])}"
    texts = [None, "", " \n", "12 🌞 !?", long_text, long_text]
    docs = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "score",
        "lang_pred",
    )
    predictions = identify_languages(docs, model).select("lang_pred", "score").collect()
    assert predictions[:4] == [("und", 0.0)] * 4
    assert predictions[4] == predictions[5] and predictions[4].lang_pred == "bb"


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "a", "aa")], ("aa", 1))]
)
def test_fits_on_empty_or_single_row_input(spark, rows, expected):
    model = fit_language_model(create_documents_df(spark, rows, "lang string"))
    assert (
        identify_languages(create_documents_df(spark, [(1, "b")]), model).first()[2:]
        == expected
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_ngrams_do_not_cross_text_boundaries():
    counts = count_ngrams(pa.array(["AbAb", "", "é"]))
    assert np.bincount(counts.rows, counts.values).tolist() == [
        6 + 5 + 4,
        2 + 1,
        3 + 2 + 1,
    ]
    assert np.bincount(counts.rows).tolist() == [3 + 4 + 4, 1 + 1, 2 + 2 + 1]


def test_elastic_net_zeroes_uninformative_features():
    generator = np.random.default_rng(5)
    classes = generator.integers(0, 3, 600)
    columns = np.column_stack([classes, generator.integers(3, 300, 600)]).ravel()
    features = linear.SparseRows(np.arange(1200) // 2, columns, np.ones(1200), 600)
    trainer = linear.Ftrl(learning_rate=1, smoothing=1, l1=2, l2=0.1, epochs=2)
    classifier = trainer.fit(list(features.in_batches(16)), np.eye(3)[classes], 300)
    assert np.flatnonzero(classifier.weights.any(axis=1)).tolist() == [0, 1, 2]
    assert np.array_equal(classifier.logits(features).argmax(axis=1), classes)


def test_temperature_scaling_corrects_overconfidence():
    generator = np.random.default_rng(6)
    logits = generator.normal(0, 1.5, (5000, 3))
    targets = generator.multinomial(1, linear.softmax(logits))
    assert linear.fit_temperature(4 * logits, targets) == pytest.approx(4, rel=0.1)


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out])
    assert len(rows) == labels_df.count() and accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.05)
