"""Language identification by logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, octet_length

from wattlake.llm.batches import (
    ColumnArrays,
    iter_slices,
    sanitize_text,
    with_computed_columns,
)
from wattlake.llm.linear import Ftrl, LinearModel, SparseRows, fit_temperature, softmax
from wattlake.llm.training_sample import SampleLimit

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# An n-gram's bucket is packed into 32 bits together with its text's row index in the slice.
BUCKET_BITS = 18
NUM_BUCKETS = 2**BUCKET_BITS
# 2**32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B1

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=8_000, text_bytes=32 * 1024 * 1024)
DEFAULT_TRAINER = Ftrl(learning_rate=1.0, smoothing=0.1, l1=0.01, l2=0.01, epochs=3)
# Every Nth sampled document is held out of training and used to calibrate the scores.
CALIBRATION_SPLIT_MODULUS = 4


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    linear: LinearModel
    temperature: float

    def predict(self, texts: pa.Array) -> ColumnArrays:
        """Return the most likely language of each text and its calibrated probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = softmax(
            self.linear.logits(compute_tf_idf(texts, self.idf)) / self.temperature
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        scores = np.minimum(probs.max(axis=1), 1.0)
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, scores, 0.0
        )


def fit_language_model(
    docs_df: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    trainer: Ftrl = DEFAULT_TRAINER,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, ignoring rows with no language or no letters.

    Document frequencies are computed over all remaining rows. The weights and temperature are
    fitted on a deduplicated, stratified sample that splits `sample_limit` equally among languages.
    This keeps common languages from dominating rare ones, and scores assume a uniform prior.
    """
    labelled_df = docs_df.select("lang", sanitize_text().alias("text")).filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_stats = (
        labelled_df.groupBy("lang")
        .agg(count("*"), F.sum(octet_length("text")))
        .collect()
    )
    rates = {
        lang: sample_limit.rate(num_rows, num_bytes, 1 / len(lang_stats))
        for lang, num_rows, num_bytes in sorted(lang_stats)
    }
    if not rates:
        return LanguageModel(
            [], np.empty(0), LinearModel(np.empty((0, 0)), np.empty(0)), 1.0
        )
    languages = list(rates)
    idf = _compute_idf(labelled_df, sum(num_rows for _, num_rows, _ in lang_stats))

    rate_by_lang = map_from_arrays(lit(languages), lit(list(rates.values())))
    sample = sample_limit.draw(labelled_df, rate_by_lang[col("lang")])
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    targets = np.eye(len(languages))[labels]
    is_calibration = (targets.cumsum(axis=0) * targets).sum(
        axis=1
    ) % CALIBRATION_SPLIT_MODULUS == 0

    def iter_feature_batches(mask: np.ndarray) -> Iterator[SparseRows]:
        texts = sample["text"].filter(mask).combine_chunks()
        for row_slice in iter_slices(texts):
            yield from compute_tf_idf(texts[row_slice], idf).in_batches(
                trainer.batch_rows
            )

    linear_model = trainer.fit(
        list(iter_feature_batches(~is_calibration)),
        targets[~is_calibration],
        NUM_BUCKETS,
    )
    logits = np.vstack(
        [targets[:0], *map(linear_model.logits, iter_feature_batches(is_calibration))]
    )
    return LanguageModel(
        languages, idf, linear_model, fit_temperature(logits, targets[is_calibration])
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the `lang_pred` and `score` columns, predicted from each full `text`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first by name. Does not trigger a shuffle.
    """
    return with_computed_columns(
        docs_df, sanitize_text(), model.predict, "lang_pred string, score double"
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text, lower-cased and padded with a space at both ends."""
    padded_texts = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    row_bits = np.arange(len(padded_texts), dtype=np.uint32) << BUCKET_BITS
    char_row_bits = np.repeat(row_bits, [len(text) for text in padded_texts])
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = hashes[:-1]
        hashes = ((hashes ^ (hashes >> 15)) + code_points[offset:]) * HASH_MULTIPLIER
        start_row_bits = char_row_bits[: len(hashes)]
        keys.append(
            (start_row_bits | hashes >> (32 - BUCKET_BITS))[
                start_row_bits == char_row_bits[offset:]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    unique_keys = unique_keys.astype(np.int64)
    return SparseRows(
        unique_keys >> BUCKET_BITS,
        unique_keys & (NUM_BUCKETS - 1),
        counts,
        len(padded_texts),
    )


def compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute an L2-normalised TF-IDF vector for each text, using logarithmic term frequency."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(np.bincount(counts.rows, values**2))
    return counts._replace(values=values / norms[counts.rows])


def _compute_idf(docs_df: DataFrame, num_docs: int) -> np.ndarray:
    """Compute each bucket's smoothed IDF. Collects at most one row per bucket to the driver."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                np.add.at(doc_counts, count_ngrams(batch["text"][row_slice]).columns, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_doc_frequencies, "bucket long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.zeros(NUM_BUCKETS)
    doc_frequencies[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)
