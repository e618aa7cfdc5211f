"""Toxicity scoring with weak supervision.

Based on Ratner et al., "Snorkel: rapid training data creation with weak supervision", VLDB 2017.
Labelling functions (voters) are applied to every document. They are either hand-written or
lexicons mined from the available labels. A label model estimates each voter's reliability from
the votes. A linear classifier is then trained on its posterior labels, which lets it generalize
to terms that no voter covers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sqrt,
    when,
    xxhash64,
)

from wattlake.llm.batches import (
    ColumnArrays,
    iter_slices,
    sanitize_text,
    with_computed_columns,
)
from wattlake.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from wattlake.llm.linear import Ftrl, LinearModel, SparseRows, softmax
from wattlake.llm.training_sample import SampleLimit
from wattlake.llm.voters import ENGLISH_VOTERS, VoterEnsemble, TermMatrix

MAX_LABELS = 100_000
DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=12_000, text_bytes=32 * 1024 * 1024)
DEFAULT_TRAINER = Ftrl(learning_rate=1.0, smoothing=1.0, l1=1.0, l2=0.01, epochs=4)

# A text's votes are stored as a bitmask in a single long.
MAX_LABELLING_FUNCTIONS = 63
# Within each significance tier, mined terms are distributed round-robin across this many voters.
MINED_TIERS = (0, 100, 300, 1000)
VOTERS_PER_TIER = 3
MIN_PRECISION = 0.8
# The Wilson lower bound on a mined term's precision (z = STANDARD_ERRORS) must close at least
# MIN_LIFT of the gap between the base rate and 1.
STANDARD_ERRORS, MIN_LIFT = 3.0, 0.2
# The classifier's vocabulary is the most frequent terms in the sample's likely toxic texts.
MAX_VOCABULARY_SIZE = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A voter ensemble with its fitted label model and linear classifier."""

    panel: VoterEnsemble
    label_model: LabelModel
    vocabulary: pa.Array
    linear: LinearModel

    def predict(self, texts: pa.Array) -> ColumnArrays:
        terms = TermMatrix(texts)
        features = _build_features(terms, self.panel.hits(terms), self.vocabulary)
        return [np.minimum(softmax(self.linear.logits(features))[:, 1], 1.0)]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    panel: VoterEnsemble = ENGLISH_VOTERS,
    *,
    max_labels: int = MAX_LABELS,
    sample: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    trainer: Ftrl = DEFAULT_TRAINER,
) -> ToxicityModel:
    """Fit a model on the `text` of `docs` and on `labels` (`doc_id`, `toxic`), which may be empty.

    At most `max_labels` labels are used, to limit the broadcast size. Null and conflicting labels
    are ignored. Votes are counted over all documents. The classifier is fitted on a deduplicated
    sample whose size is limited by `sample`.
    """
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(_select_usable_labels(labels, max_labels)), "doc_id", "left")
        .select("text", coalesce("toxic", lit(UNLABELLED)).alias("toxic"))
    )
    mined_lexicons = mine_lexicons(texts.filter(col("toxic") != UNLABELLED))
    panel = VoterEnsemble({**panel.lexicons, **mined_lexicons}, panel.patterns)
    if len(panel.names) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"A panel has at most {MAX_LABELLING_FUNCTIONS} voters, the mined ones included."
        )

    patterns = _count_vote_patterns(texts, panel)
    vote_masks, gold_labels, counts, byte_sizes = (
        column.to_numpy() for column in patterns.columns
    )
    label_model = fit_label_model(
        vote_masks[:, None] >> _vote_bit_positions(panel) & 1, counts, gold_labels
    )

    training_data = sample.draw(
        texts, sample.rate(int(counts.sum()), int(byte_sizes.sum()))
    )
    return _fit_classifier(training_data, panel, label_model, trainer)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for the full `text`, overwriting any existing `score`.

    Null and empty texts score the same as texts with no matching features. Requires no shuffle.
    """
    return with_computed_columns(docs, sanitize_text(), model.predict, "score double")


def mine_lexicons(labelled: DataFrame) -> dict[str, list[str]]:
    """Build lexicons of terms, in any language, that occur almost exclusively in `toxic` texts."""
    deduplicated = labelled.distinct()
    (base_rate,) = labelled.agg(avg("toxic")).first()
    if not base_rate:
        return {}
    term_counts = deduplicated.mapInArrow(
        _count_terms, "term string, toxic long, texts long"
    )
    totals = term_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("n")
    )
    precision = col("toxic") / col("n")
    lower_bound = _wilson_lower_bound(precision, col("n"))
    top_terms = (
        totals.filter(precision >= MIN_PRECISION)
        .filter(lower_bound >= base_rate + MIN_LIFT * (1 - base_rate))
        .orderBy(lower_bound.desc(), "term")
        .limit(MINED_TIERS[-1])
    )
    terms = [row.term for row in top_terms.collect()]
    return {
        f"mined_{offset}": terms[offset:end:VOTERS_PER_TIER]
        for start, end in zip(MINED_TIERS, MINED_TIERS[1:])
        for offset in range(start, min(start + VOTERS_PER_TIER, len(terms)))
    }


def _select_usable_labels(labels: DataFrame, limit: int) -> DataFrame:
    toxic = col("toxic").cast("boolean").cast("int")
    resolved_labels = labels.groupBy("doc_id").agg(
        when(F.min(toxic) == F.max(toxic), F.min(toxic)).alias("toxic")
    )
    return resolved_labels.dropna().orderBy(xxhash64("doc_id")).limit(limit)


def _wilson_lower_bound(rate: Column, count: Column) -> Column:
    z2_over_n = STANDARD_ERRORS**2 / count
    return (
        rate + z2_over_n / 2 - sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch, among toxic texts and among all texts."""
    for batch in filter(len, batches):
        chunks = []
        for row_slice in iter_slices(batch["text"]):
            terms = TermMatrix(batch["text"][row_slice])
            rows, columns, _, _ = terms.counts
            is_toxic = batch["toxic"][row_slice].to_numpy()[rows] == 1
            toxic_counts = np.bincount(columns[is_toxic], minlength=len(terms.names))
            doc_counts = np.bincount(columns, minlength=len(terms.names))
            term_counts = pa.table(
                {"term": terms.names, "toxic": toxic_counts, "texts": doc_counts}
            )
            chunks.append(term_counts.filter(doc_counts > 0))
        by_term = pa.concat_tables(chunks).group_by("term", use_threads=False)
        totals = by_term.aggregate([("toxic", "sum"), ("texts", "sum")])
        yield from totals.rename_columns(["term", "toxic", "texts"]).to_batches()


def _count_vote_patterns(texts: DataFrame, panel: VoterEnsemble) -> pa.Table:
    """Count documents and bytes per vote mask and label. The voter count bounds the result size."""
    votes = with_computed_columns(
        texts, col("text"), partial(_encode_vote_masks, panel=panel), "ballot long"
    )
    aggregates = F.count("*"), F.sum(octet_length("text"))
    patterns = votes.groupBy("ballot", "toxic").agg(*aggregates).toArrow()
    return patterns.sort_by([("ballot", "ascending"), ("toxic", "ascending")])


def _encode_vote_masks(texts: pa.Array, panel: VoterEnsemble) -> ColumnArrays:
    return [(panel.hits(TermMatrix(texts)) > 0) @ (1 << _vote_bit_positions(panel))]


def _vote_bit_positions(panel: VoterEnsemble) -> np.ndarray:
    return np.arange(len(panel.names))


def _fit_classifier(
    training_data: pa.Table,
    panel: VoterEnsemble,
    label_model: LabelModel,
    trainer: Ftrl,
) -> ToxicityModel:
    texts = training_data["text"].combine_chunks()
    gold_labels = training_data["toxic"].to_numpy()
    hits = np.zeros((len(texts), len(panel.names)))
    for row_slice in iter_slices(texts):
        hits[row_slice] = panel.hits(TermMatrix(texts[row_slice]))
    targets = label_model.posteriors(hits > 0)
    targets[gold_labels != UNLABELLED] = np.eye(2)[
        gold_labels[gold_labels != UNLABELLED]
    ]

    vocabulary = _get_frequent_terms(training_data.filter(targets[:, 1] > 0.5))
    batches = [
        batch
        for row_slice in iter_slices(texts)
        for batch in _build_features(
            TermMatrix(texts[row_slice]), hits[row_slice], vocabulary
        ).in_batches(trainer.batch_rows)
    ]
    weights, bias = trainer.fit(batches, targets, len(vocabulary) + len(panel.names))
    term_weights = weights[: len(vocabulary)]
    voter_weights = weights[len(vocabulary) :]
    is_nonzero = term_weights.any(axis=1)
    linear = LinearModel(np.vstack([term_weights[is_nonzero], voter_weights]), bias)
    return ToxicityModel(panel, label_model, vocabulary.filter(is_nonzero), linear)


def _get_frequent_terms(texts: pa.Table) -> pa.Array:
    term_counts = list(_count_terms(texts.combine_chunks().to_batches()))
    if not term_counts:
        return pa.array([], pa.string())
    sort_keys = [("texts", "descending"), ("term", "ascending")]
    return (
        pa.Table.from_batches(term_counts)
        .sort_by(sort_keys)["term"][:MAX_VOCABULARY_SIZE]
        .combine_chunks()
    )


def _build_features(
    terms: TermMatrix, hits: np.ndarray, vocabulary: pa.Array
) -> SparseRows:
    """Build sparse features: vocabulary term counts followed by voter hit counts.

    Term features are normalized by text length so that small weights do not accumulate in long
    texts. Hit features are not, so that a few insults still affect a long text's score.
    """
    rows, columns, counts, n_rows = terms.among(vocabulary)
    length_norms = np.sqrt(np.bincount(terms.counts.rows, minlength=n_rows))
    hit_rows, hit_voters = np.nonzero(hits)
    values = np.append(
        np.log2(1 + counts) / length_norms[rows],
        np.log2(1 + hits[hit_rows, hit_voters]),
    )
    rows = np.append(rows, hit_rows)
    columns = np.append(columns, len(vocabulary) + hit_voters)
    order = np.argsort(rows, kind="stable")
    return SparseRows(rows[order], columns[order], values[order], n_rows)
