"""Rule-based text quality filtering with a statistically bounded false rejection rate.

Fixed base rules reject short and repetitive texts. Each additional rule measures one signal of
low quality, with a cutoff set a number of standard deviations above the mean of good documents
in the same stratum. The means and standard deviations are estimated on one split of the labels.
Exact binomial tests on the holdout split certify candidate cutoffs, and the certified candidate
with the fewest errors is used.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    pmod,
    size,
    stddev_pop,
    when,
    xxhash64,
)

from wattlake.llm.arrays import GOLDEN_GAMMA, is_run_start, hash_windows
from wattlake.llm.batches import ColumnArrays, sanitize_text, with_computed_columns
from wattlake.llm.risk_control import (
    count_certified_candidates,
    clopper_pearson_upper_bound,
)
from wattlake.llm.words import (
    ALL_BYTES,
    LETTER_BYTES,
    NON_WHITESPACE_BYTES,
    TokenizedTexts,
    count_bytes,
)
from wattlake.sources.scratch import materialize, scratch_scope

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Byte values included in each count. Multi-byte characters are counted by their leading byte.
COUNTED_BYTES = {
    "word_chars": NON_WHITESPACE_BYTES.translate(None, ALL_BYTES[0x80:0xC0]),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_non_letters": NON_WHITESPACE_BYTES.translate(None, LETTER_BYTES),
}
COUNT_COLUMNS = ("n_words", *COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")

# Each rule is a (numerator, denominator) pair of counts whose ratio is high in low-quality text.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

# Candidate cutoffs in standard deviations above the mean, from 64 (lenient) down to 2 (strict).
CUTOFF_GRID = [2 ** (step / 4) for step in range(24, 3, -1)]
MIN_DEVIATION = 0.01
# One in this many labelled documents goes to the fit split; the rest form the holdout.
FIT_SPLIT_MODULUS = 4
MAX_STRATA = 200


@dataclass(frozen=True)
class StratumCalibration:
    """A stratum's per-rule `cutoffs` (empty if none were certified) and holdout statistics."""

    cutoffs: Mapping[str, float]
    good_documents: int = 0
    good_rejected: int = 0
    false_rejection_bound: float = 0.0


@dataclass(frozen=True)
class QualityThresholds:
    """A calibration per value of `column` with enough labels, plus a pooled one for the rest."""

    column: str
    strata: Mapping[str, StratumCalibration]
    pooled: StratumCalibration


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over the full `text`, and the `base_failed` flag.

    Words are split on ASCII whitespace. Only non-blank lines are counted, and a line is a
    duplicate if it equals an earlier one. Repeated words are those in a trigram that occurs more
    than once in the text. Null text is treated as empty. Existing columns with the same names
    are overwritten.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    return with_computed_columns(docs, sanitize_text(), _count, schema).withColumn(
        "base_failed", base_failed
    )


def calibrate_thresholds(
    metrics: DataFrame,
    labels: DataFrame,
    column: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> QualityThresholds:
    """Calibrate cutoffs using all `labels` (`doc_id`, and `quality`: 1 for good, 0 for bad).

    With probability `confidence`, simultaneously across all strata, the cutoffs reject at most
    `max_false_rejection` of the good documents that pass the base rules. The significance level
    is split evenly across strata (Bonferroni correction), and each stratum applies
    fixed-sequence testing to `CUTOFF_GRID`.

    Null and sparsely labelled values of `column` are pooled into one stratum, as are those beyond
    the `MAX_STRATA` largest. A stratum without a certified cutoff rejects nothing. Null and
    conflicting labels are ignored, and duplicate rows count once.
    """
    with scratch_scope():
        labelled = materialize(_join_labels(metrics, labels, column))
        values = _find_eligible_strata(labelled, max_false_rejection, 1 - confidence)
        labelled = labelled.withColumn("stratum", _stratum_index("value", values))
        stratum_stats = _compute_good_doc_stats(
            labelled.filter(~col("in_holdout")), len(values) + 1
        )
        counts = _count_first_rejections(labelled.filter("in_holdout"), stratum_stats)
    alpha = (1 - confidence) / len(stratum_stats)
    pooled, *per_value = (
        _select_cutoffs(rule_stats, bad_counts, good_counts, max_false_rejection, alpha)
        for rule_stats, (bad_counts, good_counts) in zip(stratum_stats, counts)
    )
    return QualityThresholds(column, dict(zip(values, per_value)), pooled)


def apply_quality_rules(metrics: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Add `failed_rules` and a `kept` flag, true for rows that pass all base and calibrated rules.

    A value equal to its cutoff passes. Existing columns with the same names are overwritten.
    """
    stratum = _stratum_index(thresholds.column, list(thresholds.strata))
    calibrations = [thresholds.pooled, *thresholds.strata.values()]
    failures = [
        when(
            _rule_ratio(rule)
            > lit([c.cutoffs.get(rule, inf) for c in calibrations])[stratum],
            rule,
        )
        for rule in RULES
    ]
    evaluated = metrics.withColumn("failed_rules", array_compact(array(*failures)))
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return col(numerator) / greatest(denominator, lit(1))


def _stratum_index(column: str, values: Sequence[str]) -> Column:
    """Return the 1-based index of the column's value in `values`, or 0 for the pooled stratum."""
    position = array_position(
        lit(values).cast("array<string>"), col(column).cast("string")
    )
    return coalesce(position.cast("int"), lit(0))


def _join_labels(metrics: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    is_good = col("quality").cast("boolean")
    resolved_labels = labels.groupBy("doc_id").agg(
        when(F.min(is_good) == F.max(is_good), F.min(is_good)).alias("is_good")
    )
    ratios = [_rule_ratio(rule).alias(rule) for rule in RULES]
    return (
        metrics.filter(~col("base_failed"))
        .select("doc_id", col(column).cast("string").alias("value"), *ratios)
        .distinct()
        .join(resolved_labels.dropna(), "doc_id")
        .withColumn("in_holdout", pmod(xxhash64("doc_id"), lit(FIT_SPLIT_MODULUS)) > 0)
    )


def _find_eligible_strata(
    labelled: DataFrame, max_false_rejection: float, alpha: float
) -> list[str]:
    """Return the values with enough good holdout documents to certify a cutoff that rejects none."""
    good_docs = labelled.filter(
        col("in_holdout") & col("is_good") & col("value").isNotNull()
    )
    largest = (
        good_docs.groupBy("value")
        .count()
        .orderBy(desc("count"), "value")
        .limit(MAX_STRATA)
    )
    return [
        value
        for n_strata, (value, count) in enumerate(largest.collect(), start=2)
        if count * log1p(-max_false_rejection) <= log(alpha / n_strata)
    ]


def _compute_good_doc_stats(
    labelled: DataFrame, n_strata: int
) -> list[dict[str, tuple[float, float]]]:
    """Compute the mean and standard deviation over good documents for each stratum and rule."""
    moments = [
        array(F.round(avg(rule), 6), F.round(stddev_pop(rule), 6)).alias(rule)
        for rule in RULES
    ]
    stratum_stats = [{} for _ in range(n_strata)]
    for row in labelled.filter("is_good").groupBy("stratum").agg(*moments).collect():
        for rule in RULES:
            stratum_stats[row.stratum][rule] = (
                row[rule][0],
                max(row[rule][1], MIN_DEVIATION),
            )
    return stratum_stats


def _count_first_rejections(
    holdout: DataFrame, stratum_stats: Sequence[Mapping]
) -> np.ndarray:
    """Count documents by stratum, label and the first `CUTOFF_GRID` step that rejects them."""

    def count_steps_passed(rule: str) -> Column:
        moments = lit(
            [list(rule_stats.get(rule, (inf, 0.0))) for rule_stats in stratum_stats]
        )
        mean, stddev = (moments[col("stratum")][i] for i in (0, 1))
        return size(
            F.filter(
                lit(CUTOFF_GRID), lambda z_score: col(rule) <= mean + z_score * stddev
            )
        )

    first_rejection = least(*map(count_steps_passed, RULES))
    counts = np.zeros((len(stratum_stats), 2, len(CUTOFF_GRID) + 1), np.int64)
    for stratum, is_good, step, count in (
        holdout.groupBy("stratum", "is_good", first_rejection).count().collect()
    ):
        counts[stratum, int(is_good), step] = count
    return counts


def _select_cutoffs(
    rule_stats: Mapping,
    bad_counts: np.ndarray,
    good_counts: np.ndarray,
    max_false_rejection: float,
    alpha: float,
) -> StratumCalibration:
    """Select the certified grid step with the fewest errors, taking the middle one on a tie."""
    trials = int(good_counts.sum())
    good_rejected = np.cumsum(good_counts[:-1])
    bad_rejected = np.cumsum(bad_counts[:-1])
    n_certified = count_certified_candidates(
        good_rejected, trials, max_false_rejection, alpha
    )
    if not (n_certified and rule_stats):
        return StratumCalibration({}, trials)
    net_errors = (good_rejected - bad_rejected)[:n_certified]
    best_steps = np.flatnonzero(net_errors == net_errors.min())
    step = best_steps[len(best_steps) // 2]
    cutoffs = {
        rule: mean + CUTOFF_GRID[step] * stddev
        for rule, (mean, stddev) in rule_stats.items()
    }
    return StratumCalibration(
        cutoffs,
        trials,
        int(good_rejected[step]),
        clopper_pearson_upper_bound(good_rejected[step], trials, alpha),
    )


def _count(texts: pa.Array) -> ColumnArrays:
    words = TokenizedTexts(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    ]
    return (
        words.counts,
        *(count_bytes(words.texts, byte_set) for byte_set in COUNTED_BYTES.values()),
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = hash_windows(words.hashes(), REPEAT_WINDOW)[starts]
    row_salted_hashes = (
        window_hashes + words.rows[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(row_salted_hashes)
    is_first = is_run_start(row_salted_hashes[order])
    repeated_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    is_covered = np.zeros(len(words.rows), bool)
    is_covered[np.add.outer(repeated_starts, np.arange(REPEAT_WINDOW))] = True
    return np.bincount(words.rows[is_covered], minlength=len(words.texts))
