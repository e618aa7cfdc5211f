"""Threshold selection with a high-confidence bound on the error rate.

Based on Angelopoulos, Bates, Candès, Jordan and Lei, "Learn then test", 2021.
"""

from collections.abc import Sequence
from itertools import takewhile

import numpy as np


def binomial_cdf(errors: int, trials: int, rate: float) -> float:
    """Return the exact probability of at most `errors` in `trials`, computed in log space."""
    counts = np.arange(errors + 1)
    ratios = (trials - counts[:-1]) / counts[1:]
    log_coefficients = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    log_pmf = (
        log_coefficients + counts * np.log(rate) + (trials - counts) * np.log1p(-rate)
    )
    return float(np.exp(np.logaddexp.reduce(log_pmf)))


def clopper_pearson_upper_bound(errors: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence `1 - alpha`."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        if binomial_cdf(errors, trials, middle) > alpha:
            low = middle
        else:
            high = middle
    return high


def count_certified_candidates(
    errors: Sequence[int], trials: int, max_error_rate: float, alpha: float
) -> int:
    """Count the leading candidates certified to have an error rate of at most `max_error_rate`.

    Uses fixed-sequence testing: candidates are tested in order, stopping at the first failure.
    The probability that any certified candidate exceeds `max_error_rate` is then at most `alpha`,
    regardless of the number of candidates.
    """
    passed = takewhile(
        lambda count: binomial_cdf(count, trials, max_error_rate) <= alpha, errors
    )
    return len(list(passed))
