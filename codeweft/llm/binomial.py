"""Exact binomial CDF and Clopper-Pearson confidence bound."""

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``, for a rate between 0 and 1."""
    counts = np.arange(successes)
    log_ratios = np.log((trials - counts) / (counts + 1) * rate / (1 - rate))
    log_pmf = trials * math.log1p(-rate) + np.concatenate(
        [[0.0], np.cumsum(log_ratios)]
    )
    return min(1.0, float(np.exp(log_pmf).sum()))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate at significance level ``alpha``."""
    if successes >= trials:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
