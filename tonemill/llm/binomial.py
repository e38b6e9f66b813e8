"""Binomial thresholds for hash collision counts."""

import math


def collision_threshold(trials: int, probability: float, miss_rate: float) -> int:
    """Return the largest k (minimum 1) with ``P(X >= k) >= 1 - miss_rate``, for X ~ Binomial(trials, probability)."""
    if probability >= 1:
        return trials
    cdf = 0.0
    for successes in range(trials + 1):
        failures = trials - successes
        log_binom_coeff = (
            math.lgamma(trials + 1)
            - math.lgamma(successes + 1)
            - math.lgamma(failures + 1)
        )
        cdf += math.exp(
            log_binom_coeff
            + successes * math.log(probability)
            + failures * math.log1p(-probability)
        )
        if cdf > miss_rate:
            return max(successes, 1)
    return trials
