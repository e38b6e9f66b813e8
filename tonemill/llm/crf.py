"""Batched forward-backward inference for a linear-chain CRF with two tags.

Sequences are concatenated, and ``is_first`` marks the start of each. A path's score is the sum of
``emissions`` over its tokens tagged 1, plus ``transitions[a, b]`` for each tag ``a`` followed by ``b``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Beyond this, tag probabilities saturate in double precision and products of odds could overflow.
_MAX_EMISSION = 50.0


def _mobius_prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence ``x[t] = (a[t] + b[t] * x[t - 1]) / (1 + c[t] * x[t - 1])``, starting from 0.

    Möbius transformations are closed under composition, so adjacent pairs are composed and the half-size
    problem is solved recursively. This takes O(n) work in O(log n) vectorized steps.
    """
    if len(a) < 2:
        return a.copy()
    even = slice(0, len(a) // 2 * 2, 2)
    odd = slice(1, None, 2)
    scale = 1 / (1 + c[odd] * a[even])
    values = np.empty_like(a)
    values[odd] = _mobius_prefix_scan(
        (a[odd] + b[odd] * a[even]) * scale,
        (a[odd] * c[even] + b[odd] * b[even]) * scale,
        (c[even] + c[odd] * b[even]) * scale,
    )
    previous = values[1:-1:2]
    values[0], values[2::2] = a[0], (a[2::2] + b[2::2] * previous) / (
        1 + c[2::2] * previous
    )
    return values


def _filtered_odds(
    evidence: np.ndarray, potentials: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return the odds of tag 1 at each token, given that token and all preceding ones."""
    potentials = potentials / potentials[0, 0]
    has_previous = ~is_first
    base_odds = evidence * np.where(is_first, 1.0, potentials[0, 1])
    return _mobius_prefix_scan(
        base_odds,
        evidence * potentials[1, 1] * has_previous,
        potentials[1, 0] * has_previous,
    )


@dataclass(frozen=True)
class Posterior:
    """Per-token odds of tag 1: forward and backward (both including the token), and from its emission alone."""

    forward: np.ndarray
    backward: np.ndarray
    evidence: np.ndarray
    steps: np.ndarray
    is_first: np.ndarray

    @classmethod
    def infer(
        cls, emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
    ) -> Posterior:
        evidence = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
        potentials = np.exp(transitions)
        forward = _filtered_odds(evidence, potentials, is_first)
        backward = _filtered_odds(
            evidence[::-1], potentials.T, np.roll(is_first, -1)[::-1]
        )[::-1]
        return cls(forward, backward, evidence, potentials, is_first)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of tag 1 at each token, given its full sequence."""
        odds = self.forward * self.backward / self.evidence
        return odds / (1 + odds)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each tag transition, summed over all sequences."""
        has_previous = ~self.is_first[1:]
        ones = np.ones(has_previous.sum())
        alpha = np.stack([ones, self.forward[:-1][has_previous]])
        beta = np.stack([ones, self.backward[1:][has_previous]])
        normalizers = (alpha * (self.steps @ beta)).sum(axis=0)
        return self.steps * ((alpha / normalizers) @ beta.T)
