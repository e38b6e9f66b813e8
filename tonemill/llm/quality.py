"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no known negatives.

Training minimises the non-negative risk of Kiryo et al. (2017). That risk needs the class prior (the fraction
of good documents in the unlabelled set), which comes from the best-bin estimator of Garg et al. (2021).
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
)

from tonemill.llm.counted_rows import CountedRows
from tonemill.llm.learning import collect_sample
from tonemill.llm.tables import select_texts
from tonemill.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    ascii_lower,
    mix64,
    sorted_unique,
    iter_text_slices,
)
from tonemill.operators.batches import sigmoid, to_lists

SAMPLE_ROWS = 20_000

# ASCII character classes whose fractions are used as signals. Non-ASCII bytes count as lowercase letters.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
)
_N_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_N_SIGNALS = _N_CHARACTER_CLASSES + 6
# Common words are the top words by document frequency in the trusted set, subject to a minimum frequency.
_COMMON_WORDS, _FEWEST_HOLDERS = 2_000, 5

_KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.5, 0.9, 0.98, 1.0)
_L2_PENALTY = 0.01
# The line search tries all step sizes in one pass. Training stops when none reduces the risk by the tolerance.
_STEP_LENGTHS = (0.25, 1, 3)
_LEAST_GAIN = 2e-5
_MOST_PASSES = 20
_NEWTON_STEPS = 25
_PRIOR_CONFIDENCE = 0.1


def _build_character_class_table() -> np.ndarray:
    class_ids = np.where(np.arange(256) < 128, len(_CHARACTER_CLASSES), 0)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        class_ids[list(characters.encode())] = class_id
    return class_ids


def find_common_words(trusted: DataFrame) -> tuple[str, ...]:
    """Return the words with the highest document frequency in the trusted documents, regardless of language."""
    words = regexp_extract_all(ascii_lower(col("text")), lit(f"[^{WHITESPACE}]+"), 0)
    doc_freqs = (
        select_texts(trusted)
        .select(explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    common_words = doc_freqs.filter(col("count") >= _FEWEST_HOLDERS).orderBy(
        desc("count"), "word"
    )
    return tuple(row.word for row in common_words.take(_COMMON_WORDS))


def text_signals(texts: pa.Array, common_words: Sequence[str] = ()) -> np.ndarray:
    """Compute one row of quality signals per full text: character class fractions, length and repetition.

    The last signal is the mean gap between ``common_words``, which for gibberish is the full text length.
    """
    words = TokenizedTexts.split(texts)
    n_texts = len(texts)
    n_bytes = np.diff(words.offsets)
    text_indices = words.owners()
    bins = (
        np.repeat(np.arange(n_texts) * _N_CHARACTER_CLASSES, n_bytes)
        + _build_character_class_table()[words.data]
    )
    class_counts = np.bincount(bins, minlength=n_texts * _N_CHARACTER_CLASSES).reshape(
        n_texts, _N_CHARACTER_CLASSES
    )

    def mean_per_word(
        values: np.ndarray, indices: np.ndarray = text_indices
    ) -> np.ndarray:
        return np.bincount(indices, values, n_texts) / np.maximum(words.counts, 1)

    def duplicate_fraction(items: np.ndarray) -> np.ndarray:
        distinct = sorted_unique(
            (text_indices << 40) | (items.astype(np.int64) & ((1 << 40) - 1))
        )
        return (
            words.counts - np.bincount(distinct >> 40, minlength=n_texts)
        ) / np.maximum(words.counts, 1)

    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    is_common = pc.is_in(
        words.distinct, pa.array(common_words, words.distinct.type)
    ).to_numpy(zero_copy_only=False)
    return np.column_stack(
        [
            class_counts / np.maximum(n_bytes, 1)[:, None],
            np.log1p(words.counts),
            np.log1p(mean_per_word(words.ends - words.starts)),
            mean_per_word(repeats_previous, text_indices[1:]),
            duplicate_fraction(words.codes),
            duplicate_fraction(words.run_hashes(3)),
            np.log1p(
                words.counts
                / (1 + np.bincount(text_indices, is_common[words.codes], n_texts))
            ),
        ]
    )


def _build_design_matrix(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build an intercept plus a median-centred piecewise linear basis per signal, in units of a quarter of its range."""
    ranges = np.maximum(knots[-1] - knots[0], 1e-9)
    basis = np.clip(signals[:, None, :], knots[:-1], knots[1:]) - np.clip(
        np.median(knots, 0), knots[:-1], knots[1:]
    )
    return np.column_stack(
        [
            np.ones(len(signals)),
            4 * (basis / ranges).reshape(len(signals), knots[1:].size),
        ]
    )


def _split_two_folds(
    rows: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split rows into two folds by hash, so a trusted row and its unlabelled copy land in the same fold.

    A row that occurs more than once has its count divided between both folds.
    """
    fold_ids = mix64(rows.view(np.uint64).sum(axis=1)) % 2
    counts_by_fold = ((counts + (fold_ids == fold)) // 2 for fold in (0, 1))
    return [
        (rows[fold_counts > 0], fold_counts[fold_counts > 0])
        for fold_counts in counts_by_fold
    ]


def _fit_fold_models(
    trusted: CountedRows, unlabelled: CountedRows, n_features: int
) -> np.ndarray:
    """Fit one L2-regularised logistic regression per fold to separate trusted rows from unlabelled rows."""
    weights = np.zeros((2, n_features))

    def compute_derivatives(
        rows: np.ndarray, counts: np.ndarray, label: int
    ) -> np.ndarray:
        sums = []
        for (fold_rows, fold_counts), fold_weights in zip(
            _split_two_folds(rows, counts), weights
        ):
            predicted = sigmoid(fold_rows @ fold_weights)
            hessian = (
                fold_rows.T * (fold_counts * predicted * (1 - predicted))
            ) @ fold_rows
            sums.append(
                np.vstack([(fold_counts * (predicted - label)) @ fold_rows, hessian])
            )
        return np.stack(sums)

    for _ in range(_NEWTON_STEPS):
        sums = trusted.total(partial(compute_derivatives, label=1)) + unlabelled.total(
            partial(compute_derivatives, label=0)
        )
        step = np.linalg.solve(
            sums[:, 1:] + np.eye(n_features), (sums[:, 0] + weights)[..., None]
        )[..., 0]
        weights -= step
        if np.abs(step).max() < 1e-2:
            break
    return weights


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray | CountedRows) -> float:
    """Estimate the class prior (the fraction of positives in the unlabelled set) from the features of both sets.

    A classifier is trained to separate the two sets. For any score threshold, the ratio of the unlabelled fraction
    to the trusted fraction above it is an upper bound on the prior, and is tight where only positives remain.
    The threshold with the lowest upper confidence bound is selected, using out-of-fold scores.
    """
    unlabelled = CountedRows.of(unlabelled)
    out_of_fold_weights = _fit_fold_models(
        CountedRows.of(trusted), unlabelled, trusted.shape[1]
    )[::-1]

    def score_out_of_fold(
        rows: np.ndarray, counts: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            ((x * w).sum(axis=1), n)
            for (x, n), w in zip(_split_two_folds(rows, counts), out_of_fold_weights)
        ]

    def build_score_histogram(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scores, score_counts = map(
            np.concatenate, zip(*score_out_of_fold(rows, counts))
        )
        return np.bincount(
            np.searchsorted(thresholds, scores, "right"),
            score_counts,
            len(thresholds) + 1,
        )

    scored_folds = score_out_of_fold(*np.unique(trusted, axis=0, return_counts=True))
    thresholds = np.sort(
        np.concatenate(
            [np.repeat(scores, fold_counts) for scores, fold_counts in scored_folds]
        )
    )
    trusted_above = 1 - np.searchsorted(thresholds, thresholds) / len(trusted)
    unlabelled_above = (
        1 - np.cumsum(unlabelled.total(build_score_histogram))[:-1] / unlabelled.n_rows
    )
    error_margin = np.sqrt(np.log(4 / _PRIOR_CONFIDENCE) / 2) * (
        len(trusted) ** -0.5 + unlabelled.n_rows**-0.5
    )
    best_idx = np.argmin((unlabelled_above + error_margin) / trusted_above)
    return float(
        np.clip(unlabelled_above[best_idx] / trusted_above[best_idx], 0.01, 0.99)
    )


def _loss_sums(
    trials: np.ndarray, rows: np.ndarray, counts: np.ndarray | int = 1
) -> np.ndarray:
    """For each weight vector in ``trials``, sum the negative-label sigmoid loss, its gradient and a Hessian bound."""
    sums = []
    for predicted in sigmoid(trials @ rows.T):
        slopes = counts * predicted * (1 - predicted)
        sums.append(
            np.concatenate(
                [
                    [(counts * predicted).sum()],
                    slopes @ rows,
                    ((rows.T * slopes) @ rows).ravel(),
                ]
            )
        )
    return np.stack(sums)


class Risk(NamedTuple):
    """The non-negative risk around some ``weights``, in two parts that each hold a value and then its gradient.

    ``on_good`` includes the penalty. ``on_bad`` is estimated as the risk on all unlabelled documents
    less the good ones' part. A true risk cannot be negative; where the estimate is, the model has
    begun to memorise the trusted rows, and gains nothing by it.
    """

    weights: np.ndarray
    on_good: np.ndarray
    on_bad: np.ndarray
    curvature: np.ndarray

    @classmethod
    def at(
        cls,
        trials: np.ndarray,
        trusted: np.ndarray,
        unlabelled: CountedRows,
        prior: float,
    ) -> Iterator[Risk]:
        """Yield the risk for each weight vector in ``trials``, using a single pass over the unlabelled rows."""
        n_features = trusted.shape[1]
        l2_penalty = _L2_PENALTY / np.sqrt(len(trusted))
        positive_losses = prior * _loss_sums(trials, trusted) / len(trusted)
        unlabelled_losses = (
            unlabelled.total(partial(_loss_sums, trials)) / unlabelled.n_rows
        )
        for weights, positive_loss, unlabelled_loss in zip(
            trials, positive_losses, unlabelled_losses
        ):
            positive_risk = (
                np.append(
                    prior + l2_penalty * (weights @ weights) / 2, l2_penalty * weights
                )
                - positive_loss[: n_features + 1]
            )
            curvature = (positive_loss + unlabelled_loss)[n_features + 1 :].reshape(
                n_features, n_features
            ) + l2_penalty * np.eye(n_features)
            yield cls(
                weights,
                positive_risk,
                (unlabelled_loss - positive_loss)[: n_features + 1],
                curvature,
            )

    @property
    def value(self) -> float:
        return self.on_good[0] + max(self.on_bad[0], 0)

    def step(self) -> np.ndarray:
        """Return the Newton step, following the gradient of the negative-class risk only until that risk reaches 0."""
        pos_step, neg_step = (
            -np.linalg.solve(self.curvature, term[1:])
            for term in (self.on_good, self.on_bad)
        )
        residual = self.on_bad[0] + self.on_bad[1:] @ pos_step
        max_reduction = -self.on_bad[1:] @ neg_step
        return pos_step + neg_step * (
            min(residual / max_reduction, 1) if residual > 0 < max_reduction else 0
        )


def minimise_risk(
    trusted: np.ndarray, unlabelled: CountedRows, prior: float
) -> np.ndarray:
    """Minimise the risk using Newton's method with a Hessian bound. Each iteration takes one pass over the data."""
    (risk,) = Risk.at(np.zeros((1, trusted.shape[1])), trusted, unlabelled, prior)
    for _ in range(_MOST_PASSES):
        trials = Risk.at(
            risk.weights + np.outer(_STEP_LENGTHS, risk.step()),
            trusted,
            unlabelled,
            prior,
        )
        previous_risk = risk
        risk = min(risk, *trials, key=lambda trial: trial.value)
        if previous_risk.value - risk.value < _LEAST_GAIN:
            break
    return risk.weights


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Models the log-odds that a text is good as a sum of piecewise linear functions of :func:`text_signals`."""

    prior: float
    knots: np.ndarray
    weights: np.ndarray
    common: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        unlabelled: DataFrame,
        prior: float | None = None,
        sample_rows: int = SAMPLE_ROWS,
    ) -> QualityModel:
        """Train on all ``unlabelled`` documents and up to ``sample_rows`` of the ``trusted`` documents.

        The knots, the ``prior`` (unless given) and the unlabelled risk are aggregated over the full table, in
        a few dozen passes over its materialized signals. Both tables need ``doc_id`` (used only for sampling)
        and ``text``; other columns are ignored. Duplicate rows count once per occurrence. If either table
        is empty, the model is constant and scores every text as the given prior, or 0.5 by default.
        """
        if prior is not None and not 0 < prior < 1:
            raise ValueError(f"prior must lie between 0 and 1, got {prior}")
        common_words = find_common_words(trusted)

        @arrow_udf("array<double>")
        def signals_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                to_lists(text_signals(texts, common_words))
                for texts in iter_text_slices(batches)
            )

        trusted_signals = (
            collect_sample(trusted, signals_udf("text"), sample_rows)
            .flatten()
            .to_numpy()
            .reshape(-1, _N_SIGNALS)
        )
        unlabelled_signals = CountedRows.of_column(
            select_texts(unlabelled), signals_udf("text"), _N_SIGNALS
        )
        return replace(
            cls.fit_signals(trusted_signals, unlabelled_signals, prior),
            common=common_words,
        )

    @classmethod
    def fit_signals(
        cls,
        trusted: np.ndarray,
        unlabelled: np.ndarray | CountedRows,
        prior: float | None = None,
    ) -> QualityModel:
        """Train on precomputed :func:`text_signals` for both sets. Every step aggregates over all rows."""
        unlabelled = CountedRows.of(unlabelled)
        if not len(trusted) or not unlabelled.n_rows:
            prior = prior or 0.5
            return cls(
                prior,
                np.zeros((1, _N_SIGNALS)),
                np.array([np.log(prior / (1 - prior))]),
            )
        knots = unlabelled.quantiles(_KNOT_QUANTILES, _N_SIGNALS)
        x_trusted = _build_design_matrix(trusted, knots)
        x_unlabelled = unlabelled.map(partial(_build_design_matrix, knots=knots))
        prior = prior or estimate_prior(x_trusted, x_unlabelled)
        return cls(prior, knots, minimise_risk(x_trusted, x_unlabelled, prior))

    def score_signals(self, signals: np.ndarray) -> np.ndarray:
        return sigmoid(
            (_build_design_matrix(signals, self.knots) * self.weights).sum(axis=1)
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good. Texts are never truncated, and null is scored as empty."""

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self.score_signals(text_signals(texts, self.common)))
                for texts in iter_text_slices(batches)
            )

        return quality(text)
