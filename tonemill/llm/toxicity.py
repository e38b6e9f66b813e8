"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from tonemill.llm.crf import Posterior
from tonemill.llm.learning import collect_sample, run_adagrad, fit_logistic
from tonemill.llm.words import (
    NON_WORD,
    TokenizedTexts,
    slice_by_size,
    positions_within_runs,
    sorted_unique,
    iter_text_slices,
)
from tonemill.operators.batches import sigmoid

SAMPLE_ROWS = 5_000
SAMPLE_BYTES = 4 << 20

_PREFIX_LENGTHS = (4, 5, 6, 8)
_STEPS, _RATE, _BATCH_WORDS = 400, 1.5, 10_000
_MIN_CUE_ODDS = 20
# Tagging errors needed to add a clean or neighbouring word as a feature. A lower threshold would overfit.
_MIN_ERRORS = 3
_MIN_SPAN_PROBABILITY = 0.5
# Marginals below this are excluded from the document score, so length alone cannot make a document toxic.
_MIN_EVIDENCE = 0.05


def _word_features(distinct: pa.Array) -> pa.Array:
    """Return prefix features by increasing length, then whole-word features. A space marks the end of a word."""
    terminated = pc.binary_join_element_wise(distinct.cast(pa.string()), "", " ")
    return pa.concat_arrays(
        [
            *(pc.utf8_slice_codeunits(terminated, 0, n) for n in _PREFIX_LENGTHS),
            terminated,
        ]
    )


def _neighbour_features(distinct: pa.Array) -> pa.Array:
    """Return previous-word (``<``) features, then next-word (``>``) features. Words never contain these markers."""
    return pa.concat_arrays(
        [
            pc.binary_join_element_wise(marker, distinct.cast(pa.string()), "")
            for marker in "<>"
        ]
    )


def _lookup_feature_indices(
    distinct: pa.Array, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and neighbour feature indices for each word. Unknown features map to ``len(features)``."""
    word_ids, neighbour_ids = (
        pc.index_in(fn(distinct), features).fill_null(len(features))
        for fn in (_word_features, _neighbour_features)
    )
    return _reshape_by_feature_type(word_ids), neighbour_ids.to_numpy().reshape(2, -1)


def _gather_neighbour_values(
    values: np.ndarray, is_first: np.ndarray, fill_value: float
) -> np.ndarray:
    """Gather values from each word's previous and next word, using ``fill_value`` at text boundaries."""
    previous = np.roll(values[0], 1)
    following = np.roll(values[1], -1)
    return np.stack(
        [
            np.where(is_first, fill_value, previous),
            np.where(np.roll(is_first, -1), fill_value, following),
        ]
    )


def _select_informative_features(
    words: TokenizedTexts, residuals: np.ndarray
) -> pa.Array:
    """Select whole-word and neighbour features with a large absolute sum of ``residuals`` (marginal minus label)."""
    n_distinct = len(words.distinct)
    is_first = positions_within_runs(words.counts) == 0
    codes_by_type = [
        words.codes,
        *_gather_neighbour_values(np.stack([words.codes] * 2), is_first, n_distinct),
    ]
    errors = np.concatenate(
        [
            np.bincount(codes, residuals, n_distinct)[:n_distinct]
            for codes in codes_by_type
        ]
    )
    whole_words = _word_features(words.distinct)[len(_PREFIX_LENGTHS) * n_distinct :]
    return pa.concat_arrays([whole_words, _neighbour_features(words.distinct)]).filter(
        np.abs(errors) >= _MIN_ERRORS
    )


def _reshape_by_feature_type(values: pa.Array) -> np.ndarray:
    return values.to_numpy().reshape(1 + len(_PREFIX_LENGTHS), -1).astype(np.int64)


def _character_offsets(
    words: TokenizedTexts, byte_offsets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Convert byte offsets into ``words.data`` to code point offsets within the texts given by ``text_ids``."""
    continuations = np.flatnonzero((words.data & 0xC0) == 0x80)
    starts = words.offsets[text_ids]
    return (
        byte_offsets
        - starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, starts)
        )
    )


def infer_word_labels(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Infer word-level toxicity labels from document-level labels.

    A word is labelled toxic if it is in a toxic text and matches a cue. A cue is a word or prefix that is
    far more frequent in toxic texts, occurs in at least two of them, and is significant after correcting
    for multiple comparisons. Duplicate passages are counted once; otherwise every rare word in a heavily
    duplicated text would look like a cue.
    """
    encoded = _word_features(words.distinct).dictionary_encode()
    cues = _reshape_by_feature_type(encoded.indices)
    n_cues = len(encoded.dictionary)
    text_ids = words.owners()
    starts_new_trigram = np.zeros(len(text_ids), bool)
    starts_new_trigram[np.unique(words.run_hashes(3), return_index=True)[1]] = True
    is_original = starts_new_trigram & np.roll(starts_new_trigram, 2)
    in_toxic = is_toxic[text_ids]
    n_toxic = (is_original & in_toxic).sum()
    n_clean = (is_original & ~in_toxic).sum()
    if not n_toxic or not n_clean:
        return np.zeros(len(text_ids), bool)

    def count_cues(mask: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(words.codes[mask], minlength=len(words.distinct))
        return np.max(
            [np.bincount(cue_ids, word_counts, n_cues) for cue_ids in cues], axis=0
        )

    toxic_counts = count_cues(is_original & in_toxic)
    clean_counts = count_cues(is_original & ~in_toxic)
    totals = np.maximum(toxic_counts + clean_counts, 1)
    toxic_fraction = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = toxic_counts * np.log(
        np.maximum(toxic_counts, 1) / (totals * toxic_fraction)
    )
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (totals * (1 - toxic_fraction))
    )
    # Correct only for candidates that are at least as frequent, since rarer ones cannot be as significant.
    n_tests = n_cues - np.searchsorted(np.sort(totals), totals)
    is_cue = (log_likelihood_ratio > np.log(n_tests)) & (
        toxic_counts * n_clean >= _MIN_CUE_ODDS * clean_counts * n_toxic
    )

    matches = np.flatnonzero(
        is_cue[cues].any(axis=0)[words.codes] & is_original & in_toxic
    )
    text_cue_pairs = sorted_unique(
        (text_ids[matches] * n_cues + cues[:, words.codes[matches]]).ravel()
    )
    is_cue &= np.bincount(text_cue_pairs % n_cues, minlength=n_cues) > 1
    return is_cue[cues].any(axis=0)[words.codes] & in_toxic


@dataclass(frozen=True, eq=False)
class ToxicityTagger:
    """A linear-chain CRF that tags each word as clean or toxic.

    A word's emission score is ``bias`` plus the ``weights`` of its active ``features``: its prefixes, the
    whole word, and the previous and next words. A word can therefore be toxic in one context and harmless
    in another. ``calibration`` maps the expected number of toxic words to a probability.
    """

    features: pa.Array
    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    calibration: np.ndarray

    @classmethod
    def fit_documents(
        cls,
        toxic_docs: DataFrame,
        clean_docs: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        class_counts: Sequence[int] | None = None,
    ) -> ToxicityTagger:
        """Train from document-level labels, deriving word labels with :func:`infer_word_labels`.

        Each table of ``doc_id`` and ``text`` is sampled to at most ``sample_rows`` untruncated texts totalling
        ``sample_bytes``, with a minimum of one text. Rows are not deduplicated, and other columns are
        ignored. If either table is empty, no words are tagged and every text gets the same score:
        that of the remaining class, or 0.5 if both are empty.

        Scores are calibrated to the class balance of the full tables, not the samples. If the tables are
        themselves samples, pass the original toxic and clean row counts as ``class_counts``.
        """
        samples = [
            collect_sample(docs, col("text"), sample_rows, sample_bytes)
            for docs in (toxic_docs, clean_docs)
        ]
        words = TokenizedTexts.split(pa.concat_arrays(samples), NON_WORD)
        sample_sizes = [len(sample) for sample in samples]
        if class_counts is None:
            class_counts = toxic_docs.count(), clean_docs.count()
        is_toxic = np.repeat([True, False], sample_sizes)
        sample_weight = np.repeat(
            np.divide(class_counts, np.maximum(sample_sizes, 1)), sample_sizes
        )
        return cls.fit_words(
            words, infer_word_labels(words, is_toxic), is_toxic, sample_weight
        )

    @classmethod
    def fit_spans(
        cls,
        annotated_docs: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> ToxicityTagger:
        """Train on a sample of documents with ``spans``: structs of ``start`` and ``end`` code point offsets."""
        sample = collect_sample(
            annotated_docs, struct("text", "spans"), sample_rows, sample_bytes
        )
        words = TokenizedTexts.split(sample.field("text"), NON_WORD)
        text_ids = words.owners()
        starts, ends = (
            _character_offsets(words, offsets, text_ids)
            for offsets in (words.starts, words.ends)
        )
        labels = np.zeros(len(text_ids), bool)
        bounds = np.append(0, np.cumsum(words.counts))
        for text_id, spans in enumerate(sample.field("spans").to_pylist()):
            word_slice = slice(bounds[text_id], bounds[text_id + 1])
            for span in spans or ():
                labels[word_slice] |= (starts[word_slice] < span["end"]) & (
                    ends[word_slice] > span["start"]
                )
        return cls.fit_words(
            words, labels, np.bincount(text_ids, labels, len(sample)) > 0
        )

    @classmethod
    def fit_words(
        cls,
        words: TokenizedTexts,
        labels: np.ndarray,
        is_toxic: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
    ) -> ToxicityTagger:
        """Maximise the conditional likelihood of the word ``labels``, then calibrate on the document labels.

        The first pass uses the toxic words and their prefixes as features. All words are then evaluated as
        whole-word and neighbour features, and a second pass adds those that explain the remaining errors
        (feature induction; McCallum, 2003). For calibration, ``sample_weight`` is the number of documents
        each text represents.
        """
        cues = pc.unique(
            _word_features(words.distinct.take(sorted_unique(words.codes[labels])))
        )
        model = cls._fit_chain(words, labels, cues)
        induced_features = _select_informative_features(
            words, model.marginals(words) - labels
        )
        if len(induced_features):
            model = cls._fit_chain(
                words, labels, pc.unique(pa.concat_arrays([cues, induced_features]))
            )
        doc_features = _document_features(words, model.marginals(words))
        return replace(
            model,
            calibration=fit_logistic(doc_features, is_toxic, 0.1, counts=sample_weight),
        )

    @classmethod
    def _fit_chain(
        cls, words: TokenizedTexts, labels: np.ndarray, features: pa.Array
    ) -> ToxicityTagger:
        """Fit the CRF with dropout on each word's longer features, so that stems generalise to unseen word forms."""
        word_ids, neighbour_ids = _lookup_feature_indices(words.distinct, features)
        is_first = positions_within_runs(words.counts) == 0
        bounds = np.append(0, np.cumsum(words.counts))
        rng = np.random.default_rng(0)
        shuffled = rng.permutation(len(words.counts))
        batches = [
            shuffled[rows]
            for rows in slice_by_size(words.counts[shuffled], _BATCH_WORDS)
        ]

        def unpack(values: np.ndarray) -> ToxicityTagger:
            return cls(
                features, values[5:], values[4], values[:4].reshape(2, 2), np.zeros(2)
            )

        def compute_gradient(values: np.ndarray, step: int) -> np.ndarray:
            batch = batches[step % len(batches)]
            model = unpack(values)
            indices = np.repeat(
                bounds[batch], words.counts[batch]
            ) + positions_within_runs(words.counts[batch])
            active = word_ids[:, words.codes[indices]]
            tags = labels[indices]
            first = is_first[indices]
            active[
                np.arange(len(active))[:, None]
                > rng.integers(3 * len(active), size=len(indices))
            ] = len(features)
            active = np.vstack(
                [
                    active,
                    _gather_neighbour_values(
                        neighbour_ids[:, words.codes[indices]], first, len(features)
                    ),
                ]
            )
            posterior = Posterior.infer(
                model.bias + model._weights_at(active).sum(axis=0),
                model.transitions,
                first,
            )
            residuals = posterior.marginals() - tags
            observed = np.bincount((2 * tags[:-1] + tags[1:])[~first[1:]], minlength=4)
            weight_grad = np.bincount(
                active.ravel(), np.tile(residuals, len(active)), len(features) + 1
            )[:-1]
            return np.concatenate(
                [
                    posterior.expected_transitions().ravel() - observed,
                    [residuals.sum()],
                    weight_grad,
                ]
            )

        initial_params = np.zeros(5 + len(features))
        initial_params[4] = np.log((labels.sum() + 1) / (len(labels) + 1_000))
        return unpack(
            run_adagrad(
                compute_gradient, initial_params, _STEPS if labels.any() else 0, _RATE
            )
        )

    def _weights_at(self, indices: np.ndarray) -> np.ndarray:
        return np.append(self.weights, 0.0)[indices]

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each word is toxic, given its full text."""
        word_weights, neighbour_weights = map(
            self._weights_at, _lookup_feature_indices(words.distinct, self.features)
        )
        is_first = positions_within_runs(words.counts) == 0
        context = _gather_neighbour_values(
            neighbour_weights.take(words.codes, axis=1), is_first, 0.0
        ).sum(axis=0)
        emissions = (self.bias + word_weights.sum(axis=0))[words.codes] + context
        return Posterior.infer(emissions, self.transitions, is_first).marginals()

    def judge_texts(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.split(texts, NON_WORD)
        marginals = self.marginals(words)
        scores = sigmoid(_document_features(words, marginals) @ self.calibration)
        return pa.StructArray.from_arrays(
            [scores, _extract_spans(words, marginals)], ["score", "spans"]
        )

    def judge(self, text: Column) -> Column:
        """Return a struct of the full text's toxicity ``score``, from 0 to 1, and its toxic ``spans``.

        A span is a run of words that are each more likely toxic than not. It has ``start`` and exclusive
        ``end`` code point offsets and the words' mean ``probability``. Null and empty texts have no spans
        and get the same score as a completely clean text. Runtime is linear in the text length.
        """

        @arrow_udf(
            "struct<score: double, spans: array<struct<start: bigint, end: bigint, probability: double>>>"
        )
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.judge_texts, iter_text_slices(batches))

        return toxicity(text)


def _document_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return each text's calibration features: an intercept and ``log1p`` of its expected toxic word count."""
    expected_counts = np.bincount(
        words.owners(), marginals * (marginals >= _MIN_EVIDENCE), len(words.counts)
    )
    return np.column_stack([np.ones(len(expected_counts)), np.log1p(expected_counts)])


def _extract_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals >= _MIN_SPAN_PROBABILITY)
    text_ids = np.searchsorted(np.cumsum(words.counts), toxic_indices, "right")
    is_start = (np.diff(toxic_indices, prepend=-2) > 1) | (
        np.diff(text_ids, prepend=-1) > 0
    )
    is_end = np.roll(is_start, -1)
    span_ids = np.cumsum(is_start) - 1
    fields = {
        "start": _character_offsets(
            words, words.starts[toxic_indices[is_start]], text_ids[is_start]
        ),
        "end": _character_offsets(
            words, words.ends[toxic_indices[is_end]], text_ids[is_end]
        ),
        "probability": np.bincount(span_ids, marginals[toxic_indices])
        / np.bincount(span_ids),
    }
    offsets = np.searchsorted(
        text_ids[is_start], np.arange(len(words.counts) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )
