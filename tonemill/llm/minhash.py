"""Task-local shingling, MinHash signatures, and an inverted index over signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tonemill.llm.binomial import collision_threshold
from tonemill.llm.words import (
    TokenizedTexts,
    positions_within_runs,
    mix64,
    sorted_unique,
    iter_text_slices,
)
from tonemill.operators.batches import iter_chunks

_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHashing:
    """MinHash near-duplicate detection over shingles of ``shingle_words`` words.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``min_percent``
    percent. A pair at exactly that similarity misses the collision threshold with probability
    ``miss_rate``; the false negative rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.coordinates) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and min_percent at most 100: {self}"
            )

    @cached_property
    def min_collisions(self) -> int:
        return collision_threshold(
            self.coordinates, self.min_percent / 100, self.miss_rate
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (mix64(np.arange(self.coordinates)).astype(np.uint32) | np.uint32(1))[
            :, None
        ]

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        for batch in iter_text_slices([texts]):
            words = TokenizedTexts.split(batch)
            hashes = words.run_hashes(self.shingle_words)
            starts = np.cumsum(words.counts) - words.counts
            n_shingles = np.maximum(
                words.counts - self.shingle_words + 1, words.counts > 0
            )
            for start, length in zip(starts.tolist(), n_shingles.tolist()):
                yield sorted_unique(hashes[start : start + length])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle under each permutation, packed with its coordinate into one integer."""
        min_shingles = shingles[:0]
        for batch in iter_chunks(shingles, _SHINGLES_PER_BATCH):
            # Permuting only the low 32 bits of each hash is enough to select a minimum, and is several times faster.
            candidates = np.append(min_shingles, batch)
            min_shingles = candidates[
                (self._multipliers * candidates.astype(np.uint32)).argmin(axis=1)
            ]
        return (
            min_shingles * np.uint64(self.coordinates)
            + np.arange(self.coordinates, dtype=np.uint64)
        ).view(np.int64)

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        n_shared = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)


class CoordinateIndex:
    """Inverted index from each signature coordinate-value pair to a sorted posting list of rows."""

    def __init__(self, signatures: np.ndarray):
        self._n_rows = len(signatures)
        _, list_ids, self._lengths = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        self._lists_of = list_ids.reshape(signatures.shape)
        self._postings = np.sort(
            self._lists_of * self._n_rows + np.arange(self._n_rows)[:, None], axis=None
        )
        self._starts = np.cumsum(self._lengths) - self._lengths

    def colliding(
        self, row: int, eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return eligible rows sharing at least ``min_collisions`` coordinates with ``row``, most collisions first.

        Uses prefix filtering: a match must appear outside the ``min_collisions - 1`` longest posting lists.
        Only the shorter lists are merged to generate candidates; the long ones are probed by binary search.
        """
        list_ids = self._lists_of[row]
        prefix, suffix = np.split(
            list_ids[np.argsort(self._lengths[list_ids])],
            [len(list_ids) - min_collisions + 1],
        )
        lengths = self._lengths[prefix]
        prefix_rows = (
            self._postings[
                np.repeat(self._starts[prefix], lengths)
                + positions_within_runs(lengths)
            ]
            % self._n_rows
        )
        prefix_counts = np.bincount(prefix_rows, minlength=self._n_rows) * eligible
        candidates = np.flatnonzero(prefix_counts)
        probe_keys = suffix[:, None] * self._n_rows + candidates
        in_suffix = (
            self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            == probe_keys
        )
        collisions = prefix_counts[candidates] + in_suffix.sum(axis=0)
        order = np.argsort(-collisions, kind="stable")
        return candidates[order][collisions[order] >= min_collisions]
