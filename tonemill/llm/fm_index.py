"""A bidirectional FM-index (Lam et al., 2009) over a text of integer symbols, for phrases of bounded length.

The occurrences of a phrase form one interval in the suffix array of the text, and an interval of the same size
in that of the reversed text. The Burrows-Wheeler transform (BWT) of the text extends a phrase to the
left, the BWT of the reversed text extends it to the right, and either step keeps both intervals in sync.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tonemill.llm.packets import factorize, row_codes
from tonemill.llm.words import positions_within_runs

# Sentinel symbol that never occurs in a phrase. The text must end with it.
SEPARATOR = 0


class Intervals(NamedTuple):
    """Suffix array intervals of equal-length phrases: forward start, reverse start and occurrence count."""

    start: np.ndarray
    mirror: np.ndarray
    size: np.ndarray

    def take(self, selection: np.ndarray) -> Intervals:
        return Intervals(*(column[selection] for column in self))

    def mirrored(self) -> Intervals:
        return Intervals(self.mirror, self.start, self.size)


def _stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative 31-bit values and return them with their original indices."""
    packed = np.sort((values.astype(np.int64) << 32) | np.arange(len(values)))
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)


def _burrows_wheeler_transform(text: np.ndarray, depth: int) -> np.ndarray:
    """Compute the BWT, using prefix doubling to sort cyclic suffixes by at least their first ``depth`` symbols."""
    ranks, prefix_len = text.astype(np.int64), 1
    while prefix_len < depth:
        ranks = factorize(row_codes([ranks, np.roll(ranks, -prefix_len)]))[1]
        prefix_len = 2 * prefix_len
    return text[_stable_sort(ranks)[1] - 1].astype(np.int32)


def _extend_backward(
    bwt: np.ndarray, phrases: Intervals
) -> tuple[np.ndarray, Intervals]:
    """Return the parent phrase index and the interval of every one-symbol extension of the phrases.

    A stable sort of the BWT gives the last-to-first (LF) mapping. It maps the rows of a phrase that are
    preceded by the same symbol to consecutive rows, which form the interval of that extension. In the
    reverse index, the extensions partition the parent phrase's interval in symbol order.
    """
    phrase_ids = np.full(len(bwt), -1, np.int32)
    rows = np.repeat(phrases.start, phrases.size) + positions_within_runs(phrases.size)
    phrase_ids[rows] = np.repeat(np.arange(len(phrases.size)), phrases.size)
    symbols, source_rows = _stable_sort(bwt)
    phrase_ids = phrase_ids[source_rows]
    starts = np.flatnonzero(
        np.diff(symbols, prepend=np.int32(-1))
        | np.diff(phrase_ids, prepend=np.int32(-1))
    )
    sizes = np.diff(starts, append=len(bwt))
    has_parent = phrase_ids[starts] >= 0

    parents, order = _stable_sort(phrase_ids[starts[has_parent]])
    starts = starts[has_parent][order]
    sizes = sizes[has_parent][order]
    mirror_offsets = (
        np.cumsum(sizes) - sizes - (np.cumsum(phrases.size) - phrases.size)[parents]
    )
    is_phrase = symbols[starts] != SEPARATOR
    return parents[is_phrase], Intervals(
        starts, phrases.mirror[parents] + mirror_offsets, sizes
    ).take(is_phrase)


@dataclass(frozen=True, eq=False)
class FmIndex:
    """The BWTs of a text and of its reverse. The text itself is not stored."""

    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray, max_length: int) -> FmIndex:
        """Build an index that counts phrases of up to ``max_length`` symbols, however repetitive the text is."""
        return cls(
            _burrows_wheeler_transform(text, max_length - 1),
            _burrows_wheeler_transform(text[::-1], max_length - 1),
        )

    def symbols(self) -> Intervals:
        """Return the interval of each symbol, starting from symbol 1."""
        counts = np.bincount(self.forward)
        starts = np.cumsum(counts)[:-1]
        return Intervals(starts, starts, counts[1:])

    def extend_left(self, phrases: Intervals) -> tuple[np.ndarray, Intervals]:
        """Extend phrases one symbol to the left and return each extension's parent index and interval."""
        return _extend_backward(self.forward, phrases)

    def extend_right(self, phrases: Intervals) -> tuple[np.ndarray, Intervals]:
        parents, extensions = _extend_backward(self.backward, phrases.mirrored())
        return parents, extensions.mirrored()

    def extend(self, phrases: Intervals) -> tuple[np.ndarray, np.ndarray, Intervals]:
        """Find extensions whose prefix and suffix are both in ``phrases``; return both indices and the intervals."""
        prefix_by_start = np.full(len(self.forward), -1, np.int32)
        prefixes, extensions = self.extend_right(phrases)
        prefix_by_start[extensions.start] = prefixes
        suffixes, extensions = self.extend_left(phrases)
        has_prefix = prefix_by_start[extensions.start] >= 0
        return (
            prefix_by_start[extensions.start[has_prefix]],
            suffixes[has_prefix],
            extensions.take(has_prefix),
        )

    def to_bytes(self) -> bytes:
        """Serialize the text length followed by both BWTs, split into byte planes for better compression."""
        planes = (
            np.concatenate([self.forward, self.backward])
            .astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        return len(self.forward).to_bytes(8) + pa.compress(
            planes.tobytes(), "zstd", asbytes=True
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> FmIndex:
        planes = np.frombuffer(
            pa.decompress(data[8:], 8 * int.from_bytes(data[:8]), "zstd"), np.uint8
        )
        return cls(*np.stack(planes.reshape(4, -1), axis=1).view("<i4").reshape(2, -1))
