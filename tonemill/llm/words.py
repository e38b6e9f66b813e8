"""Splitting batches of texts into words inside tasks, without a Python step per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import translate

WHITESPACE = " \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
NON_WORD = "".join(
    chr(code)
    for code in range(128)
    if chr(code) not in string.ascii_letters + string.digits
)

_SLICE_SIZE = 1 << 20


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slice_by_size(sizes: np.ndarray, limit: int = _SLICE_SIZE) -> Iterator[slice]:
    """Consecutive runs of rows of about ``limit`` in total size. A row is never divided."""
    filled = np.cumsum(sizes + 1, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(edges) if start < stop)


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = _SLICE_SIZE
) -> Iterator[pa.Array]:
    """The same texts in slices of about ``limit`` bytes, which bounds a task's working memory. Null becomes empty."""
    for batch in batches:
        texts = batch.fill_null("")
        for rows in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
            yield texts[rows]


def concat_with_offsets(values: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Strings or binaries back to back, and the offsets at which they begin and the last one ends."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def hash_strings(values: pa.Array) -> np.ndarray:
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers; the constants are those of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The result of ``np.unique``, which hashes integers where sorting them is several times faster."""
    ordered = np.sort(values)
    is_new = np.ones(len(ordered), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_new]


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """For runs of these lengths laid back to back, each item's position in its own run."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, back to back, with A-Z in lower case.

    Word ``i`` is ``distinct[codes[i]]`` and spans ``starts[i]:ends[i]`` of ``data``, the texts'
    original bytes. Text ``j`` begins at ``offsets[j]`` and has ``counts[j]`` words.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    distinct: pa.Array
    codes: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, separators: str = WHITESPACE
    ) -> TokenizedTexts:
        """Words are the longest runs without any of the ASCII ``separators``. A null text has none."""
        raw, offsets = concat_with_offsets(texts)
        between = separators.encode()
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(between)] = False
        inside = np.frombuffer(raw.translate(is_word_byte.tobytes()), bool)
        joins_previous = np.zeros(len(raw) + 1, bool)
        joins_previous[1:-1] = inside[:-1] & inside[1:]
        joins_previous[offsets] = False
        starts = np.flatnonzero(inside & ~joins_previous[:-1])
        ends = np.flatnonzero(inside & ~joins_previous[1:]) + 1

        bounds = np.append(0, np.cumsum(ends - starts))
        letters = raw.lower().translate(None, between)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)
        )
        encoded = words.dictionary_encode()
        counts = np.diff(np.searchsorted(starts, offsets))
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            np.frombuffer(raw, np.uint8),
            offsets,
            starts,
            ends,
            counts,
            encoded.dictionary,
            codes,
        )

    def owners(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def run_hashes(self, width: int) -> np.ndarray:
        """A hash of the ``width`` words from each word on, or of as many as its text has left."""
        hashes = np.append(
            hash_strings(self.distinct)[self.codes], np.zeros(width, np.uint64)
        )
        left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.codes)
        )
        runs = np.zeros(len(self.codes), np.uint64)
        for ahead, factor in enumerate(mix64(np.arange(width)) | np.uint64(1)):
            runs += hashes[ahead : ahead + len(runs)] * factor * (left > ahead)
        return mix64(runs)
