"""Varint-encode small integers into compact rows for shuffling, and sort and deduplicate integer rows in a task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from tonemill.llm.words import concat_with_offsets


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode 64-bit values as LEB128 varints, with one binary element per slice ``bounds[i]:bounds[i + 1]``."""
    values = values.view(np.uint64)
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= np.uint64(1 << bits)
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_continuation = values > 127
        data[positions] = values.astype(np.uint8) | (
            has_continuation.view(np.uint8) << 7
        )
        remaining = np.flatnonzero(has_continuation)
        values = values[remaining] >> np.uint64(7)
        positions = positions[remaining] + 1
    buffers = [None, pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into the original values and bounds."""
    raw, offsets = concat_with_offsets(packed)
    data = np.frombuffer(raw, np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    active_indices = np.arange(len(ends))
    positions = ends - 1
    # Scanning back from the first byte wraps to the last, which has no continuation bit and so stops the scan.
    while (remaining := np.flatnonzero(data[positions] > 127)).size:
        active_indices = active_indices[remaining]
        positions = positions[remaining]
        values[active_indices] = (values[active_indices] << 7) | (data[positions] & 127)
        positions -= 1
    return values, np.searchsorted(ends, offsets)


def shard_order(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by shard. Small shard ids are downcast to enable radix sort."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def pack_by_shard(
    shards: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Return one row per non-empty ``shard``, with its values from each column packed in input order."""
    order = shard_order(shards)
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    bounds = np.append(starts, len(order))
    packed = {name: pack(values[order], bounds) for name, values in columns.items()}
    return pa.record_batch({"shard": shards[order[starts]], **packed})


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct non-negative values in ascending order, and for each given value which of them it is."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)) >> (63 - index_bits):
        return np.unique(values, return_inverse=True)
    # Store each value's index in the low bits so that a plain sort can replace a much slower argsort.
    sort_keys = np.sort((values << index_bits) | np.arange(len(values)))
    sorted_values = sort_keys >> index_bits
    inverse = np.empty(len(values), np.int64)
    is_new = np.diff(sorted_values, prepend=-1) > 0
    inverse[sort_keys & ((1 << index_bits) - 1)] = np.cumsum(is_new) - 1
    return sorted_values[is_new], inverse


def row_codes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One integer per row of non-negative columns, equal and ordered exactly as the rows are."""
    codes = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
            codes = factorize(codes)[1]
        codes = codes * radix + column
    return codes


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and the inverse indices that map each input row to them."""
    codes, inverse = factorize(row_codes(columns))
    unique_indices = np.empty(len(codes), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return [column[unique_indices] for column in columns], inverse
