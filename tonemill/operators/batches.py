"""Small helpers for working on Arrow batches with NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", np.ndarray, pa.Array, pa.RecordBatch)


def iter_chunks(rows: Rows, size: int) -> Iterator[Rows]:
    """Consecutive slices of at most ``size`` rows, to bound a task's working memory."""
    for start in range(0, len(rows), size):
        yield rows[start : start + size]


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length, such as padded sequences, as the rows of a matrix."""
    lengths = pc.unique(pc.list_value_length(lists)).to_pylist()
    if len(lengths) > 1 or lists.null_count:
        raise ValueError(
            f"Expected arrays of one length, got the lengths {lengths[:5]}"
        )
    return (
        pc.list_flatten(lists)
        .to_numpy()
        .reshape(len(lists), lengths[0] if lengths else 0)
    )


def to_lists(matrix: np.ndarray, is_null: np.ndarray | None = None) -> pa.ListArray:
    """The rows of a matrix as an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    lists = pa.ListArray.from_arrays(offsets, matrix.ravel())
    return (
        lists
        if is_null is None
        else lists.take(pa.array(np.arange(len(matrix)), mask=is_null))
    )
