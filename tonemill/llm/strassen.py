"""Strassen's algorithm (1969) for multiplying 64-bit integer matrices.

It uses only addition, subtraction and multiplication, all of which are exact modulo 2^64. An entry of
the product is therefore exact whenever it fits in 64 bits, even if an intermediate sum overflows.
"""

from __future__ import annotations

import numpy as np

LEAF_SIZE = 16


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_side: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for any shapes, zero-padding and recursing until a side is at most ``leaf_side``."""
    depth = (max(min(*left.shape, *right.shape) - 1, 0) // leaf_side).bit_length()
    padded = (
        np.pad(matrix, [(0, -dim % (1 << depth)) for dim in matrix.shape])
        for matrix in (left, right)
    )
    return _strassen_multiply(*padded, depth)[: left.shape[0], : right.shape[1]]


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    return [
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    ]


def _strassen_multiply(left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    if depth == 0:
        return np.einsum("ik,kj->ij", left, right)
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = _strassen_multiply(a11 + a22, b11 + b22, depth - 1)
    m2 = _strassen_multiply(a21 + a22, b11, depth - 1)
    m3 = _strassen_multiply(a11, b12 - b22, depth - 1)
    m4 = _strassen_multiply(a22, b21 - b11, depth - 1)
    m5 = _strassen_multiply(a11 + a12, b22, depth - 1)
    m6 = _strassen_multiply(a21 - a11, b11 + b12, depth - 1)
    m7 = _strassen_multiply(a12 - a22, b21 + b22, depth - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
