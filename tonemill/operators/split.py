"""Stratified train/validation/test splits and cross-validation folds with exact sizes."""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    raise_error,
    shiftright,
    when,
    xxhash64,
)

from tonemill.config import Preparation

SPLITS = ("train", "val", "test")

# Hash bits of a boundary resolved per search pass. This bounds the size of the collected histogram.
_BITS_PER_PASS = 12


class _Boundary(NamedTuple):
    """A split boundary: the ``rank``-th smallest of a class's ``size`` hashes that start with ``prefix``."""

    label: int
    part: str | int
    rank: int
    prefix: int = 0
    size: int = 0


# Maps class sizes to split boundaries, in ascending order within each class.
_BoundaryPlanner = Callable[[dict[int, int]], list[_Boundary]]


def held_out_counts(class_sizes: dict[int, int], fraction: Fraction) -> dict[int, int]:
    """Return per-class counts that hold out ``fraction`` of rows, rounded up, allocating the rest by largest remainder."""
    n_rows = sum(class_sizes.values())
    if n_rows == 0:
        return dict(class_sizes)
    n_retained = n_rows - math.ceil(fraction * n_rows)
    retained_counts = {
        label: n_retained * size // n_rows for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(n_retained * class_sizes[label] % n_rows), label),
    )
    for label in labels_by_remainder[: n_retained - sum(retained_counts.values())]:
        retained_counts[label] += 1
    return {label: size - retained_counts[label] for label, size in class_sizes.items()}


def stratified_split(
    rows: DataFrame, id_column: str, preparation: Preparation = Preparation()
) -> DataFrame:
    """Add a ``split`` column. Rows must have a unique id and a ``label`` of 0 or 1.

    Rows are assigned by a seeded hash of their id: within each class, the lowest hashes go to test and
    the next to validation. The boundary hashes are found from histograms, in two or three passes over
    the id and label columns. Assignment is then a comparison with constants, so the texts are never
    shuffled and the result is deterministic when a partition is recomputed.
    """
    planner = partial(
        _plan_split_boundaries,
        test_size=preparation.test_size,
        val_size=preparation.val_size,
    )
    return rows.withColumn(
        "split", _part(rows, id_column, preparation.seed, planner, "train")
    )


def stratified_folds(
    rows: DataFrame, id_column: str, n_folds: int, seed: int
) -> DataFrame:
    """Add a 1-based ``fold`` column using a seeded id hash. Fold sizes differ by at most one within each class."""
    if n_folds < 2:
        raise ValueError(f"There must be at least 2 folds, got {n_folds}")

    def plan_fold_boundaries(class_sizes: dict[int, int]) -> list[_Boundary]:
        folds = range(1, n_folds)
        boundaries = (
            _Boundary(label, fold, size * fold // n_folds)
            for fold in folds
            for label, size in class_sizes.items()
        )
        return [boundary for boundary in boundaries if boundary.rank]

    return rows.withColumn(
        "fold", _part(rows, id_column, seed, plan_fold_boundaries, n_folds)
    )


def _part(
    rows: DataFrame,
    id_column: str,
    seed: int,
    planner: _BoundaryPlanner,
    default_part: str | int,
) -> Column:
    """Assign each row the split or fold of its class's first boundary at or above its hash, else ``default_part``."""
    id_hash = xxhash64(lit(seed).cast("long"), id_column)
    part = lit(default_part)
    for boundary in reversed(
        _find_boundaries(rows.select("label", id_hash.alias("draw")), planner)
    ):
        part = when(
            (col("label") == boundary.label) & (id_hash <= boundary.prefix),
            boundary.part,
        ).otherwise(part)
    return part


def _find_boundaries(hashes: DataFrame, planner: _BoundaryPlanner) -> list[_Boundary]:
    shift = 64 - _BITS_PER_PASS
    histogram = _prefix_histogram(hashes, shift)
    class_sizes = {
        int(label): int(n) for label, n in histogram.groupby("label")["n"].sum().items()
    }
    boundaries = [
        _refine_boundary(boundary, histogram) for boundary in planner(class_sizes)
    ]
    while boundaries and shift > 0:
        candidates = hashes.where(
            shiftright("draw", shift).isin([boundary.prefix for boundary in boundaries])
        )
        fits_one_pass = (
            max(boundary.size for boundary in boundaries) <= 1 << _BITS_PER_PASS
        )
        step = shift if fits_one_pass else min(shift, _BITS_PER_PASS)
        shift -= step
        histogram = _prefix_histogram(candidates, shift)
        parent_prefixes = histogram["prefix"].to_numpy() >> step
        boundaries = [
            _refine_boundary(boundary, histogram[parent_prefixes == boundary.prefix])
            for boundary in boundaries
        ]
    return boundaries


def _plan_split_boundaries(
    class_sizes: dict[int, int], test_size: float, val_size: float
) -> list[_Boundary]:
    test_fraction = Fraction(str(test_size))
    val_fraction = Fraction(str(val_size))
    test_counts = held_out_counts(class_sizes, test_fraction)
    remaining_counts = {
        label: size - test_counts[label] for label, size in class_sizes.items()
    }
    val_counts = held_out_counts(remaining_counts, val_fraction / (1 - test_fraction))
    test_boundaries = [
        _Boundary(label, "test", n) for label, n in test_counts.items() if n
    ]
    return test_boundaries + [
        _Boundary(label, "val", test_counts[label] + n)
        for label, n in val_counts.items()
        if n
    ]


def _prefix_histogram(hashes: DataFrame, shift: int) -> pd.DataFrame:
    invalid_label_error = raise_error("A stratified split needs labels of 0 or 1")
    label = when(col("label").isin(0, 1), col("label")).otherwise(invalid_label_error)
    grouped = hashes.groupBy(
        label.alias("label"), shiftright("draw", shift).alias("prefix")
    )
    return grouped.agg(count("*").alias("n")).toArrow().sort_by("prefix").to_pandas()


def _refine_boundary(cut: _Boundary, histogram: pd.DataFrame) -> _Boundary:
    buckets = histogram[histogram["label"] == cut.label]
    sizes = buckets["n"].to_numpy()
    index = int(sizes.cumsum().searchsorted(cut.rank))
    return cut._replace(
        rank=cut.rank - int(sizes[:index].sum()),
        prefix=int(buckets["prefix"].iloc[index]),
        size=int(sizes[index]),
    )
