"""Ranks, running totals and medians for data that is too large for one window partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    lead,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tonemill.session import sample_for_partitioning, materialize, shuffle_partitions

MAX_HEAP_ROWS = 100_000

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 32
# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_NUMBER_BITS = 33


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    first: int | None = None,
) -> DataFrame:
    """Add a 1-based row number over a total ordering, optionally limiting the result to ``first`` rows.

    Small limits use a heap-based top-k. Otherwise the rows are range-partitioned, sorted and numbered
    within each partition; only the partition sizes, one row each, are shuffled to a single task.
    """
    if first is not None and first <= MAX_HEAP_ROWS:
        return (
            rows.orderBy(*order_by)
            .limit(first)
            .withColumn(name, row_number().over(Window.orderBy(*order_by)))
        )
    if first is not None:
        return with_row_number(rows, order_by, name).filter(col(name) <= first)
    indexed = materialize(
        rows.orderBy(*order_by).withColumn("_local", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_part", shiftright("_local", _ROW_NUMBER_BITS))
    partition_sizes = indexed.groupBy("_part").agg(
        count("*").alias("size"), F.min("_local").alias("first")
    )
    n_preceding = F.sum("size").over(Window.orderBy("_part")) - col("size")
    offsets = partition_sizes.select(
        "_part", (n_preceding + 1 - col("first")).alias("_shift")
    )
    return indexed.join(broadcast(offsets), "_part").select(
        *rows.columns, (col("_local") + col("_shift")).alias(name)
    )


def compute_range_bounds(rows: DataFrame, value: str) -> list[float]:
    """Compute bounds that split a numeric column into a few equal-frequency ranges per shuffle partition.

    The bounds are approximate quantiles, so clustered values are still distributed. They only affect
    partitioning: any bounds give the same results. Small tables get evenly spaced bounds between 0 and 1.
    """
    n_ranges = _RANGES_PER_PARTITION * shuffle_partitions(rows)
    quantile_levels = [i / n_ranges for i in range(1, n_ranges)]
    sample = sample_for_partitioning(rows.select(value), n_ranges * _SAMPLES_PER_RANGE)
    if sample is None:
        return quantile_levels
    return (
        sorted(set(sample.approxQuantile(value, quantile_levels, 0.25 / n_ranges)))
        or quantile_levels
    )


def with_range_bucket(
    rows: DataFrame, value: str, bounds: Sequence[float], name: str
) -> DataFrame:
    """Add a bucket index: the number of ascending ``bounds`` less than or equal to ``value``."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=value, outputCol=name
    )
    return bucketizer.transform(rows).withColumn(name, col(name).cast("int"))


def running_totals(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    weights: Sequence[str],
    bounds: Sequence[float],
) -> DataFrame:
    """Compute cumulative sums of weights per group, in descending order of value.

    ``counts`` has one row per group and value. For each weight ``w`` this adds ``running_w`` (including
    the current row), ``total_w`` and ``next_w``, the weight of the next lower value.

    Each window partition covers one range of one group. Offsets and totals from the other ranges are
    passed in through a sentinel row, built from the per-range totals, that sorts after the data rows
    and acts as the first row of the next range.
    """
    bucketed = with_range_bucket(counts, value, bounds, "_range")
    range_totals = bucketed.groupBy(*by, "_range").agg(
        *(F.sum(w).alias(f"_sum_{w}") for w in weights),
        *(max_by(w, value).alias(w) for w in weights),
    )
    group_window = Window.partitionBy(*by)
    across_ranges = group_window.orderBy(desc("_range"))
    sentinel_rows = range_totals.select(
        *by,
        "_range",
        *(lead(w).over(across_ranges).alias(w) for w in weights),
        *(
            (F.sum(f"_sum_{w}").over(across_ranges) - col(f"_sum_{w}")).alias(
                f"_above_{w}"
            )
            for w in weights
        ),
        *(F.sum(f"_sum_{w}").over(group_window).alias(f"_total_{w}") for w in weights),
    )
    within_range = Window.partitionBy(*by, "_range").orderBy(desc_nulls_last(value))
    running_frame = within_range.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = within_range.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.unionByName(sentinel_rows, allowMissingColumns=True)
        .select(
            *counts.columns,
            *(
                (
                    F.max(f"_above_{w}").over(full_frame) + F.sum(w).over(running_frame)
                ).alias(f"running_{w}")
                for w in weights
            ),
            *(
                F.max(f"_total_{w}").over(full_frame).alias(f"total_{w}")
                for w in weights
            ),
            *(lead(w).over(within_range).alias(f"next_{w}") for w in weights),
        )
        .filter(col(value).isNotNull())
    )


def exact_median(
    rows: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values without loading a whole group into memory."""
    rows = rows.filter(col(value).isNotNull())
    counts = rows.groupBy(*by, value).agg(count("*").alias("n"))
    totals = running_totals(counts, by, value, ["n"], compute_range_bounds(rows, value))
    spans_midpoint = col("total_n").between(
        2 * (col("running_n") - col("n")), 2 * col("running_n")
    )
    return totals.filter(spans_midpoint).groupBy(*by).agg(avg(value).alias(name))
