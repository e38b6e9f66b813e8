"""Exact sums and quantiles over numeric rows that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.tables import materialize
from tonemill.operators.batches import iter_chunks, to_matrix

# Takes distinct rows and their counts; returns aggregates that are additive over any partitioning of the rows.
Aggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ROWS_PER_CHUNK = 1_024
_DIGIT_BITS = 7


@dataclass(frozen=True, eq=False)
class CountedRows:
    """Distinct rows weighted by count. ``total`` sums an aggregator's results over all ``n_rows`` rows."""

    n_rows: int
    total: Callable[[Aggregator], np.ndarray]

    @classmethod
    def of(cls, rows: np.ndarray | CountedRows) -> CountedRows:
        """Create an instance from in-memory rows, such as a bounded sample."""
        if isinstance(rows, cls):
            return rows
        distinct, counts = np.unique(rows, axis=0, return_counts=True)
        return cls(len(rows), lambda agg_fn: agg_fn(distinct, counts))

    @classmethod
    def of_column(cls, df: DataFrame, array_col: Column, n_cols: int) -> CountedRows:
        """Materialize ``array_col`` once. Each ``total`` call runs a Spark aggregation, even for small inputs."""
        row_counts = materialize(
            df.select(array_col.alias("row")).groupBy("row").count()
        )

        def aggregate(agg_fn: Aggregator) -> np.ndarray:
            zeros = agg_fn(np.zeros((0, n_cols)), np.zeros(0, np.int64)).astype(float)

            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                chunks = (
                    chunk
                    for batch in batches
                    for chunk in iter_chunks(batch, _ROWS_PER_CHUNK)
                )
                sums = sum(
                    (
                        agg_fn(to_matrix(chunk["row"]), chunk["count"].to_numpy())
                        for chunk in chunks
                    ),
                    zeros,
                )
                yield pa.record_batch(
                    {"cell": np.flatnonzero(sums), "part": sums[sums != 0]}
                )

            cells = (
                row_counts.mapInArrow(sum_partition, "cell long, part double")
                .groupBy("cell")
                .sum("part")
                .toArrow()
            )
            return np.bincount(
                cells[0].to_numpy(), cells[1].to_numpy(), zeros.size
            ).reshape(zeros.shape)

        return cls(row_counts.agg(F.sum("count")).first()[0] or 0, aggregate)

    def map(self, func: Callable[[np.ndarray], np.ndarray]) -> CountedRows:
        return CountedRows(
            self.n_rows,
            lambda agg_fn: self.total(lambda rows, counts: agg_fn(func(rows), counts)),
        )

    def quantiles(self, probabilities: Sequence[float], n_cols: int) -> np.ndarray:
        """Compute exact quantiles, matching ``np.quantile``, for each of ``n_cols`` non-negative columns.

        Uses radix selection: non-negative floats sort by bit pattern, so each counting pass resolves the next few bits.
        """
        positions = np.asarray(probabilities) * (self.n_rows - 1)
        ranks = np.tile(np.append(np.floor(positions), np.ceil(positions)), (n_cols, 1))
        value_bits = np.zeros(ranks.shape, np.int64)
        for shift in reversed(range(0, 63, _DIGIT_BITS)):
            counts_below = self._count_below(
                value_bits[:, :, None] + (np.arange(1, 1 << _DIGIT_BITS) << shift)
            )
            value_bits += (counts_below <= ranks[:, :, None]).sum(axis=2) << shift
        lower, upper = np.split(value_bits.view(float).T, 2)
        return lower + (upper - lower) * (positions % 1)[:, None]

    def _count_below(self, thresholds: np.ndarray) -> np.ndarray:
        def count_chunk(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
            counts_below = []
            for bits, col_thresholds in zip(rows.view(np.int64).T, thresholds):
                order = np.argsort(bits)
                counts_below.append(
                    np.append(0, np.cumsum(counts[order]))[
                        np.searchsorted(bits[order], col_thresholds)
                    ]
                )
            return np.stack(counts_below)

        return self.total(count_chunk)
