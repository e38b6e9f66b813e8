"""Keeping the best few of many scored rows: in bounded heaps inside a task, and across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from tonemill.session import shuffle_partitions

# The score of an empty slot, and of an entry that is not on offer.
NO_SCORE = np.iinfo(np.int64).min

_MERGE_FAN_IN = 256


class TopKHeaps:
    """Many binary heaps of one capacity, side by side in two arrays and updated together.

    Each keeps its highest scores, ties going to the smaller id, and has the worst of them at its root.
    """

    def __init__(self, n_heaps: int, capacity: int):
        self._scores = np.full((n_heaps, capacity), NO_SCORE)
        self._ids = np.full((n_heaps, capacity), NO_SCORE)

    def offer(
        self,
        heaps: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Offer each of ``heaps`` the eligible part of its row of ``scores``, along which the ``ids`` ascend."""
        scores = np.where(eligible, scores, NO_SCORE)
        while scores.size:
            rows = np.arange(len(heaps))
            best = scores.argmax(axis=1)
            enters = self._outranks(scores[rows, best], ids[best], heaps, 0)
            self._replace_roots(
                heaps[enters], scores[rows, best][enters], ids[best[enters]]
            )
            scores[rows, best] = NO_SCORE
            heaps, scores = heaps[enters], scores[enters]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The heap, id and score of everything that was kept."""
        heaps, slots = np.nonzero(self._scores != NO_SCORE)
        return heaps, self._ids[heaps, slots], self._scores[heaps, slots]

    def _outranks(
        self,
        score: np.ndarray,
        own_id: np.ndarray,
        heaps: np.ndarray,
        slot: np.ndarray | int,
    ) -> np.ndarray:
        held = self._scores[heaps, slot]
        return (score > held) | ((score == held) & (own_id < self._ids[heaps, slot]))

    def _replace_roots(
        self, heaps: np.ndarray, score: np.ndarray, own_id: np.ndarray
    ) -> None:
        slot = np.zeros(len(heaps), np.int64)
        last = self._scores.shape[1] - 1
        while len(heaps):
            left = np.minimum(2 * slot + 1, last)
            right = np.minimum(2 * slot + 2, last)
            right_is_worse = self._outranks(
                self._scores[heaps, left], self._ids[heaps, left], heaps, right
            )
            child = np.where(right_is_worse, right, left)
            sinks = (2 * slot < last) & self._outranks(score, own_id, heaps, child)
            self._scores[heaps, slot] = np.where(
                sinks, self._scores[heaps, child], score
            )
            self._ids[heaps, slot] = np.where(sinks, self._ids[heaps, child], own_id)
            heaps = heaps[sinks]
            slot = child[sinks]
            score = score[sinks]
            own_id = own_id[sinks]


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """The first ``limit`` rows of each group along a total order, with their ``rank`` from 1.

    The best of a union are among the best of its parts. So a group is dealt over all partitions and
    their winners are merged in a tree, and no task sees the whole of a large group.
    """

    def winners(candidates: DataFrame, *part: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*by, *part).orderBy(*order))
        return candidates.withColumn("rank", rank).filter(col("rank") <= limit)

    draw = xxhash64(*rows.columns)
    n_parts = shuffle_partitions(rows)
    while n_parts > 1:
        rows = winners(rows, pmod(draw, lit(n_parts)))
        n_parts = math.ceil(n_parts / _MERGE_FAN_IN)
    return winners(rows)
