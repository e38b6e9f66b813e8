"""Approximate nearest neighbours by query-aware collision counting (Huang et al., 2015)."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tonemill.llm.binomial import collision_threshold
from tonemill.llm.tables import materialize
from tonemill.operators.batches import iter_chunks, to_matrix
from tonemill.sources.tables import require_columns

SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 21

# Takes a query, its id and k; returns ids and distances, nearest first.
SearchFn = Callable[[np.ndarray, int, int], tuple[np.ndarray, np.ndarray]]

_MIN_VALUES_PER_ROW = 64
# Counting one entry of a window costs about as much as comparing this many ranks.
_RANKS_PER_ENTRY = 32
# Number of ranks compared per batch, chosen so that intermediate results fit in the CPU cache.
_RANKS_PER_BATCH = 1 << 17
_RADIUS_PROBES = 8


@dataclass(frozen=True)
class CollisionHashing:
    """Parameters for query-aware locality-sensitive hashing (LSH).

    At search radius ``r``, a vector collides with a query on a projection if within ``half_width * r`` of it.
    The collision threshold is set so that a vector within the radius misses it with probability at most
    ``miss_rate``. This bound is independent of the data, so expected recall is at least ``1 - miss_rate``.
    """

    projections: int = 128
    half_width: float = 1.3
    miss_rate: float = 0.05
    seed: int = 0

    @property
    def min_collisions(self) -> int:
        return collision_threshold(
            self.projections, math.erf(self.half_width / math.sqrt(2)), self.miss_rate
        )


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    diffs = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _select_k_nearest(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
        ids = ids[within_cutoff]
        distances = distances[within_cutoff]
    top_k = np.lexsort((ids, distances))[:k]
    return ids[top_k], distances[top_k]


def _first_radius(vectors: np.ndarray) -> float:
    """Estimate the initial search radius as the median distance to the nearest distinct vector.

    A lower bound prevents near duplicates from making the radius too small.
    """
    probe_distances = (
        _euclidean_distances(vectors, probe)
        for probe in vectors[:: math.ceil(len(vectors) / _RADIUS_PROBES)]
    )
    median_distance = np.median(
        [
            distances[distances > 0].min(initial=distances.max())
            for distances in probe_distances
        ]
    )
    return (
        max(
            median_distance,
            _euclidean_distances(vectors, vectors.mean(axis=0)).mean() / 4,
        )
        or 1.0
    )


class CollisionIndex:
    """LSH index over one shard's vectors, sorted along each random projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: CollisionHashing):
        self._ids, self._vectors = ids, vectors
        self._half_width = hashing.half_width
        self._min_collisions = hashing.min_collisions
        self._directions = np.random.default_rng(hashing.seed).normal(
            size=(hashing.projections, vectors.shape[1])
        )
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._rows = order.ravel()
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._ranks, order, np.arange(len(ids)), axis=1)
        self._sorted = self._keys(np.take_along_axis(projected, order, axis=1)).ravel()
        self._first_radius = _first_radius(vectors)
        self.n_verified = 0

    @staticmethod
    def _keys(projected: np.ndarray) -> np.ndarray:
        """Encode ``(projection index, value)`` sort keys as complex numbers.

        Complex numbers sort by real part first, so one ``searchsorted`` call covers all projections.
        """
        keys = np.empty(projected.shape, complex)
        keys.real, keys.imag = np.arange(len(projected))[:, None], projected
        return keys

    def _widen(
        self, collisions: np.ndarray, old_windows: np.ndarray, new_windows: np.ndarray
    ) -> np.ndarray:
        """Return the updated collision counts after widening the windows, given as ``(start, stop)`` rows.

        Small expansions scan only the added entries. For large ones it is faster to recount by comparing
        every vector's rank with the window bounds.
        """
        n_added = np.diff(new_windows).sum() - np.diff(old_windows).sum()
        if n_added * _RANKS_PER_ENTRY <= self._ranks.size:
            starts = np.append(new_windows[:, 0], old_windows[:, 1])
            stops = np.append(old_windows[:, 0], new_windows[:, 1])
            added_rows = [
                self._rows[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            ]
            return collisions + np.bincount(
                np.concatenate(added_rows), minlength=len(collisions)
            )
        n_projections, n_vectors = self._ranks.shape
        lows = (
            new_windows[:, :1] - n_vectors * np.arange(n_projections)[:, None]
        ).astype(self._ranks.dtype)
        widths = np.diff(new_windows).astype(lows.dtype)
        counts = np.zeros(n_vectors, np.min_scalar_type(n_projections))
        step = max(1, _RANKS_PER_BATCH // n_vectors)
        for ranks, low, width in zip(
            iter_chunks(self._ranks, step),
            iter_chunks(lows, step),
            iter_chunks(widths, step),
        ):
            # Ranks are unsigned, so a rank below the window wraps around and fails the width check.
            counts += (
                (ranks - low < width).view(np.uint8).sum(axis=0, dtype=counts.dtype)
            )
        return counts.astype(collisions.dtype)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Widen the windows around the query until the ``k``-th nearest verified vector lies within the radius.

        Increasing the radius needs no new hash tables: it only moves each window's bounds in its sorted array.
        Candidates with the most collisions are verified early, so that the radius never overshoots.
        """
        projected_query = (self._directions @ query)[:, None]
        windows = np.searchsorted(self._sorted, self._keys(projected_query)).repeat(
            2, axis=1
        )
        collisions = np.zeros(len(self._ids), np.int64)
        pending = self._ids != query_id
        ids = self._ids[:0]
        distances = np.zeros(0)
        radius = self._first_radius
        while True:
            low, high = self._keys(
                projected_query + self._half_width * radius * np.array([-1.0, 1.0])
            ).T
            new_windows = np.column_stack(
                [
                    self._sorted.searchsorted(low, "left"),
                    self._sorted.searchsorted(high, "right"),
                ]
            )
            collisions = self._widen(collisions, windows, new_windows)
            windows = new_windows

            pending_counts = collisions[pending]
            top_cutoff = (
                np.partition(pending_counts, -4 * k)[-4 * k]
                if len(pending_counts) > 4 * k
                else 0
            )
            candidates = np.flatnonzero(
                pending & (collisions >= min(top_cutoff, self._min_collisions))
            )
            pending[candidates] = False
            self.n_verified += len(candidates)
            candidate_distances = _euclidean_distances(self._vectors[candidates], query)
            ids, distances = _select_k_nearest(
                np.append(ids, self._ids[candidates]),
                np.append(distances, candidate_distances),
                k,
            )
            if not pending.any() or distances[-1] <= radius:
                return ids, distances
            radius = min(2 * radius, distances[-1])


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` deduplicated by id, dropping null ids and null, zero or non-finite vectors."""
    require_columns(rows, ["vec_id", "embedding"], "table of vectors")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    index: Callable[[np.ndarray, np.ndarray], SearchFn],
    shard_values: int,
    block_values: int,
) -> DataFrame:
    """Search every vector shard with every query block, both size-bounded, and merge the per-shard top ``k``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")

    def assign_buckets(
        rows: DataFrame, bucket_col: str, values_per_bucket: int
    ) -> tuple[DataFrame, int]:
        valid_df = materialize(filter_valid_vectors(rows)).withColumn(
            "dimensions", array_size("embedding")
        )
        n_values = (
            valid_df.agg(
                F.sum(greatest("dimensions", lit(_MIN_VALUES_PER_ROW)))
            ).first()[0]
            or 1
        )
        n_buckets = math.ceil(n_values / values_per_bucket)
        return (
            valid_df.withColumn(
                bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
            ),
            n_buckets,
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if shard.num_rows and block.num_rows:
            shard = shard.sort_by("vec_id")
            search = index(
                shard["vec_id"].to_numpy(), to_matrix(shard["embedding"]).astype(float)
            )
            for query_id, query in zip(
                block["vec_id"].to_numpy(), to_matrix(block["embedding"]).astype(float)
            ):
                ids, distances = search(query, query_id, k)
                results.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    shards, n_shards = assign_buckets(vectors, "shard", shard_values)
    blocks, n_blocks = assign_buckets(queries, "block", block_values)
    group_keys = ["dimensions", "shard", "block"]
    shards = shards.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    ).groupBy(*group_keys)
    blocks = blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    ).groupBy(*group_keys)
    shard_results = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: CollisionHashing = CollisionHashing(),
    shard_values: int = SHARD_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score``, where ``score`` is the exact Euclidean distance in double
    precision and ties go to the smaller id. Every vector is indexed, and shards are hash-partitioned
    by id, so duplicate vectors do not cause skew.

    A query never matches its own id, and gets all candidates if there are fewer than ``k``. Rows rejected
    by :func:`filter_valid_vectors` are excluded, duplicate ids resolve to the smallest vector, and
    vectors of different dimensions are never compared. Other columns are ignored.
    """

    def build_index(ids: np.ndarray, matrix: np.ndarray) -> SearchFn:
        return CollisionIndex(ids, matrix, hashing).search

    return _search_in_blocks(
        vectors, queries, k, build_index, shard_values, block_values
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of ``results`` against a brute-force search, or 1 if there are no true neighbours."""

    def build_exact_search(ids: np.ndarray, matrix: np.ndarray) -> SearchFn:
        return lambda query, query_id, k: _select_k_nearest(
            ids[ids != query_id],
            _euclidean_distances(matrix, query)[ids != query_id],
            k,
        )

    ground_truth = _search_in_blocks(
        vectors, queries, k, build_exact_search, SHARD_VALUES, BLOCK_VALUES
    ).select("query_id", "vec_id")
    hits = ground_truth.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    recall = hits.agg(avg(coalesce("hit", lit(0)))).first()[0]
    return 1.0 if recall is None else recall
