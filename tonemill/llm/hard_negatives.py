"""Hard negative mining for contrastive training: an anchor, a positive, and a negative that scores almost as high.

Vectors are quantized to integers, so scores and ties are exact and reproducible across machines. Each task
scores one bounded block of anchors against one bounded shard of candidates, tile by tile, and emits only
its top-k results. The first pass finds the positives, the second the negatives within their score windows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tonemill.llm.heaps import TopKHeaps, top_k_per_group
from tonemill.llm.strassen import multiply
from tonemill.llm.tables import MAX_TASKS, materialize
from tonemill.llm.words import positions_within_runs
from tonemill.operators.batches import iter_chunks
from tonemill.sources.tables import require_columns

_TILE_ANCHORS, _TILE_CANDIDATES = 256, 1024
# Every row has memory overhead for its id, label and heaps, regardless of its vector length.
_MIN_VALUES_PER_ROW = 32


@dataclass(frozen=True)
class Mining:
    """Mining configuration, including the number of positives per anchor and negatives per positive.

    A negative must score from ``min_percent`` to ``max_percent`` of its positive: lower ones give little
    training signal, and higher ones are likely mislabelled. A component ``x`` is quantized to ``floor(scale * x)``.
    ``block_values`` is the approximate number of components per side in a task, and never affects the result.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_values: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale, self.block_values) < 1:
            raise ValueError(
                "n_positives, n_negatives, scale and block_values must be positive"
            )
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("The window needs 0 <= min_percent <= max_percent <= 100")

    def window(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive score bounds for negatives. Dividing first avoids 64-bit overflow."""
        quotient, remainder = np.divmod(positive_scores, 100)
        min_scores = (
            self.min_percent * quotient + (self.min_percent * remainder + 99) // 100
        )
        return (
            min_scores,
            self.max_percent * quotient + self.max_percent * remainder // 100,
        )


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize labelled, finite embeddings to integers and return one ``vec_id, label, vector`` row per id."""
    require_columns(
        vectors, ["vec_id", "embedding", "label"], "table of labelled vectors"
    )
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    )
    row = struct(
        "label", transform(embedding, lambda x: floor(x * scale)).alias("vector")
    )
    deduplicated = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(row).alias("row")
    )
    return deduplicated.select("vec_id", "row.*")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, config: Mining = Mining()
) -> DataFrame:
    """Mine triplets for ``anchors`` from all ``vectors``; both tables have ``vec_id, embedding, label``.

    Rows are ranked by their integer inner product with the anchor, with ties broken by the smaller id. An anchor's
    positives are the top other rows with its label; a positive's negatives are the top rows with other labels
    within its score window, which is empty for a score below 0. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``, omitting positives without negatives.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest label and vector. Shorter vectors, including empty ones,
    are zero-padded. Empty inputs produce no rows and other columns are ignored. If vector norms are so large
    that a score might overflow 64 bits, the job fails rather than ranking incorrectly.
    """
    vectors, anchors = (
        materialize(quantize(df, config.scale)) for df in (vectors, anchors)
    )
    grid = _BlockGrid.over(anchors, vectors, config.block_values)

    matches = grid.meet(
        anchors,
        vectors,
        lambda cell: cell.positives(config),
        ["positive_id", "positive_score"],
    )
    top_k = top_k_per_group(
        matches,
        ["anchor_id"],
        [desc("positive_score"), "positive_id"],
        config.n_positives,
    )
    positives = collect_list(struct("positive_id", "positive_score")).alias("positives")
    anchors = materialize(
        anchors.join(
            top_k.groupBy(col("anchor_id").alias("vec_id")).agg(positives), "vec_id"
        )
    )

    columns = ["positive_id", "positive_score", "negative_id", "negative_score"]
    matches = grid.meet(anchors, vectors, lambda cell: cell.negatives(config), columns)
    pair_keys = ["anchor_id", "positive_id"]
    order_by = [desc("negative_score"), "negative_id"]
    triplets = top_k_per_group(matches, pair_keys, order_by, config.n_negatives)
    return triplets.select(
        *pair_keys, "rank", "negative_id", "positive_score", "negative_score"
    )


@dataclass(frozen=True)
class _BlockGrid:
    """A grid of anchor blocks by candidate shards. Rows are hash-partitioned by id to avoid label skew."""

    n_blocks: int
    n_shards: int

    @classmethod
    def over(
        cls, anchors: DataFrame, vectors: DataFrame, block_values: int
    ) -> _BlockGrid:
        def estimate_partitions(df: DataFrame) -> int:
            n_rows, max_dim = df.agg(count("*"), F.max(array_size("vector"))).first()
            return math.ceil(
                max(n_rows, 1) * max(max_dim or 0, _MIN_VALUES_PER_ROW) / block_values
            )

        n_blocks = estimate_partitions(anchors)
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        return cls(n_blocks, max(estimate_partitions(vectors), n_cores // n_blocks))

    def meet(
        self,
        anchors: DataFrame,
        vectors: DataFrame,
        search: Callable[[_GridCell], list[np.ndarray]],
        columns: list[str],
    ) -> DataFrame:
        """Run ``search`` on each grid cell as a separate task and return ``anchor_id`` plus ``columns``."""
        names = ["anchor_id", *columns]

        def hash_partition(n_partitions: int) -> Column:
            return pmod(xxhash64("vec_id"), lit(n_partitions))

        def replicate(n_partitions: int) -> Column:
            return explode(sequence(lit(0), lit(n_partitions - 1)))

        def group_by_cell(df: DataFrame, block: Column, shard: Column) -> GroupedData:
            assigned = df.withColumn("block", block).withColumn("shard", shard)
            with_cell_id = assigned.withColumn(
                "cell", (col("block") * self.n_shards + col("shard")).cast("int")
            )
            return with_cell_id.repartitionById(
                min(self.n_blocks * self.n_shards, MAX_TASKS), "cell"
            ).groupBy("cell")

        def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            matches = (
                search(_GridCell(block, shard))
                if block.num_rows and shard.num_rows
                else [[]] * len(names)
            )
            return pa.table([pa.array(column, pa.int64()) for column in matches], names)

        blocks = group_by_cell(
            anchors, hash_partition(self.n_blocks), replicate(self.n_shards)
        )
        shards = group_by_cell(
            vectors, replicate(self.n_blocks), hash_partition(self.n_shards)
        )
        return blocks.cogroup(shards).applyInArrow(
            search_cell, ", ".join(f"{name} long" for name in names)
        )


class _GridCell:
    """A block of anchors followed by a shard of candidates, stacked as the rows of one zero-padded matrix."""

    def __init__(self, block: pa.Table, shard: pa.Table):
        rows = pa.concat_tables(
            [table.select(["vec_id", "label", "vector"]) for table in (block, shard)]
        )
        self._block = block
        self._ids = rows["vec_id"].to_numpy()
        self._anchors, self._candidates = np.split(
            np.arange(rows.num_rows), [block.num_rows]
        )
        self._labels = (
            rows["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        self._matrix = np.zeros((rows.num_rows, lengths.max()), np.int64)
        indices = np.repeat(np.arange(rows.num_rows), lengths), positions_within_runs(
            lengths
        )
        self._matrix[indices] = pc.list_flatten(rows["vector"]).to_numpy()
        norms = np.linalg.norm(self._matrix, axis=1)
        if norms[self._anchors].max() * norms[self._candidates].max() > 0.999 * 2.0**63:
            raise OverflowError(
                "An inner product might not fit in 64 bits; lower the scale or normalise the vectors"
            )

    def positives(self, config: Mining) -> list[np.ndarray]:
        """Find each anchor's top positives. Both sides are sorted by label, so a tile scans only its label range."""
        heaps = TopKHeaps(len(self._anchors), config.n_positives)
        labels = self._labels
        ids = self._ids
        candidates = self._candidates[
            np.lexsort([ids[self._candidates], labels[self._candidates]])
        ]
        for anchors in iter_chunks(np.argsort(labels[self._anchors]), _TILE_ANCHORS):
            start, end = np.searchsorted(
                labels[candidates], [labels[anchors[0]], labels[anchors[-1]] + 1]
            )
            for chunk, scores in self._tiles(anchors, candidates[start:end]):
                is_positive = (labels[anchors, None] == labels[chunk]) & (
                    ids[anchors, None] != ids[chunk]
                )
                heaps.offer(anchors, scores, ids[chunk], is_positive)
        anchors, *ids_and_scores = heaps.entries()
        return [ids[anchors], *ids_and_scores]

    def negatives(self, config: Mining) -> list[np.ndarray]:
        """Find the top negatives, using one heap per anchor-positive pair. An anchor's pairs share each score tile."""
        positives = pc.list_flatten(self._block["positives"])
        labels = self._labels
        ids = self._ids
        positive_ids, positive_scores = (
            field.to_numpy() for field in positives.flatten()
        )
        counts = pc.list_value_length(self._block["positives"]).to_numpy()
        offsets, (min_scores, max_scores) = np.cumsum(counts) - counts, config.window(
            positive_scores
        )
        heaps = TopKHeaps(len(positive_ids), config.n_negatives)
        candidates = self._candidates[np.argsort(ids[self._candidates])]
        for anchors in iter_chunks(self._anchors, _TILE_ANCHORS):
            for chunk, scores in self._tiles(anchors, candidates):
                is_negative = labels[anchors, None] != labels[chunk]
                for positive_idx in range(counts[anchors].max()):
                    has_positive = counts[anchors] > positive_idx
                    pairs = offsets[anchors[has_positive]] + positive_idx
                    pair_scores = scores[has_positive]
                    in_window = (pair_scores >= min_scores[pairs, None]) & (
                        pair_scores <= max_scores[pairs, None]
                    )
                    heaps.offer(
                        pairs,
                        pair_scores,
                        ids[chunk],
                        in_window & is_negative[has_positive],
                    )
        pairs, *ids_and_scores = heaps.entries()
        return [
            ids[self._anchors].repeat(counts)[pairs],
            positive_ids[pairs],
            positive_scores[pairs],
            *ids_and_scores,
        ]

    def _tiles(
        self, anchors: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_chunks(candidates, _TILE_CANDIDATES):
            yield chunk, multiply(self._matrix[anchors], self._matrix[chunk].T)
