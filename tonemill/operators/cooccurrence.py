"""Learn word vectors from unlabelled text.

The vectors factorize the square roots of the co-occurrence counts, scaled by the marginal word counts as
in canonical correlation analysis (Stratos, Collins and Hsu, 2015). The corpus is scanned once to aggregate
the counts. The count matrix then stays distributed as tiles and the factor matrix as row blocks; the
driver only collects a square matrix whose size is roughly the number of dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    when,
)

from tonemill.operators.batches import to_lists
from tonemill.operators.token_vectors import TokenVectors
from tonemill.session import materialize

BLOCK_IDS = 2_048

_N_OVERSAMPLES = 16
_N_POWER_ITERATIONS = 2
_VECTOR_NORM_TOLERANCE = 1e-4
# Singular values below this fraction of the largest are just float32 rounding noise.
_RANK_TOLERANCE = 1e-4
# Smooth each word toward the class prior with this many pseudo-texts, so rare words cannot get extreme log-odds.
_SMOOTHING_PSEUDOCOUNT = 50


def count_cooccurrences(encoded_df: DataFrame, window: int) -> DataFrame:
    """Count token co-occurrences within ``window`` positions on either side, returning ``token_id, context, n``."""
    ids = col("ids")

    def build_pairs(offset: int) -> Column:
        n_pairs = greatest(array_size(ids) - offset, lit(0))
        return arrays_zip(
            F.slice(ids, 1, n_pairs).alias("a"),
            F.slice(ids, 1 + offset, n_pairs).alias("b"),
        )

    low, high = col("low"), col("high")
    return (
        encoded_df.select(
            inline(concat(*(build_pairs(offset) for offset in range(1, window + 1))))
        )
        .groupBy(least("a", "b").alias("low"), greatest("a", "b").alias("high"))
        .count()
        .withColumn("n", col("count") * when(low == high, 2).otherwise(1))
        .withColumn(
            "token_id",
            explode(when(low == high, F.array(low)).otherwise(F.array(low, high))),
        )
        .select("token_id", (low + high - col("token_id")).alias("context"), "n")
    )


def learn_vectors(
    encoded_df: DataFrame,
    n_ids: int,
    dimensions: int,
    seed: int,
    window: int = 1,
    block_ids: int = BLOCK_IDS,
) -> TokenVectors:
    """Learn a vector for each id below ``n_ids`` from rows with untruncated ``ids``.

    The factors are computed by randomized subspace iteration (Halko, Martinsson and Tropp, 2011), with each
    task holding ``block_ids`` factor rows at a time. Words with no co-occurrences get a small random vector.
    """
    layout = _BlockLayout(
        n_ids,
        math.ceil(n_ids / block_ids),
        min(dimensions + _N_OVERSAMPLES, n_ids),
        seed,
    )
    tiles = materialize(layout.tiles(count_cooccurrences(encoded_df, window)))
    sketch = materialize(layout.multiply(tiles, np.eye(layout.width)))
    for _ in range(_N_POWER_ITERATIONS):
        factors = sketch.select(
            col("block").alias("context_block"), "values", "damping"
        )
        sketch = materialize(
            layout.multiply(
                tiles.join(factors, "context_block"), layout.rescaling(sketch, power=0)
            )
        )
    vectors = layout.vectors(
        sketch, layout.rescaling(sketch, power=0.5)[:, :dimensions], dimensions
    )
    return TokenVectors(materialize(vectors), n_ids, dimensions)


def with_class_log_odds(vectors: TokenVectors, encoded_df: DataFrame) -> TokenVectors:
    """Replace each vector's last (least significant) component with its word's class log-odds relative to the prior.

    Co-occurrence alone cannot capture sentiment polarity, since positive and negative words share the same contexts.
    """
    n_texts, n_positive = encoded_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    prior = (n_positive + 1) / (n_texts + 2)
    posterior = (F.sum("label") + _SMOOTHING_PSEUDOCOUNT * prior) / (
        count("*") + _SMOOTHING_PSEUDOCOUNT
    )
    log_odds = (
        (log(posterior / (1 - posterior)) - math.log(prior / (1 - prior)))
        .cast("float")
        .alias("leaning")
    )
    tokens_df = encoded_df.select(
        "label", explode(array_distinct("ids")).alias("token_id")
    )
    vector = array_append(
        F.slice("vector", 1, vectors.dimensions - 1), col("leaning")
    ).alias("vector")
    joined_df = vectors.table.join(
        tokens_df.groupBy("token_id").agg(log_odds), "token_id", "left"
    ).fillna(0, "leaning")
    return replace(vectors, table=materialize(joined_df.select("token_id", vector)))


@dataclass(frozen=True)
class _BlockLayout:
    """Block matrix layout that assigns ids to ``n_blocks`` blocks round-robin, to avoid skew from frequent words."""

    n_ids: int
    n_blocks: int
    width: int
    seed: int

    @property
    def side(self) -> int:
        return math.ceil(self.n_ids / self.n_blocks)

    @property
    def gram_unit(self) -> float:
        """Quantization step for Gram entries. The association matrix's squared Frobenius norm is at most ``n_ids``."""
        return self.n_ids / 2.0**55

    def tiles(self, counts: DataFrame) -> DataFrame:
        """Pack counts into sparse tiles of ``cells`` and ``counts``, one row per ``block`` and ``context_block``."""

        def pack_tile(tile: pa.Table) -> pa.Table:
            row, column = (
                tile[name].to_numpy() // self.n_blocks
                for name in ("token_id", "context")
            )
            packed = {
                "cells": (row * self.side + column).astype(np.int32),
                "counts": tile["n"].to_numpy(),
            }
            keys = {name: tile[name][:1] for name in ("block", "context_block")}
            return pa.table(
                keys | {name: [values.tobytes()] for name, values in packed.items()}
            )

        block_keys = {
            "block": col("token_id") % self.n_blocks,
            "context_block": col("context") % self.n_blocks,
        }
        schema = "block int, context_block int, cells binary, counts binary"
        return (
            counts.withColumns(block_keys)
            .groupBy(*block_keys)
            .applyInArrow(pack_tile, schema)
        )

    def multiply(self, tiles: DataFrame, transform: np.ndarray) -> DataFrame:
        """Multiply the association matrix by a tall-and-skinny matrix and ``transform``, giving one row per ``block``.

        The tall-and-skinny matrix is read from the blocks joined to the tiles, or is random if there are none.
        Each row holds the block's ``values``, its scaling factors from the marginal word counts (``damping``)
        and its partial ``gram`` matrix.
        """

        def multiply_row_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            product = np.zeros((self.side, self.width))
            row_sums = np.zeros(self.side)
            for tile in (
                batch[i : i + 1].to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            ):
                cells = np.frombuffer(tile["cells"], np.int32)
                counts = np.frombuffer(tile["counts"], np.int64)
                sqrt_counts = np.zeros((self.side, self.side), np.float32)
                sqrt_counts.ravel()[cells] = np.sqrt(counts)
                product += sqrt_counts @ self._thin_block(tile)
                row_sums += np.bincount(cells // self.side, counts, self.side)
            damping = (np.maximum(row_sums, 1)[:, None] ** -0.25).astype(np.float32)
            values = (damping * product @ transform).astype(np.float32)
            gram = np.rint(values.T.astype(np.float64) @ values / self.gram_unit)
            packed = {
                "values": [values.tobytes()],
                "damping": [damping.tobytes()],
                "gram": [gram.ravel()],
            }
            yield pa.record_batch(
                {"block": pa.array([tile["block"]], pa.int32()), **packed}
            )

        grouped = tiles.repartitionById(self.n_blocks, "block").groupBy("block")
        return grouped.applyInArrow(
            multiply_row_block,
            "block int, values binary, damping binary, gram array<double>",
        )

    def rescaling(self, sketch: DataFrame, power: float) -> np.ndarray:
        """Return the transform from ``sketch`` to its left singular vectors, scaled by ``singular_value ** power``.

        Columns are ordered by descending singular value. Gram entries are summed as integers, which is
        order-independent and makes reruns bitwise reproducible. The sum uses a decimal type because entries from
        the random initialization grow with the square root of the corpus size and can overflow 64 bits.
        """
        total = F.sum(col("part").cast("decimal(38,0)")).cast("double")
        sums = (
            sketch.select(posexplode("gram").alias("cell", "part"))
            .groupBy("cell")
            .agg(total)
            .toArrow()
        )
        gram = np.bincount(
            sums[0].to_numpy(), sums[1].to_numpy() * self.gram_unit, self.width**2
        )
        eigvals, eigvecs = (
            array[..., ::-1]
            for array in np.linalg.eigh(gram.reshape(self.width, self.width))
        )
        is_significant = eigvals > eigvals[0] * _RANK_TOLERANCE**2
        return (
            eigvecs
            * is_significant
            * np.where(is_significant, eigvals, 1) ** ((power - 1) / 2)
        )

    def vectors(
        self, sketch: DataFrame, transform: np.ndarray, dimensions: int
    ) -> DataFrame:
        """Return ``token_id, vector`` for every id, including those in blocks with no co-occurrences."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_pylist()):
                ids = np.arange(block["block"], self.n_ids, self.n_blocks)
                vectors = np.zeros((len(ids), dimensions), np.float32)
                if block["values"] is not None:
                    vectors[:, : transform.shape[1]] = (
                        self._matrix(block["values"])[: len(ids)] @ transform
                    )
                low_norm = np.linalg.norm(vectors, axis=1) < _VECTOR_NORM_TOLERANCE
                vectors[low_norm] = (
                    _VECTOR_NORM_TOLERANCE
                    * self._random(block["block"], dimensions)[: low_norm.sum()]
                )
                yield pa.record_batch({"token_id": ids, "vector": to_lists(vectors)})

        block_index_df = sketch.sparkSession.range(self.n_blocks).toDF("block")
        blocks_df = block_index_df.join(
            sketch.select("block", "values"), "block", "left"
        )
        return blocks_df.mapInArrow(unpack_blocks, "token_id long, vector array<float>")

    def _thin_block(self, tile: dict) -> np.ndarray:
        if "values" not in tile:
            return self._random(tile["context_block"], self.width)
        return self._matrix(tile["damping"]) * self._matrix(tile["values"])

    def _matrix(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, np.float32).reshape(self.side, -1)

    def _random(self, block: int, n_columns: int) -> np.ndarray:
        return np.random.default_rng([self.seed, block]).standard_normal(
            (self.side, n_columns), np.float32
        )
