"""Token embedding lookup and per-text pooling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    lit,
    posexplode,
)
from pyspark.sql.types import StructType

from tonemill.functions.sequences import PADDING_ID
from tonemill.operators.batches import to_lists
from tonemill.operators.joins import is_broadcastable, salted_join
from tonemill.operators.token_vectors import TokenVectors


def look_up_vectors(
    sequences: DataFrame, token_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Return one row per non-padding token: 1-based ``pos``, ``token_id`` and ``vector`` (zeros if missing)."""
    keys = [name for name in sequences.columns if name != "sequence"]
    tokens = sequences.select(*keys, posexplode("sequence").alias("pos", "token_id"))
    tokens = tokens.filter(col("token_id") != PADDING_ID)
    vectors = token_vectors.select("token_id", "vector")
    if is_broadcastable(vectors):
        joined = tokens.join(broadcast(vectors), "token_id", "left")
    else:
        joined = salted_join(tokens, vectors, "token_id", "left")
    zero_vector = array_repeat(lit(0).cast("float"), dimensions)
    return joined.select(
        *keys,
        (col("pos") + 1).alias("pos"),
        "token_id",
        coalesce("vector", zero_vector).alias("vector"),
    )


def global_pool(
    sequences: DataFrame,
    tokens: TokenVectors,
    with_padding: tuple[bool, ...] = (False,),
) -> DataFrame:
    """Mean- and max-pool each text once per ``with_padding`` mode; vectors are null if there is nothing to pool."""

    def pool_batch(
        _: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray
    ) -> list[pa.Array]:
        is_word = ids != PADDING_ID
        n_words = is_word.sum(axis=1)
        n_padding = (~is_word).sum(axis=1, keepdims=True)
        # Replace padding with a token from the same text: it preserves the max and is easy to subtract from the sum.
        fill_ids = ids.max(axis=1)
        gathered = vectors[np.where(is_word.T, ids.T, fill_ids)]
        sums, maxima = gathered.sum(axis=0, dtype=np.float64) - n_padding * vectors[
            fill_ids
        ], gathered.max(axis=0)
        padding_vector = vectors[PADDING_ID]
        padded_maxima = np.maximum(maxima, np.where(n_padding, padding_vector, -np.inf))
        stats_by_mode = {
            False: (n_words, sums, maxima),
            True: (
                n_words + n_padding[:, 0],
                sums + n_padding * padding_vector,
                padded_maxima,
            ),
        }
        counts, sums, maxima = (
            np.stack(stat, axis=1)
            for stat in zip(*(stats_by_mode[mode] for mode in with_padding))
        )
        means = sums / np.maximum(counts, 1)[:, :, None]
        n_positions = counts.ravel().astype(np.int32)
        pooled = [
            to_lists(x.reshape(len(n_positions), -1).astype(float), n_positions == 0)
            for x in (means, maxima)
        ]
        return [pa.array(with_padding * len(ids)), pa.array(n_positions), *pooled]

    schema_ddl = "with_padding boolean, n_positions int, mean_vector array<double>, max_vector array<double>"
    return tokens.gather(
        sequences, "sequence", pool_batch, StructType.fromDDL(schema_ddl)
    )


def window_pool(
    sequences: DataFrame, tokens: TokenVectors, width: int = 2
) -> DataFrame:
    """Max-pool each complete, non-overlapping window of positions, including padding."""

    def pool_batch(
        _: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray
    ) -> list[pa.Array]:
        n_windows = ids.shape[1] // width
        windows = ids[:, : n_windows * width].reshape(-1, width)
        window_numbers = np.tile(np.arange(1, n_windows + 1, dtype=np.int32), len(ids))
        return [pa.array(window_numbers), to_lists(vectors[windows.T].max(axis=0))]

    return tokens.gather(
        sequences,
        "sequence",
        pool_batch,
        StructType.fromDDL("window_no int, max_vector array<float>"),
    )


def attention_pool(sequences: DataFrame, tokens: TokenVectors) -> DataFrame:
    """Return one ``vector`` per text: unscaled self-attention averaged over all positions, including padding.

    Positions with the same token id have identical attention weights, so these are computed once per distinct id.
    """

    def pool_sequence(sequence: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        unique_ids, counts = np.unique(sequence, return_counts=True)
        embeddings = vectors[unique_ids].astype(np.float64)
        logits = embeddings @ embeddings.T
        weights = np.exp(logits - logits.max(axis=1, keepdims=True))
        attention_totals = (counts / (weights @ counts)) @ weights * counts
        return attention_totals @ embeddings / len(sequence)

    def pool_batch(
        _: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray
    ) -> list[pa.Array]:
        return [
            to_lists(np.stack([pool_sequence(sequence, vectors) for sequence in ids]))
        ]

    return tokens.gather(
        sequences, "sequence", pool_batch, StructType.fromDDL("vector array<double>")
    )
