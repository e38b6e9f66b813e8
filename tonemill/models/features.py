"""Feature vectors from padded id sequences, built inside each task without a shuffle.

Processing the ids as a matrix avoids the roughly one thousand strings per text that ``NGram`` would
allocate, and the per-feature names that ``VectorAssembler`` would add to the schema.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructType

from tonemill.functions.sequences import PADDING_ID, UNKNOWN_ID
from tonemill.operators.batches import iter_chunks, to_lists, to_matrix
from tonemill.operators.token_vectors import TokenVectors

_ROWS_PER_CHUNK = 512
_TOKENS_PER_SCORING_CHUNK = 12_800
_SPARSE, _DENSE = 0, 1
# Features with a smaller standard deviation are constant up to rounding error and are not rescaled.
_MIN_STD = 1e-6
_NO_FEATURE = np.int32(-1)
# 2^64 divided by the golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """Two matrices with one row per text: sorted feature indices and their values. Unused slots have value 0."""

    numbers: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FeatureSpace:
    """N-gram features followed by pooled word vectors. Either part is optional.

    ``widths`` lists the n-gram sizes. An n-gram that occurs has value 1, or ``1 + log(count)`` if
    ``counted`` is set. Unigrams are indexed by token id, with ids >= ``n_ids`` treated as unknown, and
    longer n-grams are hashed into ``2 ** hash_bits`` buckets. Word vectors are pooled over ``stretches``
    equal, consecutive segments of the text, then standardized as ``(x - centre) / spread``.
    """

    n_ids: int
    widths: tuple[int, ...] = ()
    counted: bool = False
    hash_bits: int = 18
    stretches: int = 0
    dimensions: int = 0
    centre: tuple[float, ...] = (0.0,)
    spread: tuple[float, ...] = (1.0,)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> FeatureSpace:
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in data.items()
            }
        )

    @property
    def inputs(self) -> list[str]:
        """Names of the token id columns used to build the features."""
        return ["sequence"] * bool(self.widths) + ["vector_sequence"] * bool(
            self.stretches
        )

    @property
    def _n_phrases(self) -> int:
        return (
            self.n_ids + (1 << self.hash_bits if max(self.widths) > 1 else 0)
            if self.widths
            else 0
        )

    @property
    def size(self) -> int:
        return self._n_phrases + self.stretches * self.dimensions

    def add_features(
        self, df: DataFrame, tokens: TokenVectors | None = None
    ) -> DataFrame:
        """Replace the :attr:`inputs` columns with an MLlib ``features`` vector, which is sparse if n-grams are used."""

        @arrow_udf(VectorUDT())
        def ngram_features_udf(sequences: pa.Array) -> pa.Array:
            chunks = map(
                self._phrases, iter_chunks(to_matrix(sequences), _ROWS_PER_CHUNK)
            )
            return pa.concat_arrays(
                [_to_sparse_vectors(*features, self.size) for features in chunks]
            )

        def featurize_batch(
            batch: pa.RecordBatch, ids: np.ndarray, embedding: np.ndarray
        ) -> list[pa.Array]:
            features = self._with_pooled(batch, ids, embedding)
            return [
                (
                    _to_sparse_vectors(*features, self.size)
                    if self.widths
                    else _to_dense_vectors(features.values)
                )
            ]

        if self.stretches:
            df = tokens.gather(
                df,
                "vector_sequence",
                featurize_batch,
                StructType().add("features", VectorUDT()),
            )
        else:
            df = df.withColumn("features", ngram_features_udf("sequence"))
        return df.drop(*self.inputs)

    def add_probability(
        self,
        df: DataFrame,
        tokens: TokenVectors | None,
        predict: Callable[[Features], np.ndarray],
    ) -> DataFrame:
        """Add a ``probability`` column by building the features and applying ``predict`` in the same task.

        Only the :attr:`inputs` columns are sent to Python, unless the word vectors are too large to broadcast
        and must be joined.
        """

        def score_batch(
            batch: pa.RecordBatch, ids: np.ndarray, embedding: np.ndarray
        ) -> list[pa.Array]:
            return [pa.array(predict(self._with_pooled(batch, ids, embedding)))]

        if self.stretches and not tokens.fits_a_worker:
            packed_df = df.select(struct("*").alias("row"), *self.inputs)
            scored_df = tokens.gather(
                packed_df,
                "vector_sequence",
                score_batch,
                StructType().add("probability", DoubleType()),
            )
            return scored_df.select("row.*", "probability")
        embedding_bc = tokens.shared if self.stretches else None

        def featurize_chunk(chunk: pa.RecordBatch) -> Features:
            if self.stretches:
                return self._with_pooled(
                    chunk, to_matrix(chunk["vector_sequence"]), embedding_bc.value
                )
            return self._phrases(to_matrix(chunk["sequence"]))

        @arrow_udf("double")
        def probability_udf(*inputs: pa.Array) -> pa.Array:
            chunk_size = max(
                1, _TOKENS_PER_SCORING_CHUNK // to_matrix(inputs[-1]).shape[1]
            )
            chunks = iter_chunks(pa.record_batch(list(inputs), self.inputs), chunk_size)
            return pa.array(
                np.concatenate([predict(featurize_chunk(chunk)) for chunk in chunks])
            )

        return df.withColumn("probability", probability_udf(*self.inputs))

    def standardized(self, df: DataFrame, tokens: TokenVectors) -> FeatureSpace:
        """Return a copy whose pooled features have zero mean and unit standard deviation over ``df``.

        Casting to float32 drops the low-order digits, which depend on Spark's summation order.
        """
        unscaled_space = FeatureSpace(
            self.n_ids, stretches=self.stretches, dimensions=self.dimensions
        )
        summary = Summarizer.metrics("mean", "std").summary(col("features"))
        stats = (
            unscaled_space.add_features(df.select(*unscaled_space.inputs), tokens)
            .agg(summary)
            .first()[0]
        )
        mean, std = (vector.toArray().astype(np.float32) for vector in stats)
        std[std < _MIN_STD] = 1
        return replace(self, centre=tuple(mean.tolist()), spread=tuple(std.tolist()))

    def _with_pooled(
        self, batch: pa.RecordBatch, ids: np.ndarray, embedding: np.ndarray
    ) -> Features:
        pooled = self._pooled(ids, embedding)
        if not self.widths:
            return pooled
        return Features(
            *map(np.hstack, zip(self._phrases(to_matrix(batch["sequence"])), pooled))
        )

    def _phrases(self, ids: np.ndarray) -> Features:
        ids, is_word = np.where(ids < self.n_ids, ids, UNKNOWN_ID), ids != PADDING_ID
        index_blocks = [np.where(is_word, ids, _NO_FEATURE)] if 1 in self.widths else []
        hashes = ids.astype(np.uint64) * _HASH_MULTIPLIER
        is_full_ngram = is_word
        for ngram_size in range(2, max(self.widths) + 1):
            hashes = (
                hashes[:, :-1] + ids[:, ngram_size - 1 :].astype(np.uint64)
            ) * _HASH_MULTIPLIER
            is_full_ngram = is_full_ngram[:, :-1] & is_word[:, ngram_size - 1 :]
            if ngram_size in self.widths:
                buckets = (hashes >> np.uint64(64 - self.hash_bits)).astype(np.int32)
                index_blocks.append(
                    np.where(is_full_ngram, self.n_ids + buckets, _NO_FEATURE)
                )
        indices = np.sort(np.hstack(index_blocks), axis=1)
        is_first = np.diff(indices, axis=1, prepend=_NO_FEATURE) != 0
        values = is_first.astype(np.float64)
        if self.counted:
            values[is_first] += np.log(
                np.bincount(is_first[indices != _NO_FEATURE].cumsum())[1:]
            )
        return Features(indices, values)

    def _pooled(self, ids: np.ndarray, embedding: np.ndarray) -> Features:
        """Sum each segment's word vectors and divide by ``sqrt(length)`` so that variance is independent of length."""
        is_word = ids != PADDING_ID
        n_words = np.maximum(is_word.sum(axis=1, keepdims=True), 1)
        segment_ids = np.where(
            is_word, (is_word.cumsum(axis=1) - 1) * self.stretches // n_words, -1
        )
        segment_mask = segment_ids[:, None, :] == np.arange(self.stretches)[:, None]
        sums = segment_mask.astype(embedding.dtype) @ embedding[ids]
        values = (
            sums / np.sqrt(np.maximum(segment_mask.sum(axis=2, keepdims=True), 1))
        ).reshape(len(ids), -1)
        indices = np.broadcast_to(
            np.arange(self._n_phrases, self.size, dtype=np.int32), values.shape
        )
        return Features(indices, (values - self.centre) / self.spread)


def _vectors(
    vector_type: int, sizes: pa.Array, indices: pa.Array, values: pa.Array
) -> pa.StructArray:
    """Build an Arrow struct array with the storage layout of MLlib's ``VectorUDT``."""
    vector_types = pa.array(np.full(len(values), vector_type, np.int8))
    return pa.StructArray.from_arrays(
        [vector_types, sizes, indices, values], VectorUDT.sqlType().names
    ).cast(to_arrow_type(VectorUDT()))


def _to_sparse_vectors(
    indices: np.ndarray, values: np.ndarray, size: int
) -> pa.StructArray:
    is_nonzero = values != 0
    offsets = np.concatenate([[0], is_nonzero.sum(axis=1).cumsum()]).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, matrix[is_nonzero])
        for matrix in (indices, values)
    )
    return _vectors(
        _SPARSE, pa.array(np.full(len(values), size, np.int32)), *list_arrays
    )


def _to_dense_vectors(values: np.ndarray) -> pa.StructArray:
    null_arrays = (
        pa.nulls(len(values), dtype) for dtype in (pa.int32(), pa.list_(pa.int32()))
    )
    return _vectors(_DENSE, *null_arrays, to_lists(values))
