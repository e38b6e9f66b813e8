"""A table of token vectors, of any size, and the way from texts to the vectors of their ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    array_union,
    call_function,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.functions.sequences import PADDING_ID
from tonemill.operators.batches import iter_chunks, to_lists, to_matrix
from tonemill.session import materialize
from tonemill.sources import files
from tonemill.sources.tables import read_table, require_columns, table_path

# Maximum number of values in a set of weights that is replicated to every worker.
MAX_MODEL_VALUES = 1 << 27
# Maximum number of vector values fetched for one bucket of texts in a join-based lookup.
PARCEL_VALUES = 1 << 24

_TOKENS_PER_CHUNK = 12_800

# Takes a batch, its padded ids and the matrix they index; returns columns with a fixed number of values per row.
GatherFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list[pa.Array]]


def require_model_size(n_values: int, description: str) -> None:
    if n_values > MAX_MODEL_VALUES:
        raise ValueError(
            f"The {description} would hold {n_values:,} values, over the limit of {MAX_MODEL_VALUES:,}; "
            "lower max_words or embedding_dim"
        )


def vector_table(matrix: np.ndarray) -> pa.Table:
    """Convert an embedding matrix to a ``token_id, vector`` table."""
    return pa.table(
        {
            "token_id": np.arange(len(matrix)),
            "vector": to_lists(matrix.astype(np.float32)),
        }
    )


@dataclass(frozen=True, eq=False)
class TokenVectors:
    """An embedding table of ``token_id, vector`` rows for ids below ``n_ids``. Missing ids map to zero vectors."""

    table: DataFrame
    n_ids: int
    dimensions: int

    @classmethod
    def of(cls, rows: DataFrame, n_ids: int, dimensions: int) -> TokenVectors:
        """Filter a stored table to ids below ``n_ids`` and validate id uniqueness and vector length."""
        require_columns(rows, ["token_id", "vector"], "table of token vectors")
        token_id = col("token_id").cast("long")
        vector = col("vector").cast("array<float>")
        table = rows.where(token_id.between(0, n_ids - 1)).select(token_id, vector)
        wrong_size_count = count_if(~array_size("vector").eqNullSafe(dimensions))
        n_duplicates, n_wrong_size = table.agg(
            count("*") - count_distinct("token_id"), wrong_size_count
        ).first()
        if n_duplicates:
            raise ValueError("A token id has more than one vector")
        if n_wrong_size:
            raise ValueError(
                f"{n_wrong_size} token vectors do not have {dimensions} values"
            )
        return cls(table, n_ids, dimensions)

    @property
    def fits_a_worker(self) -> bool:
        return self.n_ids * self.dimensions <= MAX_MODEL_VALUES

    @cached_property
    def matrix(self) -> np.ndarray:
        """The in-memory embedding matrix, indexed by token id. Raises ``ValueError`` if too large for a worker."""
        require_model_size(self.n_ids * self.dimensions, "embedding matrix")
        table = self.table.toArrow()
        matrix = np.zeros((self.n_ids, self.dimensions), np.float32)
        matrix[table["token_id"].to_numpy()] = to_matrix(table["vector"]).reshape(
            -1, self.dimensions
        )
        return matrix

    def gather(
        self,
        rows: DataFrame,
        ids_column: str,
        compute: GatherFn,
        added_schema: StructType,
    ) -> DataFrame:
        """Replace the padded ``ids_column`` with the ``added_schema`` columns ``compute`` derives from its vectors.

        If the vectors fit on a worker, they are broadcast to avoid a shuffle. Otherwise texts are grouped
        into size-bounded buckets, each joined to the vectors of its distinct ids, so a frequent word is
        fetched once per bucket. ``compute`` then receives a smaller matrix and ids remapped in order
        (padding stays 0), and produces bit-identical results.
        """
        schema = StructType([*rows.drop(ids_column).schema, *added_schema])
        dimensions = self.dimensions
        arrow_schema = to_arrow_schema(schema)

        def process_batch(
            batch: pa.RecordBatch, ids: np.ndarray, matrix: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            size = max(1, _TOKENS_PER_CHUNK // max(1, ids.shape[1]))
            for chunk, chunk_ids in zip(
                iter_chunks(batch.drop_columns(ids_column), size),
                iter_chunks(ids, size),
            ):
                columns = compute(chunk, chunk_ids, matrix)
                row_indices = np.arange(len(chunk_ids)).repeat(
                    len(columns[0]) // len(chunk_ids)
                )
                yield pa.record_batch(
                    [*chunk.take(row_indices).columns, *columns], schema=arrow_schema
                )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from process_batch(
                    batch, to_matrix(batch[ids_column]), broadcast_matrix.value
                )

        def process_bucket(texts: pa.Table, vectors: pa.Table) -> pa.Table:
            (batch,) = texts.drop_columns("_parcel").combine_chunks().to_batches()
            ids = to_matrix(batch[ids_column])
            distinct_ids = np.union1d(ids, [PADDING_ID])
            matrix = np.zeros((len(distinct_ids), dimensions), np.float32)
            vector_ids = vectors["token_id"].to_numpy()
            matrix[np.searchsorted(distinct_ids, vector_ids)] = to_matrix(
                vectors["vector"]
            ).reshape(-1, dimensions)
            return pa.Table.from_batches(
                process_batch(batch, np.searchsorted(distinct_ids, ids), matrix)
            )

        if self.fits_a_worker:
            broadcast_matrix = self.shared
            return rows.mapInArrow(process_partition, schema)
        if rows.isStreaming:
            raise ValueError(
                "Vectors too large for a worker cannot be joined to a stream; use them in foreachBatch"
            )
        texts_per_bucket = ceil(
            PARCEL_VALUES / dimensions / greatest(array_size(ids_column), lit(1))
        )
        bucket_id = call_function(
            "div", monotonically_increasing_id(), texts_per_bucket
        )
        bucketed = materialize(rows.withColumn("_parcel", bucket_id))
        token_ids = explode(array_union(ids_column, lit([PADDING_ID]))).alias(
            "token_id"
        )
        vectors = (
            bucketed.select(col("_parcel").alias("parcel"), token_ids)
            .distinct()
            .join(self.table, "token_id")
        )
        return (
            bucketed.groupBy("_parcel")
            .cogroup(vectors.groupBy("parcel"))
            .applyInArrow(process_bucket, schema)
        )

    def write(self, folder: str) -> None:
        spark = self.table.sparkSession
        path = table_path(folder, "token_vectors")
        self.table.write.parquet(path)
        files.write_json(spark, f"{folder}/shape.json", [self.n_ids, self.dimensions])

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> TokenVectors:
        return cls(
            read_table(spark, folder, "token_vectors"),
            *files.read_json(spark, f"{folder}/shape.json"),
        )

    @cached_property
    def shared(self) -> Broadcast:
        """The :attr:`matrix` as a broadcast variable, sent to each worker once."""
        return self.table.sparkSession.sparkContext.broadcast(self.matrix)
