"""Helpers for materializing and partitioning intermediate tables and joining results back to documents."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, xxhash64

from tonemill.operators.joins import broadcast_if_small
from tonemill.operators.ordering import with_row_number
from tonemill.session import new_temp_path, spread
from tonemill.sources.tables import require_columns

# Cap on task counts that scale with data size. Beyond it, each task processes more data instead.
MAX_TASKS = 200_000


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when each job ends instead of waiting for garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to compressed Parquet on shared storage and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    path = new_temp_path(spark, "intermediate")
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def repartition_round_robin(rows: DataFrame, id_col: str, n_tasks: int) -> DataFrame:
    """Repartition by ``id_col`` modulo the task count, so consecutive ids are distributed evenly."""
    return rows.withColumn(id_col, col(id_col).cast("int")).repartitionById(
        min(max(n_tasks, 1), MAX_TASKS), id_col
    )


def repartition_by_weight(
    rows: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Repartition by a new ``task`` column to about ``capacity`` weight per task, without splitting ``keys`` groups.

    Groups are assigned round-robin by descending ``weight``, so two tasks differ by at most one group's weight.
    Hash partitioning would occasionally cause skew by assigning several heavy groups to the same task.
    """
    groups = materialize(rows.groupBy(*keys).agg(F.sum("weight").alias("weight")))
    total_weight = groups.agg(F.sum("weight")).first()[0] or 0
    n_tasks = min(
        max(
            math.ceil(total_weight / capacity),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_TASKS,
    )
    ranked = with_row_number(groups, [desc("weight"), *keys], "turn")
    assignments = broadcast_if_small(
        ranked.select(*keys, (col("turn") % n_tasks).alias("task"))
    )
    return repartition_round_robin(rows.join(assignments, list(keys)), "task", n_tasks)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with enough partitions to use all cores."""
    require_columns(docs, ["doc_id", "text"], "table of documents")
    return spread(docs.select("doc_id", "text"))


def row_key() -> Column:
    """Build a join key from the id and content hash, so different texts with null or reused ids stay distinct."""
    return struct("doc_id", xxhash64("text").alias("content"))


def anti_join_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents with no matching ``row_key`` in the materialized table ``excluded``."""
    key_col = _temp_column_name()
    keys = broadcast_if_small(excluded.select(col("row_key").alias(key_col)))
    return docs.join(keys, row_key() == col(key_col), "left_anti")


def semi_join_rows(docs: DataFrame, included: DataFrame) -> DataFrame:
    """Return the documents with a matching ``row_key`` in the materialized table ``included``."""
    key_col = _temp_column_name()
    keys = broadcast_if_small(included.select(col("row_key").alias(key_col)))
    return docs.join(keys, row_key() == col(key_col), "left_semi")


def with_annotations(
    docs: DataFrame, results: DataFrame, columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Left join the materialized table ``results`` and derive ``columns`` from the matched row, which may be null."""
    struct_col = _temp_column_name()
    lookup = broadcast_if_small(results.select(struct("*").alias(struct_col)))
    joined = docs.join(lookup, row_key() == col(struct_col)["row_key"], "left")
    return joined.withColumns(columns(col(struct_col))).drop(struct_col)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
