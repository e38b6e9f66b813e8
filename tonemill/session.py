"""Spark session setup and helpers for shared storage, caching, partitioning and concurrent jobs."""

from __future__ import annotations

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tonemill.sources import files

T = TypeVar("T")

_log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Default bounds on Spark's file split size. Parquet files split only at row group boundaries.
_SMALLEST_SPLIT_BYTES = 4 << 20
_LARGEST_SPLIT_BYTES = 128 << 20
_MIN_BYTES_FOR_SAMPLING = 4 << 20
_CONCURRENT_JOBS = 8


def build_session(app_name: str = "tonemill") -> SparkSession:
    """Return the active session or start one; master and resources come from ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tonemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    path = f"{shared_folder(spark)}/tonemill/{purpose}-{uuid.uuid4().hex}"
    _log.info("Writing to %s", path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`checkpoint`, but writes Parquet: higher startup cost, much faster for large or wide tables."""
    path = new_temp_path(rows.sparkSession, "intermediate")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Materialize a non-empty DataFrame as Parquet in a temporary directory that is deleted on exit.

    Spark reads equal-sized files in listing order. Glob matches are sorted by name, whereas directory
    listings are unordered, so reading through a glob keeps the row order deterministic.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "intermediate")
    try:
        rows.write.partitionBy(partition_by).parquet(path)
        yield spark.read.schema(rows.schema).option("basePath", path).parquet(
            f"{path}/*/*.parquet"
        )
    finally:
        files.delete_folder(spark, path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    was_cached = rows.storageLevel.useMemory or rows.storageLevel.useDisk
    try:
        yield rows if was_cached else rows.persist(level)
    finally:
        if not was_cached:
            rows.unpersist()


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's total input size from logical plan statistics, without running a job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def sample_for_partitioning(rows: DataFrame, size: int) -> DataFrame | None:
    """Sample about ``size`` rows to plan partitioning. The sample never affects query results.

    Return ``None`` if the input is too small to justify the two extra passes.
    """
    if input_bytes(rows) < _MIN_BYTES_FOR_SAMPLING:
        return None
    return rows.sample(min(1.0, size / max(rows.count(), 1)), seed=0)


def _has_row_group_per_core(rows: DataFrame, n_cores: int) -> bool:
    bytes_per_core = input_bytes(rows) / n_cores
    if bytes_per_core >= _LARGEST_SPLIT_BYTES:
        return True
    if bytes_per_core < _SMALLEST_SPLIT_BYTES:
        return False
    return (
        sum(
            files.count_row_groups(rows.sparkSession, path)
            for path in rows.inputFiles()[:n_cores]
        )
        >= n_cores
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small or unsplittable input across all cores before expensive per-row work.

    Streaming DataFrames and inputs with enough file splits to use every core are returned without a shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.isStreaming or _has_row_group_per_core(rows, n_cores)
        else rows.repartition(n_cores)
    )


def get_balanced_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return a task count that is a multiple of the core count, with at most ``rows_per_task`` rows per task."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_rows / rows_per_task / n_cores))


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = _CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently, at most ``at_once`` at a time, and return results in input order."""
    with ThreadPoolExecutor(min(at_once, _CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
