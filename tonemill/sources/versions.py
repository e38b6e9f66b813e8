"""Versioned outputs with atomic commits.

A job writes to a new ``version=N`` folder and commits it by writing a completion marker last. Readers
use the latest committed version, so a rerun replaces the previous output atomically and partial
writes are never visible. No file is ever deleted or overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tonemill.session import run_concurrently
from tonemill.sources import files

# A DataFrame, or a factory function for cases where building the DataFrame itself triggers Spark jobs.
Table = DataFrame | Callable[[], DataFrame]

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Versions:
    """Manages the versions of the output at ``path``."""

    spark: SparkSession
    path: str

    def _numbers(self) -> list[int]:
        suffixes = (
            name.removeprefix("version=")
            for name in files.list_names(self.spark, self.path, "version=*")
        )
        return sorted(
            (int(suffix) for suffix in suffixes if suffix.isdecimal()), reverse=True
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def newest_first(self) -> Iterator[str]:
        """Yield the folders of committed versions, newest first."""
        for folder in map(self._folder, self._numbers()):
            if files.exists(self.spark, f"{folder}/{_COMPLETE}"):
                yield folder

    def latest(self) -> str | None:
        return next(self.newest_first(), None)

    def require_latest(self, description: str) -> str:
        folder = self.latest() if self.path else None
        if folder is None:
            raise FileNotFoundError(
                f"No complete {description} has been saved at {self.path!r}"
            )
        return folder

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new folder and commit it as the latest version if the block exits without an error."""
        folder = self._folder(max(self._numbers(), default=0) + 1)
        yield folder
        files.write_bytes(self.spark, f"{folder}/{_COMPLETE}", b"")


def build(table: Table) -> DataFrame:
    return table if isinstance(table, DataFrame) else table()


def publish_tables(spark: SparkSession, path: str, tables: Mapping[str, Table]) -> None:
    """Publish a new version of the Parquet tables at ``path``, building and writing them concurrently."""

    def write_table(name: str) -> None:
        build(tables[name]).write.parquet(f"{folder}/{name}")

    with Versions(spark, path).publish() as folder:
        run_concurrently(spark, [partial(write_table, name) for name in tables])


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from the latest committed version at ``path``."""
    return spark.read.parquet(
        f"{Versions(spark, path).require_latest('set of tables')}/{name}"
    )
