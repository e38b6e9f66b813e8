"""Merge-on-read upserts for append-only Parquet or JSON tables.

An upsert appends one version containing only the changed keys, so its cost scales with the batch size
rather than the table size. For each key, reads return the rows of the version selected by ``max_by``.
Upserts are therefore idempotent, which makes reruns and replayed micro-batches safe. Compaction
rewrites the current rows as a single version so that readers can skip all earlier versions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from tonemill.operators.joins import collect_if_small
from tonemill.session import run_concurrently
from tonemill.sources import files
from tonemill.sources.versions import Table, Versions, build

_SCHEMAS = "_schemas.json"
_COMPACTED = "_COMPACTED"
_MAX_PUSHED_KEYS = 10_000


@dataclass(frozen=True)
class KeyedTables:
    """Tables that share a key and are updated together atomically.

    The table named by ``index`` has one row per key in every upsert and determines which keys are
    replaced; the other tables may have zero or more rows per key. The latest upsert takes precedence,
    unless ``rank_by`` names an index column, in which case its highest value does, regardless of
    write order. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    index: str
    key: tuple[str, ...]
    rank_by: str | None = None
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.path)

    def upsert(self, **tables: Table) -> None:
        """Insert or replace the rows in every table for the keys listed in the index table."""
        if self.index not in tables:
            raise ValueError(f"An upsert must include the index table {self.index!r}")
        with self._versions.publish() as folder:
            self._write(tables, folder)

    def compact(self) -> None:
        """Rewrite the current rows as one version, sorted by key to enable data skipping on key lookups."""
        snapshot = {
            name: self.read(name)
            for name in set().union(*self._live_versions().values())
        }
        # The row hash lets range partitioning split a skewed key across partitions.
        tables = {
            name: df.orderBy(*self.key, xxhash64(*df.columns))
            for name, df in snapshot.items()
        }
        with self._versions.publish() as folder:
            self._write(tables, folder)
            files.write_bytes(self.spark, f"{folder}/{_COMPACTED}", b"")

    def read(self, name: str | None = None, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows of a table (the index by default), optionally filtered to the key values in ``only``."""
        versions = self._live_versions()
        pushdown_filter = lit(True) if only is None else _build_pushdown_filter(only)

        def load(table: str) -> DataFrame:
            folders = [
                folder for folder, schemas in versions.items() if table in schemas
            ]
            if not folders:
                raise ValueError(f"There is no table {table!r} at {self.path}")
            schema = StructType.fromJson(versions[folders[0]][table]).add(
                "version", "long"
            )
            reader = (
                self.spark.read.format(self.file_format)
                .schema(schema)
                .option("basePath", self.path)
            )
            df = reader.load([f"{folder}/table={table}" for folder in folders]).select(
                *schema.names
            )
            return (
                df
                if only is None
                else _null_safe_semi_join(df.filter(pushdown_filter), only)
            )

        df = load(name or self.index)
        if len(versions) > 1:
            sort_key = (
                struct(self.rank_by, "version") if self.rank_by else col("version")
            )
            current_versions_df = (
                load(self.index)
                .groupBy(*self.key)
                .agg(max_by("version", sort_key).alias("version"))
            )
            df = _null_safe_semi_join(df, current_versions_df)
        return df.drop("version")

    def _live_versions(self) -> dict[str, dict]:
        """Map each version folder to its table schemas, from the newest version back to the last compaction."""
        versions = {}
        for folder in self._versions.newest_first():
            versions[folder] = files.read_json(self.spark, f"{folder}/{_SCHEMAS}")
            if files.exists(self.spark, f"{folder}/{_COMPACTED}"):
                break
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved at {self.path} yet")
        return versions

    def _write(self, tables: Mapping[str, Table], folder: str) -> None:
        def write_table(name: str) -> dict:
            df = build(tables[name])
            df.write.format(self.file_format).partitionBy(*self.partition_by).save(
                f"{folder}/table={name}"
            )
            return df.schema.jsonValue()

        schemas = run_concurrently(
            self.spark, [partial(write_table, name) for name in tables]
        )
        files.write_json(self.spark, f"{folder}/{_SCHEMAS}", dict(zip(tables, schemas)))


def _build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate matching at least the given keys; always true if there are too many or any is null."""
    keys = collect_if_small(keys_df, _MAX_PUSHED_KEYS)
    if keys is None or any(column.null_count for column in keys.columns):
        return lit(True)
    return reduce(
        and_,
        (col(name).isin(keys[name].unique().to_pylist()) for name in keys_df.columns),
    )


def _null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join on the columns of ``keys_df``, wrapping the join key in a struct so that nulls match."""
    join_key = struct(*keys_df.columns).alias("_key")
    return (
        df.select("*", join_key)
        .join(keys_df.select(join_key), "_key", "left_semi")
        .drop("_key")
    )
