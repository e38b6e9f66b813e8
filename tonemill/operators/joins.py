"""Size-checked broadcast joins and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tonemill.session import checkpoint, sample_for_partitioning, shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

_SAMPLES_PER_PARTITION = 128
_SLOT_BYTES = 8


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate how many bytes a value occupies in a row."""
    payload_bytes = lit(0)
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            payload_bytes,
        )
    return coalesce(payload_bytes, lit(0)).cast("long") + _SLOT_BYTES


def is_broadcastable(
    table: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Check whether a materialized table is within both the row and byte limits for broadcasting."""
    n_rows, n_bytes = table.agg(
        count("*"), F.sum(_estimate_bytes(struct("*"), table.schema))
    ).first()
    return n_rows <= max_rows and (n_bytes or 0) <= max_bytes


def collect_if_small(
    table: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> pa.Table | None:
    """Collect a materialized table to the driver, or return ``None`` if it exceeds the row or byte limit."""
    return table.toArrow() if is_broadcastable(table, max_rows, max_bytes) else None


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small; otherwise fall back to a shuffle join."""
    return broadcast(table) if is_broadcastable(table, max_rows) else table


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the keys estimated to each fill over half a shuffle partition (at most about two per partition)."""
    sample = sample_for_partitioning(
        df.select(key), shuffle_partitions(df) * _SAMPLES_PER_PARTITION
    )
    if sample is None:
        return []
    skewed_keys = (
        sample.groupBy(key).count().filter(col("count") > _SAMPLES_PER_PARTITION / 2)
    )
    return [row[key] for row in skewed_keys.collect()]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    known: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table, typically with one row per key, salting skewed keys.

    Rows with a skewed key are distributed across all partitions, and their lookup rows are replicated per salt.
    Skewed keys are detected by sampling ``df``, unless a small table of them is passed as ``known``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys).alias("key")
    skewed_hashes = (
        find_skewed_keys(df.select(key_hash), "key")
        if known is None
        else [r.key for r in known.select(key_hash).collect()]
    )
    if not skewed_hashes:
        return df.join(lookup, join_keys, how)
    n_salts = when(
        xxhash64(*join_keys).isin(skewed_hashes), shuffle_partitions(df)
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
    # Equal numbers of different widths hash differently, so cast the lookup keys to the left side's types.
    aligned_lookup = lookup.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in join_keys}
    )
    replicated_lookup = aligned_lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


class GroupSummary:
    """Per-group statistics that can be joined back to the rows of each group.

    ``table`` has one row per group, with the ``by`` columns, the group size as ``n`` and any other
    statistics. It is computed only once. Null is treated as a regular group key.
    """

    def __init__(
        self,
        table: DataFrame,
        by: Sequence[str],
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        self.table = checkpoint(table.filter(col("n") > 0))
        self.by = list(by)
        max_row_size = F.max(_estimate_bytes(struct("*"), self.table.schema))
        self._n_groups, self._n_rows, row_bytes = self.table.agg(
            count("*"), F.sum("n"), max_row_size
        ).first()
        self._max_broadcast_rows = max(
            1, min(max_broadcast_rows, MAX_BROADCAST_BYTES // (row_bytes or 1))
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the group statistics to each row without shuffling a large group into a single task.

        If there are too many groups to broadcast, only those larger than the total row count divided by the
        broadcast limit are broadcast; their number cannot exceed that limit. The rest use a shuffle join.
        """
        join_key = struct(*self.by or [lit(0)]).alias("_group")
        df = df.select("*", join_key)
        stats = self.table.select("*", join_key).drop(*self.by)
        if self._n_groups <= self._max_broadcast_rows:
            return df.join(broadcast(stats), "_group").drop("_group")
        large_group_stats = broadcast(
            stats.filter(col("n") > self._n_rows / self._max_broadcast_rows)
        )
        small_group_rows = df.join(large_group_stats, "_group", "left_anti").join(
            stats, "_group"
        )
        return (
            df.join(large_group_stats, "_group")
            .unionByName(small_group_rows)
            .drop("_group")
        )
