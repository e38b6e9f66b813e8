"""Base class and shared configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonemill.sources.keyed import KeyedTables

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a query starts, without overriding session settings.

    State that never expires outgrows the heap, so it is stored in RocksDB. Local mode does not benefit
    from Spark's default of 200 state partitions, so it uses one per core.
    """
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINTING_KEY: "true",
    }
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``path`` and resumes from them on restart.

    Micro-batches are appended to its tables, which are compacted every ``compact_every`` batches.
    """

    spark: SparkSession
    path: str
    compact_every: int = field(default=100, kw_only=True)

    @abstractmethod
    def _stages(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        """Yield a writer per query. Each is started before the next is built, so the next can read its output."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current result table."""

    def _appending(
        self,
        stream_df: DataFrame,
        append: Callable[[DataFrame], None],
        *tables: KeyedTables,
    ) -> DataStreamWriter:
        """Build a writer that passes each micro-batch, or its updated aggregates, to ``append``. Replays are safe."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            append(batch_df)
            if (batch_id + 1) % self.compact_every == 0:
                for table in tables:
                    table.compact()

        return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)

    def _upserting(self, totals_df: DataFrame, table: KeyedTables) -> DataStreamWriter:
        return self._appending(
            totals_df,
            lambda updates_df: table.upsert(**{table.index: updates_df}),
            table,
        )

    def _start_stages(
        self, stream_df: DataFrame, **trigger: object
    ) -> Iterator[StreamingQuery]:
        for stage_id, writer in enumerate(self._stages(stream_df), 1):
            with _state_store_defaults(stream_df.sparkSession):
                query = (
                    writer.trigger(**trigger)
                    .option("checkpointLocation", f"{self.path}/progress/{stage_id}")
                    .start()
                )
            yield query

    def start(
        self, stream_df: DataFrame, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start and return the job's queries, which run until stopped."""
        return list(self._start_stages(stream_df, processingTime=interval))

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, then stop and return the result."""
        for query in self._start_stages(stream_df, availableNow=True):
            query.awaitTermination()
        return self.table()
