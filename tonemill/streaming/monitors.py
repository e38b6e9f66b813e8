"""Streaming jobs that monitor training runs using their scores and epoch logs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tonemill.config import DEFAULT_THRESHOLD, StoppingRules
from tonemill.operators.classification import (
    confusion_count_exprs,
    ratio_metric_exprs,
    usable,
)
from tonemill.operators.history import deduplicate_epochs, run_states
from tonemill.session import cached
from tonemill.sources.keyed import KeyedTables
from tonemill.streaming.job import StreamJob


@dataclass(frozen=True)
class RunningMetrics(StreamJob):
    """Maintains confusion matrix counts and metrics for each run and split."""

    threshold: float = DEFAULT_THRESHOLD

    @property
    def _totals(self) -> KeyedTables:
        return KeyedTables(
            self.spark, f"{self.path}/totals", index="metrics", key=("run_id", "split")
        )

    def table(self) -> DataFrame:
        return self._totals.read()

    def _stages(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        last_scored_at = F.max("scored_at").alias("last_scored_at")
        counts_df = (
            usable(stream_df)
            .groupBy("run_id", "split")
            .agg(*confusion_count_exprs(self.threshold), last_scored_at)
        )
        metrics = [expr.alias(name) for name, expr in ratio_metric_exprs().items()]
        yield self._upserting(
            counts_df.select(*counts_df.columns[:-1], *metrics, "last_scored_at"),
            self._totals,
        )


@dataclass(frozen=True)
class TrainingMonitor(StreamJob):
    """Tracks each run's best epoch and whether the run has stalled.

    An updated epoch entry can invalidate the previous best, so a running minimum is not enough. The latest
    entry for every epoch is stored, and only the runs affected by a micro-batch are reloaded and re-evaluated.
    """

    rules: StoppingRules = StoppingRules()

    @property
    def _epochs(self) -> KeyedTables:
        key = ("run_id", "epoch")
        return KeyedTables(
            self.spark,
            f"{self.path}/epochs",
            index="epochs",
            key=key,
            rank_by="entry_id",
        )

    @property
    def _states(self) -> KeyedTables:
        return KeyedTables(
            self.spark, f"{self.path}/states", index="runs", key=("run_id",)
        )

    def table(self) -> DataFrame:
        return self._states.read()

    def _stages(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        yield self._appending(stream_df, self._merge, self._epochs, self._states)

    def _merge(self, logs_df: DataFrame) -> None:
        with cached(deduplicate_epochs(logs_df)) as updates_df:
            self._epochs.upsert(epochs=updates_df)
            affected_runs_df = self._epochs.read(
                only=updates_df.select("run_id").distinct()
            )
            self._states.upsert(runs=run_states(affected_runs_df, self.rules))
