"""Streaming jobs for incoming texts. Each ``text_id`` is counted once, even with duplicate or late deliveries."""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    least,
    lit,
    try_divide,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from tonemill.functions.scores import prediction
from tonemill.functions.sequences import count_unknown
from tonemill.models.text_model import TextModel
from tonemill.operators.deliveries import deduplicate_by_id
from tonemill.operators.vocabulary import Vocabulary
from tonemill.plans.predict import predict
from tonemill.sources.keyed import KeyedTables
from tonemill.streaming.job import StreamJob

_SECONDS_PER_DAY = 86_400


def _utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


@dataclass(frozen=True)
class _ScoringJob(StreamJob):
    """Base class for jobs that first score the texts. The model's embedding table may be of any size."""

    model: TextModel

    def _scored(
        self, stream_df: DataFrame, score: Callable[[DataFrame], DataFrame]
    ) -> Generator[DataStreamWriter, None, DataFrame]:
        """Yield a staging writer if needed, then return the scored stream with one row per ``text_id``.

        If the model supports only batch scoring, a first stage appends each micro-batch's scores to a staging
        folder, which is read back as a stream. Duplicates from replayed batches are dropped like any redelivery.
        """
        if self.model.scores_streams:
            return score(stream_df)
        folder = f"{self.path}/scored"
        schema = score(self.spark.createDataFrame([], stream_df.schema)).schema
        # The folder must exist before it can be used as a streaming source.
        self.spark.createDataFrame([], schema).write.parquet(folder, mode="ignore")
        yield self._appending(
            stream_df,
            lambda batch_df: score(batch_df).write.parquet(folder, mode="append"),
        )
        return deduplicate_by_id(
            self.spark.readStream.schema(schema).parquet(folder), "text_id"
        )


@dataclass(frozen=True)
class LivePredictions(_ScoringJob):
    """Appends each text's prediction to a Parquet table exactly once."""

    def table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/predictions")

    def _stages(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        predictions_df = yield from self._scored(
            stream_df, partial(predict, self.model)
        )
        yield predictions_df.writeStream.format("parquet").option(
            "path", f"{self.path}/predictions"
        )


@dataclass(frozen=True)
class FilmSentiment(_ScoringJob):
    """Maintains running totals of predicted sentiment per film."""

    @property
    def _totals(self) -> KeyedTables:
        return KeyedTables(
            self.spark, f"{self.path}/totals", index="films", key=("film_id",)
        )

    def table(self) -> DataFrame:
        return self._totals.read()

    def _probabilities(self, texts_df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_by_id(
            texts_df.select("text_id", "film_id", "body"), "text_id"
        )
        return self.model.score_texts(deduplicated_df, "body").drop("body")

    def _stages(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        scored_df = yield from self._scored(stream_df, self._probabilities)
        predicted_label = prediction(col("probability"))
        totals_df = scored_df.groupBy("film_id").agg(
            count("*").alias("n_texts"),
            F.sum(predicted_label).alias("n_positive"),
            avg(predicted_label).alias("positive_share"),
            avg("probability").alias("mean_probability"),
        )
        yield self._upserting(totals_df, self._totals)


@dataclass(frozen=True)
class DailySequenceStats(StreamJob):
    """Appends each text's token sequence to a table, then streams that table to aggregate by UTC send date."""

    vocabulary: Vocabulary

    @property
    def _totals(self) -> KeyedTables:
        return KeyedTables(
            self.spark, f"{self.path}/totals", index="days", key=("sent_day",)
        )

    def table(self) -> DataFrame:
        return self._totals.read()

    def sequences(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/sequences")

    def _stages(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        sent_day = _utc_date(col("sent_at")).alias("sent_day")
        texts_df = deduplicate_by_id(
            stream_df.select("text_id", sent_day, "body"), "text_id"
        )
        encoded_df = self.vocabulary.encode(texts_df, "body").drop("body")
        yield encoded_df.writeStream.format("parquet").option(
            "path", f"{self.path}/sequences"
        )

        n_tokens = col("n_tokens")
        max_len = self.vocabulary.max_len
        n_unknown = count_unknown(col("sequence"))
        truncated_length = least(n_tokens, lit(max_len))
        sequences_df = self.spark.readStream.schema(encoded_df.schema).parquet(
            f"{self.path}/sequences"
        )
        totals_df = sequences_df.groupBy("sent_day").agg(
            count("*").alias("n_texts"),
            avg(n_tokens).alias("avg_sequence_length"),
            count_if(n_tokens > max_len).alias("truncated_sequences"),
            try_divide(F.sum(n_unknown), F.sum(truncated_length)).alias("oov_share"),
        )
        yield self._upserting(totals_df, self._totals)
