"""Multinomial naive Bayes, the closed-form baseline."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_remove,
    arrow_udf,
    col,
    count_if,
    explode,
    lit,
    log,
    when,
)

from tonemill.config import SENTIMENTS
from tonemill.functions.numbers import total
from tonemill.functions.sequences import PADDING_ID
from tonemill.operators.batches import sigmoid, to_matrix
from tonemill.operators.token_vectors import require_model_size
from tonemill.operators.vocabulary import Vocabulary
from tonemill.session import checkpoint
from tonemill.sources import files

NAIVE_BAYES = "naive_bayes"
CLASS_COUNTS = tuple(f"count_{name}" for name in SENTIMENTS)


@dataclass(frozen=True, eq=False)
class NaiveBayes:
    """A fitted naive Bayes model. ``table`` has one row per vocabulary entry, all with ids below ``n_ids``."""

    table: DataFrame
    n_ids: int
    model_type = NAIVE_BAYES

    @classmethod
    def fit(cls, train: DataFrame, vocabulary: Vocabulary) -> NaiveBayes:
        """Fit on ``label, sequence`` rows, with add-one (Laplace) smoothing of the token counts and the prior.

        Each text is given exactly one padding id, so the same aggregation also counts the texts per class.
        """
        tokens = explode(
            array_append(array_remove("sequence", PADDING_ID), PADDING_ID)
        ).alias("token_id")
        count_exprs = [
            count_if(col("label") == label).alias(column)
            for label, column in enumerate(CLASS_COUNTS)
        ]
        return cls.from_counts(
            train.select("label", tokens).groupBy("token_id").agg(*count_exprs),
            vocabulary,
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, vocabulary: Vocabulary) -> NaiveBayes:
        """Build a model from the ``CLASS_COUNTS`` of each ``token_id``. The padding id's row holds the text counts."""
        require_model_size(vocabulary.max_words, "naive Bayes model")
        counts = checkpoint(
            vocabulary.entries.join(counts, "token_id", "full").fillna(0, CLASS_COUNTS)
        )

        is_word = col("token_id") != PADDING_ID
        n_negative, n_positive, *smoothed_totals = counts.agg(
            *(total(when(~is_word, col(column))) for column in CLASS_COUNTS),
            *(total(when(is_word, col(column) + 1)) for column in CLASS_COUNTS),
        ).first()
        likelihoods = {
            f"likelihood_{name}": (col(column) + 1) / smoothed_total
            for name, column, smoothed_total in zip(
                SENTIMENTS, CLASS_COUNTS, smoothed_totals
            )
        }
        prior = lit((n_positive + 1) / (n_negative + n_positive + 2))
        return cls(
            counts.filter(is_word).withColumns(
                {**likelihoods, "prior_positive": prior}
            ),
            vocabulary.max_words,
        )

    @cached_property
    def _log_odds(self) -> Broadcast:
        require_model_size(self.n_ids, "naive Bayes model")
        log_odds = log(col("likelihood_positive") / col("likelihood_negative")).alias(
            "odds"
        )
        table = self.table.select("token_id", log_odds, "prior_positive").toArrow()
        token_log_odds = np.zeros(self.n_ids)
        token_log_odds[table["token_id"].to_numpy()] = table["odds"].to_numpy()
        prior = table["prior_positive"][0].as_py()
        return self.table.sparkSession.sparkContext.broadcast(
            (np.log(prior / (1 - prior)), token_log_odds)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the posterior ``probability`` of class 1. Summing log odds avoids underflow on long texts."""
        log_odds_bc = self._log_odds

        @arrow_udf("double")
        def posterior_udf(sequences: pa.Array) -> pa.Array:
            prior_log_odds, token_log_odds = log_odds_bc.value
            return pa.array(
                sigmoid(
                    prior_log_odds + token_log_odds[to_matrix(sequences)].sum(axis=1)
                )
            )

        return df.withColumn("probability", posterior_udf("sequence"))

    def write(self, spark: SparkSession, folder: str) -> None:
        self.table.write.parquet(f"{folder}/likelihoods")
        files.write_json(spark, f"{folder}/size.json", {"n_ids": self.n_ids})

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> NaiveBayes:
        return cls(
            spark.read.parquet(f"{folder}/likelihoods"),
            **files.read_json(spark, f"{folder}/size.json"),
        )
