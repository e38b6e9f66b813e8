"""Iteratively trained MLlib classifiers over n-gram features, pooled word vectors, or both."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
from pyspark import Broadcast, SparkContext
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, struct, when

from tonemill.config import Training
from tonemill.functions.scores import cross_entropy, prediction
from tonemill.models.features import FeatureSpace
from tonemill.models.shapes import ModelShape
from tonemill.models.solvers import Logistic, Perceptron
from tonemill.models.word_vectors import WordVectors
from tonemill.operators.token_vectors import require_model_size
from tonemill.sources import files


class _BaseFeatureModel:
    """Base class for built-in and user-supplied classifiers. Models that pool word vectors are saved with them."""

    model_type: str
    space: FeatureSpace
    fitted: Model
    vectors: WordVectors | None

    def add_features(self, df: DataFrame) -> DataFrame:
        return self.space.add_features(df, self.vectors and self.vectors.tokens)

    def measure(self, features_df: DataFrame) -> dict[str, float | None]:
        """Compute loss and accuracy for the ``train`` and ``val`` splits of precomputed features in one pass."""
        label = col("label")
        probability = col("probability")
        is_correct = (prediction(probability) == label).cast("int")
        row_metrics = {
            "loss": cross_entropy(label, probability),
            "accuracy": is_correct,
        }
        means = [
            avg(when(col("split") == split, col(name))).alias(prefix + name)
            for split, prefix in (("train", ""), ("val", "val_"))
            for name in row_metrics
        ]
        return (
            self._with_probability(features_df)
            .withColumns(row_metrics)
            .agg(*means)
            .first()
            .asDict()
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        self.write_progress(spark, folder)
        if self.vectors:
            self.vectors.save(f"{folder}/vectors")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        model = cls._read_progress(spark, folder)
        return (
            replace(model, vectors=WordVectors.load(spark, f"{folder}/vectors"))
            if model.space.stretches
            else model
        )

    def _with_probability(self, features_df: DataFrame) -> DataFrame:
        return self.fitted.transform(features_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )


@dataclass(frozen=True, eq=False)
class FeatureModel(_BaseFeatureModel):
    """A classifier defined by a :class:`ModelShape`. ``weights`` holds its entire training state."""

    model_type: str
    space: FeatureSpace
    hidden_units: int | None = None
    weights: np.ndarray | None = None
    vectors: WordVectors | None = None

    @classmethod
    def untrained(
        cls,
        shape: ModelShape,
        n_ids: int,
        config: Training,
        vectors: WordVectors | None,
    ) -> FeatureModel:
        vectors = _resolve_word_vectors(shape.model_type, shape.stretches, vectors)
        pooling_kwargs = (
            {"stretches": shape.stretches, "dimensions": vectors.tokens.dimensions}
            if vectors
            else {}
        )
        space = FeatureSpace(
            n_ids,
            shape.phrase_widths or (),
            shape.counted,
            config.hash_bits,
            **pooling_kwargs,
        )
        require_model_size(
            space.size * (shape.hidden_units or 1), f"{shape.model_type} model"
        )
        model = cls(shape.model_type, space, shape.hidden_units, vectors=vectors)
        return replace(model, weights=model._solver.initial_weights(config.seed))

    @property
    def shape(self) -> ModelShape:
        ngram_sizes = self.space.widths or None
        n_segments = self.space.stretches or None
        return ModelShape(
            self.model_type,
            ngram_sizes,
            self.hidden_units,
            n_segments,
            self.space.counted,
        )

    @cached_property
    def fitted(self) -> Model:
        return self._solver.model(self.weights)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 to rows with a ``sequence`` and, if needed, a ``vector_sequence``."""
        solver = self._solver
        weights_bc = self._shared
        tokens = self.vectors and self.vectors.tokens
        return self.space.add_probability(
            df,
            tokens,
            lambda features: solver.probabilities(weights_bc.value, features),
        )

    def adapted_to(self, train: DataFrame) -> FeatureModel:
        """Standardize the features for sigmoid hidden units. MLlib's logistic regression does this internally."""
        return (
            replace(self, space=self.space.standardized(train, self.vectors.tokens))
            if self.hidden_units
            else self
        )

    def fit_epoch(
        self, train: DataFrame, n_rows: int, config: Training
    ) -> tuple[FeatureModel, dict]:
        """Warm-start MLlib from the current weights and apply its update, scaled by ``learning_rate``.

        Convergence is checked over the second half of the iterations if the rate is 1, otherwise over all of them.
        """
        candidate = self._solver.estimator(self.fitted, config, n_rows).fit(train)
        lr = config.learning_rate
        objectives = (
            candidate.summary() if self.hidden_units else candidate.summary
        ).objectiveHistory
        baseline = objectives[(len(objectives) - 1) // 2 if lr == 1 else 0]
        stats = {
            "lr": lr,
            "converged": baseline - objectives[-1] <= config.tolerance * baseline,
        }
        return (
            replace(
                self,
                weights=self.weights
                + lr * (self._solver.weights_of(candidate) - self.weights),
            ),
            stats,
        )

    def write_progress(self, spark: SparkSession, folder: str) -> None:
        metadata = {
            "model_type": self.model_type,
            "space": asdict(self.space),
            "hidden_units": self.hidden_units,
        }
        files.write_json(spark, f"{folder}/features.json", metadata)
        files.write_arrays(spark, f"{folder}/weights.npz", {"weights": self.weights})

    def with_progress(self, spark: SparkSession, folder: str) -> FeatureModel:
        """Return the model restored from the checkpoint that :meth:`write_progress` wrote to ``folder``."""
        return replace(self._read_progress(spark, folder), vectors=self.vectors)

    @classmethod
    def _read_progress(cls, spark: SparkSession, folder: str) -> FeatureModel:
        state = files.read_json(spark, f"{folder}/features.json") | files.read_arrays(
            spark, f"{folder}/weights.npz"
        )
        return cls(**state | {"space": FeatureSpace.from_dict(state["space"])})

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkContext.getOrCreate().broadcast(self.weights)

    @property
    def _solver(self) -> Logistic | Perceptron:
        if self.hidden_units:
            return Perceptron(self.space.size, self.hidden_units)
        return Logistic(self.space.size, penalty_factor=max(len(self.space.widths), 1))


@dataclass(frozen=True, eq=False)
class SuppliedModel(_BaseFeatureModel):
    """A custom estimator or pipeline that reads ``features`` and ``label`` and outputs a ``probability`` vector.

    ``next_estimator`` takes the previous epoch's model (initially ``None``) and returns the estimator to
    fit on the training split in the next epoch, typically the same one warm-started from that model's
    weights. ``space`` defines the n-gram and pooled word vector features. ``model_type`` is a
    user-chosen name. A saved model can be used for scoring but cannot be trained further.
    """

    model_type: str
    space: FeatureSpace
    next_estimator: Callable[[Model | None], Estimator] | None
    fitted: Model | None = None
    vectors: WordVectors | None = None

    def with_vectors(self, vectors: WordVectors | None) -> SuppliedModel:
        vectors = _resolve_word_vectors(self.model_type, self.space.stretches, vectors)
        space = (
            replace(self.space, dimensions=vectors.tokens.dimensions)
            if vectors
            else self.space
        )
        return replace(self, space=space, vectors=vectors)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 to rows with a ``sequence`` and, if needed, a ``vector_sequence``."""
        packed_df = df.select(struct("*").alias("row"), *self.space.inputs)
        return self._with_probability(self.add_features(packed_df)).select(
            "row.*", "probability"
        )

    def adapted_to(self, train: DataFrame) -> SuppliedModel:
        """Return the model unchanged. Feature scaling is left to the supplied pipeline."""
        return self

    def fit_epoch(
        self, train: DataFrame, n_rows: int, config: Training
    ) -> tuple[SuppliedModel, dict]:
        return replace(self, fitted=self.next_estimator(self.fitted).fit(train)), {}

    def write_progress(self, spark: SparkSession, folder: str) -> None:
        files.write_json(
            spark,
            f"{folder}/features.json",
            {"model_type": self.model_type, "space": asdict(self.space)},
        )
        PipelineModel([self.fitted]).save(f"{folder}/fitted")

    def with_progress(self, spark: SparkSession, folder: str) -> SuppliedModel:
        return replace(self, fitted=self._read_progress(spark, folder).fitted)

    @classmethod
    def _read_progress(cls, spark: SparkSession, folder: str) -> SuppliedModel:
        metadata = files.read_json(spark, f"{folder}/features.json")
        (fitted,) = PipelineModel.load(f"{folder}/fitted").stages
        return cls(
            metadata["model_type"],
            FeatureSpace.from_dict(metadata["space"]),
            None,
            fitted,
        )


def _resolve_word_vectors(
    model_type: str, n_segments: int | None, vectors: WordVectors | None
) -> WordVectors | None:
    if n_segments and vectors is None:
        raise ValueError(
            f"A {model_type} model needs word vectors; supply some or call Dataset.with_vectors"
        )
    return vectors if n_segments else None
