"""Wrappers that convert MLlib's logistic regression and multilayer perceptron to and from a flat weight vector.

The vector is the only state carried between epochs or needed to restore a saved model. PySpark does not
expose the two model constructors, ``setInitialModel`` or the input validation used by ``fit``, so these
are called directly on the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.linalg import DenseVector
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import Column, DataFrame

from tonemill.config import Training
from tonemill.models.features import Features
from tonemill.operators.batches import sigmoid

# MLlib returns an infinite intercept for single-class data. This finite logit is equivalent and safe for arithmetic.
_SATURATED_LOGIT = 30.0


def _build_java_model(model_cls: type[JavaModel], *args: object) -> JavaModel:
    java_class = f"org.apache.spark.ml.classification.{model_cls.__name__}"
    return model_cls(model_cls._new_java_obj(java_class, model_cls._randomUID(), *args))


@dataclass(frozen=True)
class Logistic:
    """Logistic regression solver.

    Weights are the coefficients followed by the intercept. The L2 penalty is scaled by ``penalty_factor``.
    """

    n_features: int
    penalty_factor: int

    def initial_weights(self, seed: int) -> np.ndarray:
        return np.zeros(self.n_features + 1)

    def model(self, weights: np.ndarray) -> LogisticRegressionModel:
        return _build_java_model(
            LogisticRegressionModel, DenseVector(weights[:-1]), float(weights[-1])
        )

    def weights_of(self, model: LogisticRegressionModel) -> np.ndarray:
        intercept = np.nan_to_num(
            model.intercept, posinf=_SATURATED_LOGIT, neginf=-_SATURATED_LOGIT
        )
        return np.append(model.coefficients.toArray(), intercept)

    def probabilities(self, weights: np.ndarray, features: Features) -> np.ndarray:
        """Compute class 1 probabilities for a batch of texts, matching :meth:`model`."""
        margins = (weights.take(features.numbers) * features.values).sum(
            axis=1
        ) + weights[-1]
        return 1 - sigmoid(-margins)

    @staticmethod
    def checked(train_df: DataFrame) -> DataFrame:
        """Select label, weight and features using the same validation expressions as MLlib's ``fit``.

        Each fit would otherwise read and validate every value twice. While the result is cached, Spark
        reuses it for every fit on ``train_df``, so validation runs only once.
        """
        jvm = train_df.sparkSession._jvm
        utils = getattr(
            getattr(jvm, "org.apache.spark.ml.util.DatasetUtils$"), "MODULE$"
        )
        scala_none = jvm.scala.Option.empty()
        label = utils.checkClassificationLabels("label", scala_none)
        weight = utils.checkNonNegativeWeights(scala_none)
        cast_df = train_df.withColumn("label", train_df["label"].cast("double"))
        return cast_df.select(
            *map(Column, (label, weight, utils.checkNonNanVectors("features")))
        )

    def estimator(
        self, initial_model: LogisticRegressionModel, training: Training, n_rows: int
    ) -> LogisticRegression:
        regression = LogisticRegression(
            maxIter=training.steps_per_epoch,
            tol=training.tolerance,
            regParam=training.penalty * self.penalty_factor / n_rows,
            standardization=False,
            family="binomial",
        )
        regression._java_obj.setInitialModel(initial_model._java_obj)
        return regression


@dataclass(frozen=True)
class Perceptron:
    """Multilayer perceptron solver with one sigmoid hidden layer.

    MLlib has no weight penalty for this model, so early stopping is its only regularization.
    """

    n_features: int
    hidden_units: int

    @property
    def _layers(self) -> list[int]:
        return [self.n_features, self.hidden_units, 2]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Draw random initial weights. Input weights are small so that the model starts out nearly linear."""
        rng = np.random.default_rng(seed)
        w_in = rng.normal(
            scale=0.1 / self.n_features**0.5,
            size=(self.n_features + 1) * self.hidden_units,
        )
        return np.append(
            w_in,
            rng.normal(scale=self.hidden_units**-0.5, size=(self.hidden_units + 1) * 2),
        )

    def model(self, weights: np.ndarray) -> MultilayerPerceptronClassificationModel:
        model = _build_java_model(
            MultilayerPerceptronClassificationModel, DenseVector(weights)
        )
        model.set(model.layers, self._layers)
        return model

    def weights_of(self, model: MultilayerPerceptronClassificationModel) -> np.ndarray:
        return model.weights.toArray()

    def probabilities(self, weights: np.ndarray, features: Features) -> np.ndarray:
        """Compute class 1 probabilities for a batch of texts, matching :meth:`model`.

        Each text uses a separate matrix product, so identical texts get bitwise-identical results.
        """
        w_in, w_out = np.split(weights, [(self.n_features + 1) * self.hidden_units])
        w_in = w_in.reshape(-1, self.hidden_units)
        w_out = w_out.reshape(-1, 2)
        hidden = sigmoid(features.values[:, None, :] @ w_in[:-1] + w_in[-1])
        negative_logits, positive_logits = (hidden @ w_out[:-1] + w_out[-1])[:, 0].T
        return sigmoid(positive_logits - negative_logits)

    def estimator(
        self,
        initial_model: MultilayerPerceptronClassificationModel,
        training: Training,
        n_rows: int,
    ) -> MultilayerPerceptronClassifier:
        return MultilayerPerceptronClassifier(
            layers=self._layers,
            initialWeights=initial_model.weights,
            maxIter=training.steps_per_epoch,
            tol=training.tolerance,
            blockSize=training.batch_size,
        )
