"""Column expressions for labels, probabilities and predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, log, when

from tonemill.config import DEFAULT_THRESHOLD, SENTIMENTS

# Sentiment display names used in reports.
CLASS_NAMES = ("Negative", "Positive")

_PROBABILITY_EPSILON = 1e-7


def encode_label(
    label: Column, positive_label: str | int | bool = "positive"
) -> Column:
    """Encode an exact match of the positive label as 1 and anything else, including null, as 0."""
    return label.eqNullSafe(positive_label).cast("int")


def is_probability(probability: Column) -> Column:
    """Check whether a value is in [0, 1]. Returns false for NaN and null for null input."""
    return probability.between(0.0, 1.0)


def prediction(
    probability: Column, threshold: float | Column = DEFAULT_THRESHOLD
) -> Column:
    """Class 1 at or above the threshold, else 0; null if the value is no probability."""
    return when(is_probability(probability), (probability >= threshold).cast("int"))


def confidence(probability: Column, predicted_class: Column) -> Column:
    """Return the probability of the predicted class."""
    return when(predicted_class == 1, probability).when(
        predicted_class == 0, 1 - probability
    )


def cross_entropy(label: Column, probability: Column) -> Column:
    """Compute per-row log loss in nats, clipping the probability away from 0 and 1 to keep the loss finite."""
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return -log(when(label == 1, clipped).otherwise(1 - clipped))


def class_name(label: Column, class_names: tuple[str, str] = SENTIMENTS) -> Column:
    """Map label 0 or 1 to its class name, and any other value to null."""
    return when(label == 0, class_names[0]).when(label == 1, class_names[1])
