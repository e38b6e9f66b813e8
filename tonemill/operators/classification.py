"""Confusion counts and the classification metrics derived from them.

A scores DataFrame has ``label`` and ``probability`` columns. Aggregations group by the columns in ``by``,
so a single job can evaluate any number of models. Unless stated otherwise, inputs must already be
filtered with :func:`usable`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

from tonemill.config import DEFAULT_THRESHOLD, SENTIMENTS
from tonemill.functions.numbers import ratio_or_zero
from tonemill.functions.scores import (
    CLASS_NAMES,
    class_name,
    confidence,
    is_probability,
    prediction,
)

# Maps each confusion matrix cell to its (true class, predicted class).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
RATIO_METRICS = ("accuracy", "precision", "recall", "f1_score", "specificity")
METRICS = (*RATIO_METRICS, "threshold", "roc_auc", "pr_auc")


def _is_valid_score() -> Column:
    return col("label").isin(0, 1) & is_probability(col("probability"))


def usable(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability within [0, 1]."""
    return scores.filter(_is_valid_score())


def get_invalid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`usable`, with a ``reason`` column."""
    label = col("label")
    probability = col("probability")
    reason = (
        when(label.isNull(), "label is missing")
        .when(~label.isin(0, 1), "label is neither 0 nor 1")
        .when(probability.isNull(), "probability is missing")
        .when(isnan(probability), "probability is NaN")
        .otherwise("probability is outside [0, 1]")
    )
    return scores.filter(~_is_valid_score().eqNullSafe(True)).withColumn(
        "reason", reason
    )


def with_predictions(
    scores: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    class_names: tuple[str, str] = SENTIMENTS,
) -> DataFrame:
    """Add ``prediction``, ``sentiment`` (the class name) and ``confidence``; all null if the probability is invalid."""
    probability = col("probability")
    predicted = prediction(probability, threshold)
    sentiment = class_name(predicted, class_names)
    return scores.withColumns(
        {
            "prediction": predicted,
            "sentiment": sentiment,
            "confidence": confidence(probability, predicted),
        }
    )


def confusion_count_exprs(threshold: float = DEFAULT_THRESHOLD) -> list[Column]:
    """Build the aggregate expressions for ``tp, fp, fn, tn``. Invalid rows are not counted."""
    predicted = prediction(col("probability"), threshold)
    return [
        count_if((col("label") == label) & (predicted == predicted_label)).alias(cell)
        for cell, (label, predicted_label) in CONFUSION_CELLS.items()
    ]


def confusion_counts(
    scores: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    return scores.groupBy(*by).agg(*confusion_count_exprs(threshold))


def ratio_metric_exprs(positive_class: int = 1) -> dict[str, Column]:
    """Build expressions for ``RATIO_METRICS`` from the ``tp, fp, fn, tn`` columns. A zero denominator gives 0."""
    tp, fp, fn, tn = (
        CONFUSION_CELLS if positive_class == 1 else reversed(CONFUSION_CELLS)
    )
    fractions = {
        "accuracy": (f"{tp} + {tn}", f"{tp} + {fp} + {fn} + {tn}"),
        "precision": (tp, f"{tp} + {fp}"),
        "recall": (tp, f"{tp} + {fn}"),
        "f1_score": (f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        "specificity": (tn, f"{tn} + {fp}"),
    }
    return {
        name: expr(f"coalesce(try_divide({num}, {denom}), 0D)")
        for name, (num, denom) in fractions.items()
    }


def class_sizes() -> tuple[Column, Column]:
    """Return the support (row count) of class 0 and class 1, computed from confusion counts."""
    return col("tn") + col("fp"), col("tp") + col("fn")


def with_ratio_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n_rows`` and ``RATIO_METRICS`` to confusion counts."""
    n_negative, n_positive = class_sizes()
    return counts.withColumns(
        {"n_rows": n_negative + n_positive, **ratio_metric_exprs()}
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, each with its count and its share of the true class."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(predicted_label).alias("prediction"),
            col(cell).alias("n_rows"),
            try_divide(cell, class_sizes()[label]).alias("share"),
        )
        for cell, (label, predicted_label) in CONFUSION_CELLS.items()
    ]
    return counts.select(*by, inline(array(*cells)))


def classification_report(
    counts: DataFrame, by: Sequence[str], names: tuple[str, str] = CLASS_NAMES
) -> DataFrame:
    """Report per-class metrics, accuracy, and macro and weighted averages for each group of confusion counts."""
    neg_metrics = ratio_metric_exprs(positive_class=0)
    pos_metrics = ratio_metric_exprs(positive_class=1)
    n_negative, n_positive = class_sizes()
    n_rows = n_negative + n_positive
    metric_names = ("precision", "recall", "f1_score")

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_columns = [
            metrics.get(metric, lit(None).cast("double")).alias(metric)
            for metric in metric_names
        ]
        return struct(
            lit(name).alias("entry"), *metric_columns, support.alias("support")
        )

    macro_avg = {
        metric: (neg_metrics[metric] + pos_metrics[metric]) / 2
        for metric in metric_names
    }
    weighted_avg = {
        metric: ratio_or_zero(
            neg_metrics[metric] * n_negative + pos_metrics[metric] * n_positive, n_rows
        )
        for metric in metric_names
    }
    entries = array(
        build_entry(names[0], neg_metrics, n_negative),
        build_entry(names[1], pos_metrics, n_positive),
        build_entry("accuracy", {"f1_score": pos_metrics["accuracy"]}, n_rows),
        build_entry("macro avg", macro_avg, n_rows),
        build_entry("weighted avg", weighted_avg, n_rows),
    )
    return counts.select(*by, inline(entries))


def error_summary(
    scores: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize errors by type for each group. Takes unfiltered scores and also counts the invalid rows."""
    counts = scores.groupBy(*by).agg(
        count("*").alias("n_logged"), *confusion_count_exprs(threshold)
    )
    n_errors = col("fp") + col("fn")
    return with_ratio_metrics(counts).select(
        *by,
        "n_rows",
        (col("n_logged") - col("n_rows")).alias("n_unusable"),
        n_errors.alias("n_errors"),
        col("fp").alias("false_positives"),
        col("fn").alias("false_negatives"),
        try_divide(n_errors, "n_rows").alias("error_rate"),
    )
