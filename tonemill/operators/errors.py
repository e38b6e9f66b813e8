"""Model error analysis on valid scores joined to their input texts.

Scores are reduced or salted before the join with the corpus, and only corpus ids and small
attributes are shuffled. Texts are fetched last, for the few rows that need a preview.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, desc

from tonemill.config import DEFAULT_THRESHOLD, CorpusColumns, Preparation
from tonemill.functions import text
from tonemill.functions.scores import CLASS_NAMES, class_name, prediction
from tonemill.operators.classification import (
    RATIO_METRICS,
    with_predictions,
    with_ratio_metrics,
)
from tonemill.operators.curves import roc_auc
from tonemill.operators.joins import broadcast_if_small, salted_join
from tonemill.operators.ordering import with_row_number, compute_range_bounds
from tonemill.session import checkpoint, spread

PREVIEW_LENGTH = 200


def _is_misclassified(threshold: float) -> Column:
    return prediction(col("probability"), threshold) != col("label")


def _with_previews(
    df: DataFrame, corpus: DataFrame, columns: CorpusColumns, *extra_columns: str
) -> DataFrame:
    df = checkpoint(df)
    matched_texts = corpus.join(
        broadcast_if_small(df.select(columns.id)), columns.id, "left_semi"
    )
    previews = matched_texts.select(
        columns.id,
        *extra_columns,
        text.preview(col(columns.text), PREVIEW_LENGTH).alias("preview"),
    )
    return df.join(previews, columns.id, "left").select(
        *df.columns, *extra_columns, "preview"
    )


def first_errors(
    scores: DataFrame,
    by: Sequence[str],
    order_column: str,
    corpus: DataFrame | None = None,
    columns: CorpusColumns = CorpusColumns(),
    n: int = 10,
    threshold: float = DEFAULT_THRESHOLD,
    names: tuple[str, str] = CLASS_NAMES,
) -> DataFrame:
    """Return the first ``n`` misclassified rows per group, with a ``preview`` if ``corpus`` is provided.

    Spark also applies the limit within each input partition, so each shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(order_column))
    first_n = (
        scores.filter(_is_misclassified(threshold))
        .withColumn("_place", row_number)
        .filter(col("_place") <= n)
    )
    errors = with_predictions(first_n, threshold).select(
        *dict.fromkeys([order_column, *by, columns.id]),
        class_name(col("label"), names).alias("true_label"),
        class_name(col("prediction"), names).alias("predicted_label"),
        "confidence",
    )
    return errors if corpus is None else _with_previews(errors, corpus, columns)


def errors_by_truncation(
    scores: DataFrame,
    by: Sequence[str],
    corpus: DataFrame,
    columns: CorpusColumns = CorpusColumns(),
    preparation: Preparation = Preparation(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute error rates per group, split by whether the text is truncated at ``max_len``."""
    n_tokens = text.token_count(col(columns.text), preparation.cleaning)
    lengths = spread(corpus).select(columns.id, n_tokens.alias("n_tokens"))
    n_rows = count("*")
    n_errors = count_if(_is_misclassified(threshold))
    return (
        salted_join(scores, lengths, columns.id)
        .groupBy(*by, (col("n_tokens") > preparation.max_len).alias("is_truncated"))
        .agg(
            n_rows.alias("n_rows"),
            n_errors.alias("n_errors"),
            (n_errors / n_rows).alias("error_rate"),
            avg("n_tokens").alias("mean_words"),
        )
    )


def metrics_by_attribute(
    scores: DataFrame,
    by: Sequence[str],
    corpus: DataFrame,
    attribute: str,
    columns: CorpusColumns = CorpusColumns(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute metrics per group and value of a corpus column; unmatched scores are grouped under null."""
    enriched = salted_join(
        scores, corpus.select(columns.id, attribute), columns.id, "left"
    )
    auc_summary = roc_auc(
        enriched,
        [*by, attribute],
        threshold,
        compute_range_bounds(scores, "probability"),
    )
    return with_ratio_metrics(auc_summary).select(
        *by, attribute, "n_rows", *RATIO_METRICS, "roc_auc"
    )


def most_misclassified_texts(
    scores: DataFrame,
    corpus: DataFrame,
    columns: CorpusColumns = CorpusColumns(),
    n: int = 100,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the ``n`` texts misclassified by the most runs; ties go to the text scored by fewer runs."""
    error_counts = (
        scores.groupBy(columns.id, "run_id")
        .agg(bool_or(_is_misclassified(threshold)).alias("is_wrong"))
        .groupBy(columns.id)
        .agg(count_if("is_wrong").alias("wrong_runs"), count("*").alias("scored_runs"))
        .filter(col("wrong_runs") > 0)
        .join(corpus.select(columns.id), columns.id)
    )
    top_n = with_row_number(
        error_counts, [desc("wrong_runs"), "scored_runs", columns.id], "place", first=n
    )
    return _with_previews(
        top_n.select(columns.id, "place", "wrong_runs", "scored_runs"),
        corpus,
        columns,
        columns.label,
    )
