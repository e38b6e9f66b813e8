"""Evaluation stage: compute metrics and reports for one or more runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tonemill.config import DEFAULT_THRESHOLD
from tonemill.functions.scores import CLASS_NAMES, class_name
from tonemill.operators import classification, curves, thresholds
from tonemill.operators.score_distributions import ScoreDistributions
from tonemill.session import checkpoint, materialize, run_concurrently
from tonemill.sources.keyed import KeyedTables
from tonemill.sources.tables import require_columns

RUN_AND_SPLIT = ("run_id", "split")


def report_tables(spark: SparkSession, path: str) -> KeyedTables:
    """Return the report tables that :func:`evaluate_scores` writes to ``path``."""
    return KeyedTables(spark, path, index="runs", key=("run_id",))


def evaluate_scores(
    scores: DataFrame,
    path: str,
    threshold: float = DEFAULT_THRESHOLD,
    class_names: tuple[str, str] = CLASS_NAMES,
) -> KeyedTables:
    """Upsert all reports for the runs in ``scores``, labelled with ``class_names``. Other runs are unchanged.

    Valid scores are aggregated once by distinct probability, and all metrics are derived from those counts.
    """
    require_columns(scores, [*RUN_AND_SPLIT, "label", "probability"], "score table")
    spark, keys = scores.sparkSession, RUN_AND_SPLIT
    points = materialize(curves.operating_points(classification.usable(scores), keys))
    score_counts = curves.weighted_scores(points, keys)
    weight = col("weight")

    def find_best_f1_threshold() -> DataFrame:
        best = thresholds.best_thresholds(
            thresholds.grid_counts(score_counts, keys, weight=weight), keys, ["f1"]
        )
        return checkpoint(
            best.select(
                *keys,
                col("threshold").alias("best_threshold"),
                col("score").alias("best_f1"),
            )
        )

    summary_jobs = [
        lambda: checkpoint(curves.all_metrics(points, keys, threshold)),
        find_best_f1_threshold,
        lambda: ScoreDistributions(score_counts, keys, weight),
    ]
    metrics, best_f1, distributions = run_concurrently(spark, summary_jobs)
    class_columns = {
        "true_class": class_name(col("label"), class_names),
        "predicted_class": class_name(col("prediction"), class_names),
    }
    tables = report_tables(spark, path)
    tables.upsert(
        score_density=distributions.density,
        score_histogram=distributions.histogram,
        roc_curve=lambda: curves.roc_curve(points, keys),
        pr_curve=lambda: curves.pr_curve(points, keys),
        youden_point=lambda: curves.youden_point(points, keys),
        best_f1_point=lambda: curves.best_f1_point(points, keys),
        classification_report=lambda: classification.classification_report(
            metrics, keys, class_names
        ),
        confusion_matrix=lambda: classification.confusion_matrix(
            metrics, keys
        ).withColumns(class_columns),
        metrics=metrics.join(best_f1, list(keys)),
        unusable_scores=classification.get_invalid_scores(scores),
        runs=scores.groupBy("run_id").agg(count("*").alias("n_scores")),
    )
    return tables
