"""Exact ROC and precision-recall curves, their AUCs and optimal thresholds.

Scores are not binned or sampled, and no task processes more than one probability range of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tonemill.config import DEFAULT_THRESHOLD
from tonemill.functions.numbers import exact_product, total
from tonemill.operators.classification import (
    CONFUSION_CELLS,
    METRICS,
    with_ratio_metrics,
)
from tonemill.operators.ordering import (
    compute_range_bounds,
    running_totals,
    with_range_bucket,
)

# Added to the F1 denominator to avoid division by zero.
F1_SMOOTHING = 1e-8


def _count_labels_by_threshold(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    label = col("label")
    return scores.groupBy(*by, col("probability").alias("threshold")).agg(
        count_if(label == 1).alias("pos"), count_if(label == 0).alias("neg")
    )


def operating_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct probability (``threshold``), as input for the curve operators.

    ``pos`` and ``neg`` count the rows at that probability, ``tp`` and ``fp`` those at or above it,
    ``positives`` and ``negatives`` the whole group, and ``next_pos`` and ``next_neg`` those at the
    next lower probability.
    """
    totals = running_totals(
        _count_labels_by_threshold(scores, by),
        by,
        "threshold",
        ["pos", "neg"],
        compute_range_bounds(scores, "probability"),
    )
    renames = {
        "running_pos": "tp",
        "running_neg": "fp",
        "total_pos": "positives",
        "total_neg": "negatives",
    }
    return totals.withColumnsRenamed(renames)


def weighted_scores(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert operating points to distinct ``probability`` and ``label`` pairs, with their count as ``weight``."""
    counts = posexplode(array("neg", "pos")).alias("label", "weight")
    return points.select(*by, col("threshold").alias("probability"), counts).filter(
        col("weight") > 0
    )


def _confusion_counts_at(threshold: float) -> list[Column]:
    prediction = (col("threshold") >= threshold).cast("int")
    return [
        total(
            when(prediction == predicted_label, col("pos" if label else "neg"))
        ).alias(cell)
        for cell, (label, predicted_label) in CONFUSION_CELLS.items()
    ]


def _concordant_pairs() -> Column:
    """Count pairs where the positive row scores higher than the negative row; ties count as 0.5."""
    return F.sum(col("neg") * (col("tp") - col("pos") / 2))


def _precision() -> Column:
    return coalesce(try_divide("tp", col("tp") + col("fp")), lit(1.0))


def roc_auc(
    scores: DataFrame,
    by: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``roc_auc`` and the confusion counts directly from scores.

    Instead of building the curve, this counts concordant pairs within each probability range, then across
    ranges using their totals. Pass ``bounds`` from a cheaper table if ``scores`` is expensive to compute.
    """
    bucketed = with_range_bucket(
        _count_labels_by_threshold(scores, by),
        "threshold",
        bounds or compute_range_bounds(scores, "probability"),
        "_range",
    )
    within_range = Window.partitionBy(*by, "_range").orderBy(desc("threshold"))
    across_ranges = Window.partitionBy(*by).orderBy(desc("_range"))
    positives, negatives = F.sum("pos"), F.sum("neg")
    n_concordant = F.sum(
        col("won_within") + col("pos_above").cast("double") * col("neg")
    )
    return (
        bucketed.withColumn("tp", positives.over(within_range))
        .groupBy(*by, "_range")
        .agg(
            positives.alias("pos"),
            negatives.alias("neg"),
            _concordant_pairs().alias("won_within"),
            *_confusion_counts_at(threshold),
        )
        .withColumn("pos_above", positives.over(across_ranges) - col("pos"))
        .groupBy(*by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            try_divide(n_concordant, positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
        )
    )


def curve_summary(
    points: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute ``positives``, ``roc_auc``, ``pr_auc`` (average precision) and the confusion counts at ``threshold``."""
    positives, negatives = F.sum("pos"), F.sum("neg")
    return points.groupBy(*by).agg(
        positives.alias("positives"),
        try_divide(_concordant_pairs(), positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        try_divide(F.sum(col("pos") * _precision()), positives).alias("pr_auc"),
        *_confusion_counts_at(threshold),
    )


def all_metrics(
    points: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion counts and all ``METRICS`` per group."""
    summary = with_ratio_metrics(curve_summary(points, by, threshold))
    return summary.withColumn("threshold", lit(float(threshold))).select(
        *by, *CONFUSION_CELLS, *METRICS
    )


def _with_origin(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's origin (no positive predictions), emitted from its highest-threshold row."""
    point = struct("tp", "fp", "threshold")
    origin = struct(
        lit(0).alias("tp"), lit(0).alias("fp"), lit(None).alias("threshold")
    )
    output_points = when(_is_highest_threshold(), array(origin, point)).otherwise(
        array(point)
    )
    return points.select(*by, "positives", "negatives", inline(output_points))


def _is_highest_threshold() -> Column:
    return (col("tp") == col("pos")) & (col("fp") == col("neg"))


def roc_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC curve including the origin, dropping intermediate points whose step equals the next one."""
    is_redundant = col("pos").eqNullSafe(col("next_pos")) & col("neg").eqNullSafe(
        col("next_neg")
    )
    return _with_origin(
        points.filter(_is_highest_threshold() | ~is_redundant), by
    ).select(
        *by,
        "tp",
        "fp",
        "threshold",
        try_divide("tp", "positives").alias("tpr"),
        try_divide("fp", "negatives").alias("fpr"),
    )


def pr_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the precision-recall curve, ending at precision 1 and recall 0, with prevalence as ``baseline``."""
    return _with_origin(points, by).select(
        *by,
        "tp",
        "fp",
        "threshold",
        _precision().alias("precision"),
        when(col("threshold").isNull(), 0.0)
        .otherwise(try_divide("tp", "positives"))
        .alias("recall"),
        (col("positives") / (col("positives") + col("negatives"))).alias("baseline"),
    )


def _filter_candidate_points(points: DataFrame) -> DataFrame:
    """Drop points that add only negatives, since they cannot be optimal.

    The highest threshold is always kept so that every group appears in the result.
    """
    return points.filter((col("pos") > 0) | _is_highest_threshold())


def youden_point(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC point that maximizes ``j = tpr - fpr``, compared exactly; ties go to the highest threshold.

    Returns the origin if no point lies above the diagonal. All metrics are null unless both classes are present.
    """
    positives = col("positives")
    negatives = col("negatives")
    gain = exact_product(col("tp"), negatives) - exact_product(col("fp"), positives)
    candidate = when(col("gain") > 0, struct("gain", "threshold", "tp", "fp"))
    gains = _filter_candidate_points(points).withColumn("gain", gain)
    best_points = gains.groupBy(*by, positives, negatives).agg(
        F.max(candidate).alias("best")
    )

    def compute_rate(count_column: str, denominator: Column) -> Column:
        return when(
            least(positives, negatives) > 0,
            coalesce(count_column, lit(0)).cast("double") / denominator,
        )

    return best_points.select(
        *by,
        "best.threshold",
        compute_rate("best.tp", positives).alias("tpr"),
        compute_rate("best.fp", negatives).alias("fpr"),
        compute_rate("best.gain", positives.cast("double") * negatives).alias("j"),
    )


def best_f1_point(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the precision-recall point that maximizes F1; ties go to the lowest threshold.

    All metrics are null for groups with no positives.
    """
    precision = _precision()
    recall = try_divide("tp", "positives")
    candidate = struct(
        (2 * (precision * recall) / (precision + recall + F1_SMOOTHING)).alias(
            "f1_score"
        ),
        (-col("threshold")).alias("lowest_first"),
        "threshold",
        precision.alias("precision"),
        recall.alias("recall"),
    )
    best_points = (
        _filter_candidate_points(points)
        .groupBy(*by)
        .agg(F.max(when(col("positives") > 0, candidate)).alias("best"))
    )
    return best_points.select(
        *by, "best.threshold", "best.precision", "best.recall", "best.f1_score"
    )
