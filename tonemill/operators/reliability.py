"""Reliability metrics for valid scores: probability calibration and significance tests between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tonemill.config import DEFAULT_THRESHOLD
from tonemill.functions.numbers import ratio_or_zero, total
from tonemill.functions.scores import cross_entropy, prediction
from tonemill.operators.joins import is_broadcastable, salted_join

# Chi-square critical value for one degree of freedom at the 0.05 significance level.
CHI_SQUARE_CRITICAL_VALUE = 3.841

# Contingency table cells, as (run A is correct, run B is correct).
_OUTCOMES = {
    "both_right": (True, True),
    "only_a_right": (True, False),
    "only_b_right": (False, True),
    "both_wrong": (False, False),
}


def calibration(scores: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Return the mean probability and observed positive rate for each group and non-empty probability bin.

    ``calibration_error`` (expected calibration error) and ``loss`` (mean cross-entropy) are computed per group.
    """
    label = col("label")
    probability = col("probability")
    group_window = Window.partitionBy(*by)
    bin_index = least(floor(probability * bins), lit(bins - 1)).cast("int")
    binned = scores.groupBy(*by, bin_index.alias("bin")).agg(
        count("*").alias("n_rows"),
        avg(probability).alias("mean_probability"),
        avg(label).alias("positive_share"),
        F.abs(F.sum(probability - label)).alias("calibration_error"),
        F.sum(cross_entropy(label, probability)).alias("loss"),
    )
    n_rows = F.sum("n_rows").over(group_window)
    return binned.withColumns(
        {
            name: F.sum(name).over(group_window) / n_rows
            for name in ("calibration_error", "loss")
        }
    )


def paired_comparison(
    scores: DataFrame, runs: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Run McNemar's test for each pair of runs in an experiment, per split, on the reviews both runs scored.

    Uses each run's latest score for a review. Reviews are first aggregated by their pattern of correct
    and incorrect runs, so run pairs are generated once per pattern instead of once per review.
    """
    is_correct = prediction(col("probability"), threshold) == col("label")
    latest = scores.groupBy("run_id", "split", "review_id").agg(
        max_by(is_correct, "score_id").alias("right")
    )
    run_lookup = runs.select("run_id", "experiment_id")
    joined = (
        latest.join(broadcast(run_lookup), "run_id")
        if is_broadcastable(run_lookup)
        else salted_join(latest, run_lookup, "run_id")
    )
    patterns = (
        joined.groupBy("experiment_id", "split", "review_id")
        .agg(sort_array(collect_list(struct("run_id", "right"))).alias("pattern"))
        .groupBy("experiment_id", "split", "pattern")
        .count()
    )
    exploded = patterns.select("*", posexplode("pattern").alias("place", "a"))
    pairs = exploded.withColumn(
        "b", explode(F.slice("pattern", col("place") + 2, array_size("pattern")))
    )
    cell_counts = [
        total(when((col("a.right") == a) & (col("b.right") == b), col("count"))).alias(
            name
        )
        for name, (a, b) in _OUTCOMES.items()
    ]
    group_keys = [
        col("a.run_id").alias("run_a"),
        col("b.run_id").alias("run_b"),
        "split",
        "experiment_id",
    ]
    correct_diff = (col("only_a_right") - col("only_b_right")).cast("double")
    chi_square = ratio_or_zero(
        correct_diff * correct_diff, col("only_a_right") + col("only_b_right")
    )
    better_run = when(correct_diff > 0, col("run_a")).otherwise(col("run_b"))
    result_columns = {
        "accuracy_gap": correct_diff / col("n_shared"),
        "chi_square": chi_square,
        "better_run": when(chi_square > CHI_SQUARE_CRITICAL_VALUE, better_run),
    }
    return (
        pairs.groupBy(*group_keys)
        .agg(F.sum("count").alias("n_shared"), *cell_counts)
        .withColumns(result_columns)
    )
