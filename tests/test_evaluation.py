import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand
from pytest import approx
from tests.support import make_df, collect_sorted_rows
from tonemill.operators import classification, curves, errors, reliability
from tonemill.plans.evaluate import evaluate_scores


@pytest.fixture(scope="module")
def scores(spark):
    """Return scores with hand-computed metrics, including a tie and a score exactly at the threshold."""
    rows = zip(
        range(1, 9), [1, 1, 0, 1, 0, 1, 0, 0], [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.2, 0.05]
    )
    return make_df(spark, "review_id long, label int, probability double", rows)


def test_metrics_without_grouping_columns(scores):
    metrics = (
        curves.all_metrics(curves.operating_points(scores, []), []).first().asDict()
    )
    assert list(metrics.values()) == approx(
        [3, 2, 1, 2, 0.625, 0.6, 0.75, 2 / 3, 0.5, 0.5, 0.78125, 37 / 48]
    )
    assert curves.roc_auc(scores, []).first().roc_auc == 0.78125
    assert collect_sorted_rows(
        errors.first_errors(scores, [], "review_id", n=2), "review_id"
    ) == [(3,), (5,)]


def test_confusion_counts_with_custom_threshold(scores):
    assert collect_sorted_rows(
        classification.confusion_counts(scores, [], threshold=0.8)
    ) == [(2, 1, 2, 3)]


def test_ratio_metrics_from_known_confusion_counts(spark):
    counts_df = make_df(
        spark, "tp long, fp long, fn long, tn long", [(4195, 524, 805, 4476)]
    )
    ratios = collect_sorted_rows(
        classification.with_ratio_metrics(counts_df),
        "accuracy",
        "precision",
        "f1_score",
    )
    assert ratios == [
        approx((0.8671, 0.8889595253231617, 0.8632575367836197), rel=1e-15)
    ]


def test_roc_auc_matches_mllib_on_large_group_of_clustered_scores(spark):
    label = (rand(1) < 0.3).cast("int")
    probability = 1 - F.round(rand(2) + 0.5 - 0.5 * col("label"), 4) * 1e-7
    large_df = (
        spark.range(1_200_000)
        .select(label.alias("label"))
        .withColumn("probability", probability)
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(large_df)
    assert curves.roc_auc(large_df, []).first().roc_auc == approx(expected, rel=1e-10)
    assert curves.curve_summary(
        curves.operating_points(large_df, []), []
    ).first().roc_auc == approx(expected, rel=1e-10)


def test_paired_comparison_identifies_significantly_better_run(spark):
    run_scores = [(1, 0.9)] * 6 + [(1, 0.1)] * 5 + [(2, 0.9)] * 6
    rows = [(i, run, i % 6, "test", 1, p) for i, (run, p) in enumerate(run_scores)]
    scores_df = make_df(spark, "model_scores", rows)
    runs_df = make_df(spark, "training_runs", [(1, 8), (2, 8)])
    assert collect_sorted_rows(reliability.paired_comparison(scores_df, runs_df)) == [
        (1, 2, "test", 8, 6, 1, 0, 5, 0, -5 / 6, 5.0, 2)
    ]


def test_rerun_overwrites_reports_only_for_evaluated_runs(spark, tmp_path):
    schema = "run_id long, split string, label int, probability double"
    first_batch = [
        (1, "test", 1, 0.9),
        (1, "test", None, 0.9),
        (1, "val", 1, 0.9),
        (2, "test", 0, 0.1),
        (2, "test", 0, 7.0),
    ]
    evaluate_scores(make_df(spark, schema, first_batch), str(tmp_path))
    reports = evaluate_scores(
        make_df(spark, schema, [(1, "test", 1, 0.2), (1, "test", 1, 0.3)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        reports.read("metrics"), "run_id", "split", "accuracy"
    ) == [(1, "test", 0.0), (2, "test", 1.0)]
    assert collect_sorted_rows(reports.read("unusable_scores"), "run_id", "reason") == [
        (2, "probability is outside [0, 1]")
    ]
    expected_counts = {
        "classification_report": 10,
        "confusion_matrix": 8,
        "roc_curve": 5,
        "pr_curve": 5,
        "youden_point": 2,
        "best_f1_point": 2,
        "score_histogram": 100,
        "score_density": 200,
    }
    assert {
        name: reports.read(name).count() for name in expected_counts
    } == expected_counts
