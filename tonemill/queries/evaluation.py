"""Queries that evaluate logged scores per run and split. Invalid rows are excluded unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import classification, curves, errors, reliability, thresholds
from tonemill.operators.score_distributions import ScoreDistributions
from tonemill.plans.evaluate import RUN_AND_SPLIT, evaluate_scores
from tonemill.queries import sql
from tonemill.session import new_temp_path
from tonemill.sources.tables import read_table

VALID_SCORES_CTE = """usable AS (
    SELECT *, (probability >= 0.5)::INT AS prediction FROM model_scores
    WHERE label IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1)"""

CONFUSION_COUNT_EXPRS = """count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

RATIO_METRIC_EXPRS = f"""{sql.safe_divide("tp + tn", "tp + fp + fn + tn")} AS accuracy, {sql.safe_divide("tp", "tp + fp")} AS precision,
    {sql.safe_divide("tp", "tp + fn")} AS recall, {sql.safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_score,
    {sql.safe_divide("tn", "tn + fp")} AS specificity"""

_CONFUSION_COUNTS_CTE = f"counts AS (SELECT run_id, split, {CONFUSION_COUNT_EXPRS} FROM usable GROUP BY ALL)"

_OPERATING_POINTS_CTE = """points AS (
    SELECT *, sum(pos) OVER down::BIGINT AS tp, sum(neg) OVER down::BIGINT AS fp,
           sum(pos) OVER whole::BIGINT AS positives, sum(neg) OVER whole::BIGINT AS negatives
    FROM (SELECT run_id, split, probability AS threshold, sum(label) AS pos, sum(1 - label) AS neg
          FROM usable GROUP BY ALL)
    WINDOW whole AS (PARTITION BY run_id, split), down AS (PARTITION BY run_id, split ORDER BY threshold DESC))"""

_GRID_SEARCH_CTE = f"""grid AS (
    SELECT *, {RATIO_METRIC_EXPRS} FROM (
        SELECT run_id, split, threshold, {CONFUSION_COUNT_EXPRS} FROM (
            SELECT * REPLACE ((probability >= threshold)::INT AS prediction)
            FROM (SELECT *, 0.1e0 + unnest(range(80)) * ((0.1e0 + 0.01e0) - 0.1e0) AS threshold FROM usable))
        GROUP BY ALL)),
searched AS (
    SELECT run_id, split, metric, if(merit > 0, threshold, 0.5) AS threshold, if(merit > 0, score, 0) AS score
    FROM (SELECT run_id, split, threshold, threshold AS candidate, unnest(['f1', 'accuracy', 'youden']) AS metric,
                 unnest([f1_score, accuracy, recall + specificity - 1]) AS score,
                 unnest([f1_score, accuracy, tp * tn - fp * fn]) AS merit FROM grid)
    QUALIFY row_number() OVER (PARTITION BY run_id, split, metric ORDER BY merit DESC, candidate) = 1)"""


def _auc_sql(relation: str, group_keys: str) -> str:
    """Build rank-based SQL for ROC AUC and PR AUC, independent of how the Spark queries build their curves."""
    return f"""(
        SELECT {group_keys}, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives, {CONFUSION_COUNT_EXPRS},
               (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
               avg(precision_here) FILTER (label = 1) AS pr_auc
        FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
                     avg(label) OVER (PARTITION BY {group_keys} ORDER BY probability DESC) AS precision_here
              FROM {relation} WINDOW up AS (PARTITION BY {group_keys} ORDER BY probability))
        GROUP BY {group_keys})"""


RUN_METRICS_CTE = f"""{VALID_SCORES_CTE}, run_metrics AS (
    SELECT run_id, split, tp, fp, fn, tn, {RATIO_METRIC_EXPRS}, 0.5::DOUBLE AS threshold, roc_auc, pr_auc
    FROM {_auc_sql("usable", "run_id, split")})"""


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.usable(read_table(spark, data_dir, "model_scores"))


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.confusion_counts(
        _load_valid_scores(spark, data_dir), RUN_AND_SPLIT
    )


def _operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.operating_points(_load_valid_scores(spark, data_dir), RUN_AND_SPLIT)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every evaluation report and return the metrics, confusion counts and best grid threshold."""
    return evaluate_scores(
        read_table(spark, data_dir, "model_scores"), new_temp_path(spark, "evaluation")
    ).read("metrics")


EVALUATION_REPORT_SQL = f"""
WITH {RUN_METRICS_CTE}, {_GRID_SEARCH_CTE}
SELECT run_metrics.*, searched.threshold AS best_threshold, score AS best_f1
FROM run_metrics JOIN searched USING (run_id, split) WHERE metric = 'f1'"""


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and confidence for each logged probability, or nulls if it is invalid."""
    predictions = classification.with_predictions(
        read_table(spark, data_dir, "model_scores")
    )
    return predictions.select("score_id", "prediction", "sentiment", "confidence")


APPLY_THRESHOLD_SQL = """
SELECT score_id, (p >= 0.5)::INT AS prediction, ['negative', 'positive'][prediction + 1] AS sentiment,
       greatest(p, 1 - p) AS confidence
FROM (SELECT score_id, if(NOT isnan(probability) AND probability BETWEEN 0 AND 1, probability, NULL) AS p
      FROM model_scores)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, both as counts and normalized by true class."""
    return classification.confusion_matrix(
        _confusion_counts(spark, data_dir), RUN_AND_SPLIT
    )


CONFUSION_MATRIX_SQL = f"""
WITH {VALID_SCORES_CTE}, {_CONFUSION_COUNTS_CTE}
SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY run_id, split, label), 0) AS share
FROM (SELECT run_id, split, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
             unnest([tn, fp, fn, tp]) AS n_rows FROM counts)"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and specificity at the default threshold."""
    metrics = classification.with_ratio_metrics(_confusion_counts(spark, data_dir))
    return metrics.select(*RUN_AND_SPLIT, "n_rows", *classification.RATIO_METRICS)


BINARY_METRICS_SQL = f"WITH {VALID_SCORES_CTE}, {_CONFUSION_COUNTS_CTE} SELECT run_id, split, tp + fp + fn + tn AS n_rows, {RATIO_METRIC_EXPRS} FROM counts"


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""
    return classification.classification_report(
        _confusion_counts(spark, data_dir), RUN_AND_SPLIT
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH {VALID_SCORES_CTE}, {_CONFUSION_COUNTS_CTE}, classes AS (
    SELECT run_id, split, entry, {sql.safe_divide("hits", "guesses")} AS precision, {sql.safe_divide("hits", "support")} AS recall,
           {sql.safe_divide("2 * hits", "guesses + support")} AS f1_score, support
    FROM (SELECT *, unnest(['Negative', 'Positive']) AS entry, unnest([tn, tp]) AS hits,
                 unnest([tn + fn, tp + fp]) AS guesses, unnest([tn + fp, tp + fn]) AS support FROM counts))
SELECT * FROM classes
UNION ALL
SELECT run_id, split, 'accuracy', NULL, NULL, (tp + tn) / (tp + fp + fn + tn), tp + fp + fn + tn FROM counts
UNION ALL
SELECT run_id, split, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY run_id, split
UNION ALL
SELECT run_id, split, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY run_id, split"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve."""
    return curves.roc_curve(_operating_points(spark, data_dir), RUN_AND_SPLIT)


ROC_CURVE_SQL = f"""
WITH {VALID_SCORES_CTE}, {_OPERATING_POINTS_CTE}, kept AS (
    SELECT run_id, split, positives, negatives, tp, fp, threshold FROM points
    WINDOW down AS (PARTITION BY run_id, split ORDER BY threshold DESC)
    QUALIFY row_number() OVER down = 1 OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER down
    UNION ALL SELECT DISTINCT run_id, split, positives, negatives, 0, 0, NULL FROM points)
SELECT run_id, split, tp, fp, threshold, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr FROM kept"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    auc_df = curves.roc_auc(_load_valid_scores(spark, data_dir), RUN_AND_SPLIT)
    return auc_df.select(*RUN_AND_SPLIT, "positives", "negatives", "roc_auc")


ROC_AUC_SQL = f"""
WITH {VALID_SCORES_CTE} SELECT run_id, split, positives, negatives, roc_auc FROM {_auc_sql("usable", "run_id, split")}"""


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ROC point that maximizes Youden's J (TPR - FPR)."""
    return curves.youden_point(_operating_points(spark, data_dir), RUN_AND_SPLIT)


YOUDEN_THRESHOLD_SQL = f"""
WITH {VALID_SCORES_CTE}, {_OPERATING_POINTS_CTE}, candidates AS (
    SELECT run_id, split, positives, negatives, tp, fp, threshold FROM points
    UNION ALL SELECT DISTINCT run_id, split, positives, negatives, 0, 0, NULL FROM points)
SELECT run_id, split, threshold, if(positives * negatives > 0, tp / positives, NULL) AS tpr,
       if(positives * negatives > 0, fp / negatives, NULL) AS fpr, tpr - fpr AS j
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY run_id, split ORDER BY tp * negatives - fp * positives DESC, threshold DESC NULLS FIRST) = 1"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve and its baseline."""
    return curves.pr_curve(_operating_points(spark, data_dir), RUN_AND_SPLIT)


PR_CURVE_SQL = f"""
WITH {VALID_SCORES_CTE}, {_OPERATING_POINTS_CTE}
SELECT run_id, split, tp, fp, threshold, tp / (tp + fp) AS precision, tp / nullif(positives, 0) AS recall,
       positives / (positives + negatives) AS baseline
FROM points
UNION ALL SELECT DISTINCT run_id, split, 0, 0, NULL, 1, 0, positives / (positives + negatives) FROM points"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the step-wise area under the precision-recall curve."""
    summary = curves.curve_summary(_operating_points(spark, data_dir), RUN_AND_SPLIT)
    return summary.select(*RUN_AND_SPLIT, "positives", "pr_auc")


AVERAGE_PRECISION_SQL = f"""
WITH {VALID_SCORES_CTE} SELECT run_id, split, positives, pr_auc FROM {_auc_sql("usable", "run_id, split")}"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the precision-recall point that maximizes F1."""
    return curves.best_f1_point(_operating_points(spark, data_dir), RUN_AND_SPLIT)


BEST_F1_THRESHOLD_SQL = f"""
WITH {VALID_SCORES_CTE}, {_OPERATING_POINTS_CTE}, candidates AS (
    SELECT run_id, split, if(positives > 0, threshold, NULL) AS threshold,
           if(positives > 0, tp / (tp + fp), NULL) AS precision, tp / nullif(positives, 0) AS recall FROM points)
SELECT *, 2 * (precision * recall) / (precision + recall + 1e-8) AS f1_score FROM candidates
QUALIFY row_number() OVER (PARTITION BY run_id, split ORDER BY f1_score DESC, threshold) = 1"""


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the best threshold for each of F1, accuracy and Youden's J."""
    counts = thresholds.grid_counts(_load_valid_scores(spark, data_dir), RUN_AND_SPLIT)
    return thresholds.best_thresholds(counts, RUN_AND_SPLIT)


THRESHOLD_SEARCH_SQL = (
    f"WITH {VALID_SCORES_CTE}, {_GRID_SEARCH_CTE} SELECT * FROM searched"
)


def tuned_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test metrics at its validation-tuned threshold, plus F1 at the default threshold."""
    return thresholds.tune_on_validation(
        _load_valid_scores(spark, data_dir), ["run_id"]
    )


TUNED_THRESHOLD_METRICS_SQL = f"""
WITH {VALID_SCORES_CTE}, {_CONFUSION_COUNTS_CTE}, {_GRID_SEARCH_CTE}, tuned AS (
    SELECT run_id, threshold, score AS val_f1, {CONFUSION_COUNT_EXPRS} FROM (
        SELECT run_id, threshold, score, label, (probability >= threshold)::INT AS prediction
        FROM (FROM usable WHERE split = 'test')
        JOIN (FROM searched WHERE split = 'val' AND metric = 'f1') USING (run_id))
    GROUP BY ALL)
SELECT run_id, threshold, val_f1, {RATIO_METRIC_EXPRS}, default_f1 FROM tuned
JOIN (SELECT run_id, {sql.safe_divide("2 * tp", "2 * tp + fp + fn")} AS default_f1 FROM counts WHERE split = 'test')
USING (run_id)"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing mean probability with the observed positive rate in ten bins."""
    return reliability.calibration(_load_valid_scores(spark, data_dir), RUN_AND_SPLIT)


SCORE_CALIBRATION_SQL = f"""
WITH {VALID_SCORES_CTE}, bins AS (
    SELECT run_id, split, least(floor(probability * 10), 9)::INT AS bin, count(*) AS n_rows,
           avg(probability) AS mean_probability, avg(label) AS positive_share
    FROM usable GROUP BY ALL),
losses AS (
    SELECT run_id, split, avg(-label * ln(p) - (1 - label) * ln(1 - p)) AS loss
    FROM (SELECT *, least(greatest(probability, 1e-7), 0.9999999e0) AS p FROM usable) GROUP BY ALL)
SELECT bins.*,
       sum(abs(mean_probability - positive_share) * n_rows) OVER run / sum(n_rows) OVER run AS calibration_error, loss
FROM bins JOIN losses USING (run_id, split) WINDOW run AS (PARTITION BY run_id, split)"""


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's runs pairwise on shared reviews, using McNemar's test for significance."""
    return reliability.paired_comparison(
        _load_valid_scores(spark, data_dir),
        read_table(spark, data_dir, "training_runs"),
    )


PAIRED_RUN_COMPARISON_SQL = f"""
WITH {VALID_SCORES_CTE}, latest AS (
    SELECT experiment_id, run_id, split, review_id, label = prediction AS ok
    FROM usable JOIN training_runs USING (run_id)
    QUALIFY score_id = max(score_id) OVER (PARTITION BY run_id, split, review_id))
SELECT a.run_id AS run_a, b.run_id AS run_b, split, experiment_id, count(*) AS n_shared,
       count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right, count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       (only_a_right - only_b_right) / n_shared AS accuracy_gap,
       {sql.safe_divide("pow(only_a_right - only_b_right, 2)", "only_a_right + only_b_right")} AS chi_square,
       CASE WHEN chi_square > 3.841e0 THEN if(only_a_right > only_b_right, run_a, run_b) END AS better_run
FROM latest a JOIN latest b USING (experiment_id, split, review_id) WHERE a.run_id < b.run_id
GROUP BY a.run_id, b.run_id, split, experiment_id"""


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten misclassified rows with class names, confidence and a review preview."""
    corpus = read_table(spark, data_dir, "reviews")
    return errors.first_errors(
        _load_valid_scores(spark, data_dir), RUN_AND_SPLIT, "score_id", corpus
    )


MISCLASSIFIED_ROWS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT score_id, run_id, split, review_id, if(label = 1, 'Positive', 'Negative') AS true_label,
       if(prediction = 1, 'Positive', 'Negative') AS predicted_label,
       greatest(probability, 1 - probability) AS confidence, {sql.preview("review", 200)} AS preview
FROM usable LEFT JOIN reviews USING (review_id) WHERE label <> prediction
QUALIFY row_number() OVER (PARTITION BY run_id, split ORDER BY score_id) <= 10"""


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false positives, false negatives and invalid rows, and compute the error rate."""
    return classification.error_summary(
        read_table(spark, data_dir, "model_scores"), RUN_AND_SPLIT
    )


ERROR_SUMMARY_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT run_id, split, count(prediction) AS n_rows, count(*) - n_rows AS n_unusable,
       count(*) FILTER (prediction <> label) AS n_errors, count(*) FILTER (prediction > label) AS false_positives,
       count(*) FILTER (prediction < label) AS false_negatives, n_errors / nullif(n_rows, 0) AS error_rate
FROM model_scores LEFT JOIN (SELECT score_id, prediction FROM usable) USING (score_id) GROUP BY run_id, split"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of probabilities per true class, using 50 equal-width bins."""
    return ScoreDistributions(
        _load_valid_scores(spark, data_dir), RUN_AND_SPLIT
    ).histogram()


_SCORE_SERIES_CTE = f"{VALID_SCORES_CTE}, scores AS (SELECT struct_pack(run_id, split, label) AS series, probability AS value FROM usable)"

SCORE_HISTOGRAM_SQL = f"""
WITH {_SCORE_SERIES_CTE} SELECT series.*, bin, bin_start, bin_end, n AS n_rows FROM {sql.histogram("scores")}"""


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the probabilities per true class."""
    return ScoreDistributions(
        _load_valid_scores(spark, data_dir), RUN_AND_SPLIT
    ).density()


SCORE_DENSITY_SQL = f"""
WITH {_SCORE_SERIES_CTE} SELECT series.*, point, x, density, bandwidth FROM {sql.density("scores", points=200, overhang=3)}"""


def errors_by_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error rates for truncated and untruncated reviews at the default length limit."""
    corpus = read_table(spark, data_dir, "reviews")
    return errors.errors_by_truncation(
        _load_valid_scores(spark, data_dir), RUN_AND_SPLIT, corpus
    )


ERRORS_BY_TRUNCATION_SQL = f"""
WITH {VALID_SCORES_CTE}, {sql.REVIEW_WORDS_CTE}
SELECT run_id, split, n_words > 200 AS is_truncated, count(*) AS n_rows,
       count(*) FILTER (label <> prediction) AS n_errors, n_errors / n_rows AS error_rate, avg(n_words) AS mean_words
FROM usable JOIN (SELECT id AS review_id, len(words) AS n_words FROM review_words) USING (review_id)
GROUP BY run_id, split, is_truncated"""


def metrics_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per film to identify where a model underperforms."""
    corpus = read_table(spark, data_dir, "reviews")
    return errors.metrics_by_attribute(
        _load_valid_scores(spark, data_dir), RUN_AND_SPLIT, corpus, "film_id"
    )


METRICS_BY_FILM_SQL = f"""
WITH {VALID_SCORES_CTE}, with_films AS (SELECT usable.*, film_id FROM usable LEFT JOIN reviews USING (review_id))
SELECT run_id, split, film_id, positives + negatives AS n_rows, {RATIO_METRIC_EXPRS}, roc_auc
FROM {_auc_sql("with_films", "run_id, split, film_id")}"""


def hardest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 reviews misclassified by the most runs. These are often mislabelled."""
    return errors.most_misclassified_texts(
        _load_valid_scores(spark, data_dir), read_table(spark, data_dir, "reviews")
    )


HARDEST_REVIEWS_SQL = f"""
WITH {VALID_SCORES_CTE}, per_review AS (
    SELECT review_id, count(DISTINCT run_id) FILTER (label <> prediction) AS wrong_runs,
           count(DISTINCT run_id) AS scored_runs
    FROM usable GROUP BY review_id)
SELECT review_id, row_number() OVER (ORDER BY wrong_runs DESC, scored_runs, review_id)::INT AS place, wrong_runs,
       scored_runs, sentiment, {sql.preview("review", 200)} AS preview
FROM per_review JOIN reviews USING (review_id) WHERE wrong_runs > 0 QUALIFY place <= 100"""
