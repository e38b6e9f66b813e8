"""Queries over the run records, epoch logs and saved metrics of past training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.operators import history, runs
from tonemill.operators.classification import METRICS, usable
from tonemill.operators.curves import all_metrics, operating_points
from tonemill.plans import results
from tonemill.plans.evaluate import RUN_AND_SPLIT
from tonemill.queries.evaluation import RUN_METRICS_CTE
from tonemill.session import checkpoint, new_temp_path
from tonemill.sources.tables import read_table

EPOCHS_CTE = """epochs AS (
    SELECT run_id, epoch, if(isfinite(loss), loss, NULL) AS loss, if(isfinite(accuracy), accuracy, NULL) AS accuracy,
           if(isfinite(val_loss), val_loss, NULL) AS val_loss,
           if(isfinite(val_accuracy), val_accuracy, NULL) AS val_accuracy, if(isfinite(lr), lr, NULL) AS lr
    FROM epoch_logs QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY entry_id DESC) = 1),
best AS (
    SELECT run_id, first(epoch ORDER BY val_loss, epoch) FILTER (val_loss IS NOT NULL) AS best_epoch
    FROM epochs GROUP BY run_id)"""

_SUMMARIES_CTE = f"""{EPOCHS_CTE}, summaries AS (
    SELECT run_id, model_type, count(*)::INT AS total_epochs, last(loss ORDER BY epoch) AS final_train_loss,
           last(accuracy ORDER BY epoch) AS final_train_accuracy, min(loss) AS min_train_loss,
           max(accuracy) AS max_train_accuracy, last(val_loss ORDER BY epoch) AS final_val_loss,
           last(val_accuracy ORDER BY epoch) AS final_val_accuracy, min(val_loss) AS min_val_loss,
           max(val_accuracy) AS max_val_accuracy, best_epoch, training_time_seconds,
           training_time_seconds / 60 AS training_time_minutes
    FROM epochs JOIN best USING (run_id) LEFT JOIN training_runs USING (run_id) GROUP BY ALL)"""


def _json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


def _json_number(name: str, json_types: str = "'BIGINT', 'UBIGINT', 'DOUBLE'") -> str:
    return f"if(json_type(document, '{name}') IN ({json_types}), TRY_CAST(document ->> '{name}' AS DOUBLE), NULL)"


def _setting_sql(name: str) -> str:
    if name in runs.COUNT_SETTINGS:
        value_expr = _json_number(name, "'BIGINT', 'UBIGINT'")
        validated_expr = (
            f"if({value_expr} BETWEEN 1 AND 2147483647, {value_expr}, NULL)::INT"
        )
    else:
        validated_expr = f"if({_json_number(name)} > 0 AND {_json_number(name)} < 1, {_json_number(name)}, NULL)"
    return f"if(NOT json_exists(document, '{name}'), {runs.DEFAULT_SETTINGS[name]}, {validated_expr}) AS {name}"


_RECORDS_CTE = f"""records AS (
    SELECT *, model_type IN {runs.LOGGED_MODEL_TYPES} AND list_count([{", ".join(runs.RUN_SETTINGS)}]) = 7 AS is_valid
    FROM (SELECT run_id, model_type, {", ".join(map(_setting_sql, runs.RUN_SETTINGS))},
                 try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS started_at,
                 try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS ended_at
          FROM (SELECT *, {_json_object("coalesce(config, '{}')")} AS document FROM training_runs)))"""

_SAVED_METRIC_EXPRS = ", ".join(
    f"if(isfinite({_json_number(m)}), {_json_number(m)}, NULL) AS {m}" for m in METRICS
)

_CURRENT_METRICS_CTE = f"""current_metrics AS (
    SELECT run_id, save_id, {_SAVED_METRIC_EXPRS}
    FROM (SELECT *, {_json_object("metrics_json")} AS document FROM metric_files) WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY save_id DESC) = 1)"""

_RUN_COMPARISON_CTE = f"""{_CURRENT_METRICS_CTE}, compared AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY f1_score DESC, run_id) = 1 AS is_best
    FROM (SELECT run_id, experiment_id, model_type,
                 {", ".join(f"coalesce({m}, 0) AS {m}" for m in runs.COMPARED_METRICS)}
          FROM training_runs JOIN current_metrics USING (run_id)))"""


def _epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.deduplicate_epochs(read_table(spark, data_dir, "epoch_logs"))


def _compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics_df = runs.latest_metrics(
        runs.parse_metric_saves(read_table(spark, data_dir, "metric_files"))
    )
    return runs.compare_runs(read_table(spark, data_dir, "training_runs"), metrics_df)


def load_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run records with typed settings and timestamps, and write a report of invalid runs with reasons."""
    return results.load_run_records(
        read_table(spark, data_dir, "training_runs"),
        new_temp_path(spark, "run-records"),
    )


RUN_RECORDS_SQL = f"WITH {_RECORDS_CTE} SELECT * FROM records"


def merge_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's latest parseable metrics into a table and return it. Malformed files are quarantined."""
    return results.merge_metric_saves(
        read_table(spark, data_dir, "metric_files"), new_temp_path(spark, "metrics")
    )


CURRENT_METRICS_SQL = f"WITH {_CURRENT_METRICS_CTE} SELECT * FROM current_metrics"


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss and accuracy per epoch, with each run's best epoch and best validation accuracy."""
    return history.learning_curves(_epochs(spark, data_dir))


LEARNING_CURVES_SQL = f"""
WITH {EPOCHS_CTE}
SELECT epochs.* EXCLUDE (lr), epoch IS NOT DISTINCT FROM best_epoch AS is_best_epoch,
       max(val_accuracy) OVER (PARTITION BY run_id) AS best_val_accuracy
FROM epochs JOIN best USING (run_id)"""


def epoch_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generalization gap, learning rate and change in validation accuracy per epoch."""
    return history.epoch_diagnostics(_epochs(spark, data_dir))


EPOCH_DIAGNOSTICS_SQL = f"""
WITH {EPOCHS_CTE}
SELECT run_id, epoch, val_loss - loss AS loss_gap, loss_gap > 0 AS is_overfit, lr,
       val_accuracy - lag(val_accuracy, 1, 0) OVER (PARTITION BY run_id ORDER BY epoch) AS val_accuracy_change
FROM epochs"""


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's epoch count, final and best metrics, best epoch and duration."""
    return history.training_summary(
        _epochs(spark, data_dir), read_table(spark, data_dir, "training_runs")
    )


TRAINING_SUMMARY_SQL = f"WITH {_SUMMARIES_CTE} SELECT * FROM summaries"


def stopping_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping per run and return the stop, restored and checkpoint epochs and wasted epoch count."""
    return history.stopping_decisions(_epochs(spark, data_dir))


STOPPING_DECISIONS_SQL = f"""
WITH RECURSIVE {EPOCHS_CTE}, steps AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step,
           count(*) OVER (PARTITION BY run_id) AS n_steps
    FROM epochs JOIN best USING (run_id) WHERE best_epoch IS NOT NULL),
walk AS (
    SELECT DISTINCT run_id, 0::BIGINT AS step, 'inf'::DOUBLE AS lowest, 0 AS stalled,
           'inf'::DOUBLE AS rate_best, 0 AS waited
    FROM steps
    UNION ALL
    SELECT steps.run_id, steps.step, least(lowest, val_loss), if(val_loss < lowest, 0, stalled + 1),
           if(val_loss < rate_best - 1e-4, val_loss, rate_best),
           if(val_loss < rate_best - 1e-4, 0, if(waited = 3, 1, waited + 1))
    FROM walk JOIN steps ON steps.run_id = walk.run_id AND steps.step = walk.step + 1 WHERE stalled < 5)
SELECT run_id, max(epoch) FILTER (stalled = 5) AS stop_epoch, (max(n_steps) - count(*))::INT AS wasted_epochs,
       first(epoch ORDER BY val_loss, epoch) FILTER (val_loss IS NOT NULL) AS restored_epoch,
       first(epoch ORDER BY val_accuracy DESC, epoch) FILTER (val_accuracy IS NOT NULL) AS checkpoint_epoch,
       coalesce(list(epoch ORDER BY epoch) FILTER (waited = 3), []) AS halving_epochs,
       greatest(1e-3 / pow(2, len(halving_epochs)), 1e-6) AS final_lr
FROM walk JOIN steps USING (run_id, step) GROUP BY run_id"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the runs of each experiment on five saved metrics and flag the run with the best F1."""
    return _compare_runs(spark, data_dir).drop("training_time_seconds", "has_rivals")


COMPARE_MODELS_SQL = f"WITH {_RUN_COMPARISON_CTE} SELECT * FROM compared"


def model_type_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wins, F1 and training cost by model type across all experiments."""
    return runs.leaderboard(
        _compare_runs(spark, data_dir), history.best_epochs(_epochs(spark, data_dir))
    )


MODEL_TYPE_LEADERBOARD_SQL = f"""
WITH {_RUN_COMPARISON_CTE}, {EPOCHS_CTE}
SELECT model_type, count(*) AS n_runs, count(*) FILTER (entrants > 1) AS n_contests,
       count(*) FILTER (entrants > 1 AND is_best) AS n_wins, avg(f1_score) AS mean_f1, max(f1_score) AS max_f1,
       median(training_time_seconds) FILTER (isfinite(training_time_seconds)) AS median_seconds,
       avg(best_epoch) AS mean_best_epoch
FROM (SELECT *, count(*) OVER (PARTITION BY experiment_id) AS entrants FROM compared)
JOIN training_runs USING (run_id, model_type) LEFT JOIN best USING (run_id) GROUP BY model_type"""


def results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each valid run's settings, test metrics and training summary as JSON, and read them back."""
    runs_df = read_table(spark, data_dir, "training_runs")
    test_scores_df = usable(read_table(spark, data_dir, "model_scores")).filter(
        col("split") == "test"
    )
    path = new_temp_path(spark, "results")
    results.save_results(
        checkpoint(runs.typed_records(runs_df)).filter("is_valid"),
        lambda: all_metrics(
            operating_points(test_scores_df, RUN_AND_SPLIT), RUN_AND_SPLIT
        ),
        history.training_summary(_epochs(spark, data_dir), runs_df),
        path,
    )
    return results.read_result_fields(spark, path)


RESULT_FIELDS_SQL = f"WITH {_RECORDS_CTE}, {_SUMMARIES_CTE}, {RUN_METRICS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT run_id, '{document}' AS document, field, model_type, value::DOUBLE AS value
    FROM ({fields_query}) UNPIVOT (value FOR field IN (COLUMNS(* EXCLUDE (run_id))))
    JOIN records USING (run_id) WHERE is_valid"""
    for document, fields_query in {
        "config": f"SELECT run_id, {', '.join(runs.RUN_SETTINGS)} FROM records",
        "metrics": f"SELECT run_id, {', '.join(METRICS)} FROM run_metrics WHERE split = 'test'",
        "training_summary": "SELECT * EXCLUDE (model_type) FROM summaries",
    }.items()
)
