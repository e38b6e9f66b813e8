"""Streaming queries, each of which processes all data currently available in its input table."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.models.text_model import TextModel
from tonemill.operators.vocabulary import Vocabulary
from tonemill.plans.train import fit_baseline
from tonemill.queries import sql
from tonemill.queries.evaluation import (
    CONFUSION_COUNT_EXPRS,
    RATIO_METRIC_EXPRS,
    VALID_SCORES_CTE,
)
from tonemill.queries.prediction import load_saved_network
from tonemill.queries.runs import EPOCHS_CTE
from tonemill.session import new_temp_path
from tonemill.sources.tables import read_table, stream_table
from tonemill.streaming.corpus import LiveCorpus
from tonemill.streaming.monitors import RunningMetrics, TrainingMonitor
from tonemill.streaming.texts import DailySequenceStats, FilmSentiment, LivePredictions


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest files into the corpus; a re-uploaded file replaces its previous version."""
    return LiveCorpus(spark, new_temp_path(spark, "live-corpus")).catch_up(
        stream_table(spark, data_dir, "review_files")
    )


def stream_predict_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a baseline model, then use it to score incoming texts."""
    path = new_temp_path(spark, "live-predictions")
    model_path = fit_baseline(read_table(spark, data_dir, "reviews")).save(
        f"{path}/models"
    )
    job = LivePredictions(spark, path, TextModel.load(spark, model_path))
    return job.catch_up(stream_table(spark, data_dir, "incoming_texts"))


def stream_film_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming texts with the saved network and aggregate the predictions per film."""
    job = FilmSentiment(
        spark,
        new_temp_path(spark, "film-sentiment"),
        load_saved_network(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "incoming_texts"))


def stream_daily_sequence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming texts and track sequence length, truncation and out-of-vocabulary rate per day."""
    vocabulary = Vocabulary().with_entries(
        read_table(spark, data_dir, "saved_vocabulary")
    )
    job = DailySequenceStats(spark, new_temp_path(spark, "daily-sequences"), vocabulary)
    return job.catch_up(stream_table(spark, data_dir, "incoming_texts"))


DAILY_SEQUENCE_STATS_SQL = f"""
WITH {sql.NEW_SEQUENCES_CTE}
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS n_texts, avg(n_tokens) AS avg_sequence_length,
       count(*) FILTER (n_tokens > 200) AS truncated_sequences,
       sum(len(list_filter(sequence, lambda i: i = 1))) / nullif(sum(len(list_filter(sequence, lambda i: i > 0))), 0)
           AS oov_share
FROM new_sequences JOIN new_words USING (text_id) GROUP BY sent_day"""


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each run's confusion counts and metrics as scores arrive."""
    job = RunningMetrics(spark, new_temp_path(spark, "running-metrics"))
    return job.catch_up(stream_table(spark, data_dir, "model_scores"))


RUNNING_METRICS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT * EXCLUDE (last_scored_at), {RATIO_METRIC_EXPRS}, last_scored_at
FROM (SELECT run_id, split, {CONFUSION_COUNT_EXPRS}, make_timestamp(epoch_us(max(scored_at))) AS last_scored_at
      FROM usable GROUP BY ALL)"""


def stream_training_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the epoch logs and track each run's best epoch and early stopping status."""
    job = TrainingMonitor(spark, new_temp_path(spark, "training-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "epoch_logs"))


RUN_STATES_SQL = f"""
WITH {EPOCHS_CTE}
SELECT run_id, max(epoch) AS last_epoch, best_epoch, min(val_loss) AS min_val_loss,
       max(val_accuracy) AS max_val_accuracy, sum((epoch > best_epoch)::INT)::INT AS stalled_epochs,
       coalesce(stalled_epochs >= 5, false) AS should_stop
FROM epochs JOIN best USING (run_id) GROUP BY run_id, best_epoch"""
