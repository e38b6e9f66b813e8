"""Tests for streaming jobs with out-of-order micro-batches, restarts between batches, and batch replay."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, count, count_if

from tests import awkward, brute_force
from tests.support import (
    append_parquet_file,
    assert_tables_equal,
    read_rows,
    collect_sorted_rows,
    run_sql,
)
from tonemill.config import Training
from tonemill.models.feature_models import FeatureModel
from tonemill.models.shapes import ModelShape
from tonemill.models.text_model import TextModel
from tonemill.models.word_vectors import WordVectors
from tonemill.operators import token_vectors
from tonemill.operators.vocabulary import Vocabulary
from tonemill.plans.train import fit_baseline
from tonemill.queries import prediction, preparation, streams
from tonemill.sources.tables import read_table, stream_table, table_path
from tonemill.streaming.corpus import LiveCorpus
from tonemill.streaming.monitors import RunningMetrics, TrainingMonitor
from tonemill.streaming.texts import DailySequenceStats, FilmSentiment, LivePredictions


def delete_last_commit(job_dir):
    """Simulate a crash after a batch's output is written but before it is committed to the checkpoint."""
    for commits_dir in job_dir.glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def feed_micro_batches(job, source_dir, table_name, tmp_path):
    table = pq.read_table(table_path(source_dir, table_name))
    for batch_index, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(table.num_rows), 2)
    ):
        if batch_index:
            delete_last_commit(tmp_path / "job")
        append_parquet_file(tmp_path, table_name, table.take(row_indices))
        if batch_index and table_name in ("incoming_texts", "epoch_logs"):
            append_parquet_file(tmp_path, table_name, table.slice(0, 20))
        result = job.catch_up(stream_table(job.spark, str(tmp_path), table_name))
    return result


def test_running_metrics(spark, small_dir, tmp_path):
    job = RunningMetrics(spark, f"{tmp_path}/job", compact_every=2)
    result = feed_micro_batches(job, small_dir, "model_scores", tmp_path)
    assert_tables_equal(result, run_sql(streams.RUNNING_METRICS_SQL, small_dir))


def test_training_monitor(spark, small_dir, tmp_path):
    job = TrainingMonitor(spark, f"{tmp_path}/job", compact_every=1)
    result = feed_micro_batches(job, small_dir, "epoch_logs", tmp_path)
    assert_tables_equal(result, run_sql(streams.RUN_STATES_SQL, small_dir))


def test_epoch_update_recomputes_best_epoch_without_restart(spark, tmp_path):
    append_parquet_file(
        tmp_path, "epoch_logs", [(1, 7, 1, 0.5, 0.5, 0.1), (2, 7, 2, 0.5, 0.5, 0.3)]
    )
    monitor = TrainingMonitor(spark, str(tmp_path / "job"))
    (query,) = monitor.start(
        stream_table(spark, str(tmp_path), "epoch_logs"), interval="0 seconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(monitor.table(), "best_epoch", "stalled_epochs") == [
            (1, 1)
        ]
        append_parquet_file(
            tmp_path / "staging",
            "epoch_logs",
            [(3, 7, 1, 0.5, 0.5, 0.9), (0, 7, 2, 0.5, 0.5, 1.5)],
        )
        staged_file = tmp_path / "staging/epoch_logs.parquet/part-0.parquet"
        (tmp_path / "epoch_logs.parquet/late.parquet").hardlink_to(staged_file)
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(monitor.table(), "best_epoch", "stalled_epochs") == [
            (2, 0)
        ]
    finally:
        query.stop()


def test_predictions_are_written_exactly_once(spark, small_dir, tmp_path):
    model = fit_baseline(read_table(spark, small_dir, "reviews"))
    result = feed_micro_batches(
        LivePredictions(spark, f"{tmp_path}/job", model),
        small_dir,
        "incoming_texts",
        tmp_path,
    )
    assert_tables_equal(result, run_sql(prediction.PREDICTIONS_SQL, small_dir))


def test_film_aggregates_match_batch_scoring(spark, small_dir, tmp_path):
    model = prediction.load_saved_network(spark, small_dir)
    result = feed_micro_batches(
        FilmSentiment(spark, f"{tmp_path}/job", model),
        small_dir,
        "incoming_texts",
        tmp_path,
    )
    films = (
        read_table(spark, small_dir, "incoming_texts")
        .select("text_id", "film_id")
        .distinct()
    )
    n_positive = count_if(col("sentiment") == "positive")
    aggregates = [count("*"), n_positive, n_positive / count("*"), avg("probability")]
    expected = (
        prediction.score_external_model(spark, small_dir)
        .join(films, "text_id")
        .groupBy("film_id")
        .agg(*aggregates)
    )
    assert_tables_equal(result, expected.toDF(*result.columns))
    assert_tables_equal(streams.stream_film_sentiment(spark, small_dir), result)


@pytest.mark.parametrize("job", [LivePredictions, FilmSentiment])
def test_results_match_when_vectors_exceed_worker_size_limit(
    spark, small_dir, tmp_path, monkeypatch, job
):
    tables = (
        read_table(spark, small_dir, name)
        for name in ("saved_vocabulary", "token_vectors")
    )
    vectors = WordVectors.from_tables(*tables)
    classifier = FeatureModel.untrained(
        ModelShape.of("sequence"), vectors.tokens.n_ids, Training(), vectors
    )
    model = TextModel(classifier, vectors.vocabulary)
    expected = job(spark, f"{tmp_path}/at_once", model).catch_up(
        stream_table(spark, small_dir, "incoming_texts")
    )
    monkeypatch.setattr(token_vectors, "MAX_MODEL_VALUES", 100)
    assert not model.scores_streams
    result = feed_micro_batches(
        job(spark, f"{tmp_path}/job", model), small_dir, "incoming_texts", tmp_path
    )
    assert_tables_equal(result, expected)


@pytest.mark.parametrize("limit", [100_000, 1], ids=["broadcast", "join"])
def test_daily_totals_and_sequences(spark, small_dir, tmp_path, limit):
    vocabulary = Vocabulary(max_broadcast_words=limit).with_entries(
        read_table(spark, small_dir, "saved_vocabulary")
    )
    job = DailySequenceStats(spark, str(tmp_path / "job"), vocabulary)
    result = feed_micro_batches(job, small_dir, "incoming_texts", tmp_path)
    assert_tables_equal(result, run_sql(streams.DAILY_SEQUENCE_STATS_SQL, small_dir))
    assert_tables_equal(
        job.sequences().drop("sent_day"),
        run_sql(preparation.ENCODE_NEW_TEXTS_SQL, small_dir),
    )


def test_keeps_latest_accepted_upload_per_file_name(spark, tmp_path):
    # Synthetic uploads: one arrives out of order, one is truncated, and one has only a header.
    batches = [
        [
            (5, "a", "new,positive\n"),
            (2, "b", "kept,positive\nkept,positive\n"),
            (3, "c", "gone,negative\n"),
        ],
        [
            (1, "a", "old,negative\nold,negative\n"),
            (6, "b", '"cut'),
            (7, "c", ""),
            (8, "d", "x,y,z\nlast,"),
        ],
    ]
    job = LiveCorpus(spark, str(tmp_path / "job"), compact_every=2)
    for batch in batches:
        delete_last_commit(tmp_path / "job")
        uploads = [
            (file_id, name, awkward.NOON, "review,sentiment\n" + text)
            for file_id, name, text in batch
        ]
        append_parquet_file(tmp_path, "review_files", uploads)
        result = job.catch_up(stream_table(spark, str(tmp_path), "review_files"))
    assert collect_sorted_rows(result) == [
        ("a", 1, 5, "new", "positive"),
        ("b", 1, 2, "kept", "positive"),
        ("b", 2, 2, "kept", "positive"),
        ("d", 2, 8, "last", None),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "file_id", "record_no") == [
        (6, 0),
        (8, 1),
    ]


def test_sample_upload_ingestion_matches_brute_force(spark, medium_dir):
    latest_records = {}
    for upload in sorted(
        read_rows(medium_dir, "review_files"), key=lambda row: row["file_id"]
    ):
        records = brute_force.parse_valid_reviews(upload["csv_text"])
        if records is not None:
            latest_records[upload["file_name"]] = [
                (record_no, upload["file_id"], *values)
                for record_no, *values in records
            ]
    expected = [
        (name, *record)
        for name in sorted(latest_records)
        for record in latest_records[name]
    ]
    assert collect_sorted_rows(streams.stream_ingest_csv(spark, medium_dir)) == expected
