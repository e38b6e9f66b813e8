"""End-to-end tests for the training queries and CLI on the smallest sample dataset."""

import pyarrow as pa
import pytest
from pytest import approx

from tests import brute_force
from tests.support import append_parquet_file, read_rows, collect_sorted_rows
from tonemill.cli import main
from tonemill.config import Cleaning
from tonemill.plans.ingest import load_corpus
from tonemill.plans.predict import prediction_table
from tonemill.plans.prepare import Dataset
from tonemill.queries import training
from tonemill.sources.tables import read_table, table_path
from tonemill.sources.versions import read_published
from tonemill.streaming.monitors import RunningMetrics


def test_score_command_accepts_model_artifact_paths(spark, small_dir, tmp_path):
    tables = {
        "weights": "network_weights",
        "vectors": "token_vectors",
        "vocabulary": "saved_vocabulary",
    }
    options = [
        f"--{flag}={table_path(small_dir, name)}" for flag, name in tables.items()
    ]
    main(
        [
            "score",
            "--out",
            str(tmp_path),
            "--texts",
            table_path(small_dir, "incoming_texts"),
            *options,
        ]
    )
    n_texts = len({row["text_id"] for row in read_rows(small_dir, "incoming_texts")})
    assert prediction_table(spark, str(tmp_path)).read().count() == n_texts


def test_ingested_files_can_be_prepared_and_exported(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "review,sentiment\n" + "fine,positive\ndull,negative\n" * 5
    )
    (tmp_path / "in/b.csv").write_text("no header here")
    main(["ingest", "--data", f"{tmp_path}/in", "--out", f"{tmp_path}/corpus"])
    main(
        [
            "prepare",
            "--data",
            f"{tmp_path}/corpus",
            "--out",
            f"{tmp_path}/dataset",
            "--stem",
            "--no-remove-html",
        ]
    )
    dataset = Dataset.load(spark, f"{tmp_path}/dataset")
    assert dataset.sizes == {"train": 7, "val": 1, "test": 2}
    assert dataset.vocabulary.cleaning == Cleaning(remove_html=False, stem=True)
    main(["export", "--data", f"{tmp_path}/corpus", "--out", f"{tmp_path}/export"])
    assert load_corpus(spark, f"{tmp_path}/export").count() == 10


def test_cli_batch_and_streaming_metrics_match(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "binary_metrics",
            "--data-dir",
            small_dir,
            "--out",
            f"{tmp_path}/batch",
        ]
    )
    main(["follow", "metrics", "--data-dir", small_dir, "--out", f"{tmp_path}/live"])
    batch_df = read_published(spark, f"{tmp_path}/batch", "binary_metrics").drop(
        "n_rows"
    )
    assert collect_sorted_rows(
        RunningMetrics(spark, f"{tmp_path}/live").table(), *batch_df.columns
    ) == collect_sorted_rows(batch_df)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["train", "--data", "reviews.csv", "--model", "transformer"],
            "invalid choice",
        ),
        (["explore", "--data", "/absent/reviews.csv"], "Cannot find the corpus"),
        (["ingest"], "--data"),
        (
            [
                "train",
                "--data",
                "reviews.csv",
                "--model",
                "ngram",
                "--hidden-units",
                "8",
            ],
            "has hidden_units",
        ),
    ],
)
def test_cli_reports_invalid_arguments(spark, tmp_path, capsys, arguments, message):
    with pytest.raises(SystemExit):
        main([*arguments, "--out", str(tmp_path)])
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    "query",
    [
        training.ngram_classifier,
        training.sequence_classifier,
        training.ensemble_classifier,
    ],
)
def test_classifiers_score_all_reviews_with_equal_scores_for_duplicates(
    spark, small_dir, query
):
    texts = {
        row["review_id"]: tuple(brute_force.clean_words(row["review"]))
        for row in read_rows(small_dir, "reviews")
    }
    rows = query(spark, small_dir).collect()
    assert sorted(row.review_id for row in rows) == sorted(texts)
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability >= 0.5)
        for row in rows
    )
    assert len({(texts[row.review_id], row.probability) for row in rows}) == len(
        set(texts.values())
    )


def test_train_and_evaluate_returns_one_consistent_row(spark, small_dir):
    (row,) = training.train_and_evaluate(spark, small_dir).collect()
    assert (
        row.tp + row.fp + row.fn + row.tn == row.test_samples == 30
        and row.tp + row.fn == row.test_positives
    )
    assert (row.model_type, row.accuracy) == (
        "logistic_regression",
        (row.tp + row.tn) / 30,
    )


def test_supplied_model_stops_early_after_two_epochs_without_improvement(
    spark, small_dir
):
    rows = sorted(training.train_supplied_model(spark, small_dir).collect())
    no_improvement = [
        any(prev.val_accuracy >= row.val_accuracy for prev in rows[: row.epoch - 1])
        for row in rows
    ]
    assert [row.stop_requested for row in rows] == [
        a and b for a, b in zip([False, *no_improvement], no_improvement)
    ]
    assert rows[-1].stop_requested or len(rows) == 20
    assert [row.saved_val_loss for row in rows] == [approx(rows[-1].val_loss)] * len(
        rows
    )


def test_resumed_training_matches_uninterrupted_history(spark, small_dir):
    history = training.validated_training(spark, small_dir).collect()
    assert [row for row in history if row.is_restored] == [
        min(history, key=lambda row: row.val_loss)
    ]
    assert [row for row in history if row.is_checkpoint] == [
        max(history, key=lambda row: row.val_accuracy)
    ]
    expected = [
        approx((row.epoch, 1 if row.epoch <= 3 else 2, *row[1:5])) for row in history
    ]
    assert collect_sorted_rows(training.resume_training(spark, small_dir)) == expected


def test_model_round_trip_preserves_scores(spark, small_dir):
    rows = training.model_roundtrip(spark, small_dir).collect()
    assert len(rows) == 150 and {
        (row.train_samples, row.val_samples) for row in rows
    } == {(105, 15)}
    assert [row.probability_after for row in rows] == [
        row.probability_before for row in rows
    ]


def test_sweep_selects_by_validation_f1_and_matches_direct_training(spark, small_dir):
    rows = sorted(training.sweep_settings(spark, small_dir).collect())
    lengths = [
        len(brute_force.clean_words(row["review"]))
        for row in read_rows(small_dir, "reviews")
    ]
    assert [row[:5] for row in rows] == [
        (max_words, max_len, 15, 30, sum(n > max_len for n in lengths))
        for max_words in (1_000, 5_000, 10_000)
        for max_len in (100, 200)
    ]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.val_f1)
    ]
    direct_scores = (
        training.train_classifier(spark, small_dir).where("split = 'test'").toPandas()
    )
    assert rows[-1].test_roc_auc == approx(
        brute_force.roc_auc(direct_scores["label"], direct_scores["probability"])
    )


def test_custom_architectures_score_every_review_after_reload(spark, small_dir):
    scores = training.train_model_shapes(spark, small_dir).toArrow().to_pylist()
    architectures = {
        row["model"]: (row["phrase_widths"], row["hidden_units"], row["stretches"])
        for row in scores
    }
    assert architectures == {
        "phrases_3": ([3], None, None),
        "phrases_345": ([3, 4, 5], None, None),
        "hidden_32": (None, 32, 2),
        "hidden_128": (None, 128, 4),
    }
    assert (
        len(scores)
        == 4 * len({(row["review_id"], row["label"], row["split"]) for row in scores})
        == 600
    )
    assert (
        len(
            {
                row["probability"]
                for row in scores
                if row["review_id"] == scores[0]["review_id"]
            }
        )
        == 4
    )


def test_training_with_learned_embeddings_has_no_test_set_leakage(
    spark, small_dir, tmp_path
):
    before = (
        training.train_with_own_embeddings(spark, small_dir)
        .toPandas()
        .sort_values("review_id")
    )
    assert len(before) == 150 and set(before["embedding_dim"]) == {32}
    test_ids = set(before["review_id"][before["split"] == "test"])
    reviews = read_rows(small_dir, "reviews")
    modified_reviews = [
        row | {"review": "something else"} if row["review_id"] in test_ids else row
        for row in reviews
    ]
    append_parquet_file(tmp_path, "reviews", pa.Table.from_pylist(modified_reviews))
    after = (
        training.train_with_own_embeddings(spark, str(tmp_path))
        .toPandas()
        .sort_values("review_id")
    )
    non_test_scores = [
        list(scores["probability"][scores["split"] != "test"])
        for scores in (before, after)
    ]
    assert non_test_scores[1] == approx(non_test_scores[0], abs=1e-9)
