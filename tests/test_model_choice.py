"""Tests for classification with custom class labels and for model promotion."""

import math

import pytest
from pyspark.sql.functions import lit
from pytest import approx

from tests import brute_force
from tests.support import make_df, read_rows, collect_sorted_rows
from tonemill.config import CorpusColumns
from tonemill.plans.predict import predict
from tonemill.plans.promotion import load_current, promote_best
from tonemill.plans.train import fit_baseline
from tonemill.queries import prediction


def test_promotes_best_model_and_keeps_first_on_tie(spark, tmp_path):
    reviews_df = make_df(
        spark,
        "reviews",
        [(1, 1, "fine", "positive"), (2, 1, "dull", "negative"), (3, 1, "dull", None)],
    )
    inverted_model = fit_baseline(
        reviews_df, columns=CorpusColumns(positive="negative")
    )
    models = {"old": inverted_model, "new": fit_baseline(reviews_df)}
    path = str(tmp_path)
    texts_df = make_df(spark, "text_id long, body string", [(1, "fine")])

    comparison_df = promote_best(models, reviews_df, path)
    assert collect_sorted_rows(
        comparison_df, "model", "tp", "only_right", "is_current"
    ) == [("new", 1, 1, True), ("old", 0, 0, False)]
    assert predict(load_current(spark, path), texts_df).first().sentiment == "positive"
    tied_df = promote_best(models, reviews_df.filter(lit(False)), path)
    assert collect_sorted_rows(tied_df, "model", "test_samples", "is_current") == [
        ("new", 0, False),
        ("old", 0, True),
    ]
    assert predict(load_current(spark, path), texts_df).first().sentiment == "negative"
    with pytest.raises(FileNotFoundError, match="choice of model"):
        load_current(spark, f"{path}/absent")


def test_retrain_and_promote_compares_models_on_latest_uploads(spark, small_dir):
    uploads = sorted(
        read_rows(small_dir, "review_files"), key=lambda row: row["file_id"]
    )
    parsed = [
        (upload["file_name"], brute_force.parse_valid_reviews(upload["csv_text"]))
        for upload in uploads
    ]
    records = sum(
        {name: rows for name, rows in parsed if rows is not None}.values(), []
    )
    retrained, saved = sorted(
        prediction.retrain_and_promote(spark, small_dir).collect()
    )
    for row in (retrained, saved):
        assert (row.test_samples, row.tp + row.fn) == (
            len(records),
            sum(r[2] == "positive" for r in records),
        )
    assert (
        saved.tp + saved.tn - saved.only_right
        == retrained.tp + retrained.tn - retrained.only_right
    )
    assert (
        saved.is_current
        != retrained.is_current
        == (retrained.f1_score > saved.f1_score)
    )
