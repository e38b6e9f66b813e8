"""Tests for model quality on the held-out split of the largest review sample."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests import brute_force
from tonemill.config import CorpusColumns, Preparation, Training
from tonemill.models.shapes import LOGISTIC, ModelShape
from tonemill.models.word_vectors import WordVectors
from tonemill.plans.prepare import prepare_dataset
from tonemill.plans.train import fit_classifier, train_model
from tonemill.sources.tables import read_table


@pytest.fixture(scope="module")
def dataset(spark, large_dir, tmp_path_factory):
    vocab_df = read_table(spark, large_dir, "saved_vocabulary")
    vectors_df = read_table(spark, large_dir, "token_vectors")
    reviews_df = read_table(spark, large_dir, "reviews")
    path = str(tmp_path_factory.mktemp("large"))
    return prepare_dataset(
        reviews_df, path, vectors=WordVectors.from_tables(vocab_df, vectors_df)
    )


def compute_test_auc(classifier, dataset):
    scores = (
        classifier.score(dataset.split("test"))
        .select("label", "probability")
        .toPandas()
    )
    return brute_force.roc_auc(scores["label"], scores["probability"])


@pytest.mark.parametrize(
    "model_type", ["naive_bayes", "bag_of_words", "ngram", "sequence", "ensemble"]
)
def test_classifiers_exceed_minimum_auc(dataset, model_type):
    assert compute_test_auc(fit_classifier(dataset, model_type)[0], dataset) > 0.85


def test_epoch_training_exceeds_minimum_accuracy_and_auc(dataset, tmp_path):
    model = train_model(dataset, LOGISTIC, str(tmp_path), Training(epochs=4))
    assert (
        model.record.best_val_accuracy > 0.78
        and compute_test_auc(model.classifier, dataset) > 0.85
    )


def with_random_labels(df):
    return df.withColumn("label", (xxhash64(lit("coin"), "review_id") > 0).cast("int"))


def test_higher_order_ngrams_alone_exceed_minimum_auc(dataset):
    architecture = ModelShape.of("ngram", phrase_widths=[3, 4, 5])
    assert compute_test_auc(fit_classifier(dataset, architecture)[0], dataset) > 0.75


@pytest.mark.parametrize(
    ("columns", "lowest", "highest"),
    [(CorpusColumns(), 0.8, 1), (CorpusColumns(label="label", positive=1), 0.45, 0.55)],
    ids=["true labels", "random labels"],
)
def test_mlp_with_train_split_embeddings_has_expected_auc(
    spark, large_dir, tmp_path, columns, lowest, highest
):
    reviews_df = with_random_labels(read_table(spark, large_dir, "reviews"))
    prepared = prepare_dataset(
        reviews_df, str(tmp_path), Preparation(1_000, 100), columns
    ).with_vectors(Training(32))
    assert (
        lowest
        < compute_test_auc(
            fit_classifier(prepared, ModelShape.of("sequence", hidden_units=32))[0],
            prepared,
        )
        < highest
    )
