import random
from dataclasses import astuple, replace
from functools import partial
from itertools import islice
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col, udf, when
from pytest import approx

from tests.support import assert_tables_equal, make_df, make_token_vectors
from tonemill.config import Preparation, Training
from tonemill.models.feature_models import FeatureModel, SuppliedModel
from tonemill.models.features import FeatureSpace
from tonemill.models.records import best_epoch_by_accuracy, best_epoch_by_loss
from tonemill.models.shapes import BUILT_IN_SHAPES, LOGISTIC, ModelShape
from tonemill.models.solvers import Logistic
from tonemill.models.text_model import TextModel
from tonemill.models.word_vectors import WordVectors
from tonemill.operators import token_vectors
from tonemill.operators.vocabulary import Vocabulary
from tonemill.plans import epochs
from tonemill.plans.epochs import CHECKPOINT, EpochTrainer
from tonemill.plans.prepare import prepare_dataset
from tonemill.plans.train import FINAL, fit_classifier, train_model
from tonemill.session import run_concurrently

SMALL_PREPARATION = Preparation(max_words=30, max_len=12)


@pytest.fixture(scope="module")
def corpus(spark):
    """Generate reviews with filler words and one sentiment word that contradicts the label 10% of the time."""
    rng = random.Random(0)
    rows = [(-1, 1, None, "positive"), (-2, 1, "", None)]
    for review_id in range(1_200):
        is_positive = review_id % 2 == 1
        words = rng.choices(
            "the a plot cast scene was very and".split(), k=rng.randrange(9)
        )
        words.insert(
            rng.randint(0, len(words)),
            "superb" if is_positive == (rng.random() < 0.9) else "dreadful",
        )
        rows.append(
            (review_id, 1, " ".join(words), "positive" if is_positive else "negative")
        )
    return make_df(spark, "reviews", rows)


@pytest.fixture(scope="module")
def dataset(corpus, tmp_path_factory):
    return prepare_dataset(
        corpus, str(tmp_path_factory.mktemp("dataset")), SMALL_PREPARATION
    )


def with_flipped_labels(dataset, split):
    flipped = when(col("split") == split, 1 - col("label")).otherwise(col("label"))
    return replace(dataset, rows=dataset.rows.withColumn("label", flipped))


def held_out(classifier, dataset, split="test"):
    scored = classifier.score(dataset.split(split)).toPandas()
    return scored["label"].to_numpy(), scored["probability"].to_numpy()


def compute_loss_and_accuracy(classifier, dataset, split):
    labels, scores = held_out(classifier, dataset, split)
    return (
        -np.log(np.where(labels == 1, scores, 1 - scores)).mean(),
        ((scores >= 0.5) == labels).mean(),
    )


@pytest.fixture(scope="module")
def embedded(dataset):
    return dataset.with_vectors(Training(embedding_dim=8))


@pytest.mark.parametrize("model_type", ["sequence", "ensemble"])
def test_history_is_independent_of_partitioning_and_vector_broadcast(
    embedded, model_type, monkeypatch
):
    def fit_and_get_history(df):
        training = Training(epochs=2, hash_bits=8)
        return [
            astuple(epoch)
            for epoch in fit_classifier(
                replace(embedded, rows=df), model_type, training
            )[1]
        ]

    expected = fit_and_get_history(embedded.rows.coalesce(1))
    monkeypatch.setattr(token_vectors.TokenVectors, "fits_a_worker", False)
    assert fit_and_get_history(embedded.rows.repartition(5)) == [
        approx(epoch) for epoch in expected
    ]


def test_features_are_computed_once_for_all_epochs(dataset, monkeypatch):
    calls = []
    add_features = FeatureModel.add_features
    monkeypatch.setattr(
        FeatureModel,
        "add_features",
        lambda *args: calls.append(1) or add_features(*args),
    )
    assert (
        len(fit_classifier(dataset, LOGISTIC, Training(epochs=3))[1]) == 3
        and len(calls) == 1
    )


def test_warm_started_epochs_converge_to_regularized_optimum(dataset):
    training = Training(epochs=5, steps_per_epoch=3, tolerance=1e-12, rules=None)
    model, history = fit_classifier(dataset, LOGISTIC, training)
    rows = dataset.split("train").collect()
    design = np.array(
        [
            [
                *(
                    0 < token_id in row.sequence
                    for token_id in range(SMALL_PREPARATION.max_words)
                ),
                1,
            ]
            for row in rows
        ],
        float,
    )
    residuals = 1 / (1 + np.exp(-design @ model.weights)) - [row.label for row in rows]
    gradient = (
        residuals @ design + training.penalty * np.append(model.weights[:-1], 0)
    ) / len(rows)
    assert np.abs(gradient).max() < 1e-6 and history[0].loss != approx(history[-1].loss)


def test_learning_rate_scales_weight_update(dataset):
    full_step, half_step = (
        fit_classifier(dataset, LOGISTIC, Training(epochs=1, learning_rate=lr))[0]
        for lr in (1, 0.5)
    )
    assert (
        half_step.weights == approx(full_step.weights / 2)
        and np.abs(full_step.weights).max() > 1
    )


def test_model_shape_is_saved_and_changing_it_restarts_training(
    spark, embedded, tmp_path
):
    shapes = [
        ModelShape.of("sequence", "mine", hidden_units=3, stretches=4),
        ModelShape.of("ngram", "mine", [4, 3]),
    ]
    weight_counts = [
        (4 * 8 + 1) * 3 + (3 + 1) * 2,
        SMALL_PREPARATION.max_words + 2**8 + 1,
    ]
    for shape, n_weights in zip(shapes, weight_counts):
        train_model(embedded, shape, str(tmp_path), Training(epochs=1, hash_bits=8))
        loaded = TextModel.load(spark, f"{tmp_path}/{FINAL}")
        assert (loaded.classifier.shape, len(loaded.classifier.weights)) == (
            shape,
            n_weights,
        )
    texts = make_df(
        spark, "text string", zip([None, "superb", "very superb", "was very superb"])
    )
    empty, unigram, bigram, trigram = (
        row.probability for row in loaded.score_texts(texts, "text").collect()
    )
    assert empty == unigram == bigram != trigram


@pytest.mark.parametrize(
    ("model_type", "changes"),
    [
        ("ngram", {"hidden_units": 8}),
        ("sequence", {"phrase_widths": [2]}),
        ("ngram", {"phrase_widths": []}),
        ("ensemble", {"stretches": 0}),
        ("naive_bayes", {}),
    ],
)
def test_rejects_invalid_model_shapes(model_type, changes):
    with pytest.raises(ValueError):
        ModelShape.of(model_type, **changes)


def test_custom_classifier_supports_pooled_word_vectors(
    spark, corpus, embedded, tmp_path
):
    tree = SuppliedModel(
        "tree",
        FeatureSpace(SMALL_PREPARATION.max_words, stretches=1),
        lambda _: DecisionTreeClassifier(),
    )
    assert (
        train_model(embedded, tree, str(tmp_path), Training(epochs=1))
        .history[0]
        .val_accuracy
        > 0.8
    )
    scored = TextModel.load(spark, f"{tmp_path}/{FINAL}").score_texts(
        corpus.where("review = 'superb'"), "review"
    )
    assert scored.first().probability > 0.5


def test_run_record_reports_convergence(dataset, tmp_path):
    unconverged = train_model(
        dataset, LOGISTIC, str(tmp_path), Training(epochs=1, steps_per_epoch=2)
    )
    converged = train_model(
        dataset,
        LOGISTIC,
        str(tmp_path),
        Training(epochs=1, steps_per_epoch=50, tolerance=1e-4),
    )
    assert (unconverged.record.converged, converged.record.converged) == (False, True)
    assert converged.record.training["steps_per_epoch"] == 50


def test_epochs_after_convergence_run_one_step_with_unchanged_loss(
    dataset, monkeypatch
):
    steps, fit_epoch = [], FeatureModel.fit_epoch

    def spy_fit_epoch(model, train, n_rows, training):
        steps.append(training.steps_per_epoch)
        return fit_epoch(model, train, n_rows, training)

    monkeypatch.setattr(FeatureModel, "fit_epoch", spy_fit_epoch)
    history = fit_classifier(
        dataset, LOGISTIC, Training(steps_per_epoch=50, tolerance=1e-9)
    )[1]
    first, *later = (epoch for epoch in history if epoch.converged)
    assert (
        steps == [50] * first.epoch + [1] * len(later)
        and len(history) == best_epoch_by_loss(history).epoch + 5
    )
    assert {epoch.val_loss for epoch in later} == {first.val_loss}


def test_stop_on_convergence_ends_training_and_persists_on_resume(dataset, tmp_path):
    training = Training(steps_per_epoch=2, stop_on_convergence=True)
    *earlier, last = EpochTrainer(dataset, LOGISTIC, str(tmp_path), training).epochs()
    assert earlier and last.converged and not any(epoch.converged for epoch in earlier)
    assert list(EpochTrainer(dataset, LOGISTIC, str(tmp_path), training).epochs()) == []


def test_callback_stop_of_custom_classifier_persists_on_resume(
    spark, dataset, tmp_path
):
    def make_deeper_tree(previous):
        return DecisionTreeClassifier(
            maxDepth=previous.getMaxDepth() + 1 if previous else 1
        )

    tree = SuppliedModel(
        "tree", FeatureSpace(SMALL_PREPARATION.max_words, widths=(1,)), make_deeper_tree
    )
    seen = []
    train_args = (
        dataset,
        tree,
        str(tmp_path),
        Training(rules=None),
        [lambda epoch: epoch.epoch == 2, seen.append],
    )
    list(EpochTrainer(*train_args).epochs())
    model = train_model(*train_args)
    assert [(epoch.epoch, epoch.stop_requested) for epoch in model.history] == [
        (1, False),
        (2, True),
    ]
    assert [epoch.epoch for epoch in seen] == [1, 2] and seen[0].val_accuracy > 0.8
    saved = TextModel.load(spark, f"{tmp_path}/{FINAL}").classifier
    assert compute_loss_and_accuracy(saved, dataset, "train") == approx(
        (seen[-1].loss, seen[-1].accuracy)
    )


@pytest.fixture(scope="module")
def misleading(dataset):
    """Return the dataset with flipped validation labels, so validation loss rises as the model learns."""
    return with_flipped_labels(dataset, "val")


@pytest.fixture(scope="module")
def finished(misleading, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run"))
    return train_model(misleading, LOGISTIC, path), path


def test_training_stops_early_halves_learning_rate_and_restores_best_weights(
    spark, misleading, finished
):
    model, path = finished
    best = best_epoch_by_loss(model.history)
    assert (best.epoch, len(model.history)) == (1, 6)
    assert [epoch.lr / best.lr for epoch in model.history] == [1, 1, 1, 1, 0.5, 0.5]
    saved = TextModel.load(spark, f"{path}/{FINAL}").classifier
    assert compute_loss_and_accuracy(saved, misleading, "train") == approx(
        (best.loss, best.accuracy)
    )
    assert compute_loss_and_accuracy(saved, misleading, "val") == approx(
        (best.val_loss, best.val_accuracy)
    )

    labels, scores = held_out(
        TextModel.load(spark, f"{path}/{CHECKPOINT}").classifier, misleading, "val"
    )
    assert ((scores >= 0.5) == labels).mean() == best_epoch_by_accuracy(
        model.history
    ).val_accuracy
    assert (model.record.best_epoch, model.record.val_samples) == (
        best.epoch,
        misleading.sizes["val"],
    )


def test_resumed_run_matches_uninterrupted_run(misleading, finished, tmp_path):
    list(islice(EpochTrainer(misleading, LOGISTIC, str(tmp_path)).epochs(), 2))
    partial_checkpoint = tmp_path / "epochs" / "version=3"
    partial_checkpoint.mkdir()
    (partial_checkpoint / "progress.json").write_text('{"run": ')

    repartitioned = replace(misleading, rows=misleading.rows.repartition(3))
    resumed = train_model(repartitioned, LOGISTIC, str(tmp_path)).history
    uninterrupted = finished[0].history
    assert [epoch.attempt for epoch in resumed] == [1, 1] + [2] * (
        len(uninterrupted) - 2
    )
    assert [astuple(epoch)[:-1] for epoch in resumed] == [
        approx(astuple(epoch)[:-1]) for epoch in uninterrupted
    ]


def test_perceptron_resumes_from_weights_only_checkpoint(embedded, tmp_path):
    training = Training(epochs=2, steps_per_epoch=3)
    next(EpochTrainer(embedded, "sequence", str(tmp_path), training).epochs())
    (weights_path,) = (tmp_path / "epochs").rglob("*.npz")
    assert list(np.load(weights_path)) == ["weights"]
    (resumed,) = EpochTrainer(embedded, "sequence", str(tmp_path), training).epochs()
    assert astuple(resumed)[:-1] == approx(
        astuple(fit_classifier(embedded, "sequence", training)[1][1])[:-1]
    )


def test_completed_run_is_reused_unless_config_changes(dataset, tmp_path):
    first_run = train_model(dataset, LOGISTIC, str(tmp_path), Training(epochs=1))
    assert (
        train_model(dataset, LOGISTIC, str(tmp_path), Training(epochs=1)).record
        == first_run.record
    )
    extended_run = train_model(dataset, LOGISTIC, str(tmp_path), Training(epochs=2))
    assert [epoch.attempt for epoch in extended_run.history] == [1, 2]
    assert (
        EpochTrainer(dataset, LOGISTIC, str(tmp_path), Training(batch_size=5)).history
        == []
    )


def test_training_without_validation_keeps_last_epoch(corpus, tmp_path):
    no_val_dataset = prepare_dataset(
        corpus, str(tmp_path / "dataset"), replace(SMALL_PREPARATION, val_size=0)
    )
    model = train_model(
        no_val_dataset, LOGISTIC, str(tmp_path / "model"), Training(epochs=2)
    )
    assert [epoch.val_loss for epoch in model.history] == [
        None,
        None,
    ] and model.record.best_epoch is None


def test_word_vectors_are_trained_on_untruncated_texts(
    corpus, dataset, embedded, tmp_path
):
    truncated = prepare_dataset(
        corpus, str(tmp_path), replace(SMALL_PREPARATION, max_len=1)
    )
    vectors = truncated.with_vectors(Training(embedding_dim=8)).vectors
    np.testing.assert_allclose(vectors.tokens.matrix, embedded.vectors.tokens.matrix)


@pytest.mark.parametrize("model_type", ["naive_bayes", "ngram", "sequence"])
def test_loaded_model_reproduces_dataset_scores_from_raw_text(
    spark, corpus, embedded, model_type, tmp_path
):
    dataset, training = embedded, Training(epochs=1)
    model = train_model(dataset, model_type, str(tmp_path), training)
    loaded = TextModel.load(spark, f"{tmp_path}/{FINAL}")
    assert (loaded.record, loaded.history) == (model.record, model.history)
    assert_tables_equal(
        loaded.score_texts(corpus, "review").select("review_id", "probability"),
        model.classifier.score(dataset.rows).select("review_id", "probability"),
        tolerance=1e-12,
    )


def test_record_and_history_are_optional_and_default_name_has_timestamp(
    spark, dataset, tmp_path
):
    path = TextModel(
        fit_classifier(dataset, "naive_bayes")[0], dataset.vocabulary
    ).save(str(tmp_path))
    assert path.removeprefix(f"{tmp_path}/naive_bayes_").replace("_", "").isdigit()
    loaded = TextModel.load(spark, path)
    assert (loaded.record, loaded.history) == (None, ())


def test_test_labels_do_not_leak_into_training(dataset):
    flipped = with_flipped_labels(dataset, "test")
    scores = [
        fit_classifier(variant, "bag_of_words")[0].score(dataset.rows)
        for variant in (dataset, flipped)
    ]
    assert_tables_equal(*scores, tolerance=1e-6)


def test_rejects_invalid_training_arguments(dataset, tmp_path):
    with pytest.raises(ValueError, match="Unknown model types"):
        train_model(dataset, "transformer", str(tmp_path))
    with pytest.raises(ValueError, match="No classifier was given"):
        train_model(dataset, None, str(tmp_path))
    with pytest.raises(ValueError, match="needs word vectors"):
        fit_classifier(dataset, "sequence")
    with pytest.raises(ValueError, match="no train rows"):
        train_model(replace(dataset, sizes={"train": 0}), LOGISTIC, str(tmp_path))


def test_ngram_features_ignore_position_and_padding_but_not_order(spark):
    sequences = [[2, 3, 2, 3, 0], [3, 2, 3, 0, 0], [2, 2, 3, 0, 0], [0, 0, 0, 0, 0]]
    df = make_df(
        spark,
        "sequence array<int>, vector_sequence array<int>",
        zip(sequences, sequences),
    )

    def collect_features(space, embeddings=None):
        return [row.features for row in space.add_features(df, embeddings).collect()]

    repeated, once, reordered, empty = collect_features(FeatureSpace(4, widths=(1, 2)))
    assert (
        repeated == once != reordered
        and once.numNonzeros() == 4
        and empty.numNonzeros() == 0
    )
    assert list(
        collect_features(FeatureSpace(4, widths=(1,), counted=True))[2]
    ) == approx([0, 0, 1 + np.log(2), 1])
    pooled = collect_features(
        FeatureSpace(4, stretches=2, dimensions=1),
        make_token_vectors(spark, [[9.0], [9.0], [1.0], [5.0]]),
    )
    assert [list(vector) for vector in pooled[2:]] == [approx([2**0.5, 5]), [0, 0]]


@pytest.mark.parametrize(
    "rows",
    [
        [(i, 1, None, "positive" if i % 2 else None) for i in range(12)],
        [(i, 1, "one class", "neutral") for i in range(3)],
    ],
    ids=["wordless", "one class"],
)
def test_degenerate_corpora_produce_valid_probabilities(spark, rows, tmp_path):
    training = Training(embedding_dim=4, epochs=1)
    prepared = prepare_dataset(
        make_df(spark, "reviews", rows),
        f"{tmp_path}/dataset",
        replace(SMALL_PREPARATION, max_len=2),
    )
    embedded = prepared.with_vectors(training)

    def train_and_score(model_type):
        model = train_model(embedded, model_type, f"{tmp_path}/{model_type}", training)
        return [
            row.probability for row in model.classifier.score(embedded.rows).collect()
        ]

    model_types = ["naive_bayes", "bag_of_words", "sequence", "ensemble", LOGISTIC]
    for scores in run_concurrently(
        spark, [partial(train_and_score, model_type) for model_type in model_types]
    ):
        assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


def test_materialized_features_are_deleted_after_training(embedded, monkeypatch):
    feature_files = []
    fit_epoch = FeatureModel.fit_epoch

    def spy_fit_epoch(model, train, n_rows, training):
        feature_files.extend(Path(urlparse(uri).path) for uri in train.inputFiles())
        assert all(path.exists() for path in feature_files)
        return fit_epoch(model, train, n_rows, training)

    monkeypatch.setattr(FeatureModel, "fit_epoch", spy_fit_epoch)
    fit_classifier(embedded, "sequence", Training(epochs=1, steps_per_epoch=1))
    assert feature_files and not any(path.parents[1].exists() for path in feature_files)


@pytest.mark.parametrize("model_type", ["bag_of_words", "ensemble", "ngram"])
def test_regression_caches_validated_input_across_epochs_then_unpersists(
    spark, embedded, model_type, monkeypatch
):
    n_read = spark.sparkContext.accumulator(0)
    read_counts = []
    cached_dfs = []
    fit_epoch = FeatureModel.fit_epoch
    count_reads = udf(lambda label: n_read.add(1) or label, "int")
    add_features = FeatureModel.add_features

    def spy_fit_epoch(model, train, n_rows, training):
        cached_dfs.append(Logistic.checked(train))
        assert cached_dfs[-1].storageLevel.useDisk
        return fit_epoch(model, train, n_rows, training)

    def spy_add_features(model, df):
        return add_features(model, df).withColumn("label", count_reads("label"))

    monkeypatch.setattr(FeatureModel, "fit_epoch", spy_fit_epoch)
    monkeypatch.setattr(FeatureModel, "add_features", spy_add_features)
    training = Training(epochs=2, steps_per_epoch=1, hash_bits=8)
    EpochTrainer(
        embedded,
        model_type,
        None,
        training,
        [lambda _: read_counts.append(n_read.value)],
    ).finish()
    assert (
        read_counts == [embedded.sizes["train"] + embedded.sizes["val"]] * 2
        and not cached_dfs[-1].storageLevel.useDisk
    )


@pytest.mark.parametrize("fits_a_worker", [True, False], ids=["broadcast", "join"])
@pytest.mark.parametrize(
    "model_type", ["bag_of_words", "ngram", "sequence", "ensemble"]
)
def test_scores_match_mllib_without_building_feature_vectors(
    spark, model_type, fits_a_worker, monkeypatch, capsys
):
    rng = np.random.default_rng(0)
    training = Training(hash_bits=8)
    sequences = (
        np.tril(rng.integers(1, 30, (12, 12)), -1).tolist() * 3 for _ in range(2)
    )
    df = make_df(
        spark,
        "id long, sequence array<int>, vector_sequence array<int>",
        zip(range(36), *sequences),
    )
    vectors = WordVectors(
        Vocabulary(30, 12), make_token_vectors(spark, rng.normal(size=(30, 5)))
    )
    model = FeatureModel.untrained(BUILT_IN_SHAPES[model_type], 30, training, vectors)
    model = replace(model, weights=rng.normal(scale=0.3, size=len(model.weights)))
    expected = [
        row.probability[1]
        for row in sorted(model.fitted.transform(model.add_features(df)).collect())
    ]

    monkeypatch.setattr(token_vectors.TokenVectors, "fits_a_worker", fits_a_worker)
    scored = model.score(df.repartition(2))
    scored.explain(extended=True)
    assert "features" not in capsys.readouterr().out and scored.columns == [
        *df.columns,
        "probability",
    ]
    scores = [row.probability for row in sorted(scored.collect())]
    assert (
        scores == approx(expected, abs=1e-13)
        and scores == scores[:12] * 3
        and len(set(scores)) == 12
    )
