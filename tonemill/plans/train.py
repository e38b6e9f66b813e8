"""Training stage: fit and save models of any supported type."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonemill.config import CorpusColumns, Preparation, Training
from tonemill.functions.scores import encode_label
from tonemill.models.feature_models import FeatureModel, SuppliedModel
from tonemill.models.naive_bayes import NAIVE_BAYES, NaiveBayes
from tonemill.models.records import (
    History,
    RunRecord,
    best_epoch_by_accuracy,
    best_epoch_by_loss,
)
from tonemill.models.text_model import (
    ModelChoice,
    TextModel,
    get_model_design,
    resolve_model_names,
)
from tonemill.operators.vocabulary import Vocabulary
from tonemill.operators.word_counts import count_words
from tonemill.plans.epochs import Callback, EpochTrainer
from tonemill.plans.prepare import Dataset
from tonemill.session import materialize, spread
from tonemill.sources.tables import require_columns
from tonemill.sources.versions import Versions

FINAL = "final"


def _fit_baseline_with_rows(
    corpus: DataFrame, preparation: Preparation, columns: CorpusColumns
) -> tuple[TextModel, DataFrame]:
    require_columns(corpus, [columns.id, columns.text, columns.label], "corpus")
    label = encode_label(col(columns.label), columns.positive).alias("label")
    unfitted_vocab = Vocabulary.of(preparation)
    tokenized = materialize(
        unfitted_vocab.tokenize(
            spread(corpus.select(columns.id, label, columns.text)), columns.text
        )
    )
    vocabulary = unfitted_vocab.fit_counts(count_words(tokenized, columns.id))
    rows = vocabulary.encode_tokens(tokenized, col("tokens"))
    return (
        TextModel(
            NaiveBayes.fit(rows, vocabulary),
            vocabulary,
            class_names=columns.class_names,
        ),
        rows,
    )


def fit_baseline(
    corpus: DataFrame,
    preparation: Preparation = Preparation(),
    columns: CorpusColumns = CorpusColumns(),
) -> TextModel:
    """Fit a vocabulary and a naive Bayes model on the full corpus, with no holdout set."""
    return _fit_baseline_with_rows(corpus, preparation, columns)[0]


def baseline_scores(
    corpus: DataFrame,
    preparation: Preparation = Preparation(),
    columns: CorpusColumns = CorpusColumns(),
) -> DataFrame:
    """Fit the baseline and return each row's id, ``label`` and in-sample ``probability``, cleaning the texts once."""
    model, rows = _fit_baseline_with_rows(corpus, preparation, columns)
    return model.classifier.score(rows).select(columns.id, "label", "probability")


def fit_classifier(
    dataset: Dataset, model: ModelChoice, training: Training = Training()
) -> tuple[NaiveBayes | FeatureModel | SuppliedModel, History]:
    """Fit a model on the train split as :func:`train_model` does, without saving anything."""
    if model == NAIVE_BAYES:
        return NaiveBayes.fit(dataset.split("train"), dataset.vocabulary), ()
    _require_train_rows(dataset)
    trainer = EpochTrainer(dataset, model, None, training)
    return trainer.finish(), trainer.history


def train_model(
    dataset: Dataset,
    model: ModelChoice,
    path: str,
    training: Training = Training(),
    callbacks: Sequence[Callback] = (),
) -> TextModel:
    """Train a built-in or user-supplied model and save it as ``final`` under ``path``, with its run record and history.

    If ``path`` already has a final model with the same name, dataset, architecture and settings, load it instead.
    """
    (model_type,) = resolve_model_names([model])
    _require_train_rows(dataset)
    spark, run_spec = dataset.rows.sparkSession, {
        "model_type": model_type,
        "dataset_id": dataset.dataset_id,
    }
    run_spec |= {"training": asdict(training), "design": get_model_design(model)}
    if Versions(spark, f"{path}/{FINAL}").latest():
        saved_model = TextModel.load(spark, f"{path}/{FINAL}")
        if saved_model.record and all(
            getattr(saved_model.record, name) == value
            for name, value in run_spec.items()
        ):
            return saved_model

    if model == NAIVE_BAYES:
        started_at = time.time()
        classifier, history = fit_classifier(dataset, NAIVE_BAYES)
        elapsed_seconds = time.time() - started_at
    else:
        trainer = EpochTrainer(dataset, model, path, training, callbacks)
        classifier = trainer.finish()
        history = trainer.history
        started_at = trainer.started_at
        elapsed_seconds = trainer.seconds

    best_loss_epoch = best_epoch_by_loss(history)
    best_accuracy_epoch = best_epoch_by_accuracy(history)
    record = RunRecord(
        **run_spec,
        train_samples=dataset.sizes["train"],
        val_samples=dataset.sizes["val"],
        start_time=datetime.fromtimestamp(started_at, timezone.utc).isoformat(),
        end_time=datetime.now(timezone.utc).isoformat(),
        training_time_seconds=elapsed_seconds,
        best_epoch=best_loss_epoch and best_loss_epoch.epoch,
        best_val_accuracy=best_accuracy_epoch and best_accuracy_epoch.val_accuracy,
        converged=history[-1].converged if history else None,
    )
    trained_model = TextModel(
        classifier, dataset.vocabulary, record, tuple(history), dataset.class_names
    )
    trained_model.save(path, FINAL)
    return trained_model


def _require_train_rows(dataset: Dataset) -> None:
    if dataset.sizes["train"] == 0:
        raise ValueError(
            f"The dataset has no train rows; its splits are {dataset.sizes}"
        )
