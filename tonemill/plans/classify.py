"""Classify every document in a partially labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.config import CorpusColumns, Preparation, Training
from tonemill.functions.scores import class_name
from tonemill.models.naive_bayes import NAIVE_BAYES
from tonemill.models.text_model import ModelChoice, TextModel, resolve_model_names
from tonemill.operators.errors import first_errors
from tonemill.plans.experiment import train_and_compare
from tonemill.plans.predict import write_predictions
from tonemill.plans.prepare import Dataset
from tonemill.plans.train import FINAL
from tonemill.sources import files
from tonemill.sources.tables import require_columns
from tonemill.sources.versions import publish_tables, read_published


def classify_corpus(
    spark: SparkSession,
    texts_path: str,
    labels_path: str,
    path: str,
    columns: CorpusColumns,
    model: ModelChoice = NAIVE_BAYES,
    preparation: Preparation = Preparation(),
    training: Training = Training(),
) -> DataFrame:
    """Train and evaluate on the labelled texts, then classify all texts with the saved model.

    Writes an experiment folder to ``path``, plus ``errors`` and ``predictions``, all using the class
    names in ``columns``. Returns the id, ``split`` and ``true_class`` (both null for unlabelled texts),
    ``probability``, ``predicted_class`` and ``confidence``.
    """
    (model_type,) = resolve_model_names([model])
    texts = spark.read.parquet(files.require_path(spark, texts_path, "texts"))
    labels = spark.read.parquet(files.require_path(spark, labels_path, "labels"))
    require_columns(texts, [columns.id, columns.text], "table of texts")
    require_columns(labels, [columns.id, columns.label], "table of labels")
    corpus = texts.select(columns.id, columns.text).join(
        labels.select(columns.id, columns.label), columns.id
    )
    sources = {"data_path": texts_path, "labels_path": labels_path}
    train_and_compare(
        corpus, path, [model], preparation, training, columns, sources=sources
    )

    scores = read_published(spark, f"{path}/models/{model_type}/scores", "held_out")
    errors = first_errors(
        scores, ["split"], columns.id, texts, columns, names=columns.class_names
    )
    publish_tables(spark, f"{path}/errors", {"first_errors": errors})

    saved_model = TextModel.load(spark, f"{path}/models/{model_type}/{FINAL}")
    predictions = write_predictions(
        saved_model, texts, f"{path}/predictions", columns.id, columns.text
    )
    return predictions.join(
        Dataset.load(spark, f"{path}/dataset").rows, columns.id, "left"
    ).select(
        columns.id,
        "split",
        class_name(col("label"), saved_model.class_names).alias("true_class"),
        "probability",
        col("sentiment").alias("predicted_class"),
        "confidence",
    )
