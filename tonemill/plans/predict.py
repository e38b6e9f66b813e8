"""Inference stage: score new raw texts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonemill.config import DEFAULT_THRESHOLD, Preparation, Training
from tonemill.functions.text import preview
from tonemill.models.network import BiLstm
from tonemill.models.network_file import NetworkFile
from tonemill.models.text_model import TextModel
from tonemill.operators.classification import with_predictions
from tonemill.operators.deliveries import deduplicate_by_id
from tonemill.operators.vocabulary import Vocabulary
from tonemill.session import run_concurrently
from tonemill.sources import files
from tonemill.sources.keyed import KeyedTables
from tonemill.sources.tables import require_columns


def load_external_network(
    spark: SparkSession,
    weights_path: str,
    vectors_path: str,
    vocabulary_path: str,
    preparation: Preparation = Preparation(),
    embedding_dim: int = Training.embedding_dim,
) -> TextModel:
    """Load a bidirectional LSTM, trained externally on post-padded sequences, from three Parquet tables."""
    table_paths = {
        "network weights": weights_path,
        "token vectors": vectors_path,
        "vocabulary": vocabulary_path,
    }
    tensors, vectors, word_index = (
        spark.read.parquet(files.require_path(spark, path, name))
        for name, path in table_paths.items()
    )
    network = BiLstm.from_tables(tensors, vectors, preparation.max_words, embedding_dim)
    return TextModel(network, Vocabulary.of(preparation).with_entries(word_index))


def load_network(
    spark: SparkSession,
    network_path: str,
    vocabulary_path: str,
    preparation: Preparation = Preparation(),
) -> TextModel:
    """Load a network of any architecture from an ONNX file, and its vocabulary from a Parquet table.

    ``preparation`` provides the text cleaning options, plus ``max_words`` and ``max_len`` if the file omits them.
    """
    network = NetworkFile.load(spark, network_path, preparation.max_len)
    word_index = spark.read.parquet(
        files.require_path(spark, vocabulary_path, "vocabulary")
    )
    return TextModel(network, network.vocabulary_from(word_index, preparation))


def predict(
    model: TextModel,
    texts: DataFrame,
    id_column: str = "text_id",
    text_column: str = "body",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """One ``preview, sentiment, confidence, probability`` per id of a table or stream, in the model's class names."""
    if model is None:
        raise ValueError(
            "No model is at hand; train one, or read a saved one with TextModel.load"
        )
    require_columns(texts, [id_column, text_column], "table of texts")
    scored = model.score_texts(
        deduplicate_by_id(texts.select(id_column, text_column), id_column), text_column
    )
    return with_predictions(scored, threshold, model.class_names).select(
        id_column,
        preview(col(text_column)).alias("preview"),
        "sentiment",
        "confidence",
        "probability",
    )


def prediction_table(
    spark: SparkSession, path: str, id_column: str = "text_id"
) -> KeyedTables:
    return KeyedTables(spark, path, index="predictions", key=(id_column,))


def write_predictions(
    model: TextModel,
    texts: DataFrame,
    path: str,
    id_column: str = "text_id",
    text_column: str = "body",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Upsert predictions by id into the table at ``path`` and return that table."""
    table = prediction_table(texts.sparkSession, path, id_column)
    table.upsert(predictions=predict(model, texts, id_column, text_column, threshold))
    return table.read()


def network_scores(
    spark: SparkSession, path: str, id_column: str = "text_id"
) -> KeyedTables:
    """Return the table that :func:`score_with_networks` writes to ``path``, partitioned by model."""
    return KeyedTables(
        spark, path, index="scores", key=("model", id_column), partition_by=("model",)
    )


def score_with_networks(
    spark: SparkSession,
    network_paths: Sequence[str],
    vocabulary_path: str,
    texts: DataFrame | str,
    path: str,
    preparation: Preparation = Preparation(),
    id_column: str = "text_id",
    text_column: str = "body",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score raw texts, given as a DataFrame or a Parquet path, with each saved network.

    All model files are validated before scoring starts. Predictions are upserted into the table at ``path``,
    keyed by ``model`` (the file name without its extension) and id. Returns that table.
    """
    load_jobs = [
        partial(load_network, spark, network_path, vocabulary_path, preparation)
        for network_path in network_paths
    ]
    models = run_concurrently(spark, load_jobs)
    names = [model.classifier.model_type for model in models]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"Give at least one model file, and each a name of its own; got {names}"
        )
    if not isinstance(texts, DataFrame):
        texts = spark.read.parquet(files.require_path(spark, texts, "texts"))
    scores = (
        predict(model, texts, id_column, text_column, threshold).select(
            lit(name).alias("model"), "*"
        )
        for name, model in zip(names, models)
    )
    table = network_scores(spark, path, id_column)
    table.upsert(scores=reduce(DataFrame.union, scores))
    return table.read()
