"""Model promotion: compare candidate models and select the one used for scoring."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from tonemill.config import CorpusColumns
from tonemill.functions.scores import encode_label, prediction
from tonemill.models.text_model import TextModel
from tonemill.operators.classification import (
    CONFUSION_CELLS,
    RATIO_METRICS,
    with_ratio_metrics,
)
from tonemill.operators.curves import roc_auc
from tonemill.operators.joins import salted_join
from tonemill.operators.runs import flag_best
from tonemill.session import checkpoint, materialize, run_concurrently, spread
from tonemill.sources import files
from tonemill.sources.tables import require_columns
from tonemill.sources.versions import Versions

_CURRENT_MODEL_FILE = "current.json"


def promote_best(
    models: Mapping[str, TextModel],
    records: DataFrame,
    path: str,
    columns: CorpusColumns = CorpusColumns(),
) -> DataFrame:
    """Evaluate models on held-out labelled records and promote the one with the highest F1.

    Ties go to the model listed first. All models, the comparison and the selection are published as one
    version, so there is always exactly one current model. Returns the comparison, in which
    ``only_right`` counts the records that only that model classifies correctly.
    """
    require_columns(records, [columns.text, columns.label], "table of test records")
    spark = records.sparkSession
    label = encode_label(col(columns.label), columns.positive).alias("label")
    records_with_id = materialize(
        spread(records).select(
            monotonically_increasing_id().alias("record"), label, columns.text
        )
    )
    jobs = [
        partial(_scores, name, model, records_with_id, columns.text)
        for name, model in models.items()
    ]
    scores = reduce(DataFrame.union, run_concurrently(spark, jobs))

    correct = scores.filter(prediction(col("probability")) == col("label"))
    uniquely_correct = (
        correct.groupBy("record")
        .agg(count("*").alias("n"), F.min("model").alias("model"))
        .filter("n = 1")
    )
    model_stats = (
        spark.range(1, numPartitions=1)
        .select(posexplode(lit(list(models))).alias("ordinal", "model"))
        .join(roc_auc(scores, ["model"]), "model", "left")
        .join(
            uniquely_correct.groupBy("model").agg(count("*").alias("only_right")),
            "model",
            "left",
        )
        .fillna(0, [*CONFUSION_CELLS, "only_right"])
    )
    comparison = (
        flag_best(
            checkpoint(with_ratio_metrics(model_stats)), [], "f1_score", "ordinal"
        )
        .withColumnsRenamed({"n_rows": "test_samples", "is_best": "is_current"})
        .select(
            "model",
            "test_samples",
            *CONFUSION_CELLS,
            *RATIO_METRICS,
            "roc_auc",
            "only_right",
            "is_current",
        )
    )
    with Versions(spark, path).publish() as folder:
        comparison.write.parquet(f"{folder}/comparison")
        saved_comparison = spark.read.parquet(f"{folder}/comparison")
        for name, model in models.items():
            model.save(f"{folder}/models", name)
        files.write_json(
            spark,
            f"{folder}/{_CURRENT_MODEL_FILE}",
            {"model": saved_comparison.filter("is_current").first().model},
        )
    return saved_comparison


def load_current(spark: SparkSession, path: str) -> TextModel:
    """Load the model most recently promoted by :func:`promote_best` at ``path``."""
    folder = Versions(spark, path).require_latest("choice of model")
    return TextModel.load(
        spark,
        f"{folder}/models/{files.read_json(spark, f'{folder}/{_CURRENT_MODEL_FILE}')['model']}",
    )


def _scores(
    name: str, model: TextModel, records: DataFrame, text_column: str
) -> DataFrame:
    """Score records with one probability per distinct sequence, since batching affects a network's rounding."""
    scored = model.classifier.score(model.encode_texts(records, text_column))
    scored = materialize(
        scored.select(
            "record", "label", xxhash64("sequence").alias("input"), "probability"
        )
    )
    sequence_scores = scored.groupBy("input").agg(
        F.min("probability").alias("probability")
    )
    record_scores = salted_join(scored.drop("probability"), sequence_scores, "input")
    return materialize(
        record_scores.select(lit(name).alias("model"), "record", "label", "probability")
    )
