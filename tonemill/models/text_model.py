"""A classifier bundled with everything needed to score raw text, with support for saving and loading."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.config import SENTIMENTS
from tonemill.models.feature_models import FeatureModel, SuppliedModel
from tonemill.models.naive_bayes import NAIVE_BAYES, NaiveBayes
from tonemill.models.network import BiLstm, ForeignModel
from tonemill.models.network_file import NetworkFile
from tonemill.models.records import Epoch, History, RunRecord
from tonemill.models.shapes import BUILT_IN_SHAPES, ModelShape
from tonemill.models.word_vectors import WordVectors
from tonemill.operators.vocabulary import Vocabulary
from tonemill.session import get_balanced_task_count, run_concurrently
from tonemill.sources import files
from tonemill.sources.versions import Versions

MODEL_TYPES = (NAIVE_BAYES, *BUILT_IN_SHAPES)

# A classifier to train: a built-in model type, a custom shape or a user-supplied model.
ModelChoice = str | ModelShape | SuppliedModel

_CLASSIFIER_REGISTRY = {
    cls.__name__: cls
    for cls in (NaiveBayes, FeatureModel, SuppliedModel, BiLstm, NetworkFile)
}
# Neural network inference takes milliseconds per text regardless of length, so tasks sized by bytes could take hours.
_TEXTS_PER_NETWORK_TASK = 5_000


def get_model_design(model: ModelChoice) -> dict:
    """Return a built-in classifier's shape or a supplied model's feature space, in its saved JSON representation."""
    design = (
        model.space
        if isinstance(model, SuppliedModel)
        else BUILT_IN_SHAPES.get(model, model)
    )
    return {} if model == NAIVE_BAYES else json.loads(json.dumps(asdict(design)))


def resolve_model_names(models: Iterable[ModelChoice]) -> list[str]:
    """Return the names of the classifiers to train, rejecting unknown model types and duplicate names."""
    names = []
    for model in models:
        if model is None:
            raise ValueError(
                "No classifier was given; name a model type or pass a SuppliedModel"
            )
        if (
            not isinstance(model, ModelShape | SuppliedModel)
            and model not in MODEL_TYPES
        ):
            raise ValueError(
                f"Unknown model types {[model]}; choose from {MODEL_TYPES}"
            )
        names.append(model if isinstance(model, str) else model.model_type)
    if not names or len(set(names)) < len(names):
        raise ValueError(f"Name each model type once, and at least one; got {names}")
    return names


@dataclass(frozen=True, eq=False)
class TextModel:
    """A classifier with the vocabulary and class names it was trained with. Run record and history are optional."""

    classifier: (
        NaiveBayes | FeatureModel | SuppliedModel | BiLstm | NetworkFile | ForeignModel
    )
    vocabulary: Vocabulary
    record: RunRecord | None = None
    history: History = ()
    class_names: tuple[str, str] = SENTIMENTS

    @property
    def _vectors(self) -> WordVectors | None:
        return (
            self.classifier.vectors
            if isinstance(self.classifier, FeatureModel | SuppliedModel)
            else None
        )

    @property
    def scores_streams(self) -> bool:
        """Whether the model can score a streaming DataFrame directly.

        Word vectors that do not fit on a worker can only be joined to static DataFrames, such as micro-batches.
        """
        return self._vectors is None or self._vectors.tokens.fits_a_worker

    def encode_texts(self, rows: DataFrame, text_column: str) -> DataFrame:
        """Add the classifier's input token ids, cleaning and encoding raw texts as in training."""
        return self.encode_tokens(
            self.vocabulary.tokenize(
                rows.withColumn("_text", col(text_column)), "_text"
            )
        )

    def encode_tokens(self, tokenized_df: DataFrame) -> DataFrame:
        """Add the classifier's input token ids to rows that already have a ``tokens`` column."""
        if self._vectors:
            tokenized_df = self._vectors.encode(tokenized_df)
        return self.vocabulary.encode_tokens(tokenized_df, col("tokens"))

    def score_texts(self, rows: DataFrame, text_column: str) -> DataFrame:
        """Add ``probability`` to a batch or streaming DataFrame of raw texts.

        For neural networks, batch input is first counted and repartitioned to limit the number of texts per task.
        """
        if (
            isinstance(self.classifier, BiLstm | NetworkFile | ForeignModel)
            and not rows.isStreaming
        ):
            rows = rows.repartition(
                get_balanced_task_count(
                    rows.sparkSession, rows.count(), _TEXTS_PER_NETWORK_TASK
                )
            )
        return self.classifier.score(self.encode_texts(rows, text_column)).select(
            *rows.columns, "probability"
        )

    def save(self, models_path: str, name: str | None = None) -> str:
        """Save all model artifacts under ``name`` (default: model type and timestamp) and return the path."""
        spark = self.vocabulary.entries.sparkSession
        model_type = self.classifier.model_type
        name = name or f"{model_type}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S}"
        metadata = {
            "model_type": model_type,
            "kind": type(self.classifier).__name__,
            "class_names": self.class_names,
        }
        json_files = {"model.json": metadata}
        if self.record:
            json_files["record.json"] = asdict(self.record)
        if self.history:
            json_files["history.json"] = [asdict(epoch) for epoch in self.history]
        with Versions(spark, f"{models_path}/{name}").publish() as folder:
            write_tasks = [
                partial(self.vocabulary.save, f"{folder}/vocabulary"),
                partial(self.classifier.write, spark, f"{folder}/classifier"),
                *(
                    partial(files.write_json, spark, f"{folder}/{file}", value)
                    for file, value in json_files.items()
                ),
            ]
            run_concurrently(spark, write_tasks)
        return f"{models_path}/{name}"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        folder = Versions(spark, path).require_latest("model")
        file_names = files.list_names(spark, folder, "*.json")
        json_files = {
            name: files.read_json(spark, f"{folder}/{name}") for name in file_names
        }
        return cls(
            _CLASSIFIER_REGISTRY[json_files["model.json"]["kind"]].read(
                spark, f"{folder}/classifier"
            ),
            Vocabulary.load(spark, f"{folder}/vocabulary"),
            (
                RunRecord(**json_files["record.json"])
                if "record.json" in json_files
                else None
            ),
            tuple(Epoch(**epoch) for epoch in json_files.get("history.json", ())),
            tuple(json_files["model.json"]["class_names"]),
        )
