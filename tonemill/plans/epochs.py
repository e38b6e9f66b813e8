"""Epoch-based classifier training with validation, early stopping, callbacks and resumable runs."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tonemill.config import Training
from tonemill.models.feature_models import FeatureModel, SuppliedModel
from tonemill.models.records import (
    Epoch,
    should_stop_early,
    best_epoch_by_accuracy,
    best_epoch_by_loss,
    next_learning_rate,
)
from tonemill.models.shapes import BUILT_IN_SHAPES
from tonemill.models.solvers import Logistic
from tonemill.models.text_model import ModelChoice, TextModel, get_model_design
from tonemill.operators.history import CURVES
from tonemill.plans.prepare import Dataset
from tonemill.session import cached, input_bytes, materialized
from tonemill.sources import files
from tonemill.sources.versions import Versions

CHECKPOINT = "checkpoint"

# Called once after each epoch with that epoch's metrics. Return True to stop training.
Callback = Callable[[Epoch], bool | None]

_log = logging.getLogger(__name__)

_PROGRESS_FILE = "progress.json"
_ROWS_PER_FILE, _FEWEST_FILES = 50_000, 8
# With less feature data per task than this, scheduling and gradient transfer dominate each step.
_MIN_TASK_BYTES = 4 << 20
_MIN_TASK_ROWS = 2_000
# Relative loss changes below this are floating-point noise caused by Spark's summation order.
_ROUNDING_TOLERANCE = 1e-7
# Tells MLlib that there are two classes, even if the train split contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class EpochTrainer:
    """Trains one built-in or user-supplied classifier, saving progress under ``path``.

    Features are persisted once for the duration of training. Each epoch is an MLlib fit warm-started from the
    previous weights, after which the weights and history are saved under ``epochs``. All built-in decisions
    are derived from the history, so a new trainer with the same path, dataset and settings resumes exactly
    from the last complete save; only the epoch limit may differ. The model with the best validation
    accuracy so far is saved under ``checkpoint``. Without a ``path``, nothing is saved.
    """

    def __init__(
        self,
        dataset: Dataset,
        model: ModelChoice,
        path: str | None,
        training: Training = Training(),
        callbacks: Sequence[Callback] = (),
    ):
        self._dataset = dataset
        self._path = path
        self._training = training
        self._callbacks = callbacks
        self._spark, self._model, self._best = (
            dataset.rows.sparkSession,
            self._untrained(model),
            None,
        )
        self._saves = Versions(self._spark, f"{path}/epochs") if path else None
        run_spec = {
            "dataset_id": dataset.dataset_id,
            "model": self._model.model_type,
            "design": get_model_design(model),
        }
        self._run = asdict(training) | {"epochs": None} | run_spec

        latest = self._saves and self._saves.latest()
        progress = (
            files.read_json(self._spark, f"{latest}/{_PROGRESS_FILE}") if latest else {}
        )
        if (
            progress.get("run") == self._run
            and len(progress["history"]) <= training.epochs
        ):
            self._model = self._model.with_progress(self._spark, latest)
        else:
            self._model, progress = self._model.adapted_to(dataset.split("train")), {}
        self.history = [Epoch(**epoch) for epoch in progress.get("history", [])]
        self.started_at: float = progress.get("started_at", time.time())
        self.seconds: float = progress.get("seconds", 0.0)
        self._saved_as: list[str] = progress.get("saved_as", [])

    def epochs(self) -> Iterator[Epoch]:
        """Run the remaining epochs, yielding each once it is saved."""
        if self._is_over():
            return
        attempt = self.history[-1].attempt + 1 if self.history else 1
        epoch_start = time.monotonic()
        with self._examples() as (examples, train):
            while not self._is_over():
                epoch = Epoch(
                    len(self.history) + 1,
                    **self._run_epoch(examples, train),
                    attempt=attempt,
                )
                stop_requests = [callback(epoch) for callback in self._callbacks]
                self.history.append(replace(epoch, stop_requested=any(stop_requests)))
                self.seconds += time.monotonic() - epoch_start
                if best_epoch_by_loss(self.history) is self.history[-1]:
                    self._best = self._model
                if self._saves:
                    self._save()
                _log.info("%s finished %s", self._model.model_type, self.history[-1])
                yield self.history[-1]
                epoch_start = time.monotonic()

    def finish(self) -> FeatureModel | SuppliedModel:
        """Finish training and return the best model by validation loss, or the last without rules or validation."""
        for _ in self.epochs():
            pass
        best_epoch = self._training.rules and best_epoch_by_loss(self.history)
        if not best_epoch:
            return self._model
        if self._best:
            return self._best
        return self._model.with_progress(
            self._spark, f"{self._saves.path}/{self._saved_as[best_epoch.epoch - 1]}"
        )

    def _untrained(self, model: ModelChoice) -> FeatureModel | SuppliedModel:
        vocab_size = self._dataset.preparation.max_words
        vectors = self._dataset.vectors
        if isinstance(model, SuppliedModel):
            return model.with_vectors(vectors)
        return FeatureModel.untrained(
            BUILT_IN_SHAPES.get(model, model), vocab_size, self._training, vectors
        )

    @contextmanager
    def _examples(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield ``split, label, features`` for the train and val splits, and the train rows formatted for fitting.

        Logistic regression needs no shuffle. Its rows are cached after MLlib's input validation, on disk to
        leave memory for the fit; lost partitions are recomputed. Features that need a shuffle are
        materialized to files instead, because MLlib would repeat that shuffle on every fit.
        """
        dataset = self._dataset
        model = self._model
        id_column = self._dataset.id_column
        rows = dataset.split("train", "val").select(
            id_column, "split", "label", *model.space.inputs
        )
        needs_vector_join = bool(
            model.vectors and not model.vectors.tokens.fits_a_worker
        )
        if isinstance(model, SuppliedModel) or model.hidden_units or needs_vector_join:
            with materialized(
                self._features_by_id(rows, needs_vector_join), partition_by="split"
            ) as examples:
                yield examples, _train_rows(examples).coalesce(
                    math.ceil(input_bytes(examples) / _MIN_TASK_BYTES)
                )
        else:
            examples = model.add_features(
                rows.drop(id_column).coalesce(
                    1 + dataset.sizes["train"] // _MIN_TASK_ROWS
                )
            )
            train = _train_rows(examples)
            val = examples.filter(col("split") == "val")
            with cached(
                Logistic.checked(train), StorageLevel.DISK_ONLY
            ) as cached_train, cached(val, StorageLevel.DISK_ONLY):
                validated = (
                    cached_train.toDF("label", "weight", "features")
                    .drop("weight")
                    .withColumn("split", lit("train"))
                )
                yield validated.unionByName(val), train

    def _features_by_id(self, rows: DataFrame, needs_vector_join: bool) -> DataFrame:
        """Return features partitioned and sorted by id, so that a fit does not depend on the input's physical layout.

        MLlib's perceptron averages over blocks of adjacent rows, and a user-supplied model may sample rows.
        Repartitioning happens before featurization because token ids are far smaller than features, unless
        a join with the word vectors would shuffle the rows again.
        """
        model = self._model
        id_column = self._dataset.id_column
        n_files = max(_FEWEST_FILES, self._dataset.sizes["train"] // _ROWS_PER_FILE)
        if needs_vector_join:
            examples = model.add_features(rows).repartition(n_files, id_column)
        else:
            examples = model.add_features(rows.repartition(n_files, id_column))
        return examples.sortWithinPartitions("split", id_column).drop(id_column)

    def _run_epoch(self, examples: DataFrame, train: DataFrame) -> dict:
        """Train for one epoch and return its metrics.

        A converged model takes a single step. If the loss change is within the rounding tolerance, the
        update is discarded so that floating-point noise never determines the best epoch.
        """
        training = self._training
        last_epoch = self.history[-1] if self.history else None
        if training.rules:
            training = replace(
                training,
                learning_rate=next_learning_rate(
                    self.history, training.learning_rate, training.rules
                ),
            )
        was_converged = bool(last_epoch and last_epoch.converged)
        if was_converged:
            training = replace(training, steps_per_epoch=1)
        updated_model, fit_info = self._model.fit_epoch(
            train, self._dataset.sizes["train"], training
        )
        metrics = updated_model.measure(examples)
        if was_converged and math.isclose(
            metrics["loss"], last_epoch.loss, rel_tol=_ROUNDING_TOLERANCE
        ):
            return fit_info | {name: getattr(last_epoch, name) for name in CURVES}
        self._model = updated_model
        return fit_info | metrics

    def _is_over(self) -> bool:
        history = self.history
        rules = self._training.rules
        if history and (
            history[-1].stop_requested
            or (history[-1].converged and self._training.stop_on_convergence)
        ):
            return True
        return len(history) >= self._training.epochs or bool(
            rules and should_stop_early(history, rules)
        )

    def _save(self) -> None:
        dataset = self._dataset
        if best_epoch_by_accuracy(self.history) is self.history[-1]:
            best_model = TextModel(
                self._model,
                dataset.vocabulary,
                history=self.history,
                class_names=dataset.class_names,
            )
            best_model.save(self._path, CHECKPOINT)
        with self._saves.publish() as folder:
            self._saved_as.append(folder.rpartition("/")[2])
            self._model.write_progress(self._spark, folder)
            progress = {
                "run": self._run,
                "history": [asdict(epoch) for epoch in self.history],
                "saved_as": self._saved_as,
                "started_at": self.started_at,
                "seconds": self.seconds,
            }
            files.write_json(self._spark, f"{folder}/{_PROGRESS_FILE}", progress)


def _train_rows(examples: DataFrame) -> DataFrame:
    return (
        examples.filter(col("split") == "train")
        .drop("split")
        .withMetadata("label", _BINARY_LABEL_METADATA)
    )
