"""Training run metadata and history, with early stopping and learning rate scheduling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa

from tonemill.config import StoppingRules


@dataclass(frozen=True)
class Epoch:
    """One entry in the training history. All four metrics are computed at the end of the epoch.

    Losses are mean cross-entropy, excluding regularization. ``attempt`` is incremented each time the run
    restarts. ``converged`` indicates whether the fit is within tolerance, if the solver has one.
    """

    epoch: int
    loss: float
    accuracy: float | None = None
    val_loss: float | None = None
    val_accuracy: float | None = None
    lr: float | None = None
    converged: bool | None = None
    stop_requested: bool = False
    attempt: int = 1


History = Sequence[Epoch]


@dataclass(frozen=True)
class RunRecord:
    """Metadata for a completed training run. Times are ISO 8601 UTC. ``design`` is the requested shape or features."""

    model_type: str
    dataset_id: str
    training: dict
    train_samples: int
    val_samples: int
    start_time: str
    end_time: str
    training_time_seconds: float
    best_epoch: int | None
    best_val_accuracy: float | None
    converged: bool | None = None
    design: dict | None = None


def history_to_table(history: History) -> pa.Table:
    metric_fields = [
        (name, pa.float64())
        for name in ("loss", "accuracy", "val_loss", "val_accuracy", "lr")
    ]
    schema = pa.schema([("epoch", pa.int32()), *metric_fields, ("attempt", pa.int32())])
    return pa.Table.from_pylist([asdict(epoch) for epoch in history], schema)


def _epochs_with_val_loss(history: History) -> list[Epoch]:
    return [
        epoch
        for epoch in history
        if epoch.val_loss is not None and math.isfinite(epoch.val_loss)
    ]


def best_epoch_by_loss(history: History) -> Epoch | None:
    """Return the first epoch with the lowest validation loss."""
    return min(
        _epochs_with_val_loss(history), key=lambda epoch: epoch.val_loss, default=None
    )


def best_epoch_by_accuracy(history: History) -> Epoch | None:
    """Return the first epoch with the highest validation accuracy."""
    return max(
        _epochs_with_val_loss(history),
        key=lambda epoch: epoch.val_accuracy,
        default=None,
    )


def should_stop_early(history: History, rules: StoppingRules) -> bool:
    best = best_epoch_by_loss(history)
    return best is not None and history[-1].epoch - best.epoch >= rules.stop_patience


def next_learning_rate(
    history: History, initial_lr: float, rules: StoppingRules
) -> float:
    """Return the next epoch's learning rate, reduced on plateau. It stays constant without validation loss."""
    lr = initial_lr
    best_loss = math.inf
    last_reset_epoch = 0
    for epoch in history:
        if epoch.val_loss is None:
            continue
        if epoch.val_loss < best_loss - rules.rate_min_gain:
            best_loss = epoch.val_loss
            last_reset_epoch = epoch.epoch
        elif epoch.epoch - last_reset_epoch >= rules.rate_patience:
            lr = min(lr, max(lr * rules.rate_factor, rules.min_rate))
            last_reset_epoch = epoch.epoch
    return lr
