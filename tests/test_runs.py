"""Tests for run records, saved metrics and stopping rules. Any malformed documents are synthetic test data."""

import random
from pytest import approx
from tests.support import make_df, collect_sorted_rows
from tonemill.config import StoppingRules
from tonemill.models.records import (
    Epoch,
    should_stop_early,
    best_epoch_by_accuracy,
    best_epoch_by_loss,
    next_learning_rate,
)
from tonemill.operators import history

EPOCHS_SCHEMA = "run_id long, epoch int, val_loss double, val_accuracy double"


def test_stopping_rules_on_overfitting_run(spark):
    losses = [0.35, 0.31, 0.33, 0.36, 0.42, 0.47, 0.51, 0.2]
    accuracies = [0.85, 0.87, 0.873, 0.868, 0.866, 0.864, 0.863, 0.99]
    epochs = make_df(
        spark, EPOCHS_SCHEMA, zip([1] * 8, range(1, 9), losses, accuracies)
    )
    assert collect_sorted_rows(history.stopping_decisions(epochs)) == [
        (1, 7, 1, 2, 3, [5], 0.0005)
    ]


def test_trainer_and_log_analysis_apply_same_stopping_rules(spark):
    rng, rules = random.Random(3), StoppingRules()
    log_rows, expected = [], []
    for run_id in range(200):
        epochs = [
            Epoch(n, 0, 0, 0.5 + (rng.randrange(6) - n / 2) * 6e-5, rng.randrange(9))
            for n in range(1, 40)
        ]
        log_rows += [
            (run_id, record.epoch, record.val_loss, record.val_accuracy)
            for record in epochs
        ]
        stop_epoch = next(
            (n for n in range(1, 40) if should_stop_early(epochs[:n], rules)), None
        )
        completed_epochs = epochs[:stop_epoch]
        final_lr = approx(next_learning_rate(completed_epochs, 0.001, rules))
        expected.append(
            (
                run_id,
                stop_epoch,
                best_epoch_by_loss(completed_epochs).epoch,
                best_epoch_by_accuracy(completed_epochs).epoch,
                final_lr,
            )
        )
    decisions = history.stopping_decisions(make_df(spark, EPOCHS_SCHEMA, log_rows))
    assert (
        collect_sorted_rows(
            decisions,
            "run_id",
            "stop_epoch",
            "restored_epoch",
            "checkpoint_epoch",
            "final_lr",
        )
        == expected
    )
