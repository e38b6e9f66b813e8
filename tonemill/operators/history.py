"""Analysis of per-epoch training logs across any number of runs.

:func:`deduplicate_epochs` reduces a log to one row per run and epoch. The other operators take its
output, so their windows are bounded by a run's epoch count regardless of how many entries it logged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tonemill.config import StoppingRules
from tonemill.functions.numbers import finite_or_null

CURVES = ("loss", "accuracy", "val_loss", "val_accuracy")
INITIAL_LEARNING_RATE = 0.001


def deduplicate_epochs(logs: DataFrame) -> DataFrame:
    """Keep the latest entry for each run and epoch, replacing NaN and infinite values with null."""
    latest_values = [
        max_by(finite_or_null(col(name)), "entry_id").alias(name)
        for name in (*CURVES, "lr")
    ]
    return logs.groupBy("run_id", "epoch").agg(
        F.max("entry_id").alias("entry_id"), *latest_values
    )


def _argmin_epoch(value: Column) -> Column:
    """Build an aggregate that returns the earliest epoch with the lowest non-null value."""
    return min_by("epoch", when(value.isNotNull(), struct(value, "epoch")))


def learning_curves(epochs: DataFrame) -> DataFrame:
    """Return loss and accuracy per epoch, with each run's best epoch and best validation accuracy."""
    run_window = Window.partitionBy("run_id")
    return epochs.select(
        "run_id",
        "epoch",
        *CURVES,
        col("epoch")
        .eqNullSafe(_argmin_epoch(col("val_loss")).over(run_window))
        .alias("is_best_epoch"),
        F.max("val_accuracy").over(run_window).alias("best_val_accuracy"),
    )


def epoch_diagnostics(epochs: DataFrame) -> DataFrame:
    """Return the overfitting gap, learning rate and validation accuracy change (from 0 for the first epoch)."""
    loss_gap = col("val_loss") - col("loss")
    prev_val_accuracy = lag("val_accuracy", 1, 0.0).over(
        Window.partitionBy("run_id").orderBy("epoch")
    )
    return epochs.select(
        "run_id",
        "epoch",
        loss_gap.alias("loss_gap"),
        (loss_gap > 0).alias("is_overfit"),
        "lr",
        (col("val_accuracy") - prev_val_accuracy).alias("val_accuracy_change"),
    )


def best_epochs(epochs: DataFrame) -> DataFrame:
    """Return the earliest epoch with the lowest validation loss for each run."""
    return epochs.groupBy("run_id").agg(
        _argmin_epoch(col("val_loss")).alias("best_epoch")
    )


def training_summary(epochs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return final and best metrics for each logged run, with model type and duration from ``runs``."""
    summary = epochs.groupBy("run_id").agg(
        count("*").cast("int").alias("total_epochs"),
        max_by("loss", "epoch").alias("final_train_loss"),
        max_by("accuracy", "epoch").alias("final_train_accuracy"),
        F.min("loss").alias("min_train_loss"),
        F.max("accuracy").alias("max_train_accuracy"),
        max_by("val_loss", "epoch").alias("final_val_loss"),
        max_by("val_accuracy", "epoch").alias("final_val_accuracy"),
        F.min("val_loss").alias("min_val_loss"),
        F.max("val_accuracy").alias("max_val_accuracy"),
        _argmin_epoch(col("val_loss")).alias("best_epoch"),
    )
    return summary.join(
        runs.select("run_id", "model_type", "training_time_seconds"), "run_id", "left"
    ).select(
        "run_id",
        "model_type",
        *summary.drop("run_id").columns,
        "training_time_seconds",
        (col("training_time_seconds") / 60).alias("training_time_minutes"),
    )


def run_states(epochs: DataFrame, rules: StoppingRules = StoppingRules()) -> DataFrame:
    """Return each run's progress and whether it has exhausted its early stopping patience."""
    annotated = epochs.withColumn(
        "best_epoch", _argmin_epoch(col("val_loss")).over(Window.partitionBy("run_id"))
    )
    stalled_epochs = F.sum((col("epoch") > col("best_epoch")).cast("int")).cast("int")
    return annotated.groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"),
        first("best_epoch").alias("best_epoch"),
        F.min("val_loss").alias("min_val_loss"),
        F.max("val_accuracy").alias("max_val_accuracy"),
        stalled_epochs.alias("stalled_epochs"),
        (stalled_epochs >= rules.stop_patience).eqNullSafe(True).alias("should_stop"),
    )


def _lr_reduction_epochs(steps: Column, rules: StoppingRules) -> Column:
    """Return the epochs at which the learning rate is reduced on a plateau.

    Folds over ordered ``epoch, val_loss`` structs because the tracked best loss depends on its own previous value.
    """
    initial_state = struct(
        lit(math.inf).alias("best"),
        lit(0).alias("waited"),
        array().cast("array<int>").alias("at"),
    )

    def update_state(state: Column, step: Column) -> Column:
        reset_state = state.withField("waited", lit(0))
        wait_count = state["waited"] + 1
        is_improvement = step["val_loss"] < state["best"] - rules.rate_min_gain
        return (
            when(is_improvement, reset_state.withField("best", step["val_loss"]))
            .when(
                wait_count >= rules.rate_patience,
                reset_state.withField("at", array_append(state["at"], step["epoch"])),
            )
            .otherwise(state.withField("waited", wait_count))
        )

    return aggregate(steps, initial_state, update_state)["at"]


def stopping_decisions(
    epochs: DataFrame,
    rules: StoppingRules = StoppingRules(),
    initial_lr: float = INITIAL_LEARNING_RATE,
) -> DataFrame:
    """Simulate early stopping, checkpointing and learning rate reduction for each run with a validation loss."""
    run_window = Window.partitionBy("run_id")
    epoch_window = run_window.orderBy("epoch")
    val_loss = col("val_loss")
    prev_best_loss = F.min(val_loss).over(
        epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_improved_step = F.max(when(col("is_gain"), col("step")).otherwise(0)).over(
        epoch_window
    )
    annotated = (
        epochs.withColumns(
            {
                "step": row_number().over(epoch_window),
                "is_gain": val_loss < coalesce(prev_best_loss, lit(math.inf)),
            }
        )
        .withColumn("stalled", col("step") - last_improved_step)
        .withColumn(
            "stop_epoch",
            F.min(when(col("stalled") == rules.stop_patience, col("epoch"))).over(
                run_window
            ),
        )
    )
    is_after_stop = (col("epoch") > col("stop_epoch")).eqNullSafe(True)
    steps = sort_array(collect_list(when(~is_after_stop, struct("epoch", "val_loss"))))
    reduced_lr = initial_lr * F.pow(rules.rate_factor, array_size("halving_epochs"))
    return (
        annotated.groupBy("run_id", "stop_epoch")
        .agg(
            count_if(is_after_stop).cast("int").alias("wasted_epochs"),
            _argmin_epoch(when(~is_after_stop, val_loss)).alias("restored_epoch"),
            _argmin_epoch(when(~is_after_stop, -col("val_accuracy"))).alias(
                "checkpoint_epoch"
            ),
            _lr_reduction_epochs(steps, rules).alias("halving_epochs"),
            count(val_loss).alias("validated_epochs"),
        )
        .filter(col("validated_epochs") > 0)
        .drop("validated_epochs")
        .withColumn("final_lr", greatest(reduced_lr, lit(rules.min_rate)))
    )
