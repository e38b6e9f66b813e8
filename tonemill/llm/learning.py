"""Shared utilities for the document classifiers: bounded training samples and a small optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, xxhash64

from tonemill.llm.tables import materialize
from tonemill.operators.batches import sigmoid


def select_listed_ids(docs: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document found in ``listed_ids``, ignoring duplicates in that list."""
    return docs.select("doc_id").join(
        listed_ids.select("doc_id"), "doc_id", "left_semi"
    )


def sample_listed_docs(
    docs: DataFrame, listed_ids: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the documents in ``listed_ids`` the same way as :func:`collect_sample`, without shuffling any text."""
    sampled_ids = materialize(
        select_listed_ids(docs, listed_ids).orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def collect_sample(
    docs: DataFrame, value: Column, max_rows: int, max_bytes: int | None = None
) -> pa.Array:
    """Collect ``value`` for a random sample of at most ``max_rows`` documents and ``max_bytes`` of text.

    Sampling uses a hash of ``doc_id``, so neither the sample nor its order depends on partitioning,
    and ``value`` is computed only for sampled documents. Texts that exceed the remaining byte budget
    are skipped, but if none fits, the first is returned anyway.
    """
    id_hash = xxhash64("doc_id")
    max_hash = (
        docs.select(id_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    sampled = docs.filter(id_hash <= lit(max_hash))
    sort_cols = [id_hash.alias("draw"), xxhash64("text").alias("content")]
    if max_bytes is None:
        values_df = (
            sampled.select(*sort_cols, value.alias("value"))
            .orderBy("draw", "content")
            .limit(max_rows)
        )
        return values_df.toArrow()["value"].combine_chunks()

    key = xxhash64("doc_id", "text").alias("key")
    size = coalesce(octet_length("text"), lit(0)).alias("size")
    candidates = (
        sampled.select(*sort_cols, key, size).orderBy("draw", "content").take(max_rows)
    )
    selected_keys = []
    for candidate in candidates:
        if candidate.size <= max_bytes:
            selected_keys.append(candidate.key)
            max_bytes -= candidate.size
    keys_table = pa.table(
        {
            "key": pa.array(
                selected_keys or [row.key for row in candidates[:1]], pa.int64()
            )
        }
    )
    keys_df = broadcast(docs.sparkSession.createDataFrame(keys_table))
    rows = (
        sampled.select(key, value.alias("value"))
        .join(keys_df, "key", "left_semi")
        .dropDuplicates(["key"])
        .toArrow()
    )
    return (
        rows["value"]
        .take(pc.index_in(keys_table["key"], rows["key"].combine_chunks()))
        .combine_chunks()
    )


def run_adagrad(
    gradient_fn: Callable[[np.ndarray, int], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Run AdaGrad from ``initial_weights``. ``gradient_fn`` takes the current weights and the step index."""
    weights = initial_weights.astype(float)
    sum_squared_grads = np.full(len(initial_weights), 1e-12)
    for step in range(steps):
        gradient = gradient_fn(weights, step)
        sum_squared_grads += gradient**2
        weights -= learning_rate * gradient / np.sqrt(sum_squared_grads)
    return weights


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float = 1.0,
    steps: int = 25,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit logistic regression by Newton's method, adding an L2 ``penalty`` to the ``counts``-weighted sum of losses."""
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(steps):
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge
        newton_step = np.linalg.solve(
            hessian, features.T @ (counts * (predicted - labels)) + penalty * weights
        )
        weights -= newton_step
        if np.abs(newton_step).max() < 1e-6:
            break
    return weights
