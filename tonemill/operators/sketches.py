"""Single-pass approximate aggregations with known error bounds and shuffles that do not grow with the data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tonemill.functions.numbers import total
from tonemill.functions.scores import SENTIMENTS
from tonemill.functions.text import split_tokens
from tonemill.session import checkpoint

# 2^14 HyperLogLog registers give a standard error below 1%.
_HLL_BITS = 14


def approx_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the approximate quantile ``value`` and non-null count ``n`` per group, ``measure`` and ``percent``."""
    quantile_levels = [percent / 100 for percent in percents]
    unpivoted = rows.unpivot(list(by), list(measures), "measure", "value")
    aggregated = unpivoted.groupBy(*by, "measure").agg(
        count("value").alias("n"),
        percentile_approx("value", quantile_levels, round(4 / rank_error)).alias(
            "value"
        ),
    )
    quantiles = inline(arrays_zip(lit(list(percents)).alias("percent"), "value"))
    return aggregated.select(*by, "measure", "n", quantiles)


def approx_distinct_words(tokenized: DataFrame) -> DataFrame:
    """Count total (exact) and distinct (approximate) words, overall and per class, from ``label`` and ``tokens``."""
    per_class = (
        tokenized.select("label", explode(split_tokens(col("tokens"))).alias("word"))
        .groupBy("label")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64("word"), _HLL_BITS).alias("sketch"),
        )
    )

    def summarize_scope(name: str, labels: list[int]) -> Column:
        in_scope = col("label").isin(labels)
        return struct(
            lit(name).alias("scope"),
            total(when(in_scope, col("n"))).alias("total_words"),
            hll_sketch_estimate(
                hll_union_agg(when(in_scope, col("sketch")), True)
            ).alias("distinct_words"),
        )

    scopes = array(
        summarize_scope("all", [0, 1]),
        *(summarize_scope(name, [label]) for label, name in enumerate(SENTIMENTS)),
    )
    return per_class.agg(scopes.alias("scopes")).select(inline("scopes"))


def approx_frequent_words(tokenized: DataFrame, min_share: float = 1e-4) -> DataFrame:
    """Return every word making up at least ``min_share`` of all ``tokens``, and none below 75% of that threshold.

    Uses lossy counting: each batch emits only words with a frequency above ``min_share / 4``. This
    bounds the rows per batch and limits any undercount to that same fraction of all tokens.
    Counting in Arrow takes well under half the time of Spark's ``approx_top_k``.
    """
    error_bound = min_share / 4

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["tokens"]
            words = pc.split_pattern(
                texts.filter(pc.not_equal(texts, "")), " "
            ).flatten()
            counts = pc.value_counts(words)
            candidates = counts.filter(
                pc.greater(counts.field("counts"), error_bound * len(words))
            )
            yield pa.record_batch(
                {"word": candidates.field("values"), "n": candidates.field("counts")}
            )
            yield pa.record_batch({"word": pa.nulls(1, texts.type), "n": [len(words)]})

    partial_counts = tokenized.select("tokens").mapInArrow(
        count_batch_words, "word string, n long"
    )
    counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("n").alias("occurrences"))
    )
    (n_words,) = counts.filter(col("word").isNull()).agg(total("occurrences")).first()
    frequent = counts.filter(
        col("word").isNotNull()
        & (col("occurrences") >= (min_share - error_bound) * n_words)
    )
    return frequent.withColumn("total_words", lit(n_words).cast("long"))


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate ROC AUC from evenly spaced quantiles of each class's probabilities.

    Quantiles are rank-based, so clustered probabilities do not reduce accuracy. Approximating a class
    with ``k`` quantiles changes the AUC by at most ``1/(2k)``, plus the sketch's own rank error.
    """
    n_quantiles = round(2 / max_error)
    quantile_levels = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    per_class = scores.groupBy(*by, "label").agg(
        count("*").alias("n"),
        percentile_approx("probability", quantile_levels, 4 * n_quantiles).alias(
            "quantiles"
        ),
    )
    label = col("label")
    cumulative_window = Window.partitionBy(*by).orderBy(desc("quantile"))
    ties_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    positives, negatives = (
        F.max(when(label == value, col("n")).otherwise(0)) for value in (1, 0)
    )
    return (
        per_class.select(*by, label, "n", explode("quantiles").alias("quantile"))
        .withColumn(
            "outranked_by",
            F.sum(label).over(cumulative_window) - F.sum(label).over(ties_window) / 2,
        )
        .groupBy(*by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            try_divide(avg(when(label == 0, col("outranked_by"))), F.sum(label)).alias(
                "roc_auc"
            ),
        )
    )
