"""Benchmark decontamination: detect training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from tonemill.llm.phrase_index import PhraseIndex, tokenize_for_index
from tonemill.llm.tables import materialize, anti_join_rows
from tonemill.operators.joins import broadcast_if_small
from tonemill.sources.tables import require_columns

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def benchmark_windows(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item, phrase, words`` for each item's distinct n-grams. Items shorter than ``ngram_size`` stay whole."""
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    if ngram_size < 1:
        raise ValueError(f"A window needs at least one word, got {ngram_size}")
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        tokenize_for_index(col("text")).alias("all"),
    )
    starts = sequence(lit(1), greatest(array_size("all") - ngram_size + 1, lit(1)))
    ngrams = items.select(
        "item",
        explode(transform(starts, lambda i: F.slice("all", i, ngram_size))).alias(
            "words"
        ),
    )
    return (
        ngrams.filter(array_size("words") > 0)
        .distinct()
        .withColumn("phrase", xxhash64("words"))
    )


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with a benchmark of ``item_id`` and ``text`` rows.

    A word is a hit if it falls within a matched n-gram. Returns ``doc_id, n_words, n_hit``, the sorted
    matching ``items`` (as strings), ``row_key``, and ``contaminated``, which is true if the document
    has hits and they make up at least ``min_percent`` of its words.

    Returns one row per input row, even for null or duplicate ids. Null and empty texts have no words
    in either input. Duplicate items count once; an item with a null id contributes hits but is not
    listed. An empty benchmark produces no hits, and other columns are ignored.
    """
    ngrams = materialize(benchmark_windows(benchmark, ngram_size))
    matches = materialize(
        index.search(ngrams.select("phrase", "words").distinct(), slop)
    )

    preceding = (
        Window.partitionBy("doc")
        .orderBy("first_word", "last_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_end = greatest(F.max("last_word").over(preceding), col("first_word") - 1)
    new_hits = matches.select(
        "doc", greatest(col("last_word") - covered_end, lit(0)).alias("gain")
    )
    hit_counts = new_hits.groupBy("doc").agg(F.sum("gain").alias("n_hit"))

    item_lookup = broadcast_if_small(
        ngrams.select("phrase", "item"), index.max_broadcast_rows
    )
    items = (
        matches.join(item_lookup, "phrase")
        .groupBy("doc")
        .agg(sort_array(collect_set("item")).alias("items"))
    )

    n_hit = coalesce("n_hit", lit(0))
    return (
        index.documents()
        .join(hit_counts.join(items, "doc"), "doc", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
            "row_key",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the documents that :func:`measure_contamination` flags as contaminated, preserving all columns."""
    report = measure_contamination(
        PhraseIndex.build(docs), benchmark, ngram_size, min_percent
    )
    return anti_join_rows(
        docs, materialize(report.filter("contaminated").select("row_key"))
    )
