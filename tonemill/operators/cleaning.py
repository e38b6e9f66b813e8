"""Clean the texts of a corpus and measure the effect on vocabulary size and text length."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
)

from tonemill.config import Cleaning
from tonemill.functions import text
from tonemill.functions.numbers import total
from tonemill.operators.joins import collect_if_small, salted_join
from tonemill.session import spread

MAX_STOP_WORDS = 50_000

# Maps each variant of the default cleaning to (whether to drop stop words, optional stemmer or lemmatizer).
VARIANTS = {
    "default": (False, None),
    "stop": (True, None),
    "lemma": (False, text.lemmatize),
    "stem": (False, text.stem),
    "stop_lemma": (True, text.lemmatize),
    "stop_stem": (True, text.stem),
}


def read_stop_list(stop_words: DataFrame) -> tuple[str, ...]:
    """Collect the distinct ``word`` values into a stop word setting, which is saved with every vocabulary."""
    collected = collect_if_small(stop_words.select("word").distinct(), MAX_STOP_WORDS)
    if collected is None:
        raise ValueError(
            f"A stop list setting holds at most {MAX_STOP_WORDS} words; use drop_listed_words"
        )
    return tuple(sorted(collected["word"].drop_null().to_pylist()))


def clean_texts(
    corpus: DataFrame, text_column: str, outputs: Mapping[str, Cleaning]
) -> DataFrame:
    """Add one cleaned text column per entry of ``outputs``."""
    raw_text = col(text_column)
    return spread(corpus).withColumns(
        {name: text.clean(raw_text, cleaning) for name, cleaning in outputs.items()}
    )


def drop_listed_words(
    corpus: DataFrame,
    id_column: str,
    text_column: str,
    stop_words: DataFrame,
    max_inline: int = MAX_STOP_WORDS,
) -> DataFrame:
    """Remove stop words listed in a DataFrame of any size, returning the id, ``clean_text`` and ``n_removed``.

    A small list is inlined in the filter expression as a set; a large one is joined to the exploded words.
    """
    tokenized_df = spread(corpus).select(
        id_column, text.words(coalesce(text_column, lit(""))).alias("words")
    )
    collected = collect_if_small(stop_words.select("word"), max_inline)
    if collected is not None:
        filtered = text.filter_stop_words(
            col("words"), collected["word"].drop_null().to_pylist()
        )
        filtered_df = tokenized_df.select(
            id_column, array_size("words").alias("n_words"), filtered.alias("kept")
        )
    else:
        lookup_df = stop_words.select("word", lit(True).alias("is_listed")).distinct()
        exploded_df = tokenized_df.select(
            id_column, posexplode_outer("words")
        ).withColumn("word", lower("col"))
        should_keep = col("is_listed").isNull() & col("col").isNotNull()
        indexed_words = collect_list(when(should_keep, struct("pos", "col")))
        filtered_df = (
            salted_join(exploded_df, lookup_df, "word", "left")
            .groupBy(id_column)
            .agg(
                count("col").cast("int").alias("n_words"),
                sort_array(indexed_words)["col"].alias("kept"),
            )
        )
    return filtered_df.select(
        id_column,
        concat_ws(" ", "kept").alias("clean_text"),
        (col("n_words") - array_size("kept")).alias("n_removed"),
    )


def cleaning_effect(
    corpus: DataFrame, text_column: str, stop_words: Sequence[str], max_len: int = 200
) -> DataFrame:
    """Compute word totals, vocabulary size and counts of empty or overlong texts for each of ``VARIANTS``.

    The corpus is cleaned and counted in a single pass. Stemming and lemmatization then run on distinct
    words only. Per-text counts are attributed to each text's first word, so every text is counted once.
    """
    filtered_words = text.filter_stop_words(col("words"), stop_words)
    exploded_df = (
        spread(corpus)
        .select(text.split_tokens(text.clean(col(text_column))).alias("words"))
        .withColumns(
            {
                "length": array_size("words"),
                "stopped_length": array_size(filtered_words),
            }
        )
        .select(
            "length", "stopped_length", posexplode_outer("words").alias("pos", "word")
        )
    )
    is_first_word = coalesce("pos", lit(0)) == 0
    text_count_exprs = [
        count_if(is_first_word & condition).alias(f"{name}_{length_column}")
        for length_column in ("length", "stopped_length")
        for name, condition in (
            ("empty", col(length_column) == 0),
            ("long", col(length_column) > max_len),
        )
    ]
    word_stats_df = exploded_df.groupBy("word").agg(
        count("word").alias("uses"),
        count_if(is_first_word).alias("texts"),
        *text_count_exprs,
    )
    placeholder_df = corpus.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("uses")
    )
    word_stats_df = word_stats_df.unionByName(placeholder_df, allowMissingColumns=True)

    def build_variant_struct(variant: str) -> Column:
        drops_stop_words, strip_suffix = VARIANTS[variant]
        length_column = "stopped_length" if drops_stop_words else "length"
        return struct(
            lit(variant).alias("variant"),
            (strip_suffix(col("word")) if strip_suffix else col("word")).alias("form"),
            when(lit(drops_stop_words) & col("is_stop"), 0)
            .otherwise(col("uses"))
            .alias("uses"),
            col("texts"),
            col(f"empty_{length_column}").alias("empty"),
            col(f"long_{length_column}").alias("long"),
        )

    return (
        word_stats_df.withColumn("is_stop", text.is_stop_word(col("word"), stop_words))
        .select(inline(array(*map(build_variant_struct, VARIANTS))))
        .groupBy("variant", "form")
        .agg(*(F.sum(name).alias(name) for name in ("uses", "texts", "empty", "long")))
        .groupBy("variant")
        .agg(
            total("uses").alias("total_words"),
            count_if(col("uses") > 0).alias("distinct_words"),
            total("empty").alias("empty_texts"),
            total("long").alias("truncated_texts"),
            try_divide(F.sum("uses"), F.sum("texts")).alias("mean_length"),
        )
    )
