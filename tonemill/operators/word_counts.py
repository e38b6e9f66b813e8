"""Word counts, frequency rankings, and statistics for tuning ``max_words`` and ``max_len``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tonemill.functions.numbers import total
from tonemill.functions.sequences import FIRST_WORD_ID, UNKNOWN_ID, UNKNOWN_WORD
from tonemill.functions.text import split_tokens
from tonemill.operators.ordering import with_row_number

_POSITIONS_PER_TEXT = 1 << 31
# Ids with an absolute value below this can be packed into 64 bits together with a token position.
_NARROW_IDS = 1 << 32


def count_words(
    tokenized: DataFrame,
    id_column: str,
    by: Sequence[str] = (),
    head_length: int | None = None,
) -> DataFrame:
    """Return ``word, occurrences, first_seen`` per ``by`` group, from rows with an integer id and ``tokens``.

    If ``head_length`` is set, ``in_head`` counts occurrences within the first ``head_length`` tokens of each text.

    ``first_seen`` packs the id and position into one decimal. Taking the minimum of a struct is equivalent,
    but forces a sort aggregate over every token instead of a hash aggregate. Decimal arithmetic is
    slow, so it is only used per token for ids too large to pack into a long.
    """
    text_id = col(id_column).cast("decimal(19,0)")
    fits_long = F.abs(text_id) < _NARROW_IDS
    id_exprs = {
        "narrow_start": when(fits_long, text_id).cast("long"),
        "wide_start": when(~fits_long, text_id),
    }
    first_seen = least(*(F.min(col(name) + col("pos")) for name in id_exprs))
    in_head = (
        [count_if(col("pos") < head_length).alias("in_head")] if head_length else []
    )
    return (
        tokenized.select(
            *by,
            *(
                (ids * _POSITIONS_PER_TEXT).alias(name)
                for name, ids in id_exprs.items()
            ),
            "tokens",
        )
        .select(
            *by, *id_exprs, posexplode(split_tokens(col("tokens"))).alias("pos", "word")
        )
        .groupBy(*by, "word")
        .agg(count("*").alias("occurrences"), first_seen.alias("first_seen"), *in_head)
    )


def _rank_order() -> list[Column]:
    return [desc("occurrences"), asc("first_seen")]


def _to_word_index(ranked: DataFrame) -> DataFrame:
    words = ranked.select(
        "word", (col("rank") - 1 + FIRST_WORD_ID).alias("token_id"), "occurrences"
    )
    oov_entry = ranked.sparkSession.range(1, numPartitions=1).select(
        lit(UNKNOWN_WORD).alias("word"), lit(UNKNOWN_ID).alias("token_id")
    )
    return words.unionByName(oov_entry, allowMissingColumns=True)


def word_index(counts: DataFrame) -> DataFrame:
    """Assign ids to all words by descending frequency, breaking ties by first occurrence. The OOV token comes first."""
    return _to_word_index(with_row_number(counts, _rank_order(), "rank"))


def top_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Return the rows of :func:`word_index` with an id below ``max_words``."""
    top_entries = _to_word_index(
        with_row_number(counts, _rank_order(), "rank", first=max_words - FIRST_WORD_ID)
    )
    return top_entries.withColumn("token_id", col("token_id").cast("int"))


def vocabulary_sizes(counts: DataFrame, max_words: int) -> DataFrame:
    """Return the full vocabulary size (including the OOV token), the capped size and the embedding row count."""
    original_size = count("*") + 1
    final_size = least(original_size, lit(max_words))
    return counts.agg(
        lit(max_words).alias("max_words"),
        original_size.alias("original_vocab_size"),
        final_size.alias("final_vocab_size"),
        (final_size + 1).alias("embedding_rows"),
    )


def _aggregate_to_rows(rows: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def truncation_stats(lengths: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the sequences and tokens each length limit would truncate, given rows with ``n_tokens``."""
    n_tokens = col("n_tokens")

    def summarize_limit(limit: int) -> Column:
        return struct(
            lit(limit).alias("max_len"),
            count("*").alias("n_sequences"),
            avg(n_tokens).alias("avg_sequence_length"),
            count_if(n_tokens > limit).alias("truncated_sequences"),
            total(greatest(n_tokens - limit, lit(0))).alias("lost_tokens"),
        )

    return _aggregate_to_rows(lengths, [summarize_limit(limit) for limit in limits])


def coverage(encoded: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Return OOV statistics per vocabulary cap. ``ids`` must be encoded with ``max_words >= max(caps)``."""

    def filter_oov_ids(cap: int, ids_column: str) -> Column:
        return F.filter(
            ids_column, lambda token_id: (token_id == UNKNOWN_ID) | (token_id >= cap)
        )

    candidates = encoded.select(
        array_size("ids").alias("n_tokens"),
        filter_oov_ids(min(caps), "ids").alias("rare"),
    )
    per_text = candidates.withColumns(
        {f"unknown_{cap}": array_size(filter_oov_ids(cap, "rare")) for cap in caps}
    )

    def summarize_cap(cap: int) -> Column:
        oov_count = col(f"unknown_{cap}")
        return struct(
            lit(cap).alias("max_words"),
            total("n_tokens").alias("n_tokens"),
            total(oov_count).alias("oov_tokens"),
            count_if(oov_count > 0).alias("texts_with_oov"),
            try_divide(F.sum(oov_count), F.sum("n_tokens")).alias("oov_share"),
        )

    return _aggregate_to_rows(per_text, [summarize_cap(cap) for cap in caps])
