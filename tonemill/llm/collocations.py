"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

The corpus is indexed within each partition, with one FM-index per size-bounded shard. Phrases are then
extended one word at a time: each shard extends its intervals, Spark sums their sizes across shards, and
only globally frequent phrases go on to the next iteration. A phrase is never more frequent than its
parts, so this pruning is lossless, even for a phrase that occurs only once in each of many shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_prepend,
    array_size,
    call_function,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from tonemill.llm.fm_index import FmIndex, Intervals
from tonemill.llm.heaps import top_k_per_group
from tonemill.llm.packets import distinct_rows
from tonemill.llm.tables import MAX_TASKS, materialize
from tonemill.llm.words import TokenizedTexts, slice_by_size
from tonemill.operators.batches import iter_chunks
from tonemill.operators.joins import salted_join
from tonemill.session import shuffle_partitions, spread
from tonemill.sources.tables import require_columns

# Phrases never span these punctuation marks or line breaks.
PHRASE_BREAKS = ".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"

_SHARDS_PER_TASK = 4
_ROWS_PER_BATCH = 1 << 16
# A shard id is the global position of its first symbol: the partition id followed by this many offset bits.
_POSITION_BITS = 40
_SHARD_SCHEMA = (
    "shard long, lang string, word string, start int, size int, index binary"
)


@dataclass(frozen=True)
class Phrasing:
    """Collocation mining settings. Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is a fragment if a longer candidate containing it has at least ``fragment_percent`` of its count.
    ``shard_bytes`` is the approximate text size per index and does not affect the result.
    """

    min_count: int = 100
    max_words: int = 5
    fragment_percent: int = 100
    shard_bytes: int = 10 << 20

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.fragment_percent, self.shard_bytes) < 1
            or self.max_words < 2
        ):
            raise ValueError(
                "min_count, fragment_percent and shard_bytes must be positive, and max_words at least 2"
            )


def mine_collocations(docs: DataFrame, config: Phrasing = Phrasing()) -> DataFrame:
    """Find and score all non-fragment candidates per ``lang``, using the full ``text`` of every row.

    Words are split on spaces and tabs, with A-Z lowercased; overlapping occurrences are all counted.
    Each two-way split of a phrase scores exactly ``1000 * count * n_tokens // (left_count * right_count)``,
    and the lowest-scoring split is used (the first on ties). Returns ``lang, phrase, n_words``, those four
    counts (``n_tokens`` is the language's total word count) and ``score``.

    A null language becomes ``und``. Null and empty texts have no words, and an oversized text gets its own
    shard. Duplicate rows are counted separately. Empty input returns no rows; other columns are ignored.
    """
    phrases = frequent_phrases(docs, config).filter(array_size("words") > 1)
    count = col("count")
    n_words = array_size("words")

    def get_fragment_id(id_col: str, subphrase_count: Column) -> Column:
        return when(
            100 * count >= config.fragment_percent * subphrase_count, col(id_col)
        )

    def score_split(n_left: Column) -> Column:
        left = element_at("heads", n_left)
        right = element_at("tails", n_left + 1)
        score = call_function(
            "div",
            _to_decimal(count) * col("n_tokens") * 1000,
            _to_decimal(left) * right,
        )
        return struct(
            score.alias("score"),
            n_left.alias("at"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    # One-word extensions suffice: any phrase between a fragment and a longer candidate is at least as frequent.
    ids = array(
        get_fragment_id("prefix", element_at("heads", -2)),
        get_fragment_id("suffix", element_at("tails", 2)),
    )
    fragments = phrases.select(
        (n_words - 1).alias("n_words"), explode(array_compact(ids)).alias("id")
    )
    min_split = array_min(transform(sequence(lit(1), n_words - 1), score_split))
    collocations = phrases.withColumn("n_words", n_words).join(
        fragments, ["n_words", "id"], "left_anti"
    )
    return collocations.withColumns(
        {"phrase": array_join("words", " "), "cut": min_split}
    ).select(
        "lang",
        "phrase",
        "n_words",
        "count",
        "cut.left_count",
        "cut.right_count",
        "n_tokens",
        "cut.score",
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per language with their ``rank``: by score, then count, then phrase UTF-8 bytes."""
    return top_k_per_group(
        collocations, ["lang"], [desc("score"), desc("count"), "phrase"], limit
    )


def frequent_phrases(docs: DataFrame, config: Phrasing = Phrasing()) -> DataFrame:
    """Return ``id, lang, words, count, n_tokens`` for all words and phrases occurring at least ``min_count`` times.

    Ids are unique among phrases of the same length. ``prefix`` and ``suffix`` are the ids of the phrase
    without its last and first word, respectively. ``heads`` holds the count of the prefix ending at each
    word, and ``tails`` the count of the suffix starting at each word.
    """
    shards = materialize(_index_shards(docs, config))
    indexes = shards.filter(col("index").isNotNull()).select("shard", "index")
    words = shards.filter(col("word").isNotNull()).drop("index")
    n_tasks = max(
        shuffle_partitions(docs), min(indexes.count() // _SHARDS_PER_TASK, MAX_TASKS)
    )

    frequent = _sum_across_shards(words, ["lang", "word"], config.min_count, n_tasks)
    totals = materialize(words.groupBy("lang").agg(F.sum("size").alias("n_tokens")))
    unigram_cols = {
        "words": array("word"),
        "heads": array("count"),
        "tails": array("count"),
    }
    levels = [
        materialize(
            salted_join(_deduplicate_phrases(frequent), totals, "lang")
            .withColumns(unigram_cols)
            .drop("word")
        )
    ]
    frequent = frequent.withColumn("mirror", col("start"))
    while len(levels) < config.max_words:
        frequent = _sum_across_shards(
            _extend_phrases(indexes, frequent, n_tasks),
            ["prefix", "suffix"],
            config.min_count,
            n_tasks,
        )
        levels.append(
            materialize(
                _reconstruct_phrases(_deduplicate_phrases(frequent), levels[-1])
            )
        )
    return reduce(
        lambda acc, level: acc.unionByName(level, allowMissingColumns=True), levels
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(38,0)")


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slice_by_size(sizes, max(shard_bytes // 32, 1)):
            size = int(sizes[row_slice].sum()) + len(sizes[row_slice])
            if buffer and buffered_bytes + size > shard_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes += size
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_shard(shard: pa.Table) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Encode a shard as symbols with a separator after each segment. Also return each symbol's language and word."""
    words = TokenizedTexts.split(shard["text"], " \t" + PHRASE_BREAKS)
    languages = shard["lang"].combine_chunks()
    languages = languages.dictionary_encode()
    word_languages = np.repeat(
        languages.indices.to_numpy().astype(np.int64), words.counts
    )
    (language_codes, word_codes), symbols = distinct_rows([word_languages, words.codes])

    is_break = np.zeros(256, bool)
    is_break[list(PHRASE_BREAKS.encode())] = True
    follows_break = np.zeros(len(symbols) + 1, bool)
    follows_break[
        np.searchsorted(
            words.starts, np.append(np.flatnonzero(is_break[words.data]), words.offsets)
        )
    ] = True
    positions = np.arange(len(follows_break)) + np.cumsum(follows_break)
    text = np.zeros(positions[-1], np.int32)
    text[positions[:-1]] = symbols + 1
    return (
        text,
        languages.dictionary.take(language_codes),
        words.distinct.take(word_codes).cast(pa.string()),
    )


def _index_shards(docs: DataFrame, config: Phrasing) -> DataFrame:
    """Build an FM-index per shard, emitting one ``index`` row plus one interval row per distinct word."""
    require_columns(docs, ["lang", "text"], "table of documents")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId() << _POSITION_BITS
        for text, languages, words in map(
            _encode_shard, _split_into_shards(batches, config.shard_bytes)
        ):
            fm_index = FmIndex.build(text, config.max_words)
            start, _, size = (column.astype(np.int32) for column in fm_index.symbols())
            columns = {
                "shard": np.full(len(words), shard_id),
                "lang": languages,
                "word": words,
                "start": start,
            }
            word_batch = pa.record_batch(
                {**columns, "size": size, "index": pa.nulls(len(words), pa.binary())}
            )
            yield from iter_chunks(word_batch, _ROWS_PER_BATCH)
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "index": fm_index.to_bytes()}], word_batch.schema
            )
            shard_id += len(text)

    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    return spread(
        docs.select(language, "text").filter(col("text").isNotNull())
    ).mapInArrow(index_partition, _SHARD_SCHEMA)


def _sum_across_shards(
    intervals: DataFrame, phrase: Sequence[str], min_count: int, n_tasks: int
) -> DataFrame:
    """Keep the intervals of frequent phrases, adding the global ``count`` and an ``id`` from the first interval.

    A phrase has at most one row per shard, so skew from common words is bounded by the number of shards.
    """
    phrase_window = Window.partitionBy(*phrase)
    with_counts = intervals.repartition(n_tasks, *phrase).withColumns(
        {
            "count": F.sum("size").over(phrase_window),
            "id": F.min(col("shard") + col("start")).over(phrase_window),
        }
    )
    return materialize(with_counts.filter(col("count") >= min_count))


def _deduplicate_phrases(intervals: DataFrame) -> DataFrame:
    return intervals.filter(col("id") == col("shard") + col("start")).drop(
        "shard", *Intervals._fields
    )


def _extend_phrases(indexes: DataFrame, frequent: DataFrame, n_tasks: int) -> DataFrame:
    """Return per-shard intervals for the one-word extensions whose ``prefix`` and ``suffix`` are both frequent."""

    def extend_shard(index: pa.Table, phrases: pa.Table) -> pa.Table:
        ids, intervals = phrases["id"].to_numpy(), Intervals(
            *(phrases[name].to_numpy() for name in Intervals._fields)
        )
        prefixes = suffixes = np.zeros(0, np.int64)
        if phrases.num_rows:
            prefixes, suffixes, intervals = FmIndex.from_bytes(
                index["index"][0].as_py()
            ).extend(intervals)
        id_columns = {
            "shard": phrases["shard"].take(prefixes),
            "prefix": ids[prefixes],
            "suffix": ids[suffixes],
        }
        return pa.table(
            id_columns
            | {
                name: column.astype(np.int32)
                for name, column in intervals._asdict().items()
            }
        )

    inputs = (indexes, frequent.select("shard", "id", *Intervals._fields))
    grouped_indexes, grouped_phrases = (
        df.repartition(n_tasks, "shard").groupBy("shard") for df in inputs
    )
    schema = "shard long, prefix long, suffix long, start int, mirror int, size int"
    return grouped_indexes.cogroup(grouped_phrases).applyInArrow(extend_shard, schema)


def _reconstruct_phrases(phrases: DataFrame, prev_level: DataFrame) -> DataFrame:
    prefixes = prev_level.select(
        col("id").alias("prefix"), "lang", "n_tokens", "words", "heads"
    )
    suffixes = prev_level.select(
        col("id").alias("suffix"), element_at("words", -1).alias("last"), "tails"
    )
    extended = {
        "words": array_append("words", col("last")),
        "heads": array_append("heads", col("count")),
        "tails": array_prepend("tails", col("count")),
    }
    return (
        salted_join(salted_join(phrases, prefixes, "prefix"), suffixes, "suffix")
        .withColumns(extended)
        .drop("last")
    )
