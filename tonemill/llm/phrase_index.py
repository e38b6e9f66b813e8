"""A positional inverted index with exact phrase and proximity search, built only on DataFrame functions."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_min,
    array_remove,
    array_size,
    arrays_zip,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from tonemill.llm.tables import row_key, setting, materialize, select_texts
from tonemill.llm.words import NON_WORD
from tonemill.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    is_broadcastable,
    salted_join,
)
from tonemill.session import new_temp_path

_TERM_BUCKETS = 16
# Tokens are never empty, so the empty term serves as the end-of-document sentinel. It has its own bucket.
_END, _END_BUCKET = "", _TERM_BUCKETS
_OCCURRENCE = ("phrase", "doc", "start")


def tokenize_for_index(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z. Null has no tokens."""
    normalized = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + NON_WORD,
        string.ascii_lowercase + " " * len(NON_WORD),
    )
    return array_remove(split(normalized, " "), "")


def _term_bucket() -> Column:
    return when(col("term") == _END, _END_BUCKET).otherwise(
        pmod(F.hash("term"), lit(_TERM_BUCKETS))
    )


@dataclass(frozen=True, eq=False)
class PhraseIndex:
    """An inverted index with one ``term, doc, pos`` posting per token, where ``doc`` is a generated row id.

    The index is partitioned by term hash, so a search reads only the buckets that contain its terms.
    Each task writes one segment per bucket, which avoids a shuffle and spreads the posting list of a very
    frequent term across all segments. A final sentinel posting stores each document's length and ``row_key``.
    ``frequencies`` holds the ``count`` of each ``term``, so a search finds its rarest terms without reading postings.
    """

    postings: DataFrame
    frequencies: DataFrame
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index the full ``text`` of every row into the new directory ``path`` (default: a shared temp path)."""
        spark = docs.sparkSession
        path = path or new_temp_path(spark, "phrase-index")
        keyed_docs = select_texts(docs).select(
            monotonically_increasing_id().alias("doc"), row_key().alias("key"), "text"
        )
        terms = array_append(tokenize_for_index(col("text")), _END)
        sentinel_row_key = when(col("term") == _END, col("key"))
        postings = keyed_docs.select(
            "doc", "key", posexplode(terms).alias("pos", "term")
        ).select(
            "term",
            "doc",
            "pos",
            sentinel_row_key.alias("row_key"),
            _term_bucket().alias("bucket"),
        )
        # Keeping one writer open per bucket lets a task write its postings without sorting them first.
        with setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", 2 * _TERM_BUCKETS
        ):
            postings.write.parquet(
                f"{path}/postings", partitionBy="bucket", compression="zstd"
            )
        postings = spark.read.schema(postings.schema).parquet(f"{path}/postings")
        frequencies = (
            postings.filter(col("bucket") != _END_BUCKET).groupBy("term").count()
        )
        frequencies.write.parquet(f"{path}/frequencies", compression="zstd")
        return cls(
            postings,
            spark.read.schema(frequencies.schema).parquet(f"{path}/frequencies"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(
            spark.read.parquet(f"{path}/postings"),
            spark.read.parquet(f"{path}/frequencies"),
        )

    def documents(self) -> DataFrame:
        """Return ``doc, doc_id, row_key, n_words`` for every indexed row."""
        sentinels = self.postings.filter(col("bucket") == _END_BUCKET)
        return sentinels.select(
            "doc", "row_key.doc_id", "row_key", col("pos").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique ``phrase`` id and its ``words``.

        Each posting of a phrase's rarest term gives a candidate start position. Intersecting these with the
        second rarest term's postings, shifted by its offset, removes nearly all false positives. One scan
        reads these two posting lists, and a second reads the rest, for the remaining phrases and documents
        only. Each scan is pruned to its terms' buckets, and phrases with an out-of-vocabulary term are skipped.

        With ``slop``, a term may be up to that many positions from its expected position, with the phrase
        anchored at its rarest term. No two terms may match the same position. Returns ``phrase, doc,
        first_word, last_word, exact``, with zero-based positions. An empty phrase matches nothing.
        """
        if slop < 0:
            raise ValueError(f"slop must not be negative, got {slop}")
        length = array_size("words").alias("length")
        terms = self._rank_terms(
            materialize(
                phrases.select(
                    "phrase", length, posexplode("words").alias("offset", "term")
                )
            )
        )
        candidate_starts = self._plausible_starts(
            terms.filter(col("rarity") <= 2), slop
        )
        candidate_docs, candidate_phrases = (
            broadcast_if_small(
                materialize(candidate_starts.select(key).distinct()),
                self.max_broadcast_rows,
            )
            for key in ("doc", "phrase")
        )
        terms = terms.join(candidate_phrases, "phrase", "left_semi")
        postings, _ = self._lists(
            terms, self.postings.join(candidate_docs, "doc", "left_semi")
        )

        term_matches = self._intersect(candidate_starts, terms, postings, slop)
        matches = (
            _assign_distinct_positions(term_matches) if slop else term_matches
        ).groupBy(*_OCCURRENCE, "length")
        matches = matches.agg(
            count("pos").alias("n_found"),
            F.min("pos").alias("first_word"),
            F.max("pos").alias("last_word"),
            bool_and(col("pos") == col("start") + col("offset")).alias("exact"),
        )
        full_matches = matches.filter(col("n_found") == col("length"))
        if slop:
            return full_matches.groupBy("phrase", "doc", "first_word", "last_word").agg(
                F.max("exact").alias("exact")
            )
        return full_matches.select("phrase", "doc", "first_word", "last_word", "exact")

    def _join(self, df: DataFrame, terms: DataFrame, join_key: str) -> DataFrame:
        """Broadcast-join ``terms`` if small enough; otherwise salt the join to handle skewed terms or phrases."""
        if is_broadcastable(terms, self.max_broadcast_rows):
            return df.join(broadcast(terms), join_key)
        return salted_join(df, terms, join_key)

    def _lists(self, terms: DataFrame, postings: DataFrame) -> tuple[DataFrame, bool]:
        """Return ``postings`` pruned to the buckets of ``terms``, and whether they were also filtered by term.

        The term filter is applied only if it needs no shuffle; otherwise it is left to the downstream join.
        """
        distinct_terms = materialize(terms.select("term").distinct())
        buckets = distinct_terms.agg(collect_set(_term_bucket())).first()[0]
        pruned_postings = postings.filter(col("bucket").isin(buckets)).select(
            "term", "doc", "pos"
        )
        if is_broadcastable(distinct_terms, self.max_broadcast_rows):
            return (
                pruned_postings.join(broadcast(distinct_terms), "term", "left_semi"),
                True,
            )
        return pruned_postings, False

    def _rank_terms(self, terms: DataFrame) -> DataFrame:
        """Add each term's ``rarity`` rank in its phrase (1 is rarest). Drop phrases with an out-of-vocabulary term."""
        phrase_window = Window.partitionBy("phrase")
        rarity = row_number().over(phrase_window.orderBy("count", "offset"))
        terms_with_counts = salted_join(terms, self.frequencies, "term")
        ranked = terms_with_counts.withColumns(
            {"rarity": rarity, "n_known": count("*").over(phrase_window)}
        )
        return materialize(
            ranked.filter(col("n_known") == col("length")).drop("count", "n_known")
        )

    def _plausible_starts(self, rarest_terms: DataFrame, slop: int) -> DataFrame:
        """Return candidate ``phrase, doc, start`` rows where a phrase's two rarest terms match within ``slop``."""
        postings, is_filtered = self._lists(rarest_terms, self.postings)
        postings = materialize(postings) if is_filtered else postings
        anchors = self._join(postings, rarest_terms.filter(col("rarity") == 1), "term")
        candidates = anchors.select(
            "phrase", "doc", (col("pos") - col("offset")).alias("start")
        )
        second_rarest = rarest_terms.filter(col("rarity") == least("length", lit(2)))
        confirmed = self._intersect(
            candidates if is_filtered else materialize(candidates),
            second_rarest,
            postings,
            slop,
        )
        return materialize(confirmed.select(*_OCCURRENCE).distinct())

    def _intersect(
        self, starts: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
    ) -> DataFrame:
        """Return the postings of ``terms`` within ``slop`` of their expected offset from one of the ``starts``."""
        expected_positions = (
            self._join(starts, terms, "phrase")
            .withColumn(
                "shift", explode(sequence(lit(-slop), lit(slop))) if slop else lit(0)
            )
            .withColumn("pos", col("start") + col("offset") + col("shift"))
        )
        # Force a sort-merge join: postings compress so well that Spark would underestimate and broadcast them.
        return expected_positions.join(postings.hint("merge"), ["doc", "pos", "term"])


def _assign_distinct_positions(term_matches: DataFrame) -> DataFrame:
    """Assign a distinct ``pos`` to each term of a candidate match, or null if none is available.

    Each term gets its nearest position unless that causes a collision. In that case terms greedily take the first
    free position, in order. All windows have the same width, so this finds a valid assignment whenever one exists.
    """
    group_cols = [*_OCCURRENCE, "length"]
    nearest = F.min(struct(F.abs("shift"), "pos"))["pos"].alias("nearest")
    term_positions = term_matches.groupBy(*group_cols, "offset").agg(
        nearest, collect_list("pos").alias("options")
    )
    sorted_terms = sort_array(
        collect_list(struct("offset", "nearest", "options"))
    ).alias("words")

    def assign_first_free(assigned: Column, candidates: Column) -> Column:
        return array_append(assigned, array_min(array_except(candidates, assigned)))

    greedy_positions = aggregate(
        "words.options", array().cast("array<int>"), assign_first_free
    )
    preferred = col("words.nearest")
    positions = when(array_distinct(preferred) == preferred, preferred).otherwise(
        greedy_positions
    )
    assignments = arrays_zip(
        col("words.offset").alias("offset"), positions.alias("pos")
    )
    return (
        term_positions.groupBy(*group_cols)
        .agg(sorted_terms)
        .select(*group_cols, inline(assignments))
    )
