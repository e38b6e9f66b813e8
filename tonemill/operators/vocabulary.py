"""Encode texts as padded token id sequences using a fitted or frozen vocabulary."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tonemill.config import Cleaning, Preparation
from tonemill.functions.sequences import UNKNOWN_ID, pad
from tonemill.functions.text import split_tokens, tokenize
from tonemill.operators.joins import MAX_BROADCAST_ROWS, collect_if_small, salted_join
from tonemill.operators.word_counts import count_words, top_words
from tonemill.session import checkpoint, materialize, shuffle_partitions, spread
from tonemill.sources import files
from tonemill.sources.tables import require_columns
from tonemill.sources.versions import Versions

# Buckets per micro-batch partition when regrouping tokens, so a whole partition need not fit in memory at once.
_PARTS_PER_PARTITION = 8


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A word-to-id lookup table and the settings needed to encode text reproducibly.

    A new instance is unfitted; :meth:`fit`, :meth:`with_entries` and :meth:`load` return a fitted one.
    """

    max_words: int = Preparation.max_words
    max_len: int = Preparation.max_len
    cleaning: Cleaning = Cleaning()
    max_broadcast_words: int = MAX_BROADCAST_ROWS
    _entries: DataFrame | None = None

    @classmethod
    def of(cls, preparation: Preparation) -> Vocabulary:
        return cls(preparation.max_words, preparation.max_len, preparation.cleaning)

    @property
    def entries(self) -> DataFrame:
        """The ``word, token_id`` rows with ``1 <= token_id < max_words``."""
        if self._entries is None:
            raise ValueError("The vocabulary has not been fitted or loaded yet")
        return self._entries

    @cached_property
    def checksum(self) -> str:
        """An order-independent checksum of the entries."""
        n_entries, xor_hash = self.entries.agg(
            count("*"), bit_xor(xxhash64("word", "token_id"))
        ).first()
        return f"{n_entries}:{xor_hash}"

    def with_entries(self, word_index: DataFrame) -> Vocabulary:
        """Return a copy that uses an existing word-to-id table. Words with out-of-range ids are treated as unknown."""
        require_columns(word_index, ["word", "token_id"], "vocabulary")
        valid_entries = word_index.filter(
            col("token_id").between(UNKNOWN_ID, self.max_words - 1)
        )
        return replace(
            self, _entries=valid_entries.select("word", col("token_id").cast("int"))
        )

    def tokenize(self, rows: DataFrame, text_column: str) -> DataFrame:
        """Replace a raw text column with ``tokens``."""
        tokens = tokenize(col(text_column), self.cleaning)
        return rows.withColumn(text_column, tokens).withColumnRenamed(
            text_column, "tokens"
        )

    def fit(self, corpus: DataFrame, id_column: str, text_column: str) -> Vocabulary:
        """Assign ids to the most frequent words in the raw, untruncated texts."""
        return self.fit_counts(
            count_words(self.tokenize(spread(corpus), text_column), id_column)
        )

    def fit_counts(self, counts: DataFrame) -> Vocabulary:
        """Assign ids to the most frequent words in the output of ``count_words``."""
        return self.with_entries(checkpoint(top_words(counts, self.max_words)))

    def look_up(self, rows: DataFrame, tokens: Column) -> DataFrame:
        """Add an ``ids`` column with one id per token, in order, without truncation or padding.

        A vocabulary within the broadcast limit uses a map-side lookup, avoiding a shuffle.
        A larger one is joined to the tokens. Both paths support batch and streaming DataFrames.
        """
        if self._in_memory is None:
            return (
                self._join_to_stream(rows, tokens)
                if rows.isStreaming
                else self._look_up_by_join(rows, tokens)
            )
        broadcast_vocab = self._broadcast

        # Spark scans a map literal linearly; Arrow looks tokens up in a hash table.
        @arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            words, ids = broadcast_vocab.value
            token_lists = pc.split_pattern(
                pc.if_else(pc.equal(texts, ""), None, texts), " "
            )
            vocab_indices = pc.index_in(
                token_lists.values, value_set=words.cast(texts.type)
            )
            return pa.ListArray.from_arrays(
                token_lists.offsets, ids.take(vocab_indices).fill_null(UNKNOWN_ID)
            )

        return rows.withColumn("ids", token_ids(tokens))

    def encode_tokens(
        self,
        rows: DataFrame,
        tokens: Column,
        padding: str = "post",
        truncating: str = "post",
    ) -> DataFrame:
        """Add ``n_tokens``, counted before truncation, and a ``sequence`` of exactly ``max_len`` ids."""
        sequence = pad(col("ids"), self.max_len, padding, truncating)
        encoded = self.look_up(rows, tokens)
        return encoded.withColumns(
            {"n_tokens": array_size("ids"), "sequence": sequence}
        ).drop("ids")

    def encode(
        self,
        rows: DataFrame,
        text_column: str,
        padding: str = "post",
        truncating: str = "post",
    ) -> DataFrame:
        """Clean and tokenize a raw text column, then encode it with :meth:`encode_tokens`."""
        return self.encode_tokens(
            rows, tokenize(col(text_column), self.cleaning), padding, truncating
        )

    def save(self, path: str) -> None:
        """Save the entries and settings together, replacing any previous version at ``path``."""
        spark = self.entries.sparkSession
        with Versions(spark, path).publish() as folder:
            if self._in_memory is None:
                self.entries.write.parquet(f"{folder}/entries")
            else:
                files.write_small_table(spark, f"{folder}/entries", self._in_memory)
            settings = {
                "max_words": self.max_words,
                "max_len": self.max_len,
                "cleaning": asdict(self.cleaning),
            }
            files.write_json(spark, f"{folder}/settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        folder = Versions(spark, path).require_latest("vocabulary")
        settings = files.read_json(spark, f"{folder}/settings.json")
        unfitted_vocab = cls(
            settings["max_words"],
            settings["max_len"],
            Cleaning.from_dict(settings["cleaning"]),
        )
        return unfitted_vocab.with_entries(
            spark.read.schema("word string, token_id int").parquet(f"{folder}/entries")
        )

    @cached_property
    def _in_memory(self) -> pa.Table | None:
        return collect_if_small(self.entries, self.max_broadcast_words)

    @cached_property
    def _broadcast(self) -> Broadcast:
        columns = [column.combine_chunks() for column in self._in_memory.columns]
        return self.entries.sparkSession.sparkContext.broadcast(columns)

    def _look_up_by_join(self, rows: DataFrame, tokens: Column) -> DataFrame:
        keyed = materialize(
            rows.withColumns({"_row": monotonically_increasing_id(), "_tokens": tokens})
        )
        words = keyed.select(
            "_row", posexplode(split_tokens(col("_tokens"))).alias("pos", "word")
        )
        ids = (
            salted_join(words, self.entries, "word", "left")
            .fillna({"token_id": UNKNOWN_ID})
            .groupBy("_row")
            .agg(
                sort_array(collect_list(struct("pos", "token_id")))["token_id"].alias(
                    "ids"
                )
            )
        )
        empty_ids = array().cast("array<int>")
        return keyed.join(ids, "_row", "left").select(
            *rows.columns, coalesce("ids", empty_ids).alias("ids")
        )

    def _join_to_stream(self, rows: DataFrame, tokens: Column) -> DataFrame:
        """Look up token ids with a stream-static join and regroup them within each micro-batch.

        A grouped map avoids the unbounded state of a streaming aggregation. Each source row is attached
        to its first token and keyed by a content hash, so task retries partition it deterministically.
        A stream cannot be sampled for skew, so the most frequent words (lowest ids) are used as hot keys.
        """
        bucket_id = pmod(
            F.hash("row"), lit(_PARTS_PER_PARTITION * shuffle_partitions(rows))
        ).alias("part")
        keyed = rows.select(struct("*").alias("row"), tokens.alias("tokens"))
        keyed = keyed.select("*", bucket_id, xxhash64("tokens").alias("key"))
        words = keyed.select(
            "*", posexplode_outer(split_tokens(col("tokens"))).alias("pos", "word")
        ).drop("tokens")
        words = words.withColumn("row", when(coalesce("pos", lit(0)) == 0, col("row")))
        hot_keys = self.entries.orderBy("token_id").limit(shuffle_partitions(rows))
        schema = StructType([words.schema["row"]]).add("ids", ArrayType(IntegerType()))
        joined = salted_join(words, self.entries, "word", "left", known=hot_keys).drop(
            "word"
        )
        return (
            joined.groupBy("part")
            .applyInArrow(regroup_words, schema)
            .select("row.*", "ids")
        )


def regroup_words(words: pa.Table) -> pa.Table:
    """Rebuild the ``ids`` list for each ``row`` from unordered ``key, pos, token_id`` records of multiple texts.

    Identical texts share a key and therefore an id list. An empty text has a single record with a null ``pos``.
    """
    source_rows = words.filter(words["row"].is_valid())
    tokens = words.drop_columns("row").filter(words["pos"].is_valid())
    deduped = tokens.group_by(["key", "pos", "token_id"], use_threads=False).aggregate(
        []
    )
    deduped = deduped.sort_by([("key", "ascending"), ("pos", "ascending")])
    keys, key_indices = np.unique(source_rows["key"].to_numpy(), return_inverse=True)
    offsets = np.append(
        np.searchsorted(deduped["key"].to_numpy(), keys), deduped.num_rows
    ).astype(np.int32)
    ids = pa.ListArray.from_arrays(
        offsets, deduped["token_id"].fill_null(UNKNOWN_ID).combine_chunks()
    )
    return pa.table({"row": source_rows["row"], "ids": ids.take(key_indices)})
