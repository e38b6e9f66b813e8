"""Build a frequency-ranked vocabulary from a corpus and encode documents as blocks of word ids."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    uuid,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tonemill.llm.packets import distinct_rows, pack, factorize, unpack
from tonemill.llm.tables import (
    repartition_round_robin,
    eager_shuffle_cleanup,
    materialize,
    select_texts,
)
from tonemill.llm.words import TokenizedTexts, iter_text_slices
from tonemill.operators.ordering import with_row_number
from tonemill.sources.tables import require_columns

NO_WORD, UNKNOWN, START, END, FIRST_WORD = range(5)

BLOCK_BYTES = 8 << 20

_CHUNKS_PER_TASK = 3


def compute_chunk_count(df: DataFrame, total_size: int, max_chunk_size: int) -> int:
    """Return the number of chunks needed to stay within ``max_chunk_size``, with at least a few per core."""
    return max(
        math.ceil(total_size / max_chunk_size),
        _CHUNKS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_chunk(df: DataFrame, chunk_col: str, n_chunks: int) -> DataFrame:
    """Repartition to a few chunks per task, so that task count grows with the data while task size stays bounded."""
    return repartition_round_robin(
        df, chunk_col, math.ceil(n_chunks / _CHUNKS_PER_TASK)
    )


@dataclass(frozen=True, eq=False)
class WordCounts:
    """Run-length encoded word counts: each id in the run starting at ``first_ids[i]`` occurs ``counts[i]`` times.

    Ids are ordered by frequency, and a corpus of N words has fewer than sqrt(2N) distinct counts, so this is
    small enough to send to every task regardless of vocabulary size. The last run is a sentinel after the last word.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive counts and the number of tokens with each. Includes ``END`` but not ``START``."""
        is_token = (self.first_ids[:-1] >= END) & (self.counts[:-1] > 0)
        return self.counts[:-1][is_token], np.diff(self.first_ids)[is_token]


@dataclass(frozen=True)
class Block:
    """A batch of documents as one id sequence, ``words[ranks]``, with each delimited by ``START`` and ``END``."""

    doc_ids: pa.Array
    words: np.ndarray
    ranks: np.ndarray
    is_start: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, row_index: int) -> Block:
        ids, _ = unpack(batch["ids"][row_index : row_index + 1])
        return cls(batch["doc_ids"][row_index].values, *factorize(ids), ids == START)

    def ngrams(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the distinct n-grams, left-padded with ``START``, and the index of the one ending at each position."""
        if order == 1:
            return [self.words], self.ranks
        columns = [self.ranks]
        while len(columns) < order:
            columns.insert(
                0, np.where(self.is_start, self.ranks, np.roll(columns[0], 1))
            )
        distinct, inverse = distinct_rows(columns)
        return [self.words[column] for column in distinct], inverse


@dataclass(frozen=True, eq=False)
class Lexicon:
    """A distributed ``word, id`` vocabulary table with no size limit, and the count of each id."""

    table: DataFrame
    counts: WordCounts

    @classmethod
    def count(cls, docs: DataFrame) -> Lexicon:
        """Count the words in the full text of each document, splitting on ASCII whitespace and lowercasing A-Z."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in iter_text_slices(
                (batch["text"] for batch in batches), BLOCK_BYTES
            ):
                words = TokenizedTexts.split(texts)
                yield pa.record_batch(
                    {
                        "word": words.distinct.cast(pa.string()),
                        "count": np.bincount(words.codes),
                    }
                )

        partial_counts = (
            select_texts(docs)
            .select("text")
            .mapInArrow(count_words, "word string, count long")
        )
        totals = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            ranked = with_row_number(totals, [desc("count"), "word"], "rank")
        table = ranked.select(
            "word", (col("rank") - 1 + FIRST_WORD).alias("id"), "count"
        )

        id_ranges = sorted(
            table.groupBy("count").agg(F.min("id"), F.max("id")).collect(), reverse=True
        )
        sentinel_id = id_ranges[-1][2] + 1 if id_ranges else FIRST_WORD
        n_docs = docs.count()
        first_ids = [
            NO_WORD,
            START,
            END,
            *(first_id for _, first_id, _ in id_ranges),
            sentinel_id,
        ]
        counts = [0, n_docs, n_docs, *(count for count, _, _ in id_ranges), 0]
        return cls(
            table.drop("count"), WordCounts(np.array(first_ids), np.array(counts))
        )

    def encode(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Encode documents as materialized ``block, doc_ids, ids`` rows, each covering about ``block_bytes`` of text.

        Words are deduplicated per block before the vocabulary join, so frequent words do not become hot keys.
        """
        require_columns(docs, ["doc_id", "text"], "table of documents")
        n_bytes = (
            docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
        )
        n_chunks = compute_chunk_count(docs, n_bytes, block_bytes)
        chunk_id = pmod(xxhash64("doc_id", "text"), lit(n_chunks))
        chunks = repartition_by_chunk(
            docs.select(chunk_id.alias("lot"), "doc_id", "text"), "lot", n_chunks
        ).groupBy("lot")

        def extract_distinct_words(chunk: pa.Table) -> pa.Table:
            words = TokenizedTexts.split(chunk["text"]).distinct.cast(pa.string())
            return pa.table(
                {"lot": pa.repeat(chunk["lot"][0], len(words)), "word": words}
            )

        def encode_chunk(chunk: pa.Table, vocab: pa.Table) -> pa.Table:
            words = TokenizedTexts.split(chunk["text"])
            vocab_indices = pc.index_in(
                words.distinct, vocab["word"].cast(pa.large_string()).combine_chunks()
            )
            word_ids = (
                vocab["id"]
                .take(vocab_indices)
                .fill_null(UNKNOWN)
                .to_numpy()[words.codes]
            )
            ends = np.cumsum(words.counts + 2) - 1
            ids = np.full(ends[-1] + 1, START)
            ids[ends], ids[np.arange(len(word_ids)) + 2 * words.owners() + 1] = (
                END,
                word_ids,
            )
            doc_ids = pa.ListArray.from_arrays(
                [0, chunk.num_rows], chunk["doc_id"].combine_chunks()
            )
            return pa.table(
                {"doc_ids": doc_ids, "ids": pack(ids, np.array([0, len(ids)]))}
            )

        chunk_vocab = chunks.applyInArrow(
            extract_distinct_words, "lot int, word string"
        ).join(self.table, "word")
        schema = (
            StructType()
            .add("doc_ids", ArrayType(docs.schema["doc_id"].dataType))
            .add("ids", "binary")
        )
        blocks = chunks.cogroup(
            repartition_by_chunk(chunk_vocab, "lot", n_chunks).groupBy("lot")
        ).applyInArrow(encode_chunk, schema)
        return materialize(blocks.select(uuid().alias("block"), "doc_ids", "ids"))
