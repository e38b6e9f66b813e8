"""Remove boilerplate lines repeated across many documents, such as menus, banners and licence notices."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    floor,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tonemill.functions.binding import let
from tonemill.llm.tables import row_key, materialize, select_texts, with_annotations
from tonemill.llm.words import WHITESPACE, ascii_lower, slice_by_size, hash_strings
from tonemill.operators.joins import salted_join

_BITS_PER_LINE = 16
_BITS_PER_HASH = 5
_SLICE_WORDS = 1 << 12


@dataclass(frozen=True, eq=False)
class RepeatBloomFilter:
    """A Bloom filter of hashes seen at least twice, built using an auxiliary filter of hashes seen at least once.

    It has no false negatives and a false positive rate of about 1 in 200. All bits for a hash fall
    in one 64-bit word. The words are stored in a distributed ``slice, twice`` table, which grows with
    the number of hashes and is never collected on a single machine.
    """

    slices: DataFrame
    n_slices: int

    @classmethod
    def build(cls, hashes: DataFrame) -> RepeatBloomFilter:
        """Build from a materialized table with a ``hash`` column, merging each task's partial filters by slice."""
        n_slices = max(
            1, math.ceil(hashes.count() * _BITS_PER_LINE / 64 / _SLICE_WORDS)
        )

        def build_partial_filters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_idx, mask = (column.to_numpy() for column in batch.columns)
                word_idx, once, twice = _merge_filter_words(
                    word_idx, mask, np.zeros_like(mask)
                )
                slice_ids, slice_starts = np.unique(
                    word_idx // _SLICE_WORDS, return_index=True
                )
                offsets = np.append(slice_starts, len(word_idx)).astype(np.int32)
                arrays = [
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (word_idx % _SLICE_WORDS, once, twice)
                ]
                yield pa.record_batch(
                    [pa.array(slice_ids), *arrays], ["slice", "word", "once", "twice"]
                )

        def merge_slice(partials: pa.Table) -> pa.Table:
            word_idx, _, twice = _merge_filter_words(
                *(
                    pc.list_flatten(partials[name]).to_numpy()
                    for name in partials.column_names[1:]
                )
            )
            dense = np.zeros(_SLICE_WORDS, np.int64)
            dense[word_idx] = twice
            return pa.table({"slice": partials["slice"][:1], "twice": [dense]})

        bits = hashes.select(_filter_word_index(n_slices), _mask())
        partials = bits.mapInArrow(
            build_partial_filters,
            "slice long, word array<long>, once array<long>, twice array<long>",
        )
        return cls(
            materialize(
                partials.groupBy("slice").applyInArrow(
                    merge_slice, "slice long, twice array<long>"
                )
            ),
            n_slices,
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``hash`` may be a duplicate.

        Each row is shuffled to its filter slice, so the input should be narrow and deduplicated.
        """
        word_idx = _filter_word_index(self.n_slices)
        joined = df.join(
            self.slices.hint("merge"), floor(word_idx / _SLICE_WORDS) == col("slice")
        )
        bits = get("twice", (word_idx % _SLICE_WORDS).cast("int"))
        return joined.filter(bits.bitwiseAND(_mask()) == _mask()).select(*df.columns)


def _filter_word_index(n_slices: int) -> Column:
    return pmod(xxhash64("hash"), lit(n_slices * _SLICE_WORDS))


def _mask() -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(shiftrightunsigned(hash, {6 * i}) & 63))"
        for i in range(_BITS_PER_HASH)
    )
    return expr(" | ".join(bit_exprs))


def _merge_filter_words(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge filter words by index. A ``twice`` bit is set if either word has it in ``twice`` or both in ``once``."""
    order = np.argsort(word_idx)
    word_idx = word_idx[order]
    once = once[order]
    twice = twice[order]
    stride = 1
    while (matches := np.flatnonzero(word_idx[stride:] == word_idx[:-stride])).size:
        twice[matches] |= twice[matches + stride] | (
            once[matches] & once[matches + stride]
        )
        once[matches] |= once[matches + stride]
        stride *= 2
    is_first = np.diff(word_idx, prepend=-1) > 0
    return word_idx[is_first], once[is_first], twice[is_first]


def hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``row_key, line, hash`` for every line whose normalized key has at least ``min_length`` code points.

    ``is_repeat`` flags hashes that are duplicated within a single batch, which can skip the Bloom filter lookup.
    """
    keyed_docs = select_texts(docs).select(row_key().alias("row_key"), "text")

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
        keys = pc.ascii_trim(lines.flatten(), WHITESPACE)
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        row_idx = pc.list_parent_indices(lines).to_numpy()[eligible_idx]
        line_idx = (eligible_idx - lines.offsets.to_numpy()[row_idx]).astype(np.int32)
        hashes = hash_strings(keys.take(eligible_idx))
        return pa.record_batch(
            {
                "row_key": batch["row_key"].take(row_idx),
                "line": line_idx,
                "hash": hashes.view(np.int64),
            }
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_slices = slice_by_size(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            )
            line_hashes = pa.Table.from_batches(
                [hash_batch(batch[row_slice]) for row_slice in row_slices]
            )
            _, inverse, counts = np.unique(
                line_hashes["hash"].to_numpy(), return_inverse=True, return_counts=True
            )
            yield from line_hashes.append_column(
                "is_repeat", pa.array(counts[inverse] > 1)
            ).combine_chunks().to_batches()

    line_schema = StructType.fromDDL("line int, hash long, is_repeat boolean")
    return keyed_docs.mapInArrow(
        hash_partition, StructType([keyed_docs.schema["row_key"], *line_schema])
    )


def find_candidate_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``row_key, line, key`` for all repeated lines, plus a few false positives.

    Each batch probes the Bloom filter at most once per hash, so a very common line does not skew its slice.
    Keys are then extracted from the text for the candidate lines only.
    """
    line_hashes = materialize(hash_lines(docs, min_length))
    candidates = line_hashes.filter("is_repeat").union(
        RepeatBloomFilter.build(line_hashes).suspects(
            line_hashes.filter("NOT is_repeat")
        )
    )
    candidates_by_row = materialize(
        candidates.groupBy("row_key").agg(collect_set("line").alias("lines"))
    )

    def extract_lines(annotation: Column) -> dict[str, Column]:
        def to_line_structs(lines: Column) -> Column:
            return transform(
                annotation["lines"],
                lambda idx: struct(idx.alias("line"), lines[idx].alias("raw")),
            )

        return {
            "row_key": annotation["row_key"],
            "lines": let(split("text", "\n"), to_line_structs),
        }

    candidate_docs = with_annotations(
        select_texts(docs), candidates_by_row, extract_lines
    ).filter(col("row_key").isNotNull())
    key = ascii_lower(btrim("raw", lit(WHITESPACE))).alias("key")
    return candidate_docs.select("row_key", inline("lines")).select(
        "row_key", "line", key
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, keep: str = "first"
) -> DataFrame:
    """Remove each line found in at least ``min_documents`` documents from the ``text`` of all but one of them.

    Lines are split on line feeds and compared by a normalized key, with ASCII whitespace trimmed and
    A-Z lowercased. Lines with keys shorter than ``min_length`` code points are always kept. A repeated
    line is kept in the document with the smallest ``doc_id``, or the largest with ``keep="last"``.

    Only candidate lines from a :class:`RepeatBloomFilter` are shuffled, then verified by exact key.

    All columns are preserved, and ``n_lines`` and ``n_dropped`` are added or replaced. Null or empty text counts
    as one empty line and is unchanged; a text with all lines removed becomes empty. Rows with the same id
    count as one document. So do all rows with a null id, which never keep a repeated line.
    """
    if keep not in ("first", "last") or min_documents < 2:
        raise ValueError("keep must be 'first' or 'last', and min_documents at least 2")
    candidates = materialize(find_candidate_lines(docs, min_length))
    key_doc_pairs = candidates.select("key", "row_key.doc_id").distinct()
    canonical_doc_id = F.min("doc_id") if keep == "first" else F.max("doc_id")
    repeated_keys = key_doc_pairs.groupBy("key").agg(
        count("*").alias("n_documents"), canonical_doc_id.alias("keeper")
    )
    repeated_keys = materialize(
        repeated_keys.filter(col("n_documents") >= min_documents)
    )

    duplicates = salted_join(candidates, repeated_keys, "key").filter(
        ~col("row_key.doc_id").eqNullSafe(col("keeper"))
    )
    lines_to_drop = materialize(
        duplicates.groupBy("row_key").agg(collect_set("line").alias("lines"))
    )
    return with_annotations(
        docs,
        lines_to_drop,
        lambda annotation: _line_removal_columns(annotation["lines"]),
    )


def _line_removal_columns(drop_indices: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), drop_indices
        )
        return array_join(transform(keep_indices, lambda idx: lines[idx]), "\n")

    n_newlines = octet_length("text") - octet_length(
        replace("text", lit("\n"), lit(""))
    )
    return {
        "text": when(drop_indices.isNull(), col("text")).otherwise(
            let(split("text", "\n"), join_remaining_lines)
        ),
        "n_lines": coalesce(n_newlines, lit(0)).cast("long") + 1,
        "n_dropped": coalesce(array_size(drop_indices), lit(0)).cast("long"),
    }
