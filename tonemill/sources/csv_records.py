"""Split CSV text into records and fields, including when multiple tasks read one file.

A quoted field may contain line breaks, so a line alone does not show whether it starts a record. Each
file is therefore split into ranges of whole lines, and each range is parsed twice: assuming it starts
outside quotes, and assuming it starts inside. A prefix scan over the small per-range summaries resolves
each range's actual quote state and first record number. Record text is shuffled only for records that
cross a range boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    lag,
    last,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
)

from tonemill.functions.binding import let
from tonemill.operators.joins import GroupSummary, broadcast_if_small
from tonemill.session import checkpoint, materialize

RANGE_BYTES = 1 << 20

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
# A quote is special only at the start of a field. Quoting lasts until the closing quote or the end of the file.
_FIELD = rf'(?:"{_QUOTED_CONTENT}(?:"|\z))?+(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_NEXT_FIELD = rf"\G,({_FIELD})"
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_QUOTED_PART = rf'\A"({_QUOTED_CONTENT})"'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split text that starts outside quotes into records, skipping empty lines between them."""
    return regexp_extract_all(text, lit(_RECORD))


def has_unclosed_quote(records: Column) -> Column:
    return coalesce(
        try_element_at(records, lit(-1)).rlike(_ENDS_INSIDE_QUOTES), lit(False)
    )


def split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_NEXT_FIELD))


def unquote(field: Column) -> Column:
    def unescape_with_suffix(quoted: Column) -> Column:
        return concat(
            replace(quoted, lit('""'), lit('"')), substr(field, length(quoted) + 3)
        )

    return when(
        field.startswith('"'),
        let(regexp_extract(field, _QUOTED_PART, 1), unescape_with_suffix),
    ).otherwise(field)


def _file_id() -> Column:
    return xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
        "file_id"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files as ``file_id, path, modified_at`` without opening them. The ID is a hash of the other two columns."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        _file_id(), "path", col("modificationTime").alias("modified_at")
    )


def read_file_ranges(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read files as ranges of whole lines (``file_id, position, text``), using the splits of Spark's text reader.

    The text reader strips any byte order mark. A line feed is appended to the last line if it has none.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            range_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // range_bytes
            )
            keys = np.stack(
                [
                    batch["file_id"].to_numpy(),
                    batch["position"].field("split").to_numpy(),
                    range_ids,
                ]
            )
            starts = np.flatnonzero(np.append(True, np.diff(keys).any(axis=0)))
            lines = pa.ListArray.from_arrays(
                np.append(starts, len(batch)).astype(np.int32), batch["text"]
            )
            yield batch.drop_columns("text").take(starts).append_column(
                "text", pc.binary_join(lines, b"")
            )

    position = col("_metadata.file_block_start").alias(
        "split"
    ), monotonically_increasing_id().alias("line")
    text = concat("value", lit("\n")).cast("binary").alias("text")
    lines_df = spark.read.text(path, lineSep="\n").select(
        _file_id(), struct(*position).alias("position"), text
    )
    return lines_df.mapInArrow(concat_lines, lines_df.schema).withColumn(
        "text", col("text").cast("string")
    )


def split_text_ranges(
    files_df: DataFrame, text: Column, range_chars: int = RANGE_BYTES
) -> DataFrame:
    """Split files stored one per row into ranges of whole lines, and repartition the ranges across tasks."""
    ranges = regexp_extract_all(
        strip_byte_order_mark(text), lit(rf"(?s)\G(.{{1,{range_chars}}}+[^\n]*+\n?)")
    )
    return files_df.select(
        "file_id", posexplode(ranges).alias("position", "text")
    ).repartition("file_id", "position")


@dataclass(frozen=True, eq=False)
class CsvRecords:
    """Raw CSV records and per-file metadata.

    ``records`` has ``file_id, record_no, record`` for the records after each file's header, numbered from 1.

    ``files`` has ``file_id``, the raw ``header``, ``n_records`` and ``is_cut_off``, which is true if the
    file ends inside quotes. In that case the unterminated last record, which may span most of the file,
    is truncated at the end of the range where it starts.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, ranges_df: DataFrame) -> CsvRecords:
        """Parse and number the records in file ranges, which are ordered by ``position``."""
        summarised_df = materialize(
            ranges_df.withColumns(
                {
                    "if_outside": _summarise_range(False),
                    "if_inside": _summarise_range(True),
                }
            )
        )
        states_df = checkpoint(_scan_quote_states(summarised_df.drop("text")))
        resolved_df = summarised_df.select(*ranges_df.columns).join(
            broadcast_if_small(states_df), ["file_id", "position"]
        )

        has_fragments = (
            col("starts_inside") | col("ends_inside") | (col("first_no") == 0)
        )
        fragments_df = _extract_record_fragments(
            resolved_df.filter(has_fragments)
        ).filter(col("is_fragment") & ~col("is_never_closed"))
        sorted_fragments = sort_array(collect_list(struct("position", "record")))[
            "record"
        ]
        reassembled_df = materialize(
            fragments_df.groupBy("file_id", "record_no").agg(
                array_join(sorted_fragments, "").alias("record")
            )
        )

        complete_df = (
            _extract_record_fragments(resolved_df)
            .filter(~col("is_fragment"))
            .select(*reassembled_df.columns)
        )
        headers_df = reassembled_df.filter(col("record_no") == 0).select(
            "file_id", col("record").alias("header")
        )
        n_records = greatest(F.sum("n_begun") - 1, lit(0)).alias("n_records")
        file_stats_df = states_df.groupBy("file_id").agg(
            n_records, F.max("open_no").isNotNull().alias("is_cut_off")
        )
        return cls(
            file_stats_df.join(headers_df, "file_id", "left"),
            complete_df.union(reassembled_df.filter(col("record_no") > 0)),
        )

    def records_with(self, files_df: DataFrame) -> DataFrame:
        """Return the records of the files in ``files_df``, joined to its columns. Large files stay split across tasks."""
        return (
            GroupSummary(files_df.withColumnRenamed("n_records", "n"), ["file_id"])
            .attach(self.records)
            .drop("n")
        )


def _split_range_records(starts_inside: Column) -> Column:
    """Split a range into records, prepending an opening quote if it starts inside a quoted field."""
    return split_records(concat(when(starts_inside, '"').otherwise(""), col("text")))


def _summarise_range(starts_inside: bool) -> Column:
    def summarise(records: Column) -> Column:
        n_started = array_size(records) - int(starts_inside)
        return struct(
            n_started.alias("n_begun"), has_unclosed_quote(records).alias("ends_inside")
        )

    return let(_split_range_records(lit(starts_inside)), summarise)


def _scan_quote_states(summaries_df: DataFrame) -> DataFrame:
    """Compute each range's start and end quote states, and the number of its first full or partial record.

    A range either resets the quote state to a fixed value, preserves it or toggles it. The state after any
    range is therefore the value of the last reset, inverted once for each later toggle. The windows contain
    one small row per range and no text. ``open_no`` is the number of the file's unterminated record, if any.
    """
    window = Window.partitionBy("file_id").orderBy("position")
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    from_outside = col("if_outside.ends_inside")
    from_inside = col("if_inside.ends_inside")
    is_swapped = col("is_swapped")
    starts_inside = col("starts_inside")
    base_state = last(
        when(from_outside == from_inside, from_outside != is_swapped), ignorenulls=True
    ).over(window)
    return (
        summaries_df.withColumn(
            "is_swapped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(base_state, lit(False)) != is_swapped)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(window))
        .withColumn(
            "n_begun",
            when(starts_inside, col("if_inside.n_begun")).otherwise(
                col("if_outside.n_begun")
            ),
        )
        .select(
            *("file_id", "position", "starts_inside", "ends_inside", "n_begun"),
            (
                F.sum("n_begun").over(window)
                - col("n_begun")
                - starts_inside.cast("int")
            ).alias("first_no"),
            when(
                last("ends_inside").over(file_window),
                F.sum("n_begun").over(file_window) - 1,
            ).alias("open_no"),
        )
    )


def _extract_record_fragments(ranges_df: DataFrame) -> DataFrame:
    """Explode each range into complete records and fragments. Headers are always flagged as fragments."""
    record_no = col("first_no") + col("at")
    index = col("at")
    text = col("piece")
    is_continuation = col("starts_inside") & (index == 0)
    is_incomplete = col("ends_inside") & (
        index == col("n_begun") + col("starts_inside").cast("int") - 1
    )
    return ranges_df.select(
        "*", posexplode(_split_range_records(col("starts_inside"))).alias("at", "piece")
    ).select(
        "file_id",
        "position",
        record_no.alias("record_no"),
        when(is_continuation, substr(text, lit(2))).otherwise(text).alias("record"),
        (is_continuation | is_incomplete | (record_no == 0)).alias("is_fragment"),
        (is_continuation & record_no.eqNullSafe(col("open_no"))).alias(
            "is_never_closed"
        ),
    )
