"""Validation of uploaded CSV files.

Spark's CSV reader cannot number a file's records, resolve columns per file or detect truncated
files. This module splits files into records and fields with linear-time regexes instead. Small files
stored in a single row are parsed in place; all others are split into ranges and parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    posexplode,
    substring_index,
    transform,
    when,
)

from tonemill.config import CorpusColumns
from tonemill.operators.joins import broadcast_if_small
from tonemill.session import checkpoint, spread
from tonemill.sources import csv_records, files
from tonemill.sources.corpus_csv import missing_as_null
from tonemill.sources.csv_records import RANGE_BYTES, CsvRecords, split_fields, unquote


def list_uploads(spark: SparkSession, path: str | None) -> DataFrame:
    """List raw CSV files as ``file_id, file_name, arrived_at``. The ID is a hash of the path and modification time."""
    files_df = csv_records.list_files(
        spark, files.require_path(spark, path, "uploaded CSV files")
    )
    file_name = substring_index("path", "/", -1).alias("file_name")
    return files_df.select("file_id", file_name, col("modified_at").alias("arrived_at"))


def parse_uploads(
    uploads_df: DataFrame,
    columns: CorpusColumns = CorpusColumns(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Parse each upload's ``csv_text`` into numbered records and validate each file and record.

    Returns ``file_id, file_name, record_no``, the text and label columns, ``reason`` (null when
    accepted) and, for rejected rows, ``raw_record``. Record 0 is the header and holds the file-level
    validation result; a rejected file has no other rows.
    """
    is_large = octet_length("csv_text") > range_bytes
    parsed_df = _parse_whole_files(
        spread(uploads_df.filter(~is_large.eqNullSafe(True))), columns
    )
    large_df = uploads_df.filter(is_large)
    if large_df.isEmpty():
        return parsed_df
    return parsed_df.union(
        parse_ranges(
            large_df,
            csv_records.split_text_ranges(large_df, col("csv_text"), range_bytes),
            columns,
        )
    )


def _parse_whole_files(uploads_df: DataFrame, columns: CorpusColumns) -> DataFrame:
    records = col("records")
    text = csv_records.strip_byte_order_mark(col("csv_text"))
    split_df = uploads_df.select(
        "file_id", "file_name", csv_records.split_records(text).alias("records")
    )
    files_df = split_df.withColumns(
        {
            "header": get(records, 0),
            "is_cut_off": csv_records.has_unclosed_quote(records),
        }
    )
    output_records = when(col("file_reason").isNull(), records).otherwise(
        array("header")
    )
    records_df = _validate_files(files_df, columns).select(
        "*", posexplode(output_records).alias("record_no", "record")
    )
    return _validate_records(records_df.drop("records"), columns)


def parse_ranges(
    uploads_df: DataFrame,
    ranges_df: DataFrame,
    columns: CorpusColumns = CorpusColumns(),
) -> DataFrame:
    """Parse uploads (``file_id, file_name``) like :func:`parse_uploads`, taking their text from ``ranges_df``."""
    parsed = CsvRecords.of(ranges_df)
    files_df = uploads_df.select("file_id", "file_name").join(
        parsed.files, "file_id", "left"
    )
    validated_df = checkpoint(_validate_files(files_df, columns))
    headers_df = validated_df.withColumns(
        {"record_no": lit(0), "record": col("header")}
    )
    records_df = parsed.records_with(
        validated_df.filter(col("file_reason").isNull()).drop("header")
    )
    return _validate_records(
        records_df.union(headers_df.select(*records_df.columns)), columns
    )


def _validate_files(uploads_df: DataFrame, columns: CorpusColumns) -> DataFrame:
    """Derive the column layout and any rejection reason (``file_reason``) from ``header`` and ``is_cut_off``."""
    layout = {
        "n_columns": array_size("names"),
        "text_at": array_position("names", columns.text).cast("int"),
        "label_at": array_position("names", columns.label).cast("int"),
    }
    reason = (
        when(col("header").isNull(), "file is empty")
        .when(col("is_cut_off"), "file ends inside quotes")
        .when(col("text_at") == 0, f"header has no column {columns.text}")
        .when(col("label_at") == 0, f"header has no column {columns.label}")
    )
    with_names_df = uploads_df.withColumn(
        "names", transform(split_fields(col("header")), unquote)
    )
    return (
        with_names_df.withColumns(layout)
        .withColumn("file_reason", reason)
        .drop("names")
    )


def _validate_records(records_df: DataFrame, columns: CorpusColumns) -> DataFrame:
    record_reason = when(
        array_size("fields") > col("n_columns"),
        "record has more fields than the header",
    )
    values_df = records_df.withColumn(
        "fields", split_fields(col("record"))
    ).withColumns(
        {
            "text_value": unquote(get("fields", col("text_at") - 1)),
            "label_value": unquote(get("fields", col("label_at") - 1)),
            "reason": coalesce("file_reason", record_reason),
        }
    )
    return values_df.select(
        "file_id",
        "file_name",
        col("record_no").cast("long"),
        missing_as_null(col("text_value")).alias(columns.text),
        missing_as_null(col("label_value")).alias(columns.label),
        "reason",
        when(col("reason").isNotNull(), col("record")).alias("raw_record"),
    )


def get_upload_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per upload, with the reason if the entire file was rejected."""
    return parsed_df.filter(col("record_no") == 0).select(
        "file_id", "file_name", "reason"
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter((col("record_no") > 0) & col("reason").isNull()).drop(
        "reason", "raw_record"
    )


def get_latest_uploads(parsed_df: DataFrame) -> DataFrame:
    """Return the highest accepted ``file_id`` for each ``file_name``."""
    accepted_df = get_upload_statuses(parsed_df).filter(col("reason").isNull())
    return accepted_df.groupBy("file_name").agg(F.max("file_id").alias("file_id"))


def get_latest_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted records of the uploads selected by :func:`get_latest_uploads`."""
    latest_ids_df = broadcast_if_small(get_latest_uploads(parsed_df).select("file_id"))
    return get_accepted_records(parsed_df).join(latest_ids_df, "file_id", "left_semi")


def rejections(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files (record 0) and rejected records, with their reasons."""
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        "file_id", "file_name", "record_no", "reason", "raw_record"
    )
