"""Read and write a corpus as CSV files with headers. For unvalidated files, see :mod:`tonemill.sources.uploads`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, transform, when
from pyspark.sql.types import StringType, StructField, StructType

from tonemill.session import checkpoint
from tonemill.sources import files
from tonemill.sources.csv_records import (
    RANGE_BYTES,
    CsvRecords,
    read_file_ranges,
    list_files,
    split_fields,
    unquote,
)
from tonemill.sources.versions import Versions

# CSV values that are read as null.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# By default, Spark escapes with a backslash and trims whitespace on write, both of which corrupt free text.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def missing_as_null(value: Column) -> Column:
    return when(~value.isin(*MISSING_VALUES), value)


def read_csv(
    spark: SparkSession,
    path: str | None,
    schema: StructType | str | None = None,
    number_as: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read multiline CSV files with headers. Unlike Spark's reader, this splits large files across tasks.

    All files must have the same header, and none may end inside quotes. Without a schema every column is a
    string; with one, the header must match it. Missing fields are null and extra fields are ignored.
    If ``number_as`` names a column that does not exist, it is added as a 1-based row number, ordered by
    file path and then by position in the file.
    """
    parsed = CsvRecords.of(
        read_file_ranges(
            spark, files.require_path(spark, path, "CSV input"), range_bytes
        )
    )
    files_df = checkpoint(list_files(spark, path).join(parsed.files, "file_id"))
    schema = _resolve_schema(
        files_df, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    record_offset = F.sum("n_records").over(Window.orderBy("path")) - col("n_records")
    records_df = parsed.records_with(
        files_df.select("file_id", "n_records", record_offset.alias("offset"))
    )
    values = transform(transform(split_fields(col("record")), unquote), missing_as_null)
    columns = [
        get("values", i).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    if number_as and number_as not in schema.names:
        columns.append((col("offset") + col("record_no")).alias(number_as))
    return records_df.withColumn("values", values).select(*columns)


def _resolve_schema(files_df: DataFrame, schema: StructType | None) -> StructType:
    by_header = files_df.filter(col("header").isNotNull()).groupBy(
        when(~col("is_cut_off"), transform(split_fields(col("header")), unquote)).alias(
            "names"
        )
    )
    samples = by_header.agg(F.min("path").alias("path")).orderBy("names").take(2)
    if samples and samples[0].names is None:
        raise ValueError(f"The CSV file {samples[0].path} ends inside quotes")
    expected = schema.names if schema else samples[0].names if samples else []
    for names, path in samples:
        if names != expected:
            raise ValueError(
                f"The CSV file {path} has the header {names}, not {expected}"
            )
    unique_names = (
        name if name and expected.index(name) == i else f"_c{i}"
        for i, name in enumerate(expected)
    )
    return schema or StructType(
        [StructField(name, StringType()) for name in unique_names]
    )


def export_csv(corpus_df: DataFrame, path: str) -> str:
    """Publish a new CSV export at ``path``, with one file per partition, and return its folder."""
    with Versions(corpus_df.sparkSession, path).publish() as folder:
        corpus_df.write.options(**_CSV_OPTIONS, quoteAll=True, lineSep="\n").csv(
            f"{folder}/csv"
        )
    return f"{folder}/csv"


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    number_as: str | None = None,
) -> DataFrame:
    """Read the latest export at ``path``."""
    return read_csv(
        spark,
        f"{Versions(spark, path).require_latest('CSV export')}/csv",
        schema,
        number_as,
    )
