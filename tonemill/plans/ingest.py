"""Ingestion stage: load a labelled corpus into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tonemill.config import CorpusColumns
from tonemill.operators.joins import broadcast_if_small
from tonemill.operators.ordering import with_row_number
from tonemill.session import checkpoint, materialize
from tonemill.sources import files
from tonemill.sources.corpus_csv import read_csv, read_export
from tonemill.sources.csv_records import RANGE_BYTES, read_file_ranges
from tonemill.sources.keyed import KeyedTables
from tonemill.sources.tables import require_columns
from tonemill.sources.uploads import (
    get_accepted_records,
    get_upload_statuses,
    list_uploads,
    parse_ranges,
    parse_uploads,
    rejections,
)
from tonemill.sources.versions import Versions


def upload_tables(spark: SparkSession, path: str) -> KeyedTables:
    """Return the ``files``, ``corpus`` and ``quarantine`` tables written by :func:`ingest_uploads`."""
    return KeyedTables(spark, path, index="files", key=("file_id",))


def ingest_uploads(
    uploads: DataFrame, path: str, columns: CorpusColumns = CorpusColumns()
) -> KeyedTables:
    """Upsert accepted records into the corpus and quarantine the rest. Ingesting an upload is idempotent."""
    require_columns(
        uploads, ["file_id", "file_name", "arrived_at", "csv_text"], "table of uploads"
    )
    return _save(uploads, parse_uploads(uploads, columns), path)


def ingest_files(
    spark: SparkSession,
    source_path: str | None,
    path: str,
    columns: CorpusColumns = CorpusColumns(),
    range_bytes: int = RANGE_BYTES,
) -> KeyedTables:
    """Ingest raw CSV files from ``source_path`` as uploads. Files are split across tasks, so they can be any size."""
    uploads = checkpoint(list_uploads(spark, source_path))
    return _save(
        uploads,
        parse_ranges(
            uploads, read_file_ranges(spark, source_path, range_bytes), columns
        ),
        path,
    )


def _save(uploads: DataFrame, parsed: DataFrame, path: str) -> KeyedTables:
    tables = upload_tables(uploads.sparkSession, path)
    parsed = materialize(parsed)
    statuses = get_upload_statuses(parsed).join(
        uploads.select("file_id", "arrived_at"), "file_id"
    )
    tables.upsert(
        files=statuses,
        corpus=get_accepted_records(parsed),
        quarantine=rejections(parsed),
    )
    return tables


def _build_corpus(tables: KeyedTables, id_column: str) -> DataFrame:
    """Return the corpus with ids assigned in arrival order, so that a new file does not change existing ids."""
    records = tables.read("corpus").join(
        broadcast_if_small(tables.read().select("file_id", "arrived_at")), "file_id"
    )
    return with_row_number(
        records, ["arrived_at", "file_name", "file_id", "record_no"], id_column
    ).drop("arrived_at")


def load_corpus(
    spark: SparkSession, path: str | None, columns: CorpusColumns = CorpusColumns()
) -> DataFrame:
    """Read a corpus from ingested uploads, an export, CSV with a header (suffix ``csv`` or ``csv.gz``) or Parquet.

    If the id column is missing, ids are assigned in read order and the corpus is materialized to Parquet
    to keep them stable. A CSV corpus is also materialized, so that it is parsed only once.
    """
    path = files.require_path(spark, path, "corpus")
    latest = Versions(spark, path).latest()
    is_csv = (
        files.exists(spark, f"{latest}/csv")
        if latest
        else path.rstrip("/").lower().endswith(("csv", "csv.gz"))
    )
    if is_csv:
        corpus = (read_export if latest else read_csv)(
            spark, path, number_as=columns.id
        )
    else:
        corpus = (
            _build_corpus(upload_tables(spark, path), columns.id)
            if latest
            else spark.read.parquet(path)
        )
    require_columns(corpus, [columns.text, columns.label], f"corpus at {path}")
    if columns.id not in corpus.columns:
        return materialize(corpus.withColumn(columns.id, monotonically_increasing_id()))
    return (
        materialize(corpus.withColumn(columns.id, col(columns.id).cast("long")))
        if is_csv
        else corpus
    )
