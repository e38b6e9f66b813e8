"""Queries for CSV ingestion and export of reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if

from tonemill.plans.ingest import ingest_uploads
from tonemill.session import new_temp_path, spread
from tonemill.sources.corpus_csv import MISSING_VALUES, export_csv, read_export
from tonemill.sources.tables import read_table
from tonemill.sources.uploads import parse_uploads, rejections


def ingest_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads into a corpus table, quarantining invalid files and records with a rejection reason."""
    tables = ingest_uploads(
        read_table(spark, data_dir, "review_files"), new_temp_path(spark, "ingest")
    )
    return tables.read("corpus").drop("file_name")


def rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected files and individually rejected records per rejection reason."""
    rejected = rejections(parse_uploads(read_table(spark, data_dir, "review_files")))
    return rejected.groupBy("reason").agg(
        count_distinct("file_id").alias("n_files"),
        count_if(col("record_no") > 0).alias("n_records"),
    )


def export_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through CSV with a header. Only missing-value markers change, becoming null."""
    corpus = read_table(spark, data_dir, "reviews").select(
        "review_id", "review", "sentiment"
    )
    path = new_temp_path(spark, "export")
    export_csv(spread(corpus), path)
    return read_export(spark, path, corpus.schema)


EXPORTED_CORPUS_SQL = f"""
SELECT review_id, if(review IN {MISSING_VALUES}, NULL, review) AS review,
       if(sentiment IN {MISSING_VALUES}, NULL, sentiment) AS sentiment
FROM reviews"""
