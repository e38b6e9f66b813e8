"""Preprocess raw documents into tokenized training data.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and reads
auxiliary tables from ``sf_dir``. Every stage but the last preserves its input columns regardless of their
names; the last does not pass them through. Texts are never truncated, and empty input yields empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tonemill.llm import drop_contaminated, drop_near_duplicates
from tonemill.llm.queries import (
    SCORE_THRESHOLD,
    deduplicate_shared_lines,
    encode_documents,
    train_quality_model,
    read,
)
from tonemill.llm.tables import materialize
from tonemill.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the trusted documents in ``labels``.

    Nothing is dropped if there are no trusted documents. Null text is scored as an empty string,
    and duplicate rows are either all kept or all dropped.
    """
    model = train_quality_model(docs, read(spark, sf_dir, "labels"))
    return docs.filter(model.score(col("text")) >= SCORE_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared across documents and recompute ``n_chars`` for the modified rows.

    Null and empty texts are unchanged. Duplicate rows are all kept and count as one document.
    """
    cleaned_df = deduplicate_shared_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_dropped") > 0, length).otherwise(col("row.n_chars"))
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Only one row is kept even if that document has duplicate rows. Texts that are null or contain
    no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages in ``benchmark``.

    Texts that are null or contain no words are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return untruncated ``input_ids`` for each document, with digests of the IDs and the decoded text."""
    return encode_documents(docs)


STAGES = [
    ("quality_filter", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(arguments.out)
