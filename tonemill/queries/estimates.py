"""Approximate queries for large corpora and score logs where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.functions.scores import encode_label
from tonemill.functions.text import tokenize
from tonemill.operators import profile, sketches
from tonemill.operators.classification import usable
from tonemill.plans.evaluate import RUN_AND_SPLIT
from tonemill.session import spread
from tonemill.sources.tables import read_table


def _load_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").select(
        encode_label(col("sentiment")).alias("label"), "review"
    )


def _load_tokenized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_load_labelled_reviews(spark, data_dir)).select(
        "label", tokenize(col("review")).alias("tokens")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of raw text length per class, within 0.1% rank error."""
    lengths = profile.with_lengths(
        _load_labelled_reviews(spark, data_dir).filter(col("review").isNotNull())
    )
    quantiles = sketches.approx_quantiles(
        lengths, ["label"], profile.MEASURES, percents=(25, 50, 75, 95, 99)
    )
    return quantiles.select(
        "label",
        "measure",
        "percent",
        col("n").alias("n_texts"),
        col("value").alias("length"),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count, overall and per class, with about 1% relative error."""
    return sketches.approx_distinct_words(_load_tokenized_reviews(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words that account for at least 0.01% of all tokens."""
    return sketches.approx_frequent_words(_load_tokenized_reviews(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per run and split to within 0.005, in a single pass over the scores."""
    return sketches.approx_roc_auc(
        usable(read_table(spark, data_dir, "model_scores")), RUN_AND_SPLIT
    )
