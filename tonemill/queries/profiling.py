"""Exploratory profiling queries for the corpus: columns, labels and raw text lengths."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonemill.functions.scores import SENTIMENTS
from tonemill.operators import profile
from tonemill.plans import explore
from tonemill.queries import sql
from tonemill.session import checkpoint, new_temp_path
from tonemill.sources.tables import read_table

_LENGTHS_CTE = f"""lengths AS (
    SELECT *, length(review)::INT AS char_count, len({sql.words("review")})::INT AS word_count FROM reviews)"""


def _word_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_frequencies(
        read_table(spark, data_dir, "reviews"), "review", ["sentiment"], ["word_count"]
    )


def explore_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all corpus reports and return review counts and length statistics, overall and per label."""
    return explore.explore_corpus(
        read_table(spark, data_dir, "reviews"), new_temp_path(spark, "corpus-reports")
    )


CORPUS_OVERVIEW_SQL = f"""
WITH {_LENGTHS_CTE}
SELECT if(grouping(sentiment) = 1, 'all', 'label') AS scope, sentiment, count(*) AS n_reviews,
       count(*) / (SELECT nullif(count(*), 0) FROM reviews) AS share, count(*) - count(review) AS null_texts,
       avg(char_count) AS mean_chars, median(char_count) AS median_chars, avg(word_count) AS mean_words,
       stddev_samp(word_count) AS std_words, median(word_count) AS median_words,
       min(word_count) AS min_word_count, max(word_count) AS max_word_count
FROM lengths GROUP BY ROLLUP (sentiment) HAVING grouping(sentiment) = 1 OR sentiment IS NOT NULL"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and payload size of each column."""
    return profile.column_profile(read_table(spark, data_dir, "reviews"))


DATASET_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
           count(*) - count({name}) AS null_count, null_count / nullif(row_count, 0) AS null_share,
           coalesce({size_expr}, 0)::BIGINT AS payload_bytes
    FROM reviews"""
    for name, data_type, size_expr in [
        ("review_id", "bigint", "8 * count(review_id)"),
        ("film_id", "bigint", "8 * count(film_id)"),
        ("review", "string", "sum(strlen(review))"),
        ("sentiment", "string", "sum(strlen(sentiment))"),
    ]
)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each label, ranked by descending count."""
    return profile.label_distribution(read_table(spark, data_dir, "reviews"))


LABEL_DISTRIBUTION_SQL = """
SELECT sentiment, count(*) AS n_reviews, count(*) / (SELECT count(*) FROM reviews) AS share,
       row_number() OVER (ORDER BY count(*) DESC, sentiment)::INT AS place
FROM reviews WHERE sentiment IS NOT NULL GROUP BY sentiment"""


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each raw review in code points and in words."""
    return profile.with_lengths(read_table(spark, data_dir, "reviews")).select(
        "review_id", *profile.MEASURES
    )


TEXT_LENGTHS_SQL = (
    f"WITH {_LENGTHS_CTE} SELECT review_id, char_count, word_count FROM lengths"
)


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, min, max and exact median of character and word counts."""
    return profile.length_stats(
        profile.length_frequencies(read_table(spark, data_dir, "reviews"), "review", [])
    )


LENGTH_STATS_SQL = f"WITH {_LENGTHS_CTE}" + " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, count({measure}) AS n_texts, avg({measure}) AS mean_length,
           stddev_samp({measure}) AS std_length, min({measure}) AS min_length, max({measure}) AS max_length,
           median({measure}) AS median_length
    FROM lengths""" for measure in profile.MEASURES)


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a word count histogram with 50 equal-width bins, overall and per label."""
    return profile.length_histogram(
        checkpoint(_word_counts_by_label(spark, data_dir)), "sentiment"
    )


LENGTH_HISTOGRAM_SQL = f"""
WITH {_LENGTHS_CTE}, scoped AS (
    SELECT {{'scope': 'all', 'sentiment': NULL::VARCHAR}} AS series, word_count AS value
    FROM lengths WHERE review IS NOT NULL
    UNION ALL
    SELECT {{'scope': 'label', 'sentiment': sentiment}}, word_count
    FROM lengths WHERE review IS NOT NULL AND sentiment IS NOT NULL)
SELECT series.*, bin, bin_start, bin_end, n AS n_reviews FROM {sql.histogram("scoped")}"""


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for word counts per label: quartiles, whiskers and outlier counts."""
    return profile.length_box_stats(_word_counts_by_label(spark, data_dir), "sentiment")


LENGTH_BOX_STATS_SQL = f"""
WITH {_LENGTHS_CTE}, boxes AS (
    SELECT sentiment, count(*) AS n_texts, quantile_cont(word_count, 0.25) AS q1, median(word_count) AS median,
           quantile_cont(word_count, 0.75) AS q3, list(word_count) AS counts
    FROM lengths WHERE review IS NOT NULL AND sentiment IS NOT NULL GROUP BY sentiment),
whiskers AS (
    SELECT *, least(q1, list_min(list_filter(counts, lambda n: n >= q1 - 1.5 * (q3 - q1)))) AS whisker_low,
           greatest(q3, list_max(list_filter(counts, lambda n: n <= q3 + 1.5 * (q3 - q1)))) AS whisker_high
    FROM boxes)
SELECT * EXCLUDE (counts), len(list_filter(counts, lambda n: n < whisker_low)) AS low_outliers,
       len(list_filter(counts, lambda n: n > whisker_high)) AS high_outliers
FROM whiskers"""


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of word counts for negative and positive reviews."""
    return profile.length_density(
        checkpoint(_word_counts_by_label(spark, data_dir)), "sentiment", SENTIMENTS
    )


LENGTH_DENSITY_SQL = f"""
WITH {_LENGTHS_CTE}, labelled AS (
    SELECT sentiment AS series, word_count AS value
    FROM lengths WHERE review IS NOT NULL AND sentiment IN ('negative', 'positive'))
SELECT series AS sentiment, point, x, density, bandwidth, list_avg(members) AS mean_words,
       list_median(members) AS median_words
FROM {sql.density("labelled", points=100, overhang=0)}"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three reviews with their text truncated."""
    return profile.preview_rows(read_table(spark, data_dir, "reviews"))


PREVIEW_ROWS_SQL = f"""
SELECT review_id, sentiment, {sql.preview("review", 100)} AS preview FROM reviews ORDER BY review_id LIMIT 3"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random reviews from the whole corpus and five per sentiment."""
    reviews_df = read_table(spark, data_dir, "reviews").drop("film_id")
    sample_dfs = (
        profile.sample_rows(reviews_df, label=label).select(
            lit(label or "all").alias("scope"), "*"
        )
        for label in (None, *SENTIMENTS)
    )
    return reduce(DataFrame.unionByName, sample_dfs)
