"""Queries for the individual text cleaning steps, the full pipeline, and the effect of its options."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.config import ENGLISH_STOP_WORDS, Cleaning
from tonemill.functions import text
from tonemill.operators import cleaning
from tonemill.queries import sql
from tonemill.session import spread
from tonemill.sources.tables import read_table


def _select_review_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        spread(read_table(spark, data_dir, "reviews"))
        .withColumns(columns)
        .select("review_id", *columns)
    )


def clean_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from reviews and decode common entities."""
    return _select_review_columns(
        spark, data_dir, clean_text=text.clean_html(col("review"))
    )


CLEAN_HTML_SQL = (
    f"SELECT review_id, {sql.strip_html('review')} AS clean_text FROM reviews"
)


def remove_special(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs, email addresses and digits from reviews, returning the text with and without punctuation."""
    return _select_review_columns(
        spark,
        data_dir,
        clean_text=text.remove_special(col("review")),
        with_punctuation=text.remove_special(col("review"), keep_punctuation=True),
    )


REMOVE_SPECIAL_SQL = f"""
SELECT review_id, {sql.remove_special_chars("review")} AS clean_text,
       {sql.remove_special_chars("review", keep_punctuation=True)} AS with_punctuation
FROM reviews"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove words listed in the ``stop_words`` table and count the removals per review."""
    corpus = read_table(spark, data_dir, "reviews")
    stop_words = read_table(spark, data_dir, "stop_words")
    return cleaning.drop_listed_words(corpus, "review_id", "review", stop_words)


REMOVE_STOPWORDS_SQL = f"""
SELECT review_id, {sql.join_words("kept")} AS clean_text, coalesce(len(words) - len(kept), 0)::INT AS n_removed
FROM (SELECT *, {sql.remove_stop_words("words")} AS kept
      FROM (SELECT *, {sql.words("review")} AS words FROM {sql.REVIEWS_WITH_STOP_LIST}))"""


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize review words by stripping the suffix ``ing``, ``ed`` or ``ly``."""
    return _select_review_columns(
        spark, data_dir, clean_text=text.lemmatize(col("review"))
    )


LEMMATIZE_SQL = f"SELECT review_id, {sql.join_words(sql.lemmas(sql.words('review')))} AS clean_text FROM reviews"


def stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem review words by stripping the suffix ``tion``, ``ness``, ``ing``, ``ed`` or ``s``."""
    return _select_review_columns(spark, data_dir, clean_text=text.stem(col("review")))


STEM_SQL = f"SELECT review_id, {sql.join_words(sql.stems(sql.words('review')))} AS clean_text FROM reviews"


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cleaning used for training and scoring: strip HTML, lowercase and remove special characters."""
    return _select_review_columns(spark, data_dir, clean_text=text.clean(col("review")))


CLEAN_CORPUS_SQL = f"SELECT review_id, {sql.clean('review')} AS clean_text FROM reviews"


def clean_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews and remove the built-in English stop words."""
    return _select_review_columns(
        spark,
        data_dir,
        clean_text=text.clean(col("review"), Cleaning(remove_stop=True)),
    )


CONTENT_WORDS_SQL = f"""
SELECT review_id, {sql.join_words(sql.remove_stop_words(sql.words(sql.clean("review"))))} AS clean_text
FROM (SELECT *, string_split($${" ".join(ENGLISH_STOP_WORDS)}$$, ' ') AS stop_list FROM reviews)"""


def clean_corpus_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with five non-default configurations, returning one column for each."""
    stop_words = cleaning.read_stop_list(read_table(spark, data_dir, "stop_words"))
    configs = {
        "keep_html": Cleaning(remove_html=False),
        "keep_case": Cleaning(lowercase=False),
        "keep_special": Cleaning(remove_special=False),
        "stop_stem": Cleaning(remove_stop=True, stem=True, stop_words=stop_words),
        "all_flags": Cleaning(
            remove_stop=True, lemmatize=True, stem=True, stop_words=stop_words
        ),
    }
    return cleaning.clean_texts(
        read_table(spark, data_dir, "reviews"), "review", configs
    ).select("review_id", *configs)


CLEAN_CORPUS_OPTIONS_SQL = f"""
SELECT review_id, {sql.remove_special_chars(sql.lower("review"))} AS keep_html,
       {sql.remove_special_chars(sql.strip_html("review"))} AS keep_case,
       {sql.lower(sql.strip_html("review"))} AS keep_special,
       {sql.join_words(sql.stems("kept"))} AS stop_stem, {sql.join_words(sql.lemmas("kept"))} AS all_flags
FROM (SELECT *, {sql.remove_stop_words(sql.words(sql.clean("review")))} AS kept FROM {sql.REVIEWS_WITH_STOP_LIST})"""


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stop word removal and suffix stripping affect vocabulary size and sequence length."""
    stop_words = cleaning.read_stop_list(read_table(spark, data_dir, "stop_words"))
    return cleaning.cleaning_effect(
        read_table(spark, data_dir, "reviews"), "review", stop_words
    )


CLEANING_EFFECT_SQL = f"""
WITH texts AS (
    SELECT *, {sql.remove_stop_words("words")} AS kept
    FROM (SELECT *, {sql.words(sql.clean("review"))} AS words FROM {sql.REVIEWS_WITH_STOP_LIST}))""" + " UNION ALL ".join(
    f"""
    SELECT '{variant}' AS variant, coalesce(sum(len(result)), 0)::BIGINT AS total_words,
           coalesce(list_unique(flatten(list(result))), 0)::BIGINT AS distinct_words,
           count(*) FILTER (len(result) = 0) AS empty_texts, count(*) FILTER (len(result) > 200) AS truncated_texts,
           avg(len(result)) AS mean_length
    FROM (SELECT {words_expr} AS result FROM texts)"""
    for variant, words_expr in {
        "default": "words",
        "stop": "kept",
        "lemma": sql.lemmas("words"),
        "stem": sql.stems("words"),
        "stop_lemma": sql.lemmas("kept"),
        "stop_stem": sql.stems("kept"),
    }.items()
)
