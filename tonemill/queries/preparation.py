"""Queries for label encoding, dataset splitting, vocabulary fitting and sequence padding."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tonemill.config import Cleaning, CorpusColumns, Preparation
from tonemill.functions.scores import encode_label
from tonemill.functions.sequences import SIDES, pad
from tonemill.functions.text import token_count, tokenize
from tonemill.operators import word_counts
from tonemill.operators.deliveries import deduplicate_by_id
from tonemill.operators.vocabulary import Vocabulary
from tonemill.plans import prepare
from tonemill.queries import sql
from tonemill.session import new_temp_path, spread
from tonemill.sources.tables import read_table

_PREPARED_COLUMNS = ("label", "split", "n_tokens", "sequence")


def _load_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_id(
        read_table(spark, data_dir, "incoming_texts").select("text_id", "body"),
        "text_id",
    )


def _review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tokenized = Vocabulary().tokenize(
        spread(read_table(spark, data_dir, "reviews")), "review"
    )
    return word_counts.count_words(tokenized, "review_id")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``positive`` as 1 and anything else as 0, and save the class counts to a summary table."""
    corpus = read_table(spark, data_dir, "reviews")
    prepare.report_class_sizes(corpus, new_temp_path(spark, "classes"))
    return corpus.select("review_id", encode_label(col("sentiment")).alias("label"))


ENCODE_LABELS_SQL = (
    "SELECT review_id, if(sentiment = 'positive', 1, 0) AS label FROM reviews"
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reviews to an exact 70/10/20 train/validation/test split, stratified by label."""
    return prepare.label_and_split(read_table(spark, data_dir, "reviews")).drop("text")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, positives, lengths and truncation per split without writing the dataset."""
    split_df = spread(prepare.label_and_split(read_table(spark, data_dir, "reviews")))
    return prepare.split_summary(
        split_df.withColumn("n_tokens", token_count(col("text"))), Preparation.max_len
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign token IDs to the most frequent corpus words, up to the default vocabulary size."""
    return word_counts.top_words(
        _review_word_counts(spark, data_dir), Preparation.max_words
    )


VOCABULARY_SQL = f"""
WITH {sql.WORD_INDEX_CTE} SELECT word, token_id::INT AS token_id, occurrences FROM word_index WHERE token_id < 10000"""


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a token ID to every corpus word, regardless of frequency."""
    return word_counts.word_index(_review_word_counts(spark, data_dir))


WORD_INDEX_SQL = f"WITH {sql.WORD_INDEX_CTE} SELECT * FROM word_index"


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full and capped vocabulary sizes and the required number of embedding table rows."""
    return word_counts.vocabulary_sizes(
        _review_word_counts(spark, data_dir), Preparation.max_words
    )


VOCABULARY_STATS_SQL = f"""
WITH {sql.WORD_INDEX_CTE}
SELECT 10000 AS max_words, count(*) AS original_vocab_size, least(count(*), 10000) AS final_vocab_size,
       final_vocab_size + 1 AS embedding_rows
FROM word_index"""


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode raw reviews as token IDs using the saved vocabulary, without truncation or padding."""
    no_cleaning = Cleaning(remove_html=False, lowercase=False, remove_special=False)
    vocabulary = Vocabulary(cleaning=no_cleaning).with_entries(
        read_table(spark, data_dir, "saved_vocabulary")
    )
    encoded = vocabulary.look_up(
        spread(read_table(spark, data_dir, "reviews")),
        tokenize(col("review"), no_cleaning),
    )
    return encoded.select("review_id", col("ids").alias("sequence"))


_RAW_IDS_CTE = rf"""raw_words AS (
    SELECT review_id AS id, regexp_extract_all({sql.lower("review")}, '(?:[^[:punct:] \t\n]|\x27)+') AS words
    FROM reviews),
raw_ids AS {sql.encode_texts("raw_words", "saved_vocabulary")}"""

ENCODE_SEQUENCES_SQL = (
    f"WITH {_RAW_IDS_CTE} SELECT id AS review_id, ids AS sequence FROM raw_ids"
)


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each review's sequence to the default length, using all four pre/post combinations."""
    variants = [
        struct(
            lit(padding).alias("padding"),
            lit(truncating).alias("truncating"),
            pad(col("sequence"), Preparation.max_len, padding, truncating).alias(
                "sequence"
            ),
        )
        for padding, truncating in product(SIDES, SIDES)
    ]
    return encode_sequences(spark, data_dir).select(
        "review_id", inline(array(*variants))
    )


PAD_SEQUENCES_SQL = f"""
WITH {_RAW_IDS_CTE}, cut AS (
    SELECT *, if(truncating = 'post', ids[:200], ids[greatest(len(ids) - 199, 1):]) AS kept,
           list_resize([0], 200 - len(kept), 0) AS zeros
    FROM (SELECT *, unnest(['pre', 'pre', 'post', 'post']) AS padding,
                 unnest(['pre', 'post', 'pre', 'post']) AS truncating FROM raw_ids))
SELECT id AS review_id, padding, truncating, if(padding = 'post', kept || zeros, zeros || kept) AS sequence FROM cut"""


def sequence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus truncation statistics at 0.5x, 1x and 2x the default length limit."""
    lengths = spread(read_table(spark, data_dir, "reviews")).select(
        token_count(col("review")).alias("n_tokens")
    )
    max_len = Preparation.max_len
    return word_counts.truncation_stats(lengths, [max_len // 2, max_len, max_len * 2])


SEQUENCE_STATS_SQL = f"WITH {sql.REVIEW_WORDS_CTE}" + " UNION ALL ".join(f"""
    SELECT {max_len} AS max_len, count(*) AS n_sequences, avg(len(words)) AS avg_sequence_length,
           count(*) FILTER (len(words) > {max_len}) AS truncated_sequences,
           coalesce(sum(len(words[{max_len + 1}:])), 0)::BIGINT AS lost_tokens
    FROM review_words""" for max_len in (100, 200, 400))


def encode_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming texts as padded sequences for the saved network, using the saved vocabulary."""
    vocabulary = Vocabulary().with_entries(
        read_table(spark, data_dir, "saved_vocabulary")
    )
    return vocabulary.encode(_load_new_texts(spark, data_dir), "body").drop("body")


ENCODE_NEW_TEXTS_SQL = f"WITH {sql.NEW_SEQUENCES_CTE} SELECT * FROM new_sequences"


def vocab_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary, then encode the incoming texts using only the reloaded copy."""
    path = new_temp_path(spark, "vocabulary")
    Vocabulary().fit(
        read_table(spark, data_dir, "reviews"), "review_id", "review"
    ).save(path)
    vocabulary = Vocabulary.load(spark, path)
    encoded = vocabulary.encode(_load_new_texts(spark, data_dir), "body")
    return encoded.select(
        "text_id", "sequence", lit(vocabulary.entries.count()).alias("vocabulary_rows")
    )


VOCAB_ROUNDTRIP_SQL = f"""
WITH {sql.WORD_INDEX_CTE}, {sql.NEW_WORDS_CTE}
SELECT id AS text_id, {sql.pad_sequence("ids")} AS sequence,
       (SELECT count(*) FROM word_index WHERE token_id < 10000)::INT AS vocabulary_rows
FROM {sql.encode_texts("new_words", "word_index")}"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the out-of-vocabulary (OOV) rate of incoming texts at five corpus vocabulary sizes."""
    vocab_sizes = (1_000, 5_000, 10_000, 20_000, 50_000)
    vocabulary = Vocabulary(max(vocab_sizes)).fit(
        read_table(spark, data_dir, "reviews"), "review_id", "review"
    )
    return word_counts.coverage(
        vocabulary.look_up(_load_new_texts(spark, data_dir), tokenize(col("body"))),
        vocab_sizes,
    )


VOCABULARY_COVERAGE_SQL = f"""
WITH {sql.WORD_INDEX_CTE}, {sql.NEW_WORDS_CTE},
looked_up AS (SELECT id, token_id FROM {sql.tokens("new_words")} LEFT JOIN word_index USING (word))
""" + " UNION ALL ".join(
    f"""
    SELECT {vocab_size} AS max_words, count(*) AS n_tokens, count(*) FILTER (is_unknown) AS oov_tokens,
           count(DISTINCT id) FILTER (is_unknown) AS texts_with_oov, oov_tokens / nullif(n_tokens, 0) AS oov_share
    FROM (SELECT id, token_id IS NULL OR token_id >= {vocab_size} AS is_unknown FROM looked_up)"""
    for vocab_size in (1000, 5000, 10000, 20000, 50000)
)


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the corpus as splits of padded sequences, with a vocabulary fitted on the training split only."""
    dataset = prepare.prepare_dataset(
        read_table(spark, data_dir, "reviews"), new_temp_path(spark, "dataset")
    )
    return dataset.rows.select("review_id", *_PREPARED_COLUMNS)


def prepare_custom_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the ``documents`` corpus, labelled by ``labels.toxic``, with smaller vocabulary and length limits."""
    corpus = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    dataset = prepare.prepare_dataset(
        corpus,
        new_temp_path(spark, "dataset"),
        Preparation(max_words=1_000, max_len=100),
        CorpusColumns(id="doc_id", text="text", label="toxic", positive=1),
    )
    return dataset.rows.select("doc_id", *_PREPARED_COLUMNS)
