"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key key hash line lines doc node pack term pos count score kept n_lines word id block text2".split()


def random_words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("bdfgklmnprstaeiou", k=7)) for _ in range(n)]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def documents(spark, rows):
    return with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def whitespace_tokenize(text):
    return [word.decode() for word in (text or "").encode().lower().split()]
