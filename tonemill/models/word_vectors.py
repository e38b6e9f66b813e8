"""Word vectors together with the vocabulary whose ids index them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.config import CorpusColumns, Preparation, Training
from tonemill.functions.sequences import FIRST_WORD_ID
from tonemill.operators.cooccurrence import learn_vectors, with_class_log_odds
from tonemill.operators.token_vectors import TokenVectors
from tonemill.operators.vocabulary import Vocabulary
from tonemill.operators.word_counts import count_words
from tonemill.session import materialize, spread
from tonemill.sources.versions import Versions


@dataclass(frozen=True, eq=False)
class WordVectors:
    """A vocabulary and the vectors for its ids below ``max_words``. Both are DataFrame-backed and can be any size."""

    vocabulary: Vocabulary
    tokens: TokenVectors

    @classmethod
    def from_tables(
        cls,
        word_index: DataFrame,
        vectors_df: DataFrame,
        preparation: Preparation = Preparation(),
        dimensions: int = Training.embedding_dim,
    ) -> WordVectors:
        vectors = TokenVectors.of(vectors_df, preparation.max_words, dimensions)
        return cls(Vocabulary.of(preparation).with_entries(word_index), vectors)

    @classmethod
    def learn(
        cls,
        corpus: DataFrame,
        preparation: Preparation = Preparation(),
        dimensions: int = Training.embedding_dim,
        columns: CorpusColumns = CorpusColumns(),
    ) -> WordVectors:
        """Fit a vocabulary on untruncated texts and learn a vector for each word, without using labels."""
        unfitted = Vocabulary.of(preparation)
        tokenized_df = materialize(
            unfitted.tokenize(
                spread(corpus.select(columns.id, columns.text)), columns.text
            )
        )
        vocabulary = unfitted.fit_counts(count_words(tokenized_df, columns.id))
        return cls.from_tokens(tokenized_df, vocabulary, dimensions, preparation.seed)

    @classmethod
    def from_tokens(
        cls, tokenized_df: DataFrame, vocabulary: Vocabulary, dimensions: int, seed: int
    ) -> WordVectors:
        """Learn a vector for each vocabulary word from untruncated ``tokens``, also using ``label`` if present."""
        encoded_df = vocabulary.look_up(tokenized_df, col("tokens"))
        vectors = learn_vectors(encoded_df, vocabulary.max_words, dimensions, seed)
        return cls(
            vocabulary,
            (
                with_class_log_odds(vectors, encoded_df)
                if "label" in encoded_df.columns
                else vectors
            ),
        )

    def encode(self, tokenized_df: DataFrame) -> DataFrame:
        """Encode ``tokens`` with this vocabulary and add the ids as ``vector_sequence``."""
        encoded_df = self.vocabulary.encode_tokens(tokenized_df, col("tokens"))
        return encoded_df.withColumnRenamed("sequence", "vector_sequence").drop(
            "n_tokens"
        )

    def save(self, path: str) -> None:
        with Versions(self.tokens.table.sparkSession, path).publish() as folder:
            self.vocabulary.save(f"{folder}/vocabulary")
            self.tokens.write(folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordVectors:
        folder = Versions(spark, path).require_latest("set of word vectors")
        return cls(
            Vocabulary.load(spark, f"{folder}/vocabulary"),
            TokenVectors.read(spark, folder),
        )


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read saved vectors as a DataFrame of ``word, token_id, vector``, excluding reserved tokens."""
    word_vectors = WordVectors.load(spark, path)
    words_df = word_vectors.vocabulary.entries.filter(col("token_id") >= FIRST_WORD_ID)
    return words_df.join(word_vectors.tokens.table, "token_id").select(
        "word", "token_id", "vector"
    )
