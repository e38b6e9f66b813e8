"""Incoming texts as token vectors and pooled vectors, and learning such vectors from the corpus."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.config import Preparation, Training
from tonemill.models.word_vectors import WordVectors, read_word_vectors
from tonemill.operators import embeddings
from tonemill.operators.token_vectors import TokenVectors
from tonemill.queries import sql
from tonemill.queries.preparation import encode_new_texts
from tonemill.session import new_temp_path
from tonemill.sources.tables import read_table

_POSITIONS_CTE = f"""{sql.NEW_SEQUENCES_CTE}, positions AS (
    SELECT text_id, pos::INT AS pos, token_id::INT AS token_id,
           coalesce(vector, list_resize([0::FLOAT], 128, 0)) AS vector
    FROM (SELECT text_id, generate_subscripts(sequence, 1) AS pos, unnest(sequence) AS token_id FROM new_sequences)
    LEFT JOIN token_vectors USING (token_id))"""


def _load_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_new_texts(spark, data_dir).select("text_id", "sequence")


def _load_token_vectors(spark: SparkSession, data_dir: str) -> TokenVectors:
    return TokenVectors.of(
        read_table(spark, data_dir, "token_vectors"),
        Preparation.max_words,
        Training.embedding_dim,
    )


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the saved embedding for each token in the incoming texts."""
    vectors = read_table(spark, data_dir, "token_vectors")
    return embeddings.look_up_vectors(
        _load_sequences(spark, data_dir), vectors, Training.embedding_dim
    )


EMBEDDING_LOOKUP_SQL = (
    f"WITH {_POSITIONS_CTE} SELECT * FROM positions WHERE token_id <> 0"
)


def pool_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply global mean and max pooling to each text, with and without padding."""
    return embeddings.global_pool(
        _load_sequences(spark, data_dir),
        _load_token_vectors(spark, data_dir),
        (True, False),
    )


POOL_EMBEDDINGS_SQL = f"""
WITH {_POSITIONS_CTE}, cells AS (
    SELECT * EXCLUDE (vector), generate_subscripts(vector, 1) AS dimension, unnest(vector)::DOUBLE AS value
    FROM (SELECT *, unnest([true, false]) AS with_padding FROM positions)),
pooled AS (
    SELECT text_id, with_padding, dimension, count(counted) AS n, avg(counted) AS mean, max(counted) AS maximum
    FROM (SELECT *, if(with_padding OR token_id <> 0, value, NULL) AS counted FROM cells) GROUP BY ALL)
SELECT text_id, with_padding, max(n)::INT AS n_positions, list(mean ORDER BY dimension) FILTER (n > 0) AS mean_vector,
       list(maximum ORDER BY dimension) FILTER (n > 0) AS max_vector
FROM pooled GROUP BY ALL"""


def window_pool_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max-pool each text's embeddings over pairs of adjacent positions, halving the sequence length."""
    return embeddings.window_pool(
        _load_sequences(spark, data_dir), _load_token_vectors(spark, data_dir)
    )


WINDOW_POOL_EMBEDDINGS_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT odd.text_id, even.pos // 2 AS window_no,
       list_transform(list_zip(odd.vector, even.vector), lambda pair: greatest(pair[1], pair[2])) AS max_vector
FROM positions AS odd JOIN positions AS even ON odd.text_id = even.text_id AND odd.pos + 1 = even.pos
WHERE even.pos & 1 = 0"""


def attention_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per text, by self-attention over its token vectors."""
    return embeddings.attention_pool(
        _load_sequences(spark, data_dir), _load_token_vectors(spark, data_dir)
    )


def learn_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each vocabulary word from its context, and save the embeddings and vocabulary."""
    path = new_temp_path(spark, "word-vectors")
    WordVectors.learn(read_table(spark, data_dir, "reviews")).save(path)
    return read_word_vectors(spark, path)
