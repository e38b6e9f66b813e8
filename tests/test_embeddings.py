from functools import partial

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import attention_mean_pool
from tests.support import make_df, read_rows, collect_sorted_rows, make_token_vectors
from tonemill.config import Preparation
from tonemill.models.word_vectors import WordVectors
from tonemill.operators import embeddings, token_vectors
from tonemill.operators.cooccurrence import (
    learn_vectors,
    count_cooccurrences,
    with_class_log_odds,
)
from tonemill.operators.token_vectors import TokenVectors
from tonemill.queries import embeddings as queries
from tonemill.queries.preparation import encode_new_texts


def test_attention_pool_matches_brute_force_for_large_magnitudes(spark):
    matrix = (
        (np.random.default_rng(0).normal(size=(4, 3)) * [[1], [1], [100], [0]])
        .astype(np.float32)
        .astype(float)
    )
    sequences = [[0, 0, 0, 0], [1, 2, 1, 0], [0, 1, 1, 2], [3, 3, 1, 0]]
    sequences_df = make_df(spark, "id long, sequence array<int>", enumerate(sequences))
    pooled_df = embeddings.attention_pool(
        sequences_df, make_token_vectors(spark, matrix)
    )
    np.testing.assert_allclose(
        [row[1] for row in collect_sorted_rows(pooled_df)],
        [attention_mean_pool(matrix[ids]) for ids in sequences],
    )


def test_attention_pool_matches_brute_force_on_sample_texts(spark, small_dir):
    vectors = {
        row["token_id"]: row["vector"] for row in read_rows(small_dir, "token_vectors")
    }
    sequences = collect_sorted_rows(
        encode_new_texts(spark, small_dir), "text_id", "sequence"
    )
    expected = [
        attention_mean_pool(np.array([vectors[i] for i in ids])) for _, ids in sequences
    ]
    pooled = [
        vector
        for _, vector in collect_sorted_rows(queries.attention_pool(spark, small_dir))
    ]
    np.testing.assert_allclose(pooled, expected, atol=1e-12)


def test_window_pool_drops_incomplete_window(spark):
    sequences_df = make_df(
        spark, "id long, sequence array<int>", [(1, [0, 2, 1, 1, 0, 0, 2])]
    )
    pooled_df = embeddings.window_pool(
        sequences_df, make_token_vectors(spark, [[0, 5], [1, 4], [2, 3]]), width=3
    )
    assert collect_sorted_rows(pooled_df) == [(1, 1, [2, 5]), (1, 2, [1, 5])]


@pytest.mark.parametrize(
    ("rows", "n_ids", "message"),
    [
        ([(0, [1.0])], 3, "do not have 2 values"),
        ([(0, [1.0, 2.0])] * 2, 3, "more than one"),
        ([], 10**9, "over the limit"),
    ],
)
def test_rejects_invalid_vector_tables(spark, rows, n_ids, message):
    with pytest.raises(ValueError, match=message):
        TokenVectors.of(make_df(spark, "token_vectors", rows), n_ids, 2).matrix


@pytest.mark.parametrize(
    "pool",
    [
        partial(embeddings.global_pool, with_padding=(True, False)),
        embeddings.window_pool,
        embeddings.attention_pool,
    ],
    ids=["global", "window", "attention"],
)
def test_pooling_above_broadcast_limit_matches_broadcast_result(
    spark, monkeypatch, pool
):
    rng = np.random.default_rng(0)
    vectors_df = make_df(
        spark,
        "token_vectors",
        [(i, rng.normal(size=3).tolist()) for i in range(40) if i % 7 != 3],
    )
    sequences = [*rng.integers(0, 45, (60, 6)).tolist(), *[[0] * 6] * 30, [3] * 6]
    sequences_df = make_df(
        spark,
        "id long, sequence array<int>",
        [*enumerate(sequences), (None, [1] * 6), (0, sequences[0])],
    )
    broadcast_rows = collect_sorted_rows(
        pool(sequences_df, TokenVectors.of(vectors_df, 45, 3))
    )
    monkeypatch.setattr(token_vectors, "MAX_MODEL_VALUES", 100)
    monkeypatch.setattr(token_vectors, "PARCEL_VALUES", 80)
    assert (
        collect_sorted_rows(pool(sequences_df, TokenVectors.of(vectors_df, 45, 3)))
        == broadcast_rows
    )


def test_global_pool_handles_billion_ids_without_dense_matrix(spark):
    vectors = TokenVectors.of(
        make_df(spark, "token_vectors", [(999_999_999, [4.0, -2.0])]), 10**9, 2
    )
    sequences_df = make_df(
        spark,
        "id long, sequence array<int>",
        [(1, [999_999_999, 5, 0]), (2, [0, 0, 0])],
    )
    assert collect_sorted_rows(
        embeddings.global_pool(sequences_df, vectors), "id", "mean_vector"
    ) == [(1, [2, -1]), (2, None)]
    assert embeddings.global_pool(sequences_df.limit(0), vectors).collect() == []


def test_cooccurrence_counts_are_symmetric(spark):
    counts_df = count_cooccurrences(
        make_df(spark, "ids array<int>", zip([[2, 3, 2, 4], [], [5]])), window=2
    )
    assert collect_sorted_rows(counts_df) == [
        (2, 2, 2),
        (2, 3, 2),
        (2, 4, 1),
        (3, 2, 2),
        (3, 4, 1),
        (4, 2, 1),
        (4, 3, 1),
    ]


@pytest.mark.parametrize("block_ids", [100, 4])
def test_blockwise_factorization_matches_dense_svd(spark, block_ids):
    sequences = np.random.default_rng(0).integers(1, 19, (40, 12))
    counts = np.zeros((19, 19))
    np.add.at(counts, (sequences[:, :-1], sequences[:, 1:]), 1)
    counts += counts.T
    totals = np.maximum(counts.sum(axis=1), 1)
    singular_vectors, singular_values, _ = np.linalg.svd(
        np.sqrt(counts / np.sqrt(np.outer(totals, totals)))
    )
    expected = (singular_vectors * np.sqrt(singular_values))[1:, :5]
    learned = learn_vectors(
        make_df(spark, "ids array<int>", zip(sequences.tolist())),
        19,
        5,
        0,
        block_ids=block_ids,
    )
    np.testing.assert_allclose(
        learned.matrix[1:] @ learned.matrix[1:].T, expected @ expected.T, atol=1e-5
    )


@pytest.mark.parametrize("block_ids", [100, 1])
def test_learned_vectors_are_invariant_to_count_scaling(spark, block_ids):
    sequence_df = make_df(
        spark,
        "ids array<int>",
        [(np.random.default_rng(0).integers(0, 4, 1_000).tolist(),)],
    )
    original, replicated = (
        learn_vectors(
            spark.range(n_copies).crossJoin(sequence_df), 4, 4, 0, block_ids=block_ids
        ).matrix
        for n_copies in (1, 2_000)
    )
    np.testing.assert_allclose(
        replicated @ replicated.T, original @ original.T, atol=1e-5
    )


def test_class_log_odds_grow_with_word_counts(spark):
    rows = [(1, [1, 2, 2])] * 40 + [(0, [1, 3])] * 40 + [(1, [4]), (0, [])]
    vectors = with_class_log_odds(
        make_token_vectors(spark, np.ones((6, 2))),
        make_df(spark, "label int, ids array<int>", rows),
    )
    log_odds = np.log([1, 1, 65 / 25, 25 / 65, 26 / 25, 1])
    np.testing.assert_allclose(
        vectors.matrix, np.column_stack([np.ones(6), log_odds]), atol=1e-6
    )


def test_words_without_cooccurrences_get_vectors(spark):
    corpus_df = make_df(spark, "reviews", [(1, 1, "alone"), (2, 1, None)])
    matrix = WordVectors.learn(
        corpus_df, Preparation(max_words=4), dimensions=8
    ).tokens.matrix
    assert matrix.shape == (4, 8) and np.isfinite(matrix).all() and matrix[2].any()


def test_words_with_similar_contexts_get_similar_vectors(spark, medium_dir):
    learned = collect_sorted_rows(
        queries.learn_embeddings(spark, medium_dir), "token_id", "word", "vector"
    )
    word_index = {word: i for i, (_, word, _) in enumerate(learned)}
    cooccurrences = np.zeros((500, len(word_index)))
    for review in read_rows(medium_dir, "reviews"):
        indices = [
            word_index.get(word) for word in brute_force.clean_words(review["review"])
        ]
        for target_idx, context_idx in [
            *zip(indices, indices[1:]),
            *zip(indices[1:], indices),
        ]:
            if None not in (target_idx, context_idx) and target_idx < 500:
                cooccurrences[target_idx, context_idx] += 1

    def cosine_similarities(vectors):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.where(np.eye(500), np.nan, unit_vectors @ unit_vectors.T)

    context_similarity = cosine_similarities(cooccurrences)
    nearest = np.nanargmax(
        cosine_similarities(np.array([vector for *_, vector in learned[:500]])), axis=1
    )
    assert (
        context_similarity[np.arange(500), nearest]
        > np.nanmedian(context_similarity, axis=1)
    ).mean() > 0.9
