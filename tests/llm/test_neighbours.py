from math import inf, nan

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from tonemill.llm import (
    CollisionHashing,
    measure_recall,
    nearest_neighbours,
    neighbours,
)
from tonemill.llm.neighbours import CollisionIndex

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_recall_across_multiple_shards_and_blocks(spark):
    matrix = np.random.default_rng(0).normal(size=(3_000, 32)).astype(np.float32)
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    neighbours_df = nearest_neighbours(
        vectors_df, queries_df, shard_values=70_000, block_values=1_000
    )
    rows, hits = collect_sorted_rows(neighbours_df), 0
    for query_id in range(0, 3_000, 100):
        distances = np.linalg.norm(matrix.astype(float) - matrix[query_id], axis=1)
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and scores == approx(
            sorted(distances[list(ids)]), rel=1e-14
        )
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits / 300 >= 0.9 and measure_recall(
        neighbours_df, vectors_df, queries_df
    ) == approx(hits / 300)


def test_search_verifies_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(100, 16)), 50, axis=0) + rng.normal(
        0, 0.05, (5_000, 16)
    )
    index = CollisionIndex(np.arange(5_000), matrix, CollisionHashing())
    ids, _ = index.search(matrix[0], 0, 10)
    assert ids.max() < 50 and index.n_verified < 250


@pytest.mark.parametrize(
    ("n_vectors", "projections"), [(1, 128), (255, 128), (256, 255), (2_000, 300)]
)
def test_incremental_and_rank_based_collision_counting_agree(
    monkeypatch, n_vectors, projections
):
    matrix = np.random.default_rng(0).integers(-3, 4, size=(n_vectors, 6)).astype(float)

    def run_searches(ranks_per_entry):
        monkeypatch.setattr(neighbours, "_RANKS_PER_ENTRY", ranks_per_entry)
        index = CollisionIndex(
            np.arange(n_vectors), matrix, CollisionHashing(projections)
        )
        neighbour_ids = [
            index.search(query, -1, 10)[0].tolist()
            for query in [*matrix[:20], np.full(6, 1e3)]
        ]
        return neighbour_ids, index.n_verified

    assert run_searches(0) == run_searches(10**9)


def test_handles_invalid_vectors_duplicate_ids_and_ties(spark):
    rows = [
        (0, [1, 0]),
        (5, [1, 0]),
        (3, [1, 0]),
        (3, [1, 0]),
        (3, [9, 9]),
        (4, [4, 4]),
    ]
    rows += [(None, [1, 0]), (6, [1, 0, 0])]
    rows += [
        (100, None),
        (200, [0, 0]),
        (300, [nan, 1]),
        (400, [inf, 1]),
        (500, [None, 1]),
        (600, []),
        (700, [7]),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 3, 0.0),
        (0, 2, 5, 0.0),
        (0, 3, 4, 5.0),
    ]


def test_ties_between_identical_vectors_are_broken_by_smallest_id():
    index = CollisionIndex(np.arange(900)[::-1], np.ones((900, 8)), CollisionHashing())
    assert index.search(np.ones(8), 2, 4)[0].tolist() == [0, 1, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            nearest_neighbours(
                make_df(spark, VECTORS_SCHEMA, []), make_df(spark, VECTORS_SCHEMA, [])
            )
        )
        == []
    )
