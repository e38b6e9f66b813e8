import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, read_rows, collect_sorted_rows
from tonemill.llm import Mining, hard_negatives, mine_hard_negatives, queries, strassen
from tonemill.llm.heaps import TopKHeaps

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_triplets(rows, is_anchor, config):
    valid_rows = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            row = label, [math.floor(config.scale * x) for x in embedding]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor in sorted(filter(is_anchor, valid_rows)):
        label, vector = valid_rows[anchor]
        scores = {
            i: sum(x * y for x, y in zip(vector, other))
            for i, (_, other) in valid_rows.items()
            if i != anchor
        }
        ranked_ids = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in sorted(
            [i for i in ranked_ids if valid_rows[i][0] == label][: config.n_positives]
        ):
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                i
                for i in ranked_ids
                if valid_rows[i][0] != label and low <= 100 * scores[i] <= high
            ]
            for rank, negative in enumerate(negatives[: config.n_negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (3, 0, 2), (0, 5, 4), (17, 33, 19), (70, 64, 130)]
)
@pytest.mark.parametrize("leaf_side", [4, strassen.LEAF_SIZE])
def test_strassen_matches_naive_matmul_for_any_shape(shape, leaf_side):
    rng = np.random.default_rng(0)
    left = rng.integers(-(2**27), 2**27, shape[:2])
    right = rng.integers(-(2**27), 2**27, shape[1:])
    assert (
        strassen.multiply(left, right, leaf_side).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )


def test_strassen_is_exact_despite_intermediate_overflow():
    left = np.array([[2**62 + 1, 0], [0, 2**62 + 3]])
    assert (
        strassen.multiply(left, np.eye(2, dtype=np.int64), leaf_side=1).tolist()
        == left.tolist()
    )


@pytest.mark.parametrize("capacity", [1, 2, 5, 8])
def test_heaps_keep_top_k_regardless_of_tile_order(capacity):
    rng = np.random.default_rng(capacity)
    scores = rng.integers(-4, 4, (30, 60))
    eligible = rng.random((30, 60)) < np.linspace(0, 1, 30)[:, None]
    heaps = TopKHeaps(30, capacity)
    for ids in np.sort(rng.permutation(60).reshape(6, 10)):
        heaps.offer(np.arange(30), scores[:, ids], ids, eligible[:, ids])
    top_k = [
        sorted(np.flatnonzero(mask), key=lambda i: -row[i])[:capacity]
        for row, mask in zip(scores, eligible)
    ]
    assert sorted(zip(*heaps.entries())) == sorted(
        (h, i, scores[h, i]) for h, top_ids in enumerate(top_k) for i in top_ids
    )


def test_score_windows_are_exact_up_to_int64_limits():
    scores = [0, 1, 19, 20, 101, -1, -100, 2**63 - 1, 1 - 2**63]
    lower_bounds, upper_bounds = Mining().window(np.array(scores))
    assert list(zip(lower_bounds, upper_bounds)) == [
        (-(-50 * score // 100), 95 * score // 100) for score in scores
    ]


@pytest.mark.parametrize(
    "mining",
    [Mining(), Mining(2, 4, 0, 100, scale=2, block_values=2_000)],
    ids=["one", "grid"],
)
def test_triplets_match_brute_force_on_edge_case_rows(spark, mining, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_TILE_ANCHORS", 16)
    monkeypatch.setattr(hard_negatives, "_TILE_CANDIDATES", 9)
    rng = random.Random(0)
    rows = [
        (i, rng.choices([-0.3, 0.0, 0.5, 1.0], k=4), rng.choice("aaabc"))
        for i in range(-20, 200)
    ]
    rows += (
        [(i, [0.5] * 4, "a") for i in range(200, 260)]
        + rows[:5]
        + [(0, [9.0] * 4, "z"), (2**62 + 2, [1.0], "b")]
    )
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0] * 6,
        [1.0, None],
        [math.nan] * 4,
        [math.inf] * 4,
        [-math.inf] * 4,
    ]
    rows += [(300 + 3 * i, vector, "b") for i, vector in enumerate(edge_cases)]
    rows += [(None, [1.0] * 4, "a"), (402, [1.0] * 4, None), (405, [1.0] * 4, "alone")]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows)
    ).withColumns(dict.fromkeys(["row", "cell"], lit(1)))
    expected = list(brute_force_triplets(rows, lambda i: i % 3 == 0, mining))
    assert len(expected) > 300
    assert (
        collect_sorted_rows(
            mine_hard_negatives(vectors_df, vectors_df.filter("vec_id % 3 = 0"), mining)
        )
        == expected
    )


def test_triplets_match_brute_force_on_sample_embeddings(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(medium_dir, "embeddings")
    ]
    vectors_df = queries.read(spark, medium_dir, "embeddings")
    actual = collect_sorted_rows(
        mine_hard_negatives(vectors_df, vectors_df.filter("vec_id % 10 = 0"))
    )
    assert actual == list(brute_force_triplets(rows, lambda i: i % 10 == 0, Mining()))


def test_empty_input_returns_no_triplets(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert mine_hard_negatives(empty_df, empty_df).collect() == []


def test_rejects_score_overflow_and_invalid_config(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [1e30], "a"), (2, [1.0], "a")])
    with pytest.raises(PythonException, match="might not fit in 64 bits"):
        mine_hard_negatives(vectors_df, vectors_df)
    with pytest.raises(ValueError, match="window"):
        Mining(min_percent=96)
