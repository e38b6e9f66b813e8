import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import documents, random_words, whitespace_tokenize
from tests.support import make_df, collect_sorted_rows
from tonemill.llm import MinHashing, find_near_duplicates, near_duplicates
from tonemill.llm.components import connected_components
from tonemill.llm.minhash import CoordinateIndex
from tonemill.llm.tables import repartition_by_weight


def corpus():
    """Build rows that exercise near-duplicate detection.

    Includes a cluster near the similarity threshold, a transitive chain with disjoint endpoints,
    pairs exactly at the threshold, and edge cases.
    """
    rng = random.Random(0)
    base_words = random_words(90, 1)
    chain_words = random_words(200, 2)
    boundary_words = random_words(60, 3)
    cluster = [
        [
            word if rng.random() > 0.035 else f"x{rng.randrange(3)}"
            for word in base_words
        ]
        for _ in range(150)
    ]
    texts = [
        *cluster,
        *(chain_words[start : start + 60] for start in range(0, 140, 7)),
        boundary_words[:16],
        boundary_words[:13],
    ]
    texts = [
        " ".join(words)
        for words in [*texts, boundary_words[20:37], boundary_words[20:33]]
    ]
    long_text = " ".join(random_words(30_000, 4))
    texts += [
        long_text,
        long_text + " more",
        "One  two",
        "one\ntwo",
        "one two three",
        "É",
        "é",
        None,
        None,
        "",
        " \t",
        "la " * 9,
    ]
    rows = list(zip(rng.sample(range(10, 1_000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, texts[1]),
        (None, "nobody"),
        (1, "la " * 7),
        (1, "another text"),
    ]


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_duplicates(rows):
    tokenized_texts = [whitespace_tokenize(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    labels = brute_force_components(
        range(len(rows)),
        [(i, j) for (i, a), (j, b) in pairs if a and is_near_duplicate(a, b)],
    )
    for i, (doc_id, _) in enumerate(rows):
        min_doc_id = min(
            (
                rows[j][0]
                for j in labels
                if labels[j] == labels[i] and rows[j][0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingle_sets[i]), min_doc_id, doc_id == min_doc_id


def is_near_duplicate(a, b):
    intersection_size = len(a & b)
    return 100 * intersection_size >= 75 * (len(a) + len(b) - intersection_size)


@pytest.mark.parametrize(
    "pack_bytes", [4 << 20, 100_000], ids=["one pack", "many packs"]
)
def test_groups_match_brute_force(spark, pack_bytes):
    groups_df = find_near_duplicates(
        documents(spark, corpus()), pack_bytes=pack_bytes
    ).drop("row_key")
    expected = sorted(brute_force_near_duplicates(corpus()), key=repr)
    assert sorted(collect_sorted_rows(groups_df), key=repr) == expected
    assert 40 < sum(is_canonical for *_, is_canonical in expected) < 140


def test_tiled_join_emits_each_pack_pair_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_PACKS", 3)
    postings = [(1, pack, [pack] * (pack % 2)) for pack in range(20)] + [
        (2, 0, [77]),
        (2, 50, []),
    ]
    pack_pairs_df = near_duplicates._build_pack_pairs(
        make_df(spark, "pair long, pack long, strays array<long>", postings)
    )
    expected_pairs = [
        (a, b)
        for a in postings
        for b in postings
        if a[0] == b[0] and a[1] != b[1] and a[2]
    ]
    assert sorted(collect_sorted_rows(pack_pairs_df)) == sorted(
        (a[1], a[2], b[1]) for a, b in expected_pairs
    )


def test_repartition_by_weight_balances_partitions_without_splitting_groups(spark):
    rows = [
        (pack, 10) for pack in range(400) for _ in range(50 if pack % 20 == 0 else 1)
    ]
    repartitioned_df = repartition_by_weight(
        make_df(spark, "pack long, weight long", rows), ["pack"], 1_000
    )
    assignments = collect_sorted_rows(
        repartitioned_df.select("pack", "weight", spark_partition_id())
    )
    assert [row[:2] for row in assignments] == rows and len(set(assignments)) == 400
    partition_weights = (
        np.bincount([partition_id for *_, partition_id in assignments]) * 10
    )
    assert len(partition_weights) >= 14 and np.ptp(partition_weights) <= 500


def test_prefix_and_skip_merging_match_brute_force_collision_counts():
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2, (60, 16)) * 16 + np.arange(16)
    index = CoordinateIndex(signatures)
    eligible = rng.random(60) < 0.8
    for row, threshold in zip(range(60), rng.integers(1, 17, 60)):
        collisions = (signatures == signatures[row]).sum(axis=1)
        expected = sorted(
            np.flatnonzero(eligible & (collisions >= threshold)),
            key=lambda candidate: -collisions[candidate],
        )
        assert index.colliding(row, eligible, threshold).tolist() == expected


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    hashing = MinHashing()
    rng = np.random.default_rng(0)
    shingle_sets = rng.integers(0, 2**64, (2_000, 40), np.uint64)
    collisions = np.array(
        [
            (hashing.signature(x[:35]) == hashing.signature(x[5:])).sum()
            for x in shingle_sets
        ]
    )
    assert (collisions.mean(), collisions.var()) == (
        pytest.approx(96, abs=0.5),
        pytest.approx(24, rel=0.15),
    )
    assert collisions.min() > hashing.min_collisions


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 700),
        (800, 801),
        (801, 800),
    ]
    labels = brute_force_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted_rows(components_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )
