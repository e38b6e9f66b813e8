"""All texts in these tests are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.corpus import documents, random_words, whitespace_tokenize
from tests.support import make_df, read_rows, collect_sorted_rows
from tonemill.llm import (
    SimHashing,
    drop_simhash_duplicates,
    find_simhash_groups,
    queries,
)
from tonemill.llm.simhash import link_fingerprints


def fingerprint(text):
    words = whitespace_tokenize(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def brute_force_groups(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = {bits: {bits} for _, bits in doc_fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 2 and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    for doc_id, bits in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_bits in doc_fingerprints
            if other_id is not None and other_bits in groups[bits]
        ]
        yield doc_id, bits, min(member_ids, default=None)


@pytest.mark.parametrize(
    "hashing",
    [SimHashing(pack_size=16), SimHashing(max_distance=3, segment_bits=8)],
    ids=["fine", "coarse"],
)
def test_range_join_finds_exactly_the_pairs_within_max_hamming_distance(spark, hashing):
    rng, fingerprints = random.Random(0), set()
    for centre in (0, 2**64 - 1, 2**63, rng.getrandbits(64)):
        flippable_bits = [0, 1, 62, 63, *rng.sample(range(2, 62), 8)]
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            for _ in range(80)
        }
    # Each pair of bits has exactly one bit set, so these fingerprints all map to the same cell.
    fingerprints |= {
        sum(1 << (2 * i + (mask >> i & 1)) for i in range(32)) for mask in range(256)
    }
    edges_df = link_fingerprints(
        make_df(spark, "fingerprint long", zip(map(signed, fingerprints))), hashing
    )
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= hashing.max_distance
    ]
    assert sorted(map(sorted, edges_df.collect())) == sorted(
        sorted(map(signed, pair)) for pair in expected_pairs
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    words = random_words(700, seed=0)
    rows = [(100 - i, " ".join(words[3 * i : 3 * i + 500])) for i in range(60)]
    rows += [(200 + i, "the very same text once more") for i in range(40)]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "ONE\ttwo",
        "one two\r\n",
        "É é 😀 \xa0",
        "a tied vote here",
        "la " * 400_000,
    ]
    rows += [
        *enumerate(edge_cases, -3),
        (7, "an id"),
        (7, "an id"),
        (7, "used twice"),
        (None, "one"),
        (None, "nameless"),
    ]
    groups_df = find_simhash_groups(
        documents(spark, rows).withColumn("fingerprint", lit("mine"))
    )
    expected = [
        (doc_id, signed(bits), min_doc_id)
        for doc_id, bits, min_doc_id in brute_force_groups(rows)
    ]
    assert sorted(collect_sorted_rows(groups_df.drop("row_key")), key=repr) == sorted(
        expected, key=repr
    )
    same_group_pairs = [
        (a, b)
        for (_, a, group_a), (_, b, group_b) in combinations(
            brute_force_groups(rows[:60]), 2
        )
        if group_a == group_b
    ]
    assert max((a ^ b).bit_count() for a, b in same_group_pairs) > 2


def test_groups_match_brute_force_on_sample_documents(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    expected = sorted(
        (doc_id, f"{bits:016x}", min_doc_id)
        for doc_id, bits, min_doc_id in brute_force_groups(rows)
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, medium_dir)) == expected


def test_deduplication_keeps_smallest_id_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (3, "Said  Twice over"),
            (2, "said twice over"),
            (None, "said twice over"),
            (5, "once"),
        ],
    )
    deduplicated_df = drop_simhash_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id", "key"
    ) == [(2, "mine"), (5, "mine")]


def test_handles_empty_input_and_rejects_invalid_segment_bits(spark):
    assert find_simhash_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="segment_bits"):
        SimHashing(segment_bits=3)
