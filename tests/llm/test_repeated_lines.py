import random

import numpy as np
import pytest

from tests.llm.corpus import ascii_lower, documents, random_words
from tests.support import make_df, collect_sorted_rows
from tonemill.llm import drop_repeated_lines, tables
from tonemill.llm.repeated_lines import (
    RepeatBloomFilter,
    hash_lines,
    find_candidate_lines,
)

LINES = [" ".join(random_words(6, seed)) for seed in range(40)] + [
    "é" * 39,
    "é" * 40,
    "É" * 40,
    "short",
    "",
]


def corpus():
    rng = random.Random(0)

    def make_line():
        indent = rng.choice(["", " \t", "\xa0"])
        return (
            indent
            + rng.choice([str, str.upper])(rng.choice(LINES))
            + rng.choice("\r\v ")
        )

    rows = [
        (i, "\n".join(make_line() for _ in range(rng.randrange(1, 8))))
        for i in range(70)
    ]
    long_text = "\n".join([LINES[0]] * 20_000)
    return [
        *rows,
        rows[3],
        (5, LINES[1]),
        (None, LINES[0]),
        (-1, long_text),
        (80, None),
        (81, ""),
        (82, "\n"),
    ]


def brute_force_line_dedup(rows, select_doc_id):
    def normalise_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalise_line(line), set()).add(doc_id)
    canonical_id_by_line = {
        line: select_doc_id(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalise_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "mine"


@pytest.mark.parametrize(
    ("keep", "pick", "join"), [("last", max, "broadcast"), ("first", min, "merge")]
)
def test_dropped_lines_match_brute_force(spark, keep, pick, join, monkeypatch):
    monkeypatch.setattr(tables, "broadcast_if_small", lambda df: df.hint(join))
    deduplicated_df = drop_repeated_lines(documents(spark, corpus()), keep=keep)
    expected = sorted(brute_force_line_dedup(corpus(), pick), key=repr)
    assert (
        sorted(
            collect_sorted_rows(
                deduplicated_df, "doc_id", "text", "n_lines", "n_dropped", "key"
            ),
            key=repr,
        )
        == expected
    )
    assert 20 < sum(row[3] > 0 for row in expected) < 70


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 40_000).tolist()
    repeated_hashes = hashes[:500]
    hashes_df = make_df(
        spark, "hash long", zip(hashes + repeated_hashes + repeated_hashes[:1] * 9_000)
    ).repartition(7)
    candidates = {
        value
        for (value,) in RepeatBloomFilter.build(hashes_df)
        .suspects(hashes_df)
        .distinct()
        .collect()
    }
    assert candidates >= set(repeated_hashes) and len(candidates) < 500 + 400


def test_frequent_line_bypasses_bloom_filter_and_unique_lines_are_rarely_candidates(
    spark,
):
    docs_df = documents(
        spark, [(i, f"{LINES[0]}\n{LINES[1]} {i}") for i in range(2_000)]
    )
    assert hash_lines(docs_df, 40).filter("NOT is_repeat").groupBy(
        "line"
    ).count().collect() == [(1, 2_000)]
    candidate_counts = dict(
        find_candidate_lines(docs_df, 40).groupBy("line").count().collect()
    )
    assert candidate_counts[0] == 2_000 and candidate_counts.get(1, 0) < 20


def test_handles_empty_input_and_rejects_invalid_keep_option(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="keep must be"):
        drop_repeated_lines(documents(spark, []), keep="all")
