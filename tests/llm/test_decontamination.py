import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import ascii_lower, documents, random_words
from tests.support import make_df, collect_sorted_rows
from tonemill.llm import PhraseIndex, measure_contamination

ITEMS_SCHEMA = "item_id long, text string"
PASSAGE = random_words(20, 1)
OTHER = random_words(300, 2)
BENCHMARK = [
    (10, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[4:17])),
    (3, "Été, 42!"),
    (4, "la " * 14),
    (5, None),
    (6, "..."),
    (None, "nameless"),
    *((20 + i, " ".join(random.Random(i).choices("ab", k=15))) for i in range(30)),
]
DOCUMENTS = [
    (1, "\n".join(PASSAGE).upper()),
    (2, " ".join(PASSAGE[:12] + ["break"] + PASSAGE[12:])),
    (3, " ".join(OTHER[:247] + PASSAGE[:13])),
    (4, " ".join(OTHER[:248] + PASSAGE[:13])),
    (5, "ÉTé_42 été 42 ÉTÉ\x0042"),
    (6, "la " * 20_000),
    (7, None),
    (8, ""),
    (8, "nameless"),
    (8, "nameless"),
    (None, " ".join(random.Random(0).choices("ab", k=3_000))),
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(doc_id, text):
    doc_words = words(text)
    hits = set()
    item_ids = set()
    ngram_index = {}
    for item_id, passage in BENCHMARK:
        for start in range(max(len(words(passage)) - 12, bool(words(passage)))):
            ngram_index.setdefault(
                tuple(words(passage)[start : start + 13]), set()
            ).add(item_id)
    for n in set(map(len, ngram_index)):
        for start in range(len(doc_words) - n + 1):
            if matched_ids := ngram_index.get(tuple(doc_words[start : start + n])):
                hits.update(range(start, start + n))
                item_ids |= matched_ids - {None}
    return (
        doc_id,
        len(doc_words),
        len(hits),
        sorted(map(str, item_ids)),
        bool(hits) and 20 * len(hits) >= len(doc_words),
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PhraseIndex.build(documents(spark, DOCUMENTS), path)
    return PhraseIndex.load(spark, path)


@pytest.mark.parametrize(
    "max_broadcast_rows", [1_000_000, 0], ids=["broadcast", "join"]
)
def test_contamination_matches_brute_force(spark, index, max_broadcast_rows):
    configured_index = replace(index, max_broadcast_rows=max_broadcast_rows)
    report_df = measure_contamination(
        configured_index, make_df(spark, ITEMS_SCHEMA, BENCHMARK)
    )
    rows = collect_sorted_rows(report_df.drop("row_key"))
    assert sorted(rows, key=repr) == sorted(
        (brute_force_contamination(*row) for row in DOCUMENTS), key=repr
    )
    assert [row[-1] for row in rows if row[0] in (2, 3, 4)] == [False, True, False]


def test_proximity_search_allows_one_word_gap(spark, index):
    phrases_df = make_df(
        spark,
        "phrase long, words array<string>",
        [(1, PASSAGE[10:14]), (2, []), (3, ["absent"])],
    )
    matches_df = index.search(phrases_df, slop=1).join(index.documents(), "doc")
    assert collect_sorted_rows(
        matches_df, "phrase", "doc_id", "first_word", "last_word", "exact"
    ) == [
        (1, 1, 10, 13, True),
        (1, 2, 10, 14, False),
    ]


def test_proximity_search_requires_distinct_positions_for_repeated_terms(spark):
    texts = ["only one bye here", "well bye bye", "bye for bye", "bye not so near bye"]
    index = PhraseIndex.build(documents(spark, enumerate(texts)))
    phrases_df = make_df(
        spark, "phrase long, words array<string>", [(2, ["bye"] * 2), (3, ["bye"] * 3)]
    )
    matches_df = index.search(phrases_df, slop=1).join(index.documents(), "doc")
    expected = [(2, 1, 1, 2, True), (2, 2, 0, 2, False)]
    assert (
        collect_sorted_rows(
            matches_df, "phrase", "doc_id", "first_word", "last_word", "exact"
        )
        == expected
    )


def test_index_stores_all_term_frequencies(index):
    assert dict(collect_sorted_rows(index.frequencies)) == Counter(
        word for _, text in DOCUMENTS for word in words(text)
    )


def test_search_skips_remaining_posting_lists_after_early_mismatch(spark, tmp_path):
    texts = ["rare the the odd", "the " * 50, " ".join(OTHER)]
    index = PhraseIndex.build(documents(spark, enumerate(texts)), str(tmp_path))
    required_buckets = {
        f"bucket={row.bucket}"
        for row in index.postings.filter("term IN ('rare', 'odd')").collect()
    }
    assert (
        f"bucket={index.postings.filter(index.postings.term == 'the').first().bucket}"
        not in required_buckets
    )
    # Corrupt all other buckets so that the search fails if it reads any of them.
    for file in tmp_path.glob("postings/*/*.parquet"):
        if file.parent.name not in required_buckets:
            file.write_bytes(bytes(file.stat().st_size))
    phrases_df = make_df(
        spark,
        "phrase long, words array<string>",
        [(1, ["rare", "the", "odd"]), (2, ["the", "absent"])],
    )
    assert collect_sorted_rows(index.search(phrases_df)) == []


def test_handles_empty_inputs(spark, index, capsys):
    report_df = measure_contamination(index, make_df(spark, ITEMS_SCHEMA, []))
    assert collect_sorted_rows(report_df, "n_hit", "contaminated") == [
        (0, False)
    ] * len(DOCUMENTS)
    assert measure_contamination(
        PhraseIndex.build(documents(spark, [])), make_df(spark, ITEMS_SCHEMA, BENCHMARK)
    ).isEmpty()
    report_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)
