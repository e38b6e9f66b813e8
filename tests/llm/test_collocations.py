"""Collocation mining tests. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import ascii_lower, random_words, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from tonemill.llm import Phrasing, collocations, mine_collocations, top_collocations
from tonemill.llm.fm_index import FmIndex

DOCS_SCHEMA = "lang string, text string"


def brute_force_collocations(rows, config):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\n-\r]", ascii_lower(text)):
            words = tuple(re.findall(r"[^ \t]+", segment))
            totals[lang] += len(words)
            for n in range(1, config.max_words + 1):
                counts.update(
                    (lang, words[i : i + n]) for i in range(len(words) - n + 1)
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    max_superphrase_counts = Counter()
    for (lang, words), count in candidates.items():
        for subphrase in {
            words[i:j] for j in range(len(words) + 1) for i in range(j)
        } - {words}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    for (lang, words), count in candidates.items():
        if 100 * max_superphrase_counts[lang, words] < config.fragment_percent * count:
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            scores = [
                1000 * count * totals[lang] // (left * right)
                for left, right in split_counts
            ]
            weakest_split = split_counts[scores.index(min(scores))]
            yield lang, " ".join(words), len(words), count, *weakest_split, totals[
                lang
            ], min(scores)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(2, 7))
def test_extending_intervals_counts_every_phrase(symbols, max_length):
    text = [1, 2, 3, *symbols, 0]
    index = FmIndex.from_bytes(FmIndex.build(np.array(text), max_length).to_bytes())
    phrases, intervals = [(1,), (2,), (3,)], index.symbols()
    for length in range(2, max_length + 1):
        prefixes, suffixes, intervals = index.extend(intervals)
        assert all(
            phrases[a][1:] == phrases[b][:-1] for a, b in zip(prefixes, suffixes)
        )
        phrases = [phrases[a] + phrases[b][-1:] for a, b in zip(prefixes, suffixes)]
        ngrams = (tuple(text[i : i + length]) for i in range(len(text) - length + 1))
        assert sorted(zip(phrases, intervals.size)) == sorted(
            Counter(ngram for ngram in ngrams if 0 not in ngram).items()
        )


@pytest.mark.parametrize(
    "phrasing",
    [Phrasing(4), Phrasing(6, 3, fragment_percent=60, shard_bytes=200)],
    ids=["large", "tiny shards"],
)
def test_collocations_match_brute_force_on_edge_case_rows(spark, phrasing):
    rng = random.Random(0)
    fragments = [
        *"a B c É é 😀 ￮ x\0y \xa0 it's".split(" "),
        "New  York",
        "ad\thoc rule",
        *".,;:!?\n\v\f\r",
    ]
    weights = [9] * 3 + [3] * 9 + [0.5] * 10
    languages = ["en", "en", "und", None, ""]
    rows = [
        (rng.choice(languages), " ".join(rng.choices(fragments, weights, k=30)))
        for _ in range(200)
    ]
    rows += [
        ("en", f"{word} once in every single little shard")
        for word in random_words(8, seed=1)
    ]
    rows += [
        ("en", None),
        ("en", ""),
        ("mute", " .. "),
        (None, None),
        ("long", "la " * 30_000),
        *rows[:10],
    ]
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows)).withColumns(
        dict.fromkeys(["shard", "index"], lit(1))
    )
    actual_df = mine_collocations(docs, phrasing)
    expected = sorted(brute_force_collocations(rows, phrasing))
    assert len(expected) > 200 and collect_sorted_rows(actual_df) == expected

    ranked = sorted(expected, key=lambda row: (-row[-1], -row[3], row[1].encode()))
    by_language = (
        [row[:2] for row in ranked if row[0] == lang][:40]
        for lang in {row[0] for row in expected}
    )
    expected_top = sorted(
        (*row, rank)
        for lang_rows in by_language
        for rank, row in enumerate(lang_rows, 1)
    )
    assert (
        collect_sorted_rows(top_collocations(actual_df, 40), "lang", "phrase", "rank")
        == expected_top
    )


def test_scores_are_exact_when_products_exceed_int64(spark, monkeypatch):
    count = 10**12 + 1
    left = 10**12 + 2
    right = 10**13 + 10
    n_tokens = 70 * (10**12 + 2) - 1
    schema = (
        "id long, prefix long, suffix long, lang string, words array<string>, count long, n_tokens long, "
        "heads array<long>, tails array<long>"
    )
    counts_df = make_df(
        spark,
        schema,
        [
            (
                3,
                1,
                2,
                "en",
                ["of", "the"],
                count,
                n_tokens,
                [left, count],
                [count, right],
            )
        ],
    )
    monkeypatch.setattr(
        collocations, "frequent_phrases", lambda docs, phrasing: counts_df
    )
    assert (
        mine_collocations(None).first().score
        == 1000 * count * n_tokens // (left * right)
        == 6_999
    )


@pytest.mark.parametrize(
    "rows", [[], [("en", ""), (None, " .\n")]], ids=["no rows", "no words"]
)
def test_empty_corpus_returns_no_collocations(spark, rows):
    assert (
        top_collocations(
            mine_collocations(make_df(spark, DOCS_SCHEMA, rows), Phrasing(max_words=2)),
            5,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="max_words"):
        Phrasing(max_words=1)
