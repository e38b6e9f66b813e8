import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from tests.llm.corpus import documents, random_words, whitespace_tokenize
from tests.support import collect_sorted_rows
from tonemill.llm import KatzModel, katz, tables
from tonemill.llm.katz import good_turing_discounts

BEGIN, END, UNKNOWN = " begin", " end", " unknown"


def random_sentences(n, seed):
    rng = random.Random(seed)
    words = random_words(150, 0) + ["É", "é"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(14))).title()
        for _ in range(n)
    ]


TRAIN_DOCS = [
    *enumerate(random_sentences(120, 1)),
    (200, None),
    (201, ""),
    (None, "ha " * 30_000),
    (7, "a b"),
    (7, "a b"),
]
HELD_OUT_DOCS = [
    *enumerate(random_sentences(30, 2), 1_000),
    (2_000, "never seen ha ha a b"),
    (2_001, " \n"),
]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(order):
                    self.after[context[start:]][token] += 1
        self.discounts = [
            good_turing_discounts(
                Counter(
                    n
                    for h, counts in self.after.items()
                    if len(h) == k
                    for n in counts.values()
                )
            )
            for k in range(order)
        ]
        self.probability = cache(self._probability)

    def events(self, text):
        tokens = [BEGIN] * (self.order - 1) + whitespace_tokenize(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def _probability(self, context, token):
        counts = self.after.get(context, Counter())
        discounts = self.discounts[len(context)]
        seen_probs = {
            word: (n - discounts[min(n, 6)]) / counts.total()
            for word, n in counts.items()
        }
        if token in seen_probs or not context:
            return seen_probs.get(token, 1 - sum(seen_probs.values()))
        backoff = (1 - sum(seen_probs.values())) / (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
        )
        return backoff * self.probability(context[1:], token)

    def row(self, doc_id, text):
        ngrams, counts = self.events(text), self.after[()]
        baseline = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for _, token in ngrams
        )
        n_in_vocab = sum(token in counts for _, token in ngrams)
        n_backoffs = sum(
            token not in self.after.get(context, ()) for context, token in ngrams
        )
        log_prob = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            n_in_vocab,
            n_backoffs,
            approx(baseline, rel=1e-9),
            approx(log_prob, rel=1e-7),
        )


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_normalized_reference_model(spark, order, tmp_path):
    reference = ReferenceKatzModel([text for _, text in TRAIN_DOCS], order)
    for context, _ in reference.events(HELD_OUT_DOCS[0][1]) + reference.events(
        "ha ha ha a b never"
    ):
        assert sum(
            reference.probability(context, token)
            for token in [*reference.after[()], UNKNOWN]
        ) == approx(1, abs=1e-9)

    KatzModel.fit(documents(spark, TRAIN_DOCS), order).save(str(tmp_path))
    scores = collect_sorted_rows(
        KatzModel.load(spark, str(tmp_path)).score(
            documents(spark, TRAIN_DOCS + HELD_OUT_DOCS)
        )
    )
    expected = [reference.row(*row) for row in TRAIN_DOCS + HELD_OUT_DOCS]
    assert scores == sorted(
        expected, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )


def test_scores_match_reference_with_multiple_shards_per_task_and_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_TASKS", 5)
    monkeypatch.setattr(katz, "_BYTES_AT_ONCE", 200)
    reference = ReferenceKatzModel([text for _, text in TRAIN_DOCS], 2)
    with tables.setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        scores = collect_sorted_rows(
            KatzModel.fit(documents(spark, TRAIN_DOCS)).score(
                documents(spark, HELD_OUT_DOCS)
            )
        )
    assert scores == [reference.row(*row) for row in HELD_OUT_DOCS]


def test_discounted_mass_equals_singleton_mass():
    count_of_counts = {1: 1_000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_discounts(count_of_counts)
    assert sum(
        discounts[count] * count_of_counts[count] for count in range(1, 6)
    ) == approx(count_of_counts[1])
    assert 1 - discounts[1] == approx((0.6 - 0.216) / (1 - 0.216))
    assert good_turing_discounts({2: 9})[1:6].tolist() == [0.5] * 5


def test_irregular_frequencies_are_smoothed_before_discounting():
    smooth_counts = {count: round(100_000 / count**2) for count in range(1, 7)}
    # Passages duplicated five times inflate one frequency, so the raw estimate would increase a count of 4.
    skewed_counts = smooth_counts | {5: 5_500}
    assert good_turing_discounts(skewed_counts) == approx(
        good_turing_discounts(smooth_counts), abs=0.05
    )


@given(st.lists(st.integers(0, 10**12), min_size=6, max_size=6))
def test_discounts_are_strictly_between_zero_and_count(frequencies):
    discounts = good_turing_discounts(dict(enumerate(frequencies, 1)))
    assert all(0 < discounts[count] < count for count in range(1, 7))


def test_handles_empty_inputs(spark):
    model = KatzModel.fit(documents(spark, []))
    assert collect_sorted_rows(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 3, 0.0, 0.0)
    ]
    assert collect_sorted_rows(model.score(documents(spark, []))) == []
