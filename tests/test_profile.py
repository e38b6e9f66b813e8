from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import desc

from tests import awkward
from tests.support import make_df, read_rows, collect_sorted_rows
from tonemill.config import CorpusColumns
from tonemill.operators import profile
from tonemill.plans.explore import explore_corpus
from tonemill.queries import profiling
from tonemill.sources.versions import read_published


def test_explore_corpus_writes_all_reports_with_custom_column_names(spark, tmp_path):
    columns = CorpusColumns("key", "words", "stars")
    corpus = make_df(
        spark,
        "key long, words string, stars int",
        [(1, "a b", 5), (2, "a b c d", 5), (3, None, 1)],
    )
    overview = explore_corpus(corpus, str(tmp_path), columns)
    assert collect_sorted_rows(
        overview, "scope", "stars", "n_reviews", "median_words"
    ) == [
        ("all", None, 3, 3.0),
        ("label", 1, 1, None),
        ("label", 5, 2, 3.0),
    ]
    expected_counts = {
        "column_profile": 3,
        "preview": 3,
        "label_distribution": 2,
        "length_stats": 2,
        "length_histogram": 100,
        "length_box_stats": 1,
        "length_density": 100,
    }
    assert {
        name: read_published(spark, str(tmp_path), name).count()
        for name in expected_counts
    } == expected_counts
    with pytest.raises(ValueError, match="lacks the columns"):
        explore_corpus(corpus, str(tmp_path))


def test_explore_corpus_profiles_columns_and_labels_from_single_scan(spark, tmp_path):
    rows = [
        (1, "é b", "positive", 1.0),
        (2, "é b", "positive", None),
        (3, None, "negative", None),
        (4, "", None, None),
    ]
    corpus = make_df(
        spark,
        "review_id long, review string, sentiment string, word_count double",
        rows,
    )
    explore_corpus(corpus, str(tmp_path))
    assert collect_sorted_rows(
        read_published(spark, str(tmp_path), "column_profile")
    ) == [
        ("review", "string", 4, 1, 0.25, 8),
        ("review_id", "bigint", 4, 0, 0.0, 32),
        ("sentiment", "string", 4, 1, 0.25, 24),
        ("word_count", "double", 4, 3, 0.75, 8),
    ]
    labels = read_published(spark, str(tmp_path), "label_distribution")
    assert collect_sorted_rows(labels, "place", "sentiment", "n_reviews", "share") == [
        (1, "positive", 2, 0.5),
        (2, "negative", 1, 0.25),
    ]


def test_samples_complete_rows_without_replacement(spark, small_dir):
    reviews = {
        row["review_id"]: (row["review"], row["sentiment"])
        for row in read_rows(small_dir, "reviews")
    }
    samples = collect_sorted_rows(profiling.sample_rows(spark, small_dir))
    assert [row[:2] for row in samples] == list(
        product(["all", "negative", "positive"], range(1, 6))
    )
    assert len({(scope, review_id) for scope, _, review_id, *_ in samples}) == 15
    for scope, _, review_id, review, sentiment in samples:
        assert reviews[review_id] == (review, sentiment) and scope in ("all", sentiment)


def test_sampling_is_independent_of_row_order_and_partitioning(spark):
    corpus = make_df(spark, "reviews", awkward.TABLES["reviews"])
    sampled_rows = collect_sorted_rows(profile.sample_rows(corpus))
    assert (
        collect_sorted_rows(
            profile.sample_rows(corpus.orderBy(desc("review_id")).repartition(5))
        )
        == sampled_rows
    )
    all_rows = collect_sorted_rows(profile.sample_rows(corpus, n=1_000))
    assert (len(all_rows), all_rows[:5]) == (43, sampled_rows)
    assert profile.sample_rows(corpus, label="neutral").count() == 1
    assert profile.sample_rows(corpus, label="absent").count() == 0


def test_sampling_covers_all_rows_across_seeds(spark):
    corpus = spark.range(4, numPartitions=1).toDF("review_id")
    samples = [
        profile.sample_rows(corpus, n=2, seed=seed).collect() for seed in range(16)
    ]
    sample_counts = Counter(row.review_id for sample in samples for row in sample)
    assert all(3 <= sample_counts[review_id] <= 13 for review_id in range(4))
