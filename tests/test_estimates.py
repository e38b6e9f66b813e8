from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when
from pytest import approx

from tests import brute_force
from tests.support import make_df, read_rows, collect_sorted_rows
from tonemill.operators import curves, sketches
from tonemill.queries import estimates, evaluation


@pytest.fixture(scope="module")
def reviews(medium_dir):
    return [
        (int(row["sentiment"] == "positive"), row["review"])
        for row in read_rows(medium_dir, "reviews")
    ]


@pytest.fixture(scope="module")
def class_counts(reviews):
    counts = [Counter(), Counter()]
    for label, text in reviews:
        counts[label].update(brute_force.clean_words(text))
    return counts


def test_approx_length_quantiles_are_within_rank_error(spark, medium_dir, reviews):
    rows = estimates.approx_length_quantiles(spark, medium_dir).collect()
    assert len(rows) == 20
    for row in rows:
        texts = [
            text for label, text in reviews if label == row.label and text is not None
        ]
        lengths = np.array(
            [
                len(text.split() if row.measure == "word_count" else text)
                for text in texts
            ]
        )
        assert row.n_texts == len(lengths) and row.length in lengths
        assert (
            (lengths < row.length).mean() - 0.001
            <= row.percent / 100
            <= (lengths <= row.length).mean() + 0.001
        )


def test_approx_vocabulary_size_is_within_three_percent(
    spark, medium_dir, class_counts
):
    scopes = {
        "all": class_counts[0] + class_counts[1],
        "negative": class_counts[0],
        "positive": class_counts[1],
    }
    expected = [
        (scope, counts.total(), approx(len(counts), rel=0.03))
        for scope, counts in scopes.items()
    ]
    assert (
        collect_sorted_rows(estimates.approx_vocabulary_size(spark, medium_dir))
        == expected
    )


def test_approx_frequent_words_finds_all_heavy_hitters_within_error_bound(
    spark, medium_dir, class_counts
):
    counts = class_counts[0] + class_counts[1]
    n_words = counts.total()
    rows = estimates.approx_frequent_words(spark, medium_dir).collect()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= n_words / 10_000
    }
    for word, occurrences, total_words in rows:
        assert total_words == n_words and counts[word] >= n_words / 20_000
        assert abs(occurrences - counts[word]) <= n_words / 40_000


def test_sketches_handle_corpus_without_tokens(spark):
    no_tokens_df = make_df(spark, "label int, tokens string", [(1, "")])
    assert collect_sorted_rows(sketches.approx_distinct_words(no_tokens_df)) == [
        ("all", 0, 0),
        ("negative", 0, 0),
        ("positive", 0, 0),
    ]
    assert sketches.approx_frequent_words(no_tokens_df).count() == 0


def test_approx_roc_auc_is_close_to_exact_on_sample_scores(spark, medium_dir):
    expected = [
        (*row[:-1], approx(row[-1], abs=0.005))
        for row in collect_sorted_rows(evaluation.roc_auc(spark, medium_dir))
    ]
    assert collect_sorted_rows(estimates.approx_roc_auc(spark, medium_dir)) == expected


def test_approx_roc_auc_handles_clustered_tied_and_single_class_scores(spark):
    run = col("id") % 4
    noisy_score = rand(2) + 0.4 * col("label")
    probability = (
        when(run == 0, noisy_score * 1e-12)
        .when(run == 1, F.round(noisy_score / 2, 1))
        .otherwise(0.5)
    )
    scores_df = spark.range(80_000).withColumn(
        "label", ((rand(1) < 0.1) & (run != 3)).cast("int")
    )
    scores_df = scores_df.withColumns({"run": run, "probability": probability})
    exact = collect_sorted_rows(curves.roc_auc(scores_df, ["run"]), "run", "roc_auc")
    estimated = collect_sorted_rows(
        sketches.approx_roc_auc(scores_df, ["run"]), "run", "roc_auc"
    )
    assert estimated == [(run, approx(auc, abs=0.005)) for run, auc in exact]
    assert estimated[2:] == [(2, 0.5), (3, None)]
