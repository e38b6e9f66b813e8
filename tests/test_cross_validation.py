import math
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests import awkward, brute_force
from tests.support import append_parquet_file, make_df, read_rows, collect_sorted_rows
from tonemill.cli import main
from tonemill.operators.split import stratified_folds
from tonemill.queries import prediction
from tonemill.sources.versions import read_published


def out_of_fold_probabilities(rows, texts, max_words, max_len):
    """Return each row's naive Bayes probability, refitting the vocabulary and counts on the other folds."""
    expected = {}
    for fold in {row.fold for row in rows}:
        train = sorted(row for row in rows if row.fold != fold)
        word_index = brute_force.build_word_index(
            [texts[row.review_id] for row in train], max_words
        )
        tokens = {
            i: [*filter(None, brute_force.sequence(text, word_index, max_len))]
            for i, text in texts.items()
        }
        counts = [
            Counter(
                t for row in train if row.label == label for t in tokens[row.review_id]
            )
            for label in (0, 1)
        ]
        class_sizes, totals = Counter(row.label for row in train), [
            c.total() + len(word_index) + 1 for c in counts
        ]
        for row in (row for row in rows if row.fold == fold):
            odds = [
                (counts[1][t] + 1) * totals[0] / (counts[0][t] + 1) / totals[1]
                for t in tokens[row.review_id]
            ]
            odds.append((class_sizes[1] + 1) / (class_sizes[0] + 1))
            expected[row.review_id] = brute_force.logistic(sum(map(math.log, odds)))
    return expected


def test_cross_validate_scores_every_review_out_of_fold(spark, small_dir):
    rows = prediction.cross_validate(spark, small_dir).collect()
    texts = {row["review_id"]: row["review"] for row in read_rows(small_dir, "reviews")}
    assert len(rows) == len(texts) and {row.fold for row in rows} == {1, 2, 3, 4, 5}
    assert {row.review_id: row.probability for row in rows} == approx(
        out_of_fold_probabilities(rows, texts, 10_000, 200)
    )
    for row in rows:
        confusion = Counter(
            (other.label, other.probability >= 0.5)
            for other in rows
            if other.fold == row.fold
        )
        n_errors = confusion[0, 1] + confusion[1, 0]
        assert row.prediction == (
            row.probability >= 0.5
        ) and row.fold_accuracy == approx(1 - n_errors / confusion.total())
        assert row.fold_f1 == approx(
            2 * confusion[1, 1] / (2 * confusion[1, 1] + n_errors)
        )


def test_validate_command_applies_options_and_summarizes_folds(spark, tmp_path):
    append_parquet_file(tmp_path, "reviews", awkward.TABLES["reviews"])
    options = ["--folds=3", "--seed=7", "--max-words=12", "--max-len=4"]
    main(
        [
            "validate",
            "--data",
            f"{tmp_path}/reviews.parquet",
            "--out",
            f"{tmp_path}/out",
            *options,
        ]
    )
    output_dfs = (
        read_published(spark, f"{tmp_path}/out", name)
        for name in ("scores", "folds", "summary")
    )
    rows, folds, summary = (df.collect() for df in output_dfs)
    texts = {row[0]: row[2] for row in awkward.TABLES["reviews"]}
    assert {row.review_id: row.probability for row in rows} == approx(
        out_of_fold_probabilities(rows, texts, 12, 4)
    )
    for metric, *summary_stats in summary:
        values = [fold[metric] for fold in folds]
        assert summary_stats == approx(
            [3, statistics.mean(values), statistics.stdev(values)]
        )


def test_stratified_folds_are_balanced_and_deterministic_per_seed(spark):
    df = spark.range(5_003).withColumn("label", (col("id") < 2).cast("int"))
    folds = collect_sorted_rows(stratified_folds(df, "id", 4, seed=1))
    sizes = Counter(row[1:] for row in folds)
    negatives, positives = (
        sorted(sizes[label, fold] for fold in (1, 2, 3, 4)) for label in (0, 1)
    )
    assert (negatives, positives) == ([1250, 1250, 1250, 1251], [0, 0, 1, 1])
    assert (
        collect_sorted_rows(stratified_folds(df.repartition(3), "id", 4, seed=1))
        == folds
    )
    assert collect_sorted_rows(stratified_folds(df, "id", 4, seed=2)) != folds
    assert (
        stratified_folds(
            make_df(spark, "id long, label int", []), "id", 2, seed=1
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 2 folds"):
        stratified_folds(df, "id", 1, seed=1)
