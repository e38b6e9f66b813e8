from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from tests.support import make_df, collect_sorted_rows
from tonemill.config import Preparation
from tonemill.operators import split
from tonemill.operators.split import held_out_counts, stratified_split
from tonemill.queries import preparation


def make_balanced_df(spark, n_rows):
    return spark.range(n_rows).withColumn("label", (col("id") % 2).cast("int"))


def sizes(df):
    return {
        (row.split, row.label): row["count"]
        for row in df.groupBy("split", "label").count().collect()
    }


@given(st.integers(0, 10**13), st.integers(0, 10**13), st.fractions(0, Fraction(9, 10)))
def test_held_out_counts_are_exact_and_proportional(negatives, positives, fraction):
    n_rows = negatives + positives
    counts = held_out_counts({0: negatives, 1: positives}, fraction)
    assert fraction * n_rows <= sum(counts.values()) < fraction * n_rows + 1
    assert n_rows == 0 or abs(
        counts[1] - Fraction(sum(counts.values()) * positives, n_rows)
    ) <= Fraction(1, 2)


def test_remainder_tie_holds_out_positive_label():
    assert held_out_counts({0: 2, 1: 2}, Fraction(1, 5)) == {0: 0, 1: 1}


@pytest.mark.parametrize("bits_per_pass", [12, 3])
def test_split_sizes_are_exact_for_any_number_of_search_passes(
    spark, monkeypatch, bits_per_pass
):
    monkeypatch.setattr(split, "_BITS_PER_PASS", bits_per_pass)
    rows_per_class = {"train": 17_500, "val": 2_500, "test": 5_000}
    expected = {
        (name, label): n for name, n in rows_per_class.items() for label in (0, 1)
    }
    assert sizes(stratified_split(make_balanced_df(spark, 50_000), "id")) == expected


def test_split_assignment_depends_on_seed_not_partitioning(spark):
    df = make_balanced_df(spark, 500)
    baseline = collect_sorted_rows(stratified_split(df, "id"))
    assert (
        collect_sorted_rows(
            stratified_split(df.orderBy(desc("id")).repartition(3), "id")
        )
        == baseline
    )
    assert (
        collect_sorted_rows(stratified_split(df, "id", Preparation(seed=7))) != baseline
    )
    assert 30 < sum(row[2] == "test" for row in baseline[:250]) < 70


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], {}),
        ([1], {("test", 1): 1}),
        (
            [0] * 9 + [1],
            {("test", 0): 2, ("val", 0): 1, ("train", 0): 6, ("train", 1): 1},
        ),
    ],
)
def test_tiny_inputs(spark, labels, expected):
    assert (
        sizes(
            stratified_split(
                make_df(spark, "id long, label int", enumerate(labels)), "id"
            )
        )
        == expected
    )


def test_validation_split_is_optional(spark):
    assert {
        name
        for name, _ in sizes(
            stratified_split(make_balanced_df(spark, 50), "id", Preparation(val_size=0))
        )
    } == {
        "train",
        "test",
    }


def test_rejects_non_binary_labels(spark):
    with pytest.raises(Exception, match="labels of 0 or 1"):
        stratified_split(make_df(spark, "id long, label int", [(1, 2)]), "id")


def test_split_summary_matches_split_counts(spark, small_dir):
    counts = sizes(preparation.stratified_split(spark, small_dir))
    summary = collect_sorted_rows(
        preparation.split_summary(spark, small_dir), "split", "n_rows", "positives"
    )
    assert summary == [
        (name, counts[name, 0] + counts[name, 1], counts[name, 1])
        for name in sorted(split.SPLITS)
    ]
