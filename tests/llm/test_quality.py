import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.llm.corpus import documents, random_words
from tests.support import collect_sorted_rows
from tonemill.llm import QualityModel
from tonemill.llm.counted_rows import CountedRows
from tonemill.llm.learning import collect_sample, sample_listed_docs
from tonemill.llm.quality import Risk, estimate_prior, minimise_risk, text_signals
from tonemill.operators.batches import sigmoid


def make_clean_text(seed):
    return (
        " ".join(random_words(random.Random(seed).randrange(20, 90), seed)).capitalize()
        + "."
    )


def make_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    return (
        make_clean_text(seed).upper().replace(" ", "!! ")
        if seed % 2
        else f"{random_words(1, seed)[0]} " * 50
    )


def test_rejects_corrupted_text_without_negative_labels(spark):
    edge_cases = [
        (None, make_clean_text(0)),
        (1, None),
        (2, ""),
        (3, make_clean_text(3)),
        (3, make_clean_text(3)),
        (4, make_corrupted_text(4) * 20_000),
    ]
    unlabelled = [
        (i, make_corrupted_text(i) if i % 3 == 0 else make_clean_text(i))
        for i in range(1_000, 1_600)
    ]
    model = QualityModel.fit(
        documents(spark, [(i, make_clean_text(i)) for i in range(300)]),
        documents(spark, unlabelled + edge_cases),
    )
    assert model.prior == approx(2 / 3, abs=0.06)

    held_out = [
        (i, make_corrupted_text(i) if i < 5_050 else make_clean_text(i))
        for i in range(5_000, 5_100)
    ]
    scores = dict(
        collect_sorted_rows(
            documents(spark, held_out + edge_cases).select(
                "doc_id", model.score(col("text"))
            )
        )
    )
    assert [scores[i] >= 0.3 for i, _ in held_out] == [False] * 50 + [True] * 50
    assert (
        scores[1] == scores[2]
        and scores[4] < 0.3
        and all(0 <= score <= 1 for score in scores.values())
    )


def test_fit_learns_from_rare_corruption_missing_from_sample(spark):
    trusted = [(i, make_clean_text(i)) for i in range(300)]
    ids = range(1_000, 4_000)
    sampled_ids = collect_sample(
        documents(spark, [(i, "") for i in ids]), col("doc_id"), 300
    ).to_pylist()
    rare_ids = sorted(set(ids) - set(sampled_ids))[:60]
    texts = {
        i: make_corrupted_text(i % 30) if i % 3 == 0 else make_clean_text(i)
        for i in ids
    }
    # Deliberately corrupt synthetic text by replacing vowels with digits.
    texts |= {
        i: make_clean_text(i).translate(str.maketrans("aeiou", "43107"))
        for i in rare_ids
    }
    model = QualityModel.fit(
        documents(spark, trusted), documents(spark, texts.items()), sample_rows=300
    )

    trusted_signals, unlabelled_signals = (
        text_signals(pa.array(list(texts_by_id.values())))
        for texts_by_id in (dict(trusted), texts)
    )
    in_memory_model = QualityModel.fit_signals(trusted_signals, unlabelled_signals)
    assert model.knots == approx(
        np.quantile(unlabelled_signals, [0, 0.02, 0.1, 0.5, 0.9, 0.98, 1], axis=0)
    )
    assert model.prior == approx(in_memory_model.prior)
    scores = model.score_signals(unlabelled_signals)
    assert scores[np.isin(ids, rare_ids)].max() < 0.3
    assert np.array_equal(
        scores >= 0.3, in_memory_model.score_signals(unlabelled_signals) >= 0.3
    )


def test_spark_fit_rejects_gibberish_and_matches_in_memory_fit(spark):
    def make_text_with_stopwords(seed):
        rng = random.Random(seed)
        return " ".join(
            rng.choice([word, rng.choice(["the", "of", "and", "is"])])
            for word in make_clean_text(seed).split()
        )

    # Deliberately corrupt synthetic text so that only its vocabulary distinguishes it from clean text.
    substitution_table = str.maketrans(
        string.ascii_lowercase, string.ascii_lowercase[::-1]
    )
    trusted = [make_text_with_stopwords(i) for i in range(300)]
    unlabelled = [
        (
            make_text_with_stopwords(i).translate(substitution_table)
            if i < 1_060
            else make_text_with_stopwords(i)
        )
        for i in range(1_000, 1_600)
    ] + [None]
    spark_model = QualityModel.fit(
        documents(spark, enumerate(trusted)), documents(spark, enumerate(unlabelled))
    )
    trusted_signals, unlabelled_signals = (
        text_signals(pa.array(texts), spark_model.common)
        for texts in (trusted, unlabelled)
    )
    assert (
        list(spark_model.score_signals(unlabelled_signals)[:-1] >= 0.3)
        == [False] * 60 + [True] * 540
    )

    in_memory_model = QualityModel.fit_signals(trusted_signals, unlabelled_signals)
    assert spark_model.prior == approx(in_memory_model.prior) and np.array_equal(
        spark_model.knots, in_memory_model.knots
    )
    assert spark_model.weights == approx(in_memory_model.weights, abs=1e-6)


def test_score_defaults_to_one_half_without_training_examples(spark):
    docs_df = documents(spark, [(1, "word"), (2, None)])
    empty_df = documents(spark, [])
    model = QualityModel.fit(empty_df, docs_df)
    assert collect_sorted_rows(docs_df.select(model.score(col("text")))) == [
        (0.5,),
        (0.5,),
    ]
    assert (
        empty_df.select(
            QualityModel.fit(docs_df, empty_df).score(col("text"))
        ).collect()
        == []
    )


def test_fits_with_one_trusted_and_one_unlabelled_example():
    signals = text_signals(pa.array(["word"]))
    assert QualityModel.fit_signals(signals, signals).score_signals(signals) > 0.5


def test_signals_are_computed_over_full_text():
    signals = text_signals(pa.array(["Ab ab ab 1!", ""]), ["ab"])
    char_fractions = np.array([5, 1, 1, 3, 0, 0, 1, 0, 0]) / 11
    assert signals[0] == approx(
        [*char_fractions, np.log(5), np.log(3), 0.5, 0.5, 0, np.log(2)]
    )
    assert not signals[1].any()


@pytest.mark.parametrize("prior", [0.2, 0.7])
def test_estimate_prior_recovers_true_prior(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4_000) < prior
    trusted = rng.normal(2, 1, 3_000)
    unlabelled = rng.normal(np.where(is_positive, 2, -3))
    features = [
        np.column_stack([np.ones(len(values)), values])
        for values in (trusted, unlabelled)
    ]
    assert estimate_prior(*features) == approx(prior, abs=0.04)


def test_duplicate_negative_rows_do_not_inflate_prior():
    trusted = np.column_stack(
        [np.ones(400), np.random.default_rng(0).normal(size=400), np.zeros(400)]
    )
    assert estimate_prior(
        trusted, np.vstack([trusted, [[1.0, 0.0, 3.0]] * 200])
    ) == approx(2 / 3)


@pytest.mark.parametrize("shift", [0.0, 4.0], ids=["non-negative", "negative"])
def test_risk_gradient_matches_finite_differences(shift):
    rng = np.random.default_rng(1)
    trusted = rng.normal(shift, 1, (30, 3))
    unlabelled = rng.normal(size=(40, 3))
    weights = np.full(3, 0.4)

    def compute_risk(w):
        negative_class_risk = (
            sigmoid(unlabelled @ w).mean() - 0.6 * sigmoid(trusted @ w).mean()
        )
        assert (negative_class_risk < 0) == bool(shift)
        return (
            max(negative_class_risk, 0)
            + 0.6 * sigmoid(-trusted @ w).mean()
            + 0.01 / np.sqrt(30) * w @ w / 2
        )

    (actual,) = Risk.at(weights[None], trusted, CountedRows.of(unlabelled), 0.6)
    numerical_gradient = [
        (compute_risk(weights + step) - compute_risk(weights - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert actual.value == approx(compute_risk(weights))
    assert actual.on_good[1:] + actual.on_bad[1:] * (not shift) == approx(
        numerical_gradient, rel=1e-5
    )


@pytest.mark.parametrize(
    "prior", [0.6, 0.8], ids=["true prior", "so high that the bound binds"]
)
def test_minimise_risk_reaches_grid_search_minimum(prior):
    rng = np.random.default_rng(2)
    samples = rng.normal(2, 1, 200), rng.normal(np.repeat([2, -2], [180, 120]))
    trusted, unlabelled = (
        np.column_stack([np.ones(len(values)), values]) for values in samples
    )

    def compute_risks(weights):
        trusted_mean, unlabelled_mean = (
            sigmoid(features @ weights.T).mean(axis=0)
            for features in (trusted, unlabelled)
        )
        return (
            prior * (1 - trusted_mean)
            + np.maximum(unlabelled_mean - prior * trusted_mean, 0)
            + 0.01 / np.sqrt(200) * (weights**2).sum(axis=1) / 2
        )

    grid = np.stack(
        np.meshgrid(np.linspace(-8, 8, 81), np.linspace(0, 8, 81)), axis=2
    ).reshape(-1, 2)
    assert (
        compute_risks(minimise_risk(trusted, CountedRows.of(unlabelled), prior)[None])
        < compute_risks(grid).min() + 1e-3
    )


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(i % 150, "x" * 10) for i in range(300)] + [(999, "y" * 500)]
    )
    sample = collect_sample(docs_df, col("doc_id"), max_rows=100, max_bytes=255)
    assert len(sample) == 25 and sample == collect_sample(
        docs_df.repartition(5), col("doc_id"), 100, 255
    )
    assert len(collect_sample(docs_df, col("doc_id"), max_rows=7)) == 7
    filtered_sample = collect_sample(
        docs_df.filter("doc_id >= 100"), col("doc_id"), max_rows=7
    )
    assert (
        collect_sample(
            sample_listed_docs(docs_df, spark.range(100, 2_000).toDF("doc_id"), 7),
            col("doc_id"),
            7,
        )
        == filtered_sample
    )
    assert collect_sample(
        docs_df.filter("doc_id = 999"), col("doc_id"), 100, 255
    ).to_pylist() == [999]
