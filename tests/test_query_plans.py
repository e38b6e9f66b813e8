"""Tests for physical plan properties that affect performance on a large cluster."""

import pytest

from tonemill import session
from tonemill.queries import (
    cleaning,
    embeddings,
    evaluation,
    preparation,
    profiling,
    runs,
)


@pytest.fixture
def plan_of(spark, small_dir, monkeypatch, capsys):
    """Return a function that explains a query as if its input were large enough to need no repartitioning."""
    monkeypatch.setattr(session, "_LARGEST_SPLIT_BYTES", 0)

    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_corpus_options,
        cleaning.remove_stopwords,
        profiling.text_lengths,
        preparation.stratified_split,
        preparation.pad_sequences,
        evaluation.apply_threshold,
    ],
)
def test_per_row_jobs_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.cleaning_effect,
        preparation.fit_vocabulary,
        evaluation.roc_curve,
        evaluation.score_density,
        evaluation.threshold_search,
        evaluation.metrics_by_film,
        runs.stopping_decisions,
    ],
)
def test_analytics_avoid_python_udfs_and_cross_joins(plan_of, query):
    plan = plan_of(query)
    assert not [
        name for name in ("Python", "Arrow", "Cartesian", "NestedLoop") if name in plan
    ]


@pytest.mark.parametrize(
    "query",
    [preparation.fit_vocabulary, cleaning.cleaning_effect, embeddings.embedding_lookup],
)
def test_each_text_is_cleaned_once(plan_of, query):
    assert plan_of(query).count("&nbsp;") == 1


def test_score_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(evaluation.roc_auc)
    assert "In(label, [0,1])" in plan and "LessThanOrEqual(probability,1.0)" in plan
    assert (
        "ReadSchema: struct<run_id:bigint,split:string,label:int,probability:double>"
        in plan
    )
    assert "SinglePartition" not in plan


def test_stratified_split_prunes_text_column(plan_of):
    assert "ReadSchema: struct<review_id:bigint,sentiment:string>" in plan_of(
        preparation.stratified_split
    )
