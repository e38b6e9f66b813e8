"""Tests for the predefined queries, run against the sample tables."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pytest import approx
from tokenizers import Tokenizer

from tests import brute_force
from tests.llm.corpus import whitespace_tokenize
from tests.support import (
    append_parquet_file,
    assert_tables_equal,
    read_rows,
    collect_sorted_rows,
    run_sql,
)
from tonemill.llm import measure_recall, queries

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries.CONTAMINATION_SQL,
    queries.repeated_line_removal: queries.REPEATED_LINES_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATES_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.phrase_collocations: queries.COLLOCATIONS_SQL,
}


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_tables_equal(
        query(spark, medium_dir), run_sql(SQL_BY_QUERY[query], medium_dir)
    )


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "held"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, large_dir, query, label, n_folds, held
):
    rows = query(spark, large_dir).collect()
    labels = {r["doc_id"]: r[label] for r in read_rows(large_dir, "labels")}
    assert len(rows) == len(read_rows(large_dir, "documents"))
    assert all(
        (row.held_out, row.predicted)
        == (fold(row.doc_id, n_folds) == held, row.score >= 0.3)
        for row in rows
    )
    labelled_scores = [
        (labels[row.doc_id], row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, scores = np.array(labelled_scores).T
    assert brute_force.roc_auc(y_true, scores) > 0.97
    assert (scores[y_true == 1] >= 0.3).mean() > 0.93 and (
        scores[y_true == 0] < 0.3
    ).mean() > 0.97


@pytest.mark.parametrize(
    ("query", "n_folds", "held"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, medium_dir, tmp_path, query, n_folds, held
):
    def flip_held_out_labels(row):
        flip = int(fold(row["doc_id"], n_folds) == held)
        return row["doc_id"], row["quality"] ^ flip, row["toxic"] ^ flip

    append_parquet_file(
        tmp_path,
        "documents",
        [tuple(row.values()) for row in read_rows(medium_dir, "documents")],
    )
    append_parquet_file(
        tmp_path, "labels", map(flip_held_out_labels, read_rows(medium_dir, "labels"))
    )
    assert_tables_equal(query(spark, str(tmp_path)), query(spark, medium_dir))


def test_language_model_beats_add_one_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    tokens_by_doc = {
        row["doc_id"]: [*whitespace_tokenize(row["text"]), ""]
        for row in read_rows(medium_dir, "documents")
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if fold(doc_id, 7) != 2
        for token in tokens
    )
    total = counts.total()
    rows = sorted(queries.language_model_scores(spark, medium_dir).collect())

    def build_expected_row(doc_id, tokens):
        baseline_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            fold(doc_id, 7) == 2,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            approx(baseline_score),
        )

    assert [row[:6] for row in rows] == [
        build_expected_row(*item) for item in sorted(tokens_by_doc.items())
    ]
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))

    def build_expected_row(row):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    actual = collect_sorted_rows(queries.token_round_trip(spark, small_dir))
    assert actual == sorted(map(build_expected_row, read_rows(small_dir, "documents")))


def test_similar_embeddings_recall_is_at_least_90_percent(spark, large_dir):
    vectors_df = queries.read(spark, large_dir, "embeddings")
    neighbours_df = queries.similar_embeddings(spark, large_dir)
    assert (
        measure_recall(neighbours_df, vectors_df, vectors_df.filter("vec_id % 100 = 0"))
        >= 0.9
    )
