"""Check each query that has reference SQL against hand-computed results on small synthetic tables.

A query and its SQL can share the same logic error, so the expected rows are derived independently of both.
They cover every output key.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import exp, log, pi, sqrt
from statistics import stdev

import pytest
from pytest import approx

from tests.awkward import NOON
from tests.support import append_parquet_file, collect_sorted_rows
from tests.test_queries_match_sql import SQL_BY_QUERY
from tonemill.queries.catalog import find_queries

GOOD = "Good <b>good</b> acting!"
BORED = "The plots bored 2 kids"
TABLES = {
    "reviews": [
        (1, 7, GOOD, "positive"),
        (2, 7, BORED, "negative"),
        (3, 8, "bad", "negative"),
        (4, None, None, "positive"),
        (5, 8, "", None),
    ],
    "incoming_texts": [
        (1, 7, NOON, NOON, "good film"),
        (1, 7, NOON, NOON, "good film"),
        (2, None, None, NOON, None),
    ],
    "stop_words": [("the",)],
    "saved_vocabulary": [("<OOV>", 1), ("good", 2), ("bad", 3)],
    "token_vectors": [(0, [0.5] * 128), (1, [-1.0] * 128), (2, [2.0] * 128)],
    # Run 1's only validation row has a negative label, and run 2 misclassifies every row.
    "model_scores": [
        (1, 1, 1, "test", 1, 0.9),
        (2, 1, 2, "test", 0, 0.6),
        (3, 1, 3, "test", 0, 0.2),
        (4, 1, 4, "test", 1, 0.4),
        (5, 1, 5, "test", None, 0.5),
        (6, 1, 5, "val", 0, 0.3),
        (7, 2, 2, "test", 0, 0.7),
        (8, 2, 1, "test", 1, 0.1),
    ],
    "training_runs": [
        (1, 5, "lstm", '{"epochs": 3}', 7, 1, None, None, 120.0),
        (2, 5, "cnn", '{"max_len": 0}', 7, 0, None, None, 30.0),
    ],
    "epoch_logs": [
        (1, 1, 1, 0.9, 0.1, 0.1, 0.1),
        (2, 1, 2, 0.4, 0.8, 0.6, 0.5),
        (3, 1, 1, 0.6, 0.7, 0.5, 0.75),
        (4, 9, 1, 0.3, 0.9),
    ],
    "metric_files": [
        (1, 1, NOON, '{"f1_score": 0.9}'),
        (2, 1, NOON, '{"f1_score": 0.4}'),
        (3, 1, NOON, "{"),
        (4, 2, NOON, "{}"),
    ],
}

TEST_1 = (1, "test")
VAL_1 = (1, "val")
TEST_2 = (2, "test")
SINGLETON_WORDS = "acting the plots bored kids bad".split()
EXPECTED_VOCABULARY = [
    (1, "<OOV>", None),
    (2, "good", 2),
    *((i, w, 1) for i, w in enumerate(SINGLETON_WORDS, 3)),
]
# With Laplace smoothing over eight vocabulary entries, token totals are 3 + 8 (positive) and 5 + 8 (negative).
RATIO, PRIOR_ODDS = 13 / 11, 3 / 4


def posterior(*count_ratios):
    odds = PRIOR_ODDS * exp(
        sum(log(RATIO * count_ratio) for count_ratio in count_ratios)
    )
    return odds / (1 + odds)


def expected_cleaned_rows(first_text, second_text):
    return [(1, first_text), (2, second_text), (3, "bad"), (4, ""), (5, "")]


def pad_ids(*ids):
    return [*ids, *[0] * (200 - len(ids))]


def expected_histogram(group, observed_bins):
    return [(*group, bin_id, observed_bins.count(bin_id)) for bin_id in range(50)]


def expected_density_curve(group, values, n_points, margin_bandwidths):
    bandwidth = stdev(values) * len(values) ** -0.2
    low = min(values) - margin_bandwidths * bandwidth
    high = max(values) + margin_bandwidths * bandwidth
    grid = (low + point * (high - low) / (n_points - 1) for point in range(n_points))
    kernel_means = (
        sum(exp(-(((x - v) / bandwidth) ** 2) / 2) for v in values) / len(values)
        for x in grid
    )
    return [
        (*group, point, kernel_mean / bandwidth / sqrt(2 * pi))
        for point, kernel_mean in enumerate(kernel_means)
    ]


SEQUENCES = {1: [2, 1, 2, 1, 1], 2: [1] * 5, 3: [3], 4: [], 5: []}
PREDICTIONS = (
    "text_id sentiment probability",
    [(1, "positive", posterior(3, 1)), (2, "negative", 3 / 7)],
)
CONFUSION_COUNTS = (
    "run_id split tp fp fn tn",
    [(*TEST_1, 1, 1, 1, 1), (*VAL_1, 0, 0, 0, 1), (*TEST_2, 0, 1, 1, 0)],
)
SAVED_FIELDS = {
    "config": dict(
        max_words=10_000,
        max_len=200,
        embedding_dim=128,
        batch_size=64,
        epochs=3,
        test_size=0.2,
        val_size=0.1,
    ),
    "metrics": dict.fromkeys(
        "accuracy precision recall f1_score specificity threshold".split(), 0.5
    )
    | dict(roc_auc=0.75, pr_auc=5 / 6),
    "training_summary": dict(
        total_epochs=2,
        final_train_loss=0.4,
        final_train_accuracy=0.8,
        min_train_loss=0.4,
    )
    | dict(
        max_train_accuracy=0.8,
        final_val_loss=0.6,
        final_val_accuracy=0.5,
        min_val_loss=0.5,
        max_val_accuracy=0.75,
    )
    | dict(best_epoch=1, training_time_seconds=120, training_time_minutes=2),
}

EXPECTED_RESULTS = {
    "export_corpus_csv": (
        "review_id review",
        [(1, GOOD), (2, BORED), (3, "bad"), (4, None), (5, None)],
    ),
    "explore_corpus": (
        "scope sentiment n_reviews null_texts median_chars mean_words",
        [
            ("all", None, 5, 1, 12.5, 2.25),
            ("label", "negative", 2, 0, 12.5, 3),
            ("label", "positive", 2, 1, 24, 3),
        ],
    ),
    "dataset_profile": (
        "column_name null_count payload_bytes",
        [
            ("film_id", 1, 32),
            ("review", 1, 49),
            ("review_id", 0, 40),
            ("sentiment", 1, 32),
        ],
    ),
    "label_distribution": (
        "sentiment share place",
        [("negative", 0.4, 1), ("positive", 0.4, 2)],
    ),
    "text_lengths": (
        "review_id char_count word_count",
        [(1, 24, 3), (2, 22, 5), (3, 3, 1), (4, None, None), (5, 0, 0)],
    ),
    "length_stats": (
        "measure n_texts mean_length std_length median_length",
        [
            ("char_count", 4, 12.25, 12.5, 12.5),
            ("word_count", 4, 2.25, sqrt(59 / 12), 2),
        ],
    ),
    "length_histogram": (
        "sentiment bin n_reviews",
        expected_histogram([None], [0, 10, 30, 49])
        + expected_histogram(["negative"], [0, 49])
        + expected_histogram(["positive"], [25]),
    ),
    "length_box_stats": (
        "sentiment q1 median q3 whisker_low whisker_high",
        [("negative", 2, 3, 4, 1, 5), ("positive", 3, 3, 3, 3, 3)],
    ),
    "length_density": (
        "sentiment point density",
        expected_density_curve(["negative"], [1, 5], 100, 0),
    ),
    "preview_rows": ("review_id preview", [(1, GOOD), (2, BORED), (3, "bad")]),
    "clean_html": (
        "review_id clean_text",
        expected_cleaned_rows("Good  good  acting!", BORED),
    ),
    "remove_special": (
        "review_id clean_text",
        expected_cleaned_rows("Good bgoodb acting", "The plots bored kids"),
    ),
    "remove_stopwords": (
        "review_id clean_text",
        expected_cleaned_rows(GOOD, "plots bored 2 kids"),
    ),
    "lemmatize": (
        "review_id clean_text",
        expected_cleaned_rows(GOOD, "The plots bor 2 kids"),
    ),
    "stem": ("review_id clean_text", expected_cleaned_rows(GOOD, "The plot bor 2 kid")),
    "clean_corpus": (
        "review_id clean_text",
        expected_cleaned_rows("good good acting", "the plots bored kids"),
    ),
    "clean_content_words": (
        "review_id clean_text",
        expected_cleaned_rows("good good acting", "plots bored kids"),
    ),
    "clean_corpus_options": (
        "review_id stop_stem",
        expected_cleaned_rows("good good act", "plot bor kid"),
    ),
    "cleaning_effect": (
        "variant total_words distinct_words empty_texts",
        [(name, 8, 7, 2) for name in ("default", "lemma", "stem")]
        + [(name, 7, 6, 2) for name in ("stop", "stop_lemma", "stop_stem")],
    ),
    "encode_labels": ("review_id label", [(1, 1), (2, 0), (3, 0), (4, 1), (5, 0)]),
    "fit_vocabulary": ("token_id word occurrences", EXPECTED_VOCABULARY),
    "word_index": ("token_id word occurrences", EXPECTED_VOCABULARY),
    "vocabulary_stats": (
        "original_vocab_size final_vocab_size embedding_rows",
        [(8, 8, 9)],
    ),
    "encode_sequences": ("review_id sequence", list(SEQUENCES.items())),
    "pad_sequences": (
        "review_id padding truncating sequence",
        [
            (
                i,
                padding,
                truncating,
                pad_ids(*ids) if padding == "post" else pad_ids(*ids[::-1])[::-1],
            )
            for i, ids in SEQUENCES.items()
            for padding in ("post", "pre")
            for truncating in ("post", "pre")
        ],
    ),
    "sequence_stats": (
        "max_len n_sequences avg_sequence_length lost_tokens",
        [(n, 5, 1.6, 0) for n in (100, 200, 400)],
    ),
    "encode_new_texts": (
        "text_id n_tokens sequence",
        [(1, 2, pad_ids(2, 1)), (2, 0, pad_ids())],
    ),
    "vocab_roundtrip": (
        "text_id sequence vocabulary_rows",
        [(1, pad_ids(2, 1), 8), (2, pad_ids(), 8)],
    ),
    "vocabulary_coverage": (
        "max_words n_tokens texts_with_oov oov_share",
        [
            (max_words, 2, 1, 0.5)
            for max_words in (1_000, 5_000, 10_000, 20_000, 50_000)
        ],
    ),
    "embedding_lookup": (
        "text_id pos token_id vector",
        [(1, 1, 2, [2] * 128), (1, 2, 1, [-1] * 128)],
    ),
    "pool_embeddings": (
        "text_id with_padding n_positions mean_vector max_vector",
        [
            (1, False, 2, [0.5] * 128, [2] * 128),
            (1, True, 200, [0.5] * 128, [2] * 128),
            (2, False, 0, None, None),
            (2, True, 200, [0.5] * 128, [0.5] * 128),
        ],
    ),
    "window_pool_embeddings": (
        "text_id window_no max_vector",
        [
            (i, n, [2 if (i, n) == (1, 1) else 0.5] * 128)
            for i in (1, 2)
            for n in range(1, 101)
        ],
    ),
    "fit_naive_bayes": (
        "token_id likelihood_negative likelihood_positive",
        [
            (1, 1 / 13, 1 / 11),
            (2, 1 / 13, 3 / 11),
            (3, 1 / 13, 2 / 11),
            *((i, 2 / 13, 1 / 11) for i in range(4, 9)),
        ],
    ),
    "score_table": (
        "review_id probability",
        [
            (1, posterior(3, 3, 2)),
            (2, posterior(*[0.5] * 4)),
            (3, posterior(0.5)),
            (4, 3 / 7),
            (5, 3 / 7),
        ],
    ),
    "predict_texts": PREDICTIONS,
    "evaluation_report": (
        "run_id split roc_auc pr_auc best_threshold best_f1",
        [
            (*TEST_1, 0.75, 5 / 6, 0.21, 0.8),
            (*VAL_1, None, None, 0.5, 0),
            (*TEST_2, 0, 0.5, 0.1, 2 / 3),
        ],
    ),
    "apply_threshold": (
        "score_id prediction confidence",
        list(
            zip(
                range(1, 9),
                [1, 1, 0, 0, 1, 0, 1, 0],
                [0.9, 0.6, 0.8, 0.6, 0.5, 0.7, 0.7, 0.9],
            )
        ),
    ),
    "confusion_matrix": (
        "run_id split label prediction share",
        [
            (*group, cell // 2, cell % 2, share)
            for group, shares in {
                TEST_1: [0.5] * 4,
                VAL_1: [1, 0, None, None],
                TEST_2: [0, 1, 1, 0],
            }.items()
            for cell, share in enumerate(shares)
        ],
    ),
    "binary_metrics": (
        "run_id split accuracy f1_score specificity",
        [(*TEST_1, 0.5, 0.5, 0.5), (*VAL_1, 1, 0, 1), (*TEST_2, 0, 0, 0)],
    ),
    "classification_report": (
        "run_id split entry f1_score",
        [
            (*group, entry, f1)
            for group, values in {
                TEST_1: [0.5] * 5,
                VAL_1: [1, 0, 1, 0.5, 1],
                TEST_2: [0] * 5,
            }.items()
            for entry, f1 in zip(
                ["Negative", "Positive", "accuracy", "macro avg", "weighted avg"],
                values,
            )
        ],
    ),
    "roc_curve": (
        "run_id split tp fp",
        [(*TEST_1, *point) for point in [(0, 0), (1, 0), (1, 1), (2, 1), (2, 2)]]
        + [
            (*VAL_1, 0, 0),
            (*VAL_1, 0, 1),
            (*TEST_2, 0, 0),
            (*TEST_2, 0, 1),
            (*TEST_2, 1, 1),
        ],
    ),
    "roc_auc": (
        "run_id split roc_auc",
        [(*TEST_1, 0.75), (*VAL_1, None), (*TEST_2, 0)],
    ),
    "youden_threshold": (
        "run_id split threshold j",
        [(*TEST_1, 0.9, 0.5), (*VAL_1, None, None), (*TEST_2, None, 0)],
    ),
    "pr_curve": (
        "run_id split threshold precision",
        [
            (*TEST_1, *point)
            for point in [(None, 1), (0.2, 0.5), (0.4, 2 / 3), (0.6, 0.5), (0.9, 1)]
        ]
        + [
            (*VAL_1, None, 1),
            (*VAL_1, 0.3, 0),
            (*TEST_2, None, 1),
            (*TEST_2, 0.1, 0.5),
            (*TEST_2, 0.7, 0),
        ],
    ),
    "average_precision": (
        "run_id split pr_auc",
        [(*TEST_1, 5 / 6), (*VAL_1, None), (*TEST_2, 0.5)],
    ),
    "best_f1_threshold": (
        "run_id split threshold f1_score",
        [(*TEST_1, 0.4, 0.8), (*VAL_1, None, None), (*TEST_2, 0.1, 2 / 3)],
    ),
    "threshold_search": (
        "run_id split metric threshold score",
        [
            (*TEST_1, "accuracy", 0.21, 0.75),
            (*TEST_1, "f1", 0.21, 0.8),
            (*TEST_1, "youden", 0.21, 0.5),
        ]
        + [
            (*VAL_1, "accuracy", 0.31, 1),
            (*VAL_1, "f1", 0.5, 0),
            (*VAL_1, "youden", 0.5, 0),
        ]
        + [
            (*TEST_2, "accuracy", 0.1, 0.5),
            (*TEST_2, "f1", 0.1, 2 / 3),
            (*TEST_2, "youden", 0.5, 0),
        ],
    ),
    "tuned_threshold_metrics": (
        "run_id threshold val_f1 f1_score default_f1",
        [(1, 0.5, 0, 0.5, 0.5)],
    ),
    "score_calibration": (
        "run_id split bin calibration_error loss",
        [
            (*TEST_1, bin_id, 0.375, -log(0.9 * 0.4 * 0.8 * 0.4) / 4)
            for bin_id in (2, 4, 6, 9)
        ]
        + [
            (*VAL_1, 3, 0.3, -log(0.7)),
            *((*TEST_2, bin_id, 0.8, -log(0.03) / 2) for bin_id in (1, 7)),
        ],
    ),
    "paired_run_comparison": (
        "run_a run_b split n_shared only_a_right both_wrong accuracy_gap chi_square better_run",
        [(1, 2, "test", 2, 1, 1, 0.5, 1, None)],
    ),
    "misclassified_rows": (
        "score_id true_label confidence preview",
        [(2, "Negative", 0.6, BORED), (4, "Positive", 0.6, None)]
        + [(7, "Negative", 0.7, BORED), (8, "Positive", 0.9, GOOD)],
    ),
    "error_summary": (
        "run_id split n_unusable error_rate",
        [(*TEST_1, 1, 0.5), (*VAL_1, 0, 0), (*TEST_2, 0, 1)],
    ),
    "score_histogram": (
        "run_id split label bin n_rows",
        [
            row
            for label in (0, 1)
            for row in expected_histogram([*TEST_1, label], [0, 49])
        ]
        + [
            row
            for group in [(*VAL_1, 0), (*TEST_2, 0), (*TEST_2, 1)]
            for row in expected_histogram(group, [25])
        ],
    ),
    "score_density": (
        "run_id split label point density",
        expected_density_curve([*TEST_1, 0], [0.2, 0.6], 200, 3)
        + expected_density_curve([*TEST_1, 1], [0.4, 0.9], 200, 3),
    ),
    "errors_by_truncation": (
        "run_id split is_truncated n_errors mean_words",
        [(*TEST_1, False, 2, 2), (*VAL_1, False, 0, 0), (*TEST_2, False, 2, 3.5)],
    ),
    "metrics_by_film": (
        "run_id split film_id accuracy roc_auc",
        [(*TEST_1, None, 0, None), (*TEST_1, 7, 0.5, 1), (*TEST_1, 8, 1, None)]
        + [(*VAL_1, 8, 1, None), (*TEST_2, 7, 0, 0)],
    ),
    "hardest_reviews": (
        "place review_id wrong_runs scored_runs",
        [(1, 2, 2, 2), (2, 4, 1, 1), (3, 1, 1, 2)],
    ),
    "load_run_records": (
        "run_id epochs max_len is_valid",
        [(1, 3, 200, True), (2, 10, None, False)],
    ),
    "merge_metric_files": ("run_id save_id f1_score", [(1, 2, 0.4), (2, 4, None)]),
    "learning_curves": (
        "run_id epoch val_loss is_best_epoch best_val_accuracy",
        [(1, 1, 0.5, True, 0.75), (1, 2, 0.6, False, 0.75), (9, 1, None, False, None)],
    ),
    "epoch_diagnostics": (
        "run_id epoch loss_gap is_overfit val_accuracy_change",
        [(1, 1, -0.1, False, 0.75), (1, 2, 0.2, True, -0.25), (9, 1, None, None, None)],
    ),
    "training_summary": (
        "run_id model_type total_epochs final_train_loss best_epoch training_time_minutes",
        [(1, "lstm", 2, 0.4, 1, 2), (9, None, 1, 0.3, None, None)],
    ),
    "stopping_decisions": (
        "run_id stop_epoch restored_epoch halving_epochs final_lr",
        [(1, None, 1, [], 0.001)],
    ),
    "compare_models": ("run_id f1_score is_best", [(1, 0.4, True), (2, 0, False)]),
    "model_type_leaderboard": (
        "model_type n_contests n_wins mean_f1 median_seconds mean_best_epoch",
        [("cnn", 1, 0, 0, 30, None), ("lstm", 1, 1, 0.4, 120, 1)],
    ),
    "results_json": (
        "run_id document field value",
        sorted(
            (1, document, *field)
            for document, fields in SAVED_FIELDS.items()
            for field in fields.items()
        ),
    ),
    "stream_predict_texts": PREDICTIONS,
    "stream_daily_sequence_stats": (
        "sent_day n_texts oov_share",
        [(None, 1, None), (date(2025, 3, 1), 1, 0.5)],
    ),
    "stream_running_metrics": CONFUSION_COUNTS,
    "stream_training_monitor": (
        "run_id best_epoch stalled_epochs should_stop",
        [(1, 1, 1, False), (9, None, None, False)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Start the selected queries concurrently up front, since one query on tiny tables leaves most cores idle."""
    data_dir = tmp_path_factory.mktemp("worked")
    queries = find_queries()
    for name, rows in TABLES.items():
        append_parquet_file(data_dir, name, rows)

    def run_query(name):
        return collect_sorted_rows(
            queries[name](spark, str(data_dir)), *EXPECTED_RESULTS[name][0].split()
        )

    tests = [
        item
        for item in request.session.items
        if item.parent is request.node and hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_results(results, name):
    expected = [
        tuple(approx(v) if isinstance(v, float) else v for v in row)
        for row in EXPECTED_RESULTS[name][1]
    ]
    assert results[name].result() == expected


def test_every_query_with_reference_sql_has_expected_results():
    assert set(EXPECTED_RESULTS) == {query.__name__ for query in SQL_BY_QUERY}
