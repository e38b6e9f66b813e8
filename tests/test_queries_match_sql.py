"""Compare each query that has a SQL equivalent against it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from tests.support import append_parquet_file, assert_tables_equal, run_sql
from tonemill.queries import (
    cleaning,
    embeddings,
    evaluation,
    loading,
    prediction,
    preparation,
    profiling,
    runs,
    streams,
)

SQL_BY_QUERY = {
    loading.export_corpus_csv: loading.EXPORTED_CORPUS_SQL,
    profiling.explore_corpus: profiling.CORPUS_OVERVIEW_SQL,
    profiling.dataset_profile: profiling.DATASET_PROFILE_SQL,
    profiling.label_distribution: profiling.LABEL_DISTRIBUTION_SQL,
    profiling.text_lengths: profiling.TEXT_LENGTHS_SQL,
    profiling.length_stats: profiling.LENGTH_STATS_SQL,
    profiling.length_histogram: profiling.LENGTH_HISTOGRAM_SQL,
    profiling.length_box_stats: profiling.LENGTH_BOX_STATS_SQL,
    profiling.length_density: profiling.LENGTH_DENSITY_SQL,
    profiling.preview_rows: profiling.PREVIEW_ROWS_SQL,
    cleaning.clean_html: cleaning.CLEAN_HTML_SQL,
    cleaning.remove_special: cleaning.REMOVE_SPECIAL_SQL,
    cleaning.remove_stopwords: cleaning.REMOVE_STOPWORDS_SQL,
    cleaning.lemmatize: cleaning.LEMMATIZE_SQL,
    cleaning.stem: cleaning.STEM_SQL,
    cleaning.clean_corpus: cleaning.CLEAN_CORPUS_SQL,
    cleaning.clean_content_words: cleaning.CONTENT_WORDS_SQL,
    cleaning.clean_corpus_options: cleaning.CLEAN_CORPUS_OPTIONS_SQL,
    cleaning.cleaning_effect: cleaning.CLEANING_EFFECT_SQL,
    preparation.encode_labels: preparation.ENCODE_LABELS_SQL,
    preparation.fit_vocabulary: preparation.VOCABULARY_SQL,
    preparation.word_index: preparation.WORD_INDEX_SQL,
    preparation.vocabulary_stats: preparation.VOCABULARY_STATS_SQL,
    preparation.encode_sequences: preparation.ENCODE_SEQUENCES_SQL,
    preparation.pad_sequences: preparation.PAD_SEQUENCES_SQL,
    preparation.sequence_stats: preparation.SEQUENCE_STATS_SQL,
    preparation.encode_new_texts: preparation.ENCODE_NEW_TEXTS_SQL,
    preparation.vocab_roundtrip: preparation.VOCAB_ROUNDTRIP_SQL,
    preparation.vocabulary_coverage: preparation.VOCABULARY_COVERAGE_SQL,
    embeddings.embedding_lookup: embeddings.EMBEDDING_LOOKUP_SQL,
    embeddings.pool_embeddings: embeddings.POOL_EMBEDDINGS_SQL,
    embeddings.window_pool_embeddings: embeddings.WINDOW_POOL_EMBEDDINGS_SQL,
    prediction.fit_naive_bayes: prediction.NAIVE_BAYES_SQL,
    prediction.score_table: prediction.SCORE_TABLE_SQL,
    prediction.predict_texts: prediction.PREDICTIONS_SQL,
    evaluation.evaluation_report: evaluation.EVALUATION_REPORT_SQL,
    evaluation.apply_threshold: evaluation.APPLY_THRESHOLD_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.binary_metrics: evaluation.BINARY_METRICS_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.youden_threshold: evaluation.YOUDEN_THRESHOLD_SQL,
    evaluation.pr_curve: evaluation.PR_CURVE_SQL,
    evaluation.average_precision: evaluation.AVERAGE_PRECISION_SQL,
    evaluation.best_f1_threshold: evaluation.BEST_F1_THRESHOLD_SQL,
    evaluation.threshold_search: evaluation.THRESHOLD_SEARCH_SQL,
    evaluation.tuned_threshold_metrics: evaluation.TUNED_THRESHOLD_METRICS_SQL,
    evaluation.score_calibration: evaluation.SCORE_CALIBRATION_SQL,
    evaluation.paired_run_comparison: evaluation.PAIRED_RUN_COMPARISON_SQL,
    evaluation.misclassified_rows: evaluation.MISCLASSIFIED_ROWS_SQL,
    evaluation.error_summary: evaluation.ERROR_SUMMARY_SQL,
    evaluation.score_histogram: evaluation.SCORE_HISTOGRAM_SQL,
    evaluation.score_density: evaluation.SCORE_DENSITY_SQL,
    evaluation.errors_by_truncation: evaluation.ERRORS_BY_TRUNCATION_SQL,
    evaluation.metrics_by_film: evaluation.METRICS_BY_FILM_SQL,
    evaluation.hardest_reviews: evaluation.HARDEST_REVIEWS_SQL,
    runs.load_run_records: runs.RUN_RECORDS_SQL,
    runs.merge_metric_files: runs.CURRENT_METRICS_SQL,
    runs.learning_curves: runs.LEARNING_CURVES_SQL,
    runs.epoch_diagnostics: runs.EPOCH_DIAGNOSTICS_SQL,
    runs.training_summary: runs.TRAINING_SUMMARY_SQL,
    runs.stopping_decisions: runs.STOPPING_DECISIONS_SQL,
    runs.compare_models: runs.COMPARE_MODELS_SQL,
    runs.model_type_leaderboard: runs.MODEL_TYPE_LEADERBOARD_SQL,
    runs.results_json: runs.RESULT_FIELDS_SQL,
    streams.stream_predict_texts: prediction.PREDICTIONS_SQL,
    streams.stream_daily_sequence_stats: streams.DAILY_SEQUENCE_STATS_SQL,
    streams.stream_running_metrics: streams.RUNNING_METRICS_SQL,
    streams.stream_training_monitor: streams.RUN_STATES_SQL,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, small_dir, tmp_path_factory):
    if request.param == "sample":
        return small_dir
    tables_dir = tmp_path_factory.mktemp(request.param)
    for name, rows in awkward.TABLES.items():
        append_parquet_file(
            tables_dir, name, rows if request.param == "awkward" else []
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently up front, since a single query on such small tables leaves most cores idle."""
    tests = [item for item in request.session.items if item.parent is request.node]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_tables_equal(results[query].result(), run_sql(SQL_BY_QUERY[query], data_dir))
