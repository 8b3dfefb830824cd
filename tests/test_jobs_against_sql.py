"""Check that every job expressible in SQL returns the same rows as its DuckDB query."""

import pytest

from reviewlens.plans import (
    behavior_signals,
    behavior_signals_sql,
    corpus,
    corpus_sql,
    deployed,
    deployed_sql,
    explanations,
    explanations_sql,
    feedback,
    feedback_sql,
    live_quality,
    live_quality_sql,
    products,
    products_sql,
    service,
    service_sql,
    submissions,
    submissions_sql,
    text_features,
    text_features_sql,
    usage,
    usage_sql,
)
from reviewlens.streaming import feedback as streamed_feedback
from reviewlens.streaming import feedback_sql as streamed_feedback_sql
from reviewlens.streaming import log as streamed_log
from reviewlens.streaming import log_sql as streamed_log_sql
from reviewlens.streaming import screening as streamed_screening
from reviewlens.streaming import screening_sql as streamed_screening_sql
from tests.support.job_runs import running_ahead
from tests.support.tables import assert_same_rows, run_duckdb_query

SQL_BY_JOB = {
    corpus.stratified_split: corpus_sql.STRATIFIED_SPLIT,
    corpus.class_balance: corpus_sql.CLASS_BALANCE,
    corpus.review_csv_round_trip: corpus_sql.REVIEW_CSV_ROUND_TRIP,
    text_features.clean_review_text: text_features_sql.CLEAN_REVIEW_TEXT,
    text_features.review_term_counts: text_features_sql.REVIEW_TERM_COUNTS,
    text_features.word_vocabulary: text_features_sql.WORD_VOCABULARY,
    text_features.char_ngram_vocabulary: text_features_sql.CHAR_NGRAM_VOCABULARY,
    text_features.tfidf_weights: text_features_sql.TFIDF_WEIGHTS,
    text_features.hybrid_feature_matrix: text_features_sql.HYBRID_FEATURE_MATRIX,
    behavior_signals.behavior_features: behavior_signals_sql.BEHAVIOR_FEATURES,
    behavior_signals.unicode_text_signals: behavior_signals_sql.UNICODE_TEXT_SIGNALS,
    behavior_signals.scaler_statistics: behavior_signals_sql.SCALER_STATISTICS,
    behavior_signals.scaled_behavior_features: behavior_signals_sql.SCALED_BEHAVIOR_FEATURES,
    behavior_signals.product_rating_deviation: behavior_signals_sql.PRODUCT_RATING_DEVIATION,
    deployed.saved_linear_scores: deployed_sql.SAVED_LINEAR_SCORES,
    deployed.saved_forest_scores: deployed_sql.SAVED_FOREST_SCORES,
    deployed.catalog_product_screening: deployed_sql.CATALOG_PRODUCT_SCREENING,
    deployed.model_disagreement: deployed_sql.MODEL_DISAGREEMENT,
    deployed.saved_model_evaluation: deployed_sql.SAVED_MODEL_EVALUATION,
    deployed.threshold_analysis: deployed_sql.THRESHOLD_ANALYSIS,
    deployed.prediction_log_rescoring: deployed_sql.PREDICTION_LOG_RESCORING,
    submissions.submission_screening: submissions_sql.SUBMISSION_SCREENING,
    products.url_product_codes: products_sql.URL_PRODUCT_CODES,
    products.crawl_list: products_sql.CRAWL_LIST,
    explanations.explained_verdicts: explanations_sql.EXPLAINED_VERDICTS,
    explanations.top_contributing_words: explanations_sql.TOP_CONTRIBUTING_WORDS,
    usage.usage_dashboard: usage_sql.USAGE_DASHBOARD,
    usage.recent_predictions: usage_sql.RECENT_PREDICTIONS,
    usage.logged_product_verdicts: usage_sql.LOGGED_PRODUCT_VERDICTS,
    usage.probability_histogram: usage_sql.PROBABILITY_HISTOGRAM,
    usage.verdict_trust_breakdown: usage_sql.VERDICT_TRUST_BREAKDOWN,
    usage.threshold_what_if: usage_sql.THRESHOLD_WHAT_IF,
    feedback.feedback_event_audit: feedback_sql.FEEDBACK_EVENT_AUDIT,
    feedback.feedback_merge: feedback_sql.FEEDBACK_MERGE,
    feedback.feedback_training_rows: feedback_sql.FEEDBACK_TRAINING_ROWS,
    feedback.augmented_training_set: feedback_sql.AUGMENTED_TRAINING_SET,
    live_quality.feedback_confusion_matrix: live_quality_sql.FEEDBACK_CONFUSION_MATRIX,
    live_quality.feedback_model_metrics: live_quality_sql.FEEDBACK_MODEL_METRICS,
    live_quality.feedback_roc_curve: live_quality_sql.FEEDBACK_ROC_CURVE,
    live_quality.feedback_threshold_sweep: live_quality_sql.FEEDBACK_THRESHOLD_SWEEP,
    live_quality.weekly_feedback_accuracy: live_quality_sql.WEEKLY_FEEDBACK_ACCURACY,
    service.closed_feedback_loop: service_sql.CLOSED_FEEDBACK_LOOP,
    streamed_screening.stream_submission_scoring: streamed_screening_sql.STREAM_SUBMISSION_SCORING,
    streamed_screening.stream_product_verdicts: streamed_screening_sql.STREAM_PRODUCT_VERDICTS,
    streamed_log.stream_log_append: streamed_log_sql.STREAM_LOG_APPEND,
    streamed_log.stream_daily_statistics: streamed_log_sql.STREAM_DAILY_STATISTICS,
    streamed_feedback.stream_feedback_resolution: streamed_feedback_sql.STREAM_FEEDBACK_RESOLUTION,
    streamed_feedback.stream_training_labels: streamed_feedback_sql.STREAM_TRAINING_LABELS,
}


@pytest.fixture(scope="module")
def run_of(spark, data_dir, tmp_path_factory):
    with running_ahead(
        spark, SQL_BY_JOB, data_dir, tmp_path_factory.mktemp("sql_jobs")
    ) as get_run:
        yield get_run


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(run_of, data_dir, job):
    expected = run_duckdb_query(data_dir, SQL_BY_JOB[job])
    assert run_of(job).columns == list(expected[0])
    assert_same_rows(run_of(job).rows, expected)
