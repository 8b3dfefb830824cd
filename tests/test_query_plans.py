"""Tests for the jobs' physical plans when the input is large enough to be scanned without repartitioning."""

import re

import pytest

from reviewlens.plans import (
    behavior_signals,
    deployed,
    live_quality,
    text_features,
    uploads,
)
from tests.support import odd_rows
from tests.support.tables import append_table_file, write_tables

SHUFFLE_PATTERN = re.compile(
    r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", re.MULTILINE
)


@pytest.fixture(scope="module")
def many_files_dir(spark, tmp_path_factory):
    tables = odd_rows.build_edge_case_tables()
    reviews = tables.pop("reviews")
    num_files = spark.sparkContext.defaultParallelism
    folder = write_tables(tmp_path_factory.mktemp("many_files"), **tables)
    for file_index in range(num_files):
        append_table_file(folder, "reviews", reviews[file_index::num_files])
    return folder


@pytest.fixture
def plan_of(spark, many_files_dir, capsys):
    def explain(job):
        job(spark, many_files_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        behavior_signals.behavior_features,
        text_features.clean_review_text,
        text_features.review_term_counts,
        text_features.hashed_token_counts,
    ],
)
def test_per_review_features_avoid_shuffles_and_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        deployed.saved_linear_scores,
        deployed.saved_forest_scores,
        text_features.tfidf_weights,
    ],
)
def test_models_are_applied_once_in_scan_stage(plan_of, job):
    plan = plan_of(job)
    assert "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == 1
    assert "reviewer_id" not in plan


@pytest.mark.parametrize(
    "job",
    [
        deployed.saved_model_evaluation,
        deployed.model_disagreement,
        behavior_signals.product_rating_deviation,
    ],
)
def test_corpus_reports_do_not_shuffle_review_text(plan_of, job):
    shuffled_columns = SHUFFLE_PATTERN.findall(plan_of(job))
    assert shuffled_columns
    assert not any(
        "review_text" in columns or "inputs" in columns for columns in shuffled_columns
    )


def test_live_metrics_push_down_feedback_filter_and_prune_review_text(plan_of):
    plan = plan_of(live_quality.feedback_model_metrics)
    assert "PushedFilters: [IsNotNull(user_feedback)]" in plan
    assert "review_text" not in plan


def test_upload_is_parsed_once(plan_of):
    assert plan_of(uploads.upload_summary).count("StartsWith(content") == 1
