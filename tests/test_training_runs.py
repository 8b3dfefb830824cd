"""End-to-end tests for model suites: training, persistence, experiments, restarts and retraining."""

import json
import logging
import shutil

import pytest

from reviewlens.errors import InvalidInputError
from reviewlens.models.classifiers import ALL_MODELS
from reviewlens.operators import suite_training
from reviewlens.operators.scoring import score
from reviewlens.plans import experiments, training
from reviewlens.plans.corpus_sql import STRATIFIED_SPLIT
from reviewlens.plans.feedback_sql import AUGMENTED_TRAINING_SET
from reviewlens.plans.submissions import submission_screening
from reviewlens.sources.deployed_models import load_deployed_models
from reviewlens.sources.model_store import ModelStore
from reviewlens.sources.storage import Folder
from tests.support.tables import (
    FIRST_VERSION,
    assert_same_rows,
    group,
    select_columns,
    collect_rows,
    run_duckdb_query,
)


@pytest.fixture(scope="module")
def run_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("experiments")


def held_out(data_dir):
    return group(
        run_duckdb_query(data_dir, f"FROM ({STRATIFIED_SPLIT}) WHERE split = 'test'"),
        "dataset",
    )


def test_evaluating_incomplete_model_suite_raises(spark, sample_dir, out):
    ModelStore(Folder(spark, str(out / "models"))).publish(
        load_deployed_models(spark, sample_dir)
    )
    with pytest.raises(InvalidInputError, match="lacks naive_bayes"):
        experiments.evaluate_model_suite(spark, sample_dir, out)


def test_suite_scores_are_unchanged_after_save_and_reload(
    spark, odd_dir, out, monkeypatch
):
    training_results = []

    def train_and_capture(*args, **kwargs):
        training_results.append(suite_training.train_models(*args, **kwargs))
        return training_results[0]

    monkeypatch.setattr(training, "train_models", train_and_capture)
    reloaded_df = training.train_model_suite(spark, odd_dir, out)
    original_scores = collect_rows(
        score(
            training.read_corpus(spark, odd_dir).held_out,
            training_results[0].suites,
            ALL_MODELS,
        )
    )
    assert_same_rows(
        collect_rows(reloaded_df),
        select_columns(original_scores, *reloaded_df.columns),
        tolerance=0,
    )
    assert len(original_scores) == 7 * sum(map(len, held_out(odd_dir).values()))
    assert all(0 <= row["probability"] <= 1 for row in original_scores)


def test_retraining_includes_feedback_and_keeps_previous_models_on_failure(
    spark, odd_dir, out, monkeypatch, caplog
):
    with caplog.at_level(logging.WARNING):
        metrics = training.feedback_retraining(
            spark, odd_dir, out, datasets=["a/b c", "travel"]
        ).collect()
    assert "Skipping travel" in caplog.text
    augmented_rows = group(
        run_duckdb_query(odd_dir, AUGMENTED_TRAINING_SET), "dataset"
    )["a/b c"]
    num_test_rows = sum(
        round(len(rows) / 5) for rows in group(augmented_rows, "label").values()
    )
    expected_counts = (
        1,
        len(augmented_rows) - 1,
        len(augmented_rows) - num_test_rows,
        num_test_rows,
    )
    assert {tuple(row[:6]) for row in metrics} == {
        ("a/b c", model, *expected_counts) for model in ALL_MODELS
    }

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(suite_training, "grow_forests", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        training.feedback_retraining(spark, odd_dir, out, datasets=["a/b c"])
    current_versions = ModelStore(Folder(spark, str(out / "models"))).current()
    assert {dataset: version.name for dataset, version in current_versions.items()} == {
        "a/b c": FIRST_VERSION
    }
