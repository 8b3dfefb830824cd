"""Test reports on a small synthetic dataset against hand-calculated values."""

import json
import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from reviewlens import cli
from reviewlens.models.classifiers import HASHED_LOGISTIC, LinearClassifier, ModelSuite
from reviewlens.models.features import HASHED
from reviewlens.plans import deployed, explanations, live_quality, usage
from reviewlens.sources.deployed_models import load_deployed_models
from reviewlens.sources.model_store import ModelStore
from reviewlens.sources.storage import Folder
from tests.support import odd_rows
from tests.support.tables import read_parquet_rows, write_tables

# Fields: verdict, probability, trust score, feedback, day offset from the first Monday.
LOG = [
    ("Genuine", "0.3000", "70.0", "correct", 0),
    ("Genuine", "0.5000", "50.0", "incorrect", 6),
    ("Deceptive", "0.6000", "40.0", None, 6),
    ("Deceptive", "0.9000", "10.0", "correct", 7),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the test tables and return their directory.

    The linear model has coefficients of -1 for ``good`` and 2 for ``wow``. The random forest has a single
    tree that flags any review containing ``good``.
    """
    predictions = [
        odd_rows.predictions()[0]
        | {
            "id": str(i),
            "model_used": "m",
            "source": "manual",
            "predicted_label": verdict,
            "user_feedback": feedback,
        }
        | {
            "confidence_score": Decimal(probability),
            "trust_score": Decimal(trust_score),
        }
        | {"created_at": odd_rows.MONDAY + timedelta(day_offset)}
        for i, (verdict, probability, trust_score, feedback, day_offset) in enumerate(
            LOG
        )
    ]
    texts = enumerate(["good", "wow", "wow", "good wow", "other"])
    tree = [
        odd_rows.make_split_node("term", "good", 0.0, 1, 2),
        odd_rows.leaf(1.0, 0.0),
        odd_rows.leaf(0.0, 1.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        predictions=predictions,
        reviews=[
            dict(review_id=i, dataset="retail", review_text=text, rating=5, label=0)
            for i, text in texts
        ],
        submissions=[odd_rows.submissions()[0] | {"review_text": "Good, WOW!"}],
        stop_words=[],
        saved_models=[
            odd_rows.deployed_models()["saved_models"][0] | {"intercept": 0.0}
        ],
        saved_terms=[
            {
                "dataset": "retail",
                "term": "good",
                "idf": 3.0,
                "coefficient": -1.0,
                "importance": 1.0,
            },
            {
                "dataset": "retail",
                "term": "wow",
                "idf": 4.0,
                "coefficient": 2.0,
                "importance": 0.0,
            },
        ],
        saved_trees=[{"tree_id": 1, "dataset": "retail", "nodes": tree}],
    )


def test_counts_verdict_changes_per_threshold(spark, data_dir):
    changes = {
        str(row.threshold): row[2:]
        for row in usage.threshold_what_if(spark, data_dir).collect()
    }
    expected = {
        "0.30": (4, 4, 2, 0),
        "0.50": (4, 3, 1, 0),
        "0.60": (4, 2, 0, 0),
        "0.65": (4, 1, 0, 1),
    }
    assert changes.items() >= expected.items()


def test_trust_bands_include_lower_bound(spark, data_dir):
    assert {
        row[1:] for row in usage.verdict_trust_breakdown(spark, data_dir).collect()
    } == {
        ("Genuine", "High Trust", 1, 0.25),
        ("Genuine", "Moderate", 1, 0.25),
        ("Deceptive", "Moderate", 1, 0.25),
        ("Deceptive", "Low Trust", 1, 0.25),
    }


def test_weekly_accuracy_and_cumulative_label_counts(spark, data_dir):
    weeks = {
        row.week_start: row[2:]
        for row in live_quality.weekly_feedback_accuracy(spark, data_dir).collect()
    }
    assert weeks == {
        date(2024, 6, 24): (3, 2, 1, 0.5, 2),
        date(2024, 7, 1): (1, 1, 1, 1.0, 3),
    }


def test_model_disagreement_metrics(spark, data_dir):
    (row,) = deployed.model_disagreement(spark, data_dir).collect()
    assert row[:-1] == ("retail", 5, 5, 1, 2, 1, 1)
    assert row.mean_gap == pytest.approx(
        (0.7311 + 0.8808 + 0.8808 + 0.2689 + 0.5) / 5, abs=1e-4
    )


def test_term_contribution_is_tfidf_times_absolute_coefficient(spark, data_dir):
    # The L2-normalized TF-IDF weights are 3/5 for "good" and 4/5 for "wow".
    rows = (
        explanations.top_contributing_words(spark, data_dir).orderBy("rank").collect()
    )
    assert [(row.term, row.contribution) for row in rows] == [
        ("wow", pytest.approx(1.6)),
        ("good", pytest.approx(0.6)),
    ]


def test_cli_writes_full_result_for_single_review(spark, data_dir, out, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda: spark.builder)
    review = json.dumps({"review_text": "Good, WOW!", "dataset": "retail"})
    cli.main(
        [
            "explained_verdicts",
            "--data-dir",
            data_dir,
            "--review",
            review,
            "--result-dir",
            str(out),
        ]
    )
    (row,) = read_parquet_rows(out)
    assert row.pop("probability") == pytest.approx(1 / (1 + math.exp(0.6 - 1.6)))
    assert row.pop("contributions") == pytest.approx([1.6, 0.6])
    assert list(row.values()) == [
        1,
        "scored",
        "Deceptive",
        26.9,
        "Low Trust",
        ["wow", "good"],
        1,
        0,
        4 / 7,
        4.5,
    ]


def test_hashed_feature_model_returns_verdict_without_top_terms(spark, data_dir, out):
    classifier = LinearClassifier(
        (HASHED,), np.ones(512), np.ones((1, 512)), np.zeros(1)
    )
    suite = ModelSuite(
        load_deployed_models(spark, data_dir)["retail"].features,
        {HASHED_LOGISTIC: classifier},
    )
    ModelStore(Folder(spark, str(out))).publish({"retail": suite})
    review = {
        "review_text": "good wow",
        "dataset": "retail",
        "model_key": HASHED_LOGISTIC,
    }
    row = explanations.explained_verdicts(
        spark, data_dir, models_dir=out, review=review
    ).first()
    assert (row.verdict, row.top_terms, row.contributions) == ("Deceptive", [], [])


def test_cli_parses_typed_options():
    parse_args = cli._build_parser(cli.find_jobs()).parse_args
    assert (
        parse_args(
            ["screened_upload_download", "--data-dir", "d", "--upload-id", "7"]
        ).upload_id
        == 7
    )
    args = parse_args(
        [
            "train_from_review_files",
            "--data-dir",
            "d",
            "--review-files",
            '{"retail": "a.csv"}',
        ]
    )
    assert args.review_files == {"retail": "a.csv"}
    assert parse_args(
        ["crawl_list", "--data-dir", "d", "--store-domains", "x.example"]
    ).store_domains == ["x.example"]
