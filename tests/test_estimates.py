"""Check that approximate and hash-based jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from reviewlens.plans.behavior_signals import approx_behavior_quartiles
from reviewlens.plans.corpus import stable_holdout_split
from reviewlens.plans.deployed import approx_model_auc
from reviewlens.plans.deployed_sql import SAVED_MODEL_EVALUATION
from reviewlens.plans.live_quality import sigmoid_calibration
from reviewlens.plans.live_quality_sql import LABELLED_PREDICTIONS
from reviewlens.plans.text_features import approx_top_terms, hashed_token_counts
from tests.support import plain_models
from tests.support.tables import (
    FIRST_VERSION,
    read_csv_rows,
    group,
    read_rows,
    collect_rows,
    run_duckdb_query,
    write_tables,
)


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    reviews_by_dataset = group(read_rows(data_dir, "reviews"), "dataset")
    features_by_dataset = {
        dataset: list(map(plain_models.behaviors, rows))
        for dataset, rows in reviews_by_dataset.items()
    }
    estimates = approx_behavior_quartiles(spark, data_dir).collect()
    assert len(estimates) == 30 * len(reviews_by_dataset)
    for row in estimates:
        values = sorted(
            features[row.behavior] for features in features_by_dataset[row.dataset]
        )
        assert row.reviews == len(values)
        assert row.estimate in values
        assert bisect_left(values, row.estimate) <= (row.quartile / 4 + 0.005) * len(
            values
        )
        assert bisect_right(values, row.estimate) >= (row.quartile / 4 - 0.005) * len(
            values
        )


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    expected = {
        (
            row["model_dataset"],
            row["model"],
            row["tp"] + row["fn"],
            row["fp"] + row["tn"],
        ): row["auc"]
        for row in run_duckdb_query(data_dir, SAVED_MODEL_EVALUATION)
        if row["model_dataset"] == row["review_dataset"] and row["auc"] is not None
    }
    estimates = {
        tuple(row[:4]): row.auc for row in approx_model_auc(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(expected, abs=0.002)


def test_approx_top_terms_are_within_error_bounds(spark, data_dir):
    stop_words = {row["word"] for row in read_rows(data_dir, "stop_words")}
    top_terms_by_group = group(
        collect_rows(approx_top_terms(spark, data_dir).orderBy("rank")),
        "dataset",
        "label",
    )
    labelled_reviews = [
        review for review in read_rows(data_dir, "reviews") if review["label"] in (0, 1)
    ]
    for key, reviews in group(labelled_reviews, "dataset", "label").items():
        counts = Counter(
            term
            for review in reviews
            for term in plain_models.terms(review["review_text"], stop_words)
        )
        rows = top_terms_by_group.pop(key, [])
        assert [row["rank"] for row in rows] == list(
            range(1, min(len(counts), 100) + 1)
        )
        assert rows == sorted(
            rows, key=lambda row: (-row["estimated_count"], row["term"])
        )
        max_omitted_count = max(
            (counts[term] for term in counts.keys() - {row["term"] for row in rows}),
            default=0,
        )
        for row in rows:
            assert row["total_occurrences"] == counts.total()
            assert (
                abs(row["estimated_count"] - counts[row["term"]])
                <= counts.total() / 10_000
            )
            assert max_omitted_count - counts[row["term"]] <= counts.total() / 5000
    assert not top_terms_by_group


def test_hashed_counts_aggregate_tokens_by_bucket(spark, data_dir, tmp_path):
    tokens_by_review = {
        row["review_id"]: plain_models.tokens(row["review_text"])
        for row in read_rows(data_dir, "reviews")
    }
    vocabulary = sorted(set().union(*tokens_by_review.values()))
    single_token_reviews = [
        {"review_id": i, "dataset": "d", "review_text": token}
        for i, token in enumerate(vocabulary)
    ]
    single_token_rows = hashed_token_counts(
        spark, write_tables(tmp_path, reviews=single_token_reviews)
    ).collect()
    bucket_by_token = {
        vocabulary[row.review_id]: row.buckets[0] for row in single_token_rows
    }
    assert set(bucket_by_token.values()) <= set(range(512))
    assert (
        max(Counter(bucket_by_token.values()).values()) <= 3 * len(vocabulary) / 512 + 5
    )

    rows = hashed_token_counts(spark, data_dir).collect()
    assert len(rows) == len(tokens_by_review)
    for row in rows:
        assert row.tokens == len(tokens_by_review[row.review_id])
        assert list(zip(row.buckets, row.counts)) == sorted(
            Counter(map(bucket_by_token.get, tokens_by_review[row.review_id])).items()
        )


def test_holdout_split_is_about_20_percent_and_stable_as_data_grows(
    spark, sample_dir, tmp_path
):
    full_split = collect_rows(stable_holdout_split(spark, sample_dir))
    for rows in group(full_split, "dataset", "label").values():
        assert rows[0]["label"] in (0, 1)
        assert (
            abs(sum(row["split"] == "test" for row in rows) - len(rows) / 5)
            <= 2 * math.sqrt(len(rows)) + 1
        )
    subset_split_df = stable_holdout_split(
        spark, write_tables(tmp_path, reviews=read_rows(sample_dir, "reviews")[::-3])
    )
    assert set(map(tuple, subset_split_df.collect())) <= {
        tuple(row.values()) for row in full_split
    }


def test_calibration_minimizes_loss_and_reports_convergence(spark, data_dir, out):
    labelled_by_model = group(
        run_duckdb_query(data_dir, LABELLED_PREDICTIONS), "dataset_used", "model_used"
    )
    fits = {
        (fit.dataset_used, fit.model_used): fit
        for fit in sigmoid_calibration(spark, data_dir, out).collect()
    }
    assert [
        row["converged"] for row in read_csv_rows(out / FIRST_VERSION / "calibration")
    ] == ["true"] * len(fits)
    for key, rows in labelled_by_model.items():
        labels, scores = (
            np.array([float(row[column]) for row in rows])
            for column in ("label", "probability")
        )
        if len(set(labels)) < 2 or len(set(scores)) < 2:
            assert key not in fits
            continue
        fit = fits[key]
        assert (fit.positives, fit.negatives) == (labels.sum(), (1 - labels).sum())
        targets = np.where(
            labels == 1,
            (fit.positives + 1) / (fit.positives + 2),
            1 / (fit.negatives + 2),
        )
        probs = 1 / (1 + np.exp(-fit.slope * scores - fit.intercept))
        assert [
            np.mean(probs - targets),
            np.mean((probs - targets) * scores),
        ] == pytest.approx([0, 0], abs=1e-7)
        assert fit.loss == pytest.approx(
            -np.mean(targets * np.log(probs) + (1 - targets) * np.log(1 - probs))
        )
