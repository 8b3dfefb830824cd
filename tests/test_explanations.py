"""Compare explanations with slow reference implementations that use different random samples."""

import math
import random

import numpy as np
import pytest

from reviewlens.models.surrogates import fit_ridge
from reviewlens.plans.deployed_sql import SAVED_FOREST_SCORES
from reviewlens.plans.explanations import (
    behavior_explanations,
    explanation_report,
    word_explanations,
)
from reviewlens.plans.submissions_sql import SCORED_SUBMISSIONS
from tests.support import plain_models
from tests.support.plain_models import ReferenceScorer
from tests.support.tables import (
    FIRST_VERSION,
    assert_same_rows,
    group,
    read_rows,
    collect_rows,
    run_duckdb_query,
)

DETAILED_CHECK_COUNT = 20


def reference_ridge(design, target, weights):
    design = np.column_stack([design, np.ones(len(target))])
    penalty = np.diag([*[1.0] * (design.shape[1] - 1), 0.0])
    return np.linalg.solve(
        (design.T * weights) @ design + penalty, (design.T * weights) @ target
    )[:-1]


def reference_word_weights(scorer, review, rng):
    words = plain_models.words(review["review_text"])
    signals = plain_models.behaviors(review)
    distinct = sorted(set(words))
    removals = [
        set(),
        *(set(rng.sample(distinct, rng.randint(1, len(distinct)))) for _ in range(499)),
    ]
    texts = (
        " ".join(word for word in words if word not in removed) for removed in removals
    )
    tfidf_rows = [scorer.weights(review["dataset"], text) for text in texts]
    by_term = {
        term: np.array([weights.get(term, 0) for weights in tfidf_rows])
        for term in set().union(*tfidf_rows)
    }
    scores = np.broadcast_to(
        scorer.forest(review["dataset"], by_term, signals), len(removals)
    )
    present = np.array(
        [[word not in removed for word in distinct] for removed in removals]
    )
    return dict(
        zip(
            distinct,
            reference_ridge(
                present, scores, np.exp(-8 * (1 - np.sqrt(present.mean(axis=1))) ** 2)
            ),
        )
    )


def reference_behavior_weights(scorer, review, rng, population):
    original = plain_models.behaviors(review)
    weights = scorer.weights(review["dataset"], review["review_text"])
    values = {
        name: sorted(signals[name] for signals in population) for name in original
    }
    quartiles = {
        name: [values[name][math.ceil(len(population) * q / 4) - 1] for q in (1, 2, 3)]
        for name in original
    }
    samples = {
        name: np.array([original[name], *rng.choices(values[name], k=4999)])
        for name in original
    }
    bins = np.column_stack(
        [sum(samples[name] > q for q in quartiles[name]) for name in original]
    )
    matches = bins == bins[0]
    scores = scorer.forest(review["dataset"], weights, samples)
    return dict(
        zip(
            original,
            reference_ridge(matches, scores, np.exp(-(~matches).sum(axis=1) / 11.25)),
        )
    )


def get_flagged_submissions(data_dir):
    query = f"FROM ({SCORED_SUBMISSIONS}) WHERE model_key = 'hybrid_rf' AND verdict = 'Deceptive'"
    return {row["submission_id"]: row for row in run_duckdb_query(data_dir, query)}


def assert_close_to_reference_mean(
    explanations, item_column, reviews_by_id, reference_fn, repeats
):
    assert explanations.keys() == reviews_by_id.keys()
    errors = []
    for record_id in sorted(reviews_by_id)[:DETAILED_CHECK_COUNT]:
        runs = [
            reference_fn(reviews_by_id[record_id], random.Random(seed))
            for seed in range(repeats)
        ]
        mean_weights = {name: np.mean([run[name] for run in runs]) for name in runs[0]}
        rows = explanations[record_id]
        assert [row["rank"] for row in rows] == list(
            range(1, min(len(mean_weights), 5) + 1)
        )
        assert rows == sorted(
            rows, key=lambda row: (-abs(row["weight"]), row[item_column])
        )
        errors += [
            abs(row["weight"] - mean_weights.pop(row[item_column])) for row in rows
        ]
        assert all(
            abs(omitted) <= abs(rows[-1]["weight"]) + 0.02
            for omitted in mean_weights.values()
        )
    assert np.quantile(errors, 0.9) < 0.01


@pytest.mark.parametrize("features", [3, 80])
def test_ridge_matches_reference_with_fewer_or_more_features_than_samples(features):
    rng = np.random.default_rng(0)
    design = rng.random((40, features)) < 0.5
    target = rng.random(40)
    weights = rng.random(40)
    assert fit_ridge(design, target, weights) == pytest.approx(
        reference_ridge(design, target, weights)
    )


def test_word_explanations_match_reference(spark, sample_dir):
    scorer = ReferenceScorer(sample_dir)
    explanations = group(
        collect_rows(word_explanations(spark, sample_dir).orderBy("rank")),
        "submission_id",
    )

    def reference_fn(review, rng):
        return reference_word_weights(scorer, review, rng)

    assert_close_to_reference_mean(
        explanations,
        "word",
        get_flagged_submissions(sample_dir),
        reference_fn,
        repeats=5,
    )


def test_behavior_explanations_match_reference(spark, sample_dir):
    scorer = ReferenceScorer(sample_dir)
    reviews = group(read_rows(sample_dir, "reviews"), "dataset")
    populations = {
        dataset: list(map(plain_models.behaviors, rows))
        for dataset, rows in reviews.items()
    }
    explanations = group(
        collect_rows(behavior_explanations(spark, sample_dir).orderBy("rank")),
        "submission_id",
    )

    def reference_fn(review, rng):
        return reference_behavior_weights(
            scorer, review, rng, populations[review["dataset"]]
        )

    assert_close_to_reference_mean(
        explanations,
        "behavior",
        get_flagged_submissions(sample_dir),
        reference_fn,
        repeats=2,
    )


@pytest.mark.parametrize("job", [word_explanations, behavior_explanations])
def test_all_flagged_edge_case_submissions_are_explained_deterministically(
    spark, odd_dir, job
):
    first_run = collect_rows(job(spark, odd_dir))
    assert (
        group(first_run, "submission_id").keys()
        == get_flagged_submissions(odd_dir).keys()
    )
    assert_same_rows(collect_rows(job(spark, odd_dir)), first_run)


def test_report_explains_first_example_of_each_outcome(spark, data_dir, out):
    query = f"FROM reviews JOIN ({SAVED_FOREST_SCORES}) USING (review_id) WHERE label IN (0, 1) ORDER BY review_id"
    report = group(
        collect_rows(explanation_report(spark, data_dir, out).orderBy("kind", "rank")),
        "dataset",
        "outcome",
    )
    text = (out / FIRST_VERSION / "explanations.txt").read_bytes().decode()
    confusion_cells = {
        "TP": (True, 1),
        "TN": (False, 0),
        "FP": (True, 0),
        "FN": (False, 1),
    }
    for dataset, reviews in group(run_duckdb_query(data_dir, query), "dataset").items():
        for outcome, cell in confusion_cells.items():
            example = next(
                (
                    row
                    for row in reviews
                    if (row["probability"] >= 0.5, row["label"]) == cell
                ),
                None,
            )
            rows = report.pop((dataset, outcome))
            if example is None:
                assert [list(row.values())[2:] for row in rows] == [
                    ["none", 0, None, None, None, None]
                ]
                assert f"{dataset} {outcome}: no example found" in text
                continue
            words = set(plain_models.words(example["review_text"]))
            assert [row["kind"] for row in rows] == ["behavior"] * 5 + ["word"] * min(
                len(words), 5
            )
            assert {row["review_id"] for row in rows} == {example["review_id"]}
            assert rows[0]["probability"] == pytest.approx(example["probability"])
            assert {row["item"] for row in rows[5:]} <= words
            assert (
                f"Text: {example['review_text'] or ''}\nLabel: {example['label']}"
                in text
            )
    assert not report


def test_report_weights_match_reference(spark, small_dir):
    scorer = ReferenceScorer(small_dir)
    reviews = read_rows(small_dir, "reviews")
    populations = {
        name: list(map(plain_models.behaviors, rows))
        for name, rows in group(reviews, "dataset").items()
    }
    reference_fns = {
        "word": lambda review, rng: reference_word_weights(scorer, review, rng),
        "behavior": lambda review, rng: reference_behavior_weights(
            scorer, review, rng, populations[review["dataset"]]
        ),
    }
    report = group(
        collect_rows(explanation_report(spark, small_dir).orderBy("rank")), "kind"
    )
    for kind, reference_fn in reference_fns.items():
        explanations = group(report[kind], "review_id")
        examples = {
            review["review_id"]: review
            for review in reviews
            if review["review_id"] in explanations
        }
        assert_close_to_reference_mean(
            explanations, "item", examples, reference_fn, repeats=4
        )
