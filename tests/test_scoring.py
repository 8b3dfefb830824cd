"""Tests for the scoring operators on DataFrames built independently of the input tables."""

import pytest

from reviewlens.errors import SizeLimitError
from reviewlens.operators.scoring import score_with_verdicts
from reviewlens.sources import deployed_models
from reviewlens.sources.small_tables import create_local_dataframe
from tests.support.plain_models import ReferenceScorer


@pytest.mark.parametrize("model", ["logistic_regression", "hybrid_rf"])
def test_single_review_without_metadata_is_scored_with_defaults(
    spark, small_dir, model
):
    # Synthetic review.
    review = {
        "dataset": "retail",
        "review_text": "Stop scrolling, this lamp is FLAWLESS!!!",
    }
    df = create_local_dataframe(
        spark,
        [review.values(), ("unknown", "left out")],
        "dataset string, review_text string",
    )
    (row,) = score_with_verdicts(
        df, deployed_models.load_deployed_models(spark, small_dir), model
    ).collect()
    expected = ReferenceScorer(small_dir).probability(
        review | {"model_key": model}, review
    )
    assert row.probability == pytest.approx(expected)
    assert row.verdict == "Deceptive"


def test_oversized_forest_is_rejected_before_collection(spark, small_dir, monkeypatch):
    monkeypatch.setattr(deployed_models, "MAX_TREE_NODES", 100)
    with pytest.raises(SizeLimitError, match="tree nodes"):
        deployed_models.load_deployed_models(spark, small_dir)
