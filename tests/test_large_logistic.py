"""Tests for logistic regression on large datasets."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import StructType

from reviewlens.models.classifiers import sigmoid
from reviewlens.models.features import CHARS, TOP_WORDS, FeatureSpace, Vocabulary
from reviewlens.models.sparse import SparseRows
from reviewlens.operators.large_logistic import BAND_SIZE, _sum_outer_products
from reviewlens.operators.linear_training import fit_logistic
from reviewlens.operators.training_set import Corpus, TrainingSet

REVIEWS, WIDTH = 120_000, 300


def generate_synthetic_reviews():
    """Generate two nearly collinear blocks of term counts with highly skewed frequencies, plus labels."""
    rng = np.random.default_rng(1)
    # The first hundred reviews have no terms.
    rows = np.arange(100, REVIEWS).repeat(4)
    terms = (WIDTH * rng.random(len(rows)) ** 4).astype(int)
    correlated_terms = np.where(
        rng.random(len(rows)) < 0.002, rng.integers(WIDTH, size=len(rows)), terms
    )
    blocks = [
        SparseRows.counting(rows, columns, REVIEWS, WIDTH)
        for columns in (terms, correlated_terms)
    ]
    margins = np.bincount(rows, rng.normal(size=WIDTH)[terms]) - 1
    return blocks, (rng.random(REVIEWS) < sigmoid(margins)).astype(np.int32)


def test_converges_quickly_on_large_dataset_with_collinear_features(spark):
    blocks, labels = generate_synthetic_reviews()
    vectors = {
        name: block.to_vectors() for name, block in zip((TOP_WORDS, CHARS), blocks)
    }
    batch = pa.record_batch(
        {"dataset": pa.repeat("shop", REVIEWS), "label": labels} | vectors
    )
    schema = (
        StructType.fromDDL("dataset string, label int")
        .add(TOP_WORDS, VectorUDT())
        .add(CHARS, VectorUDT())
    )
    df = spark.range(REVIEWS, numPartitions=3).mapInArrow(
        lambda batches: (batch.take(b["id"]) for b in batches), schema
    )
    corpus = Corpus(df, {"shop": np.bincount(labels)[None]})
    vocabulary = Vocabulary(pa.array(map(str, range(WIDTH))), np.ones(WIDTH))
    feature_space = FeatureSpace([], dict.fromkeys(vectors, vocabulary), None)

    fit = fit_logistic(
        TrainingSet(corpus, {"shop": feature_space}, df), "shop", list(vectors)
    )

    features = SparseRows.side_by_side(blocks)
    residuals = corpus.class_weights("shop")[labels] * (
        fit.classifier.probability(features) - labels
    )
    gradient = (
        np.bincount(features.columns, residuals[features.rows] * features.values)
        + fit.classifier.coefficients[0]
    )
    assert fit.converged and fit.rounds < 30
    assert np.abs(gradient).max() < 0.05 and abs(residuals.sum()) < 0.05


@pytest.mark.parametrize("share_stored", [0, 0.005, 0.5])
def test_hessian_matches_gram_matrix_for_sparse_and_dense_rows(share_stored):
    rng = np.random.default_rng(2)
    dense = (rng.random((200, 1100)) * (rng.random((200, 1100)) < share_stored)).astype(
        np.float32
    )
    rows, columns = np.nonzero(dense)
    bands = _sum_outer_products(
        rows, columns.astype(np.uint16), dense[rows, columns], 1100
    )
    hessian = np.vstack(
        [np.pad(band, [(0, 0), (0, 1100 - band.shape[1])]) for band in bands]
    )
    np.testing.assert_allclose(np.tril(hessian), np.tril(dense.T @ dense), rtol=1e-5)


def test_hessian_computation_does_not_densify_sparse_rows():
    rows, width = np.arange(20_000), 2 * BAND_SIZE
    tracemalloc.start()
    try:
        bands = _sum_outer_products(
            rows, rows % width, np.ones(len(rows), np.float32), width
        )
        assert sum(band.sum() for band in bands) == len(rows)
        assert tracemalloc.get_traced_memory()[1] < len(rows) * width
    finally:
        tracemalloc.stop()
