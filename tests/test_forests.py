"""Tests for fitting random forests with Spark ML and converting them for scoring."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from reviewlens.models.classifiers import LEAF
from reviewlens.models.features import BEHAVIOR, HYBRID, WORDS
from reviewlens.models.sparse import SparseRows
from reviewlens.operators import forest_training
from reviewlens.operators.feature_fitting import fit_feature_spaces
from reviewlens.operators.forest_training import (
    MAX_REVIEWS_SETTING,
    ForestSpec,
    grow_forests,
)
from reviewlens.operators.training_set import training_set
from reviewlens.plans.training import read_corpus
from reviewlens.session import with_defaults
from reviewlens.sources.tables import read_stop_words
from tests.support.plain_models import auc

DEPTH = 8
SPECS = [
    ForestSpec("dining", trees=60),
    ForestSpec("dining", (BEHAVIOR,), min_leaf=1, trees=10),
    ForestSpec("retail", (WORDS,), without_fold=1, trees=10),
]


@pytest.fixture(scope="module")
def training(spark, small_dir):
    corpus = read_corpus(spark, small_dir)
    feature_spaces = fit_feature_spaces(
        corpus.train, corpus.train_sizes, read_stop_words(spark, small_dir), HYBRID
    )
    with training_set(corpus, feature_spaces, HYBRID) as training_data:
        yield training_data


@pytest.fixture(scope="module")
def grown(training):
    return grow_forests(training, SPECS[:2], DEPTH)


@pytest.fixture(scope="module")
def noise(spark, training):
    """Return a training set of synthetic three-valued behavior features and labels independent of them."""
    feature_cols = [
        pmod(xxhash64("id", lit(index)), lit(3)).cast("double") for index in range(10)
    ]
    vectors_df = spark.range(15_000).select(
        lit("dining").alias("dataset"),
        xxhash64("id").alias("seed"),
        (col("id") % 2).cast("int").alias("label"),
        (col("id") % 3).cast("int").alias("fold"),
        array_to_vector(array(*feature_cols)).alias(BEHAVIOR),
    )
    corpus = replace(training.corpus, train_counts={"dining": np.full((3, 2), 2500)})
    return replace(training, corpus=corpus, vectors=vectors_df)


def to_sparse_features(rows):
    return SparseRows.from_dense(np.array([row.features.toArray() for row in rows]))


@pytest.mark.parametrize("spec", SPECS)
def test_converted_forest_matches_spark_probabilities_and_feature_importances(
    training, spec, monkeypatch
):
    models, convert = [], forest_training._nodes
    monkeypatch.setattr(
        forest_training,
        "_nodes",
        lambda spark, model: models.append(model) or convert(spark, model),
    )
    fitted = grow_forests(training, [spec], DEPTH)[spec]
    forest = fitted.forest()
    rows = models[0].transform(training.examples(spec.dataset, spec.blocks)).collect()
    assert len(forest.roots) == spec.trees
    assert forest.probability(to_sparse_features(rows)) == pytest.approx(
        [row.probability[1] for row in rows]
    )
    assert forest.influence == pytest.approx(models[0].featureImportances.toArray())
    assert fitted.nodes["reviews"].min() == spec.min_leaf
    assert forest.vote[forest.roots].mean() == pytest.approx(0.5, abs=0.06)


def test_splits_per_level_are_not_capped(noise):
    spec = ForestSpec("dining", (BEHAVIOR,), min_leaf=1, trees=1)
    forest = grow_forests(noise, [spec])[spec].forest()
    level_nodes, splits_per_level = forest.roots, []
    while len(level_nodes := level_nodes[forest.feature[level_nodes] != LEAF]):
        splits_per_level.append(len(level_nodes))
        level_nodes = np.concatenate(
            [forest.left[level_nodes], forest.right[level_nodes]]
        )
    assert max(splits_per_level) > 512


def test_dataset_over_review_limit_is_downsampled_with_warning(spark, noise, caplog):
    spec = ForestSpec("dining", (BEHAVIOR,), trees=1)
    with with_defaults(spark, {MAX_REVIEWS_SETTING: "1000"}):
        assert grow_forests(noise, [spec], max_depth=1)[spec].nodes["reviews"][
            0
        ] == pytest.approx(1000, abs=100)
    assert "1000 of 15000 reviews" in caplog.text


def test_trees_do_not_depend_on_partitions_or_other_forests(training, grown):
    refitted = grow_forests(
        replace(training, vectors=training.vectors.repartition(3)), SPECS[:1], DEPTH
    )
    np.testing.assert_equal(refitted[SPECS[0]].nodes, grown[SPECS[0]].nodes)


def test_predictions_derived_from_full_forest_match_pruned_forest(training, grown):
    spec = SPECS[1]
    features = to_sparse_features(
        training.examples(spec.dataset, spec.blocks).collect()
    )
    fitted = grown[spec]
    derived_probabilities = fitted.votes(min_split=5)[
        fitted.forest().leaves(features)[:, :4]
    ].mean(axis=1)
    assert list(derived_probabilities) == list(
        fitted.forest(trees=4, min_split=5).probability(features)
    )
    assert list(derived_probabilities) != list(
        fitted.forest(trees=4).probability(features)
    )
