"""Tests for traversal of fitted trees, using synthetic trees and features."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.models.classifiers import LEAF
from reviewlens.models.features import WORDS
from reviewlens.models.sparse import SparseRows
from reviewlens.operators import tuning
from reviewlens.operators.forest_training import FittedForest


def generate_random_trees(num_trees, depth, width):
    """Generate trees where each node above the last level, including the root, is a leaf with probability 0.1."""
    rng = np.random.default_rng(0)
    nodes_per_tree = 2 ** (depth + 1) - 1
    tree_ids, node_ids = np.divmod(
        np.arange(num_trees * nodes_per_tree), nodes_per_tree
    )
    is_split = (node_ids < nodes_per_tree // 2) & (rng.random(len(tree_ids)) < 0.9)
    nodes = {
        "tree": tree_ids,
        "reviews": 2 * nodes_per_tree // (node_ids + 1),
        "gain": np.ones(len(tree_ids)),
        "feature": np.where(is_split, rng.integers(width, size=len(tree_ids)), LEAF),
        "cut": rng.integers(-2, 2, len(tree_ids)) / 2,
        "left": tree_ids * nodes_per_tree + (2 * node_ids + 1) * is_split,
        "right": tree_ids * nodes_per_tree + (2 * node_ids + 2) * is_split,
        "vote": rng.random(len(tree_ids)),
    }
    return FittedForest((WORDS,), width, nodes)


def generate_random_features(height, width, density):
    rng = np.random.default_rng(1)
    values = (
        rng.integers(-2, 3, (height, width))
        / 2
        * (rng.random((height, width)) < density)
    )
    return values, SparseRows(*np.nonzero(values), values[values != 0], height, width)


@pytest.mark.parametrize("height", [0, 1, 500])
def test_leaves_match_reference_traversal(height):
    forest, (values, features) = generate_random_trees(
        40, 8, 30
    ).forest(), generate_random_features(height, 30, 0.5)

    def find_leaf(row, node):
        while forest.feature[node] != LEAF:
            node = (
                forest.left
                if row[forest.feature[node]] <= forest.cut[node]
                else forest.right
            )[node]
        return node

    assert forest.leaves(features).tolist() == [
        [find_leaf(row, root) for root in forest.roots] for row in values
    ]


def test_traversal_does_not_densify_features():
    forest, (values, features) = generate_random_trees(
        200, 7, 5000
    ).forest(), generate_random_features(512, 5000, 0.01)
    tracemalloc.start()
    try:
        forest.leaves(features)
        assert tracemalloc.get_traced_memory()[1] < values.nbytes / 2
    finally:
        tracemalloc.stop()


def test_param_grid_looks_up_votes_once_per_min_split():
    fitted, (_, features), lookup_sizes = (
        generate_random_trees(200, 4, 30),
        generate_random_features(20, 30, 0.5),
        [],
    )

    class LookupSpy(np.ndarray):
        def take(self, leaves):
            lookup_sizes.append(leaves.size)
            return np.asarray(self).take(leaves)

        __getitem__ = take

    votes = {
        min_split: fitted.votes(min_split).view(LookupSpy)
        for min_split in tuning.MIN_SPLITS
    }
    vectors = pa.StructArray.from_arrays([features.to_vectors()], [WORDS])
    grid_predictions = np.array(
        tuning._predict_param_grid((fitted.forest(), votes), vectors).to_pylist()
    )
    for params, probabilities in zip(
        tuning.PARAM_GRID, grid_predictions.T, strict=True
    ):
        assert list(probabilities) == list(
            fitted.forest(params.trees, params.min_split).probability(features)
        )
    assert sum(lookup_sizes) == len(tuning.MIN_SPLITS) * 20 * 200


def test_scoring_retains_only_twelve_extra_bytes_per_node():
    forest, (_, features) = generate_random_trees(
        200, 8, 30
    ).forest(), generate_random_features(1, 30, 0.5)
    tracemalloc.start()
    try:
        forest.leaves(features)
        assert tracemalloc.get_traced_memory()[0] < 13 * len(forest.feature)
    finally:
        tracemalloc.stop()
