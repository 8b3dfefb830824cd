"""Tests for training forests on datasets too large for one task, using synthetic features and labels."""

import tracemalloc
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors

from reviewlens.models.classifiers import LEAF
from reviewlens.models.features import WORDS, FeatureSpace, Vocabulary
from reviewlens.operators import forest_training, large_forests
from reviewlens.operators.forest_training import ForestSpec, grow_forests
from reviewlens.operators.large_forests import (
    BINS,
    MAX_DRAWS,
    SparseBlock,
    get_candidate_features,
    sample_candidate_features,
    grow_trees,
)
from reviewlens.operators.split import SEED
from reviewlens.operators.training_set import Corpus, TrainingSet

WEIGHTS = np.array([2.0, 3.0])


def sparse(row):
    return Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0])


@pytest.mark.parametrize("width, share_stored", [(9, 0.8), (1100, 0.05)])
def test_nodes_have_correct_sample_counts_and_splits_maximize_gain(
    spark, width, share_stored
):
    rng = np.random.default_rng(0)
    trees = 3
    min_leaf = 2
    values = (
        rng.integers(-3, 6, (600, width))
        * (rng.random((600, width)) < share_stored)
        / 2
    )
    labels = (
        values[:, ::3].sum(axis=1) + rng.normal(size=600) > width * share_stored / 6
    ).astype(int)
    rows = [(int(label), sparse(row)) for label, row in zip(labels, values)]
    examples_df = (
        spark.sparkContext.parallelize([rows[:300], rows[300:]], 2)
        .flatMap(iter)
        .toDF(["label", "features"])
    )
    nodes = grow_trees(
        examples_df, width, WEIGHTS, trees, min_leaf, max_depth=5, max_nodes=1000
    ).to_pylist()
    bootstrap_counts = np.vstack(
        [
            np.random.default_rng([SEED, part]).poisson(size=(300, trees))
            for part in (1, 2)
        ]
    )
    root_candidates = sample_candidate_features(
        np.random.default_rng(SEED), trees, width
    )

    def impurity(counts):
        weighted_counts = np.bincount(labels, counts) * WEIGHTS
        return 2 * weighted_counts.prod() / weighted_counts.sum()

    def gain(counts, feature, threshold):
        children = counts * (values[:, feature] <= threshold), counts * (
            values[:, feature] > threshold
        )
        return (
            impurity(counts) - sum(map(impurity, children))
            if min(map(np.sum, children)) >= min_leaf
            else 0
        )

    def best_gain(counts, features):
        return max(
            gain(counts, feature, value)
            for feature in features
            for value in np.unique(values[:, feature])
        )

    def check_subtree(root, node_id, counts):
        node = nodes[root + node_id]
        weighted_counts = np.bincount(labels, counts) * WEIGHTS
        assert node["reviews"] == counts.sum() >= min_leaf
        assert node["vote"] == pytest.approx(weighted_counts[1] / weighted_counts.sum())
        if node["feature"] == LEAF:
            return 1
        assert node["gain"] == pytest.approx(gain(counts, node["feature"], node["cut"]))
        assert node["gain"] == pytest.approx(best_gain(counts, [node["feature"]]))
        left = values[:, node["feature"]] <= node["cut"]
        return (
            1
            + check_subtree(root, node["left"], counts * left)
            + check_subtree(root, node["right"], counts * ~left)
        )

    roots = [index for index, node in enumerate(nodes) if node["id"] == 0]
    assert (
        sum(
            check_subtree(root, 0, counts)
            for root, counts in zip(roots, bootstrap_counts.T, strict=True)
        )
        == len(nodes)
        > 5 * trees
    )
    for tree, root in enumerate(roots):
        features = get_candidate_features(
            root_candidates, tree, np.arange(root_candidates.count)
        )
        assert nodes[root]["gain"] == pytest.approx(
            best_gain(bootstrap_counts[:, tree], features)
        )


@pytest.mark.parametrize("width, count", [(1, 1), (10, 4), (5010, 71)])
def test_candidate_features_are_sampled_per_node_without_replacement(width, count):
    candidates = sample_candidate_features(np.random.default_rng(0), 100, width)
    subsets = {
        frozenset(get_candidate_features(candidates, node, np.arange(candidates.count)))
        for node in range(100)
    }
    assert {len(features) for features in subsets} == {count}
    assert len(subsets) >= min(width, 100)


def test_distributed_training_is_deterministic_and_avoids_dense_histograms(
    spark, monkeypatch
):
    monkeypatch.setattr(
        forest_training,
        "RandomForestClassifier",
        lambda **_: pytest.fail("dense histograms"),
    )
    values = np.random.default_rng(0).random((15_000, 2))
    rows = [
        ("shop", seed, int(row[1] > 0.5), 0, sparse(row))
        for seed, row in enumerate(values)
    ]
    df = spark.createDataFrame(rows, ["dataset", "seed", "label", "fold", WORDS])
    feature_space = FeatureSpace(
        [], {WORDS: Vocabulary(pa.array(["bad", "good"]), np.ones(2))}, None
    )
    training = TrainingSet(
        Corpus(df, {"shop": np.bincount(values[:, 1] > 0.5)[None]}),
        {"shop": feature_space},
        df,
    )
    spec = ForestSpec("shop", (WORDS,), trees=4)
    fitted, refitted = (
        grow_forests(replace(training, vectors=input_df), [spec], max_depth=2)[spec]
        for input_df in (df, df.repartition(3))
    )
    np.testing.assert_equal(fitted.nodes, refitted.nodes)
    forest = fitted.forest()
    assert fitted.nodes["reviews"][forest.roots] == pytest.approx(15_000, rel=0.05)
    assert forest.cut[forest.roots] == pytest.approx(0.5, abs=1 / 32)
    assert forest.influence[1] > 0.99


def make_root_block(values, labels, trees, number):
    """Return a binned block and its bootstrap sample. Values must be -1, 0 or 1, so each equals its bin."""
    thresholds = np.full((values.shape[1], BINS), np.inf)
    thresholds[:, :2] = -0.5, 0.5
    rows, columns = np.nonzero(values)
    block = SparseBlock(
        labels, np.bincount(rows, minlength=len(labels)), columns, values[rows, columns]
    )
    return large_forests._bootstrap(thresholds, trees, (number, block))


# Histogram keys for 200,000 open nodes need more than 32 bits.
@pytest.mark.parametrize("width, opened", [(10, 20), (5010, 20), (5010, 200_000)])
def test_task_emits_exact_histogram_counts_aggregated_across_blocks(
    width, opened, monkeypatch
):
    rng = np.random.default_rng(0)
    trees = 20
    num_reviews = 300
    candidates = sample_candidate_features(rng, opened, width)
    states = []
    expected = Counter()
    first_node = opened - trees
    num_slots = candidates.bundles.shape[1] * candidates.size
    for block_index in range(2):
        values = rng.choice([-1, 1], (num_reviews, width)) * (
            rng.random((num_reviews, width)) < 0.05
        )
        labels = rng.integers(2, size=num_reviews)
        block, assignments = make_root_block(values, labels, trees, block_index)
        states.append(
            (
                block,
                assignments._replace(codes=assignments.codes + first_node * MAX_DRAWS),
            )
        )
        bootstrap_counts = np.random.default_rng([SEED, block_index + 1]).poisson(
            size=(num_reviews, trees)
        )
        assert bootstrap_counts.max() > MAX_DRAWS
        for tree, node in enumerate(range(first_node, opened)):
            candidate_values = values[
                :, get_candidate_features(candidates, node, np.arange(num_slots))
            ]
            for row, slot in zip(*np.nonzero(candidate_values)):
                bin_key = (
                    (node * num_slots + slot) * 2 * BINS
                    + BINS
                    + candidate_values[row, slot]
                )
                expected[2 * bin_key + labels[row]] += bootstrap_counts[row, tree]

    def collect_counts():
        histograms = large_forests._build_histograms(
            SimpleNamespace(value=(candidates, None)), 3, states
        )
        return [
            pair
            for _, (keys, counts) in histograms
            for pair in zip(keys.tolist(), counts.tolist())
        ]

    assert collect_counts() == sorted((+expected).items())
    monkeypatch.setattr(large_forests, "TALLY_ENTRIES", 100)
    assert (
        Counter(key for key, count in collect_counts() for _ in range(count))
        == +expected
    )


def test_building_histograms_does_not_densify_whole_block():
    values = np.eye(4000, 5010, dtype=np.int8)
    state = make_root_block(values, np.arange(4000) % 2, trees=5, number=0)
    broadcast_stub = SimpleNamespace(
        value=(sample_candidate_features(np.random.default_rng(0), 5, 5010), None)
    )
    tracemalloc.start()
    try:
        assert list(large_forests._build_histograms(broadcast_stub, 1, [state]))
        assert tracemalloc.get_traced_memory()[1] < values.nbytes / 4
    finally:
        tracemalloc.stop()


def test_dense_and_sparse_vectors_give_the_same_trees(spark):
    values = np.random.default_rng(0).integers(-1, 2, (200, 3)) / 3

    def fit_trees(dense_ids):
        rows = [
            (int(row.sum() > 0), (Vectors.dense if i in dense_ids else sparse)(row))
            for i, row in enumerate(values)
        ]
        examples_df = spark.sparkContext.parallelize(rows, 1).toDF(
            ["label", "features"]
        )
        return grow_trees(
            examples_df, 3, WEIGHTS, trees=3, min_leaf=1, max_depth=2, max_nodes=100
        )

    mixed_nodes = fit_trees(range(0, 200, 2))
    assert mixed_nodes.num_rows > 3
    assert mixed_nodes.equals(fit_trees([]))


def test_duplicate_entries_are_merged_before_summing_bootstrap_counts(monkeypatch):
    state = make_root_block(np.ones((2000, 10)), np.arange(2000) % 2, trees=5, number=0)
    candidates = sample_candidate_features(np.random.default_rng(0), 5, 10)
    decode = large_forests._draws
    call_sizes = []
    monkeypatch.setattr(
        large_forests,
        "_draws",
        lambda codes: call_sizes.append(len(codes)) or decode(codes),
    )
    [(_, (keys, counts))] = large_forests._build_histograms(
        SimpleNamespace(value=(candidates, None)), 1, [state]
    )
    assert counts.sum() == candidates.count * decode(state[1].codes).sum()
    assert sum(call_sizes) <= MAX_DRAWS * len(keys)


@pytest.mark.parametrize("highest", [9, 2**55 - 1, 2**55, 2**64 - 1])
def test_sort_by_key_keeps_counts_aligned_for_any_key_width(highest):
    keys, counts = large_forests._sort_by_key(
        np.array([highest, 0, 5], np.uint64), np.array([1, 511, 7], np.uint16)
    )
    assert (keys.tolist(), counts.tolist()) == ([0, 5, highest], [511, 7, 1])


def test_persist_interval_limits_caching_without_changing_trees(spark, monkeypatch):
    rng = np.random.default_rng(0)
    persisted_rdds = []
    persist = RDD.persist
    rows = [
        (int(rng.integers(2)), sparse(row)) for row in rng.integers(-2, 4, (300, 5)) / 2
    ]
    examples_df = spark.sparkContext.parallelize(rows, 2).toDF(["label", "features"])
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or persist(rdd, level),
    )

    def fit_trees():
        return grow_trees(
            examples_df, 5, WEIGHTS, trees=3, min_leaf=1, max_depth=8, max_nodes=2000
        )

    nodes = fit_trees()
    assert len(persisted_rdds) <= 4
    assert not any(rdd.is_cached for rdd in persisted_rdds)
    monkeypatch.setattr(large_forests, "LEVELS_PER_STORE", 1)
    assert nodes.equals(fit_trees())


@pytest.mark.parametrize("length", [0, 1, 8, 1003])
@pytest.mark.parametrize("share_set", [0, 0.07, 1])
def test_sparse_flatnonzero_matches_numpy(length, share_set):
    mask = np.random.default_rng(0).random(length) < share_set
    assert (
        large_forests._sparse_flatnonzero(mask).tolist()
        == np.flatnonzero(mask).tolist()
    )


def test_concurrent_forests_use_fewer_tasks_without_changing_trees(spark, monkeypatch):
    values = np.random.default_rng(0).random((200, 2))
    task_counts = []
    group_by_key = RDD.groupByKey
    rows = [
        ("shop", seed, int(row[1] > 0.5), 0, sparse(row))
        for seed, row in enumerate(values)
    ]
    df = spark.sparkContext.parallelize(rows, 1).toDF(
        ["dataset", "seed", "label", "fold", WORDS]
    )
    feature_space = FeatureSpace(
        [], {WORDS: Vocabulary(pa.array(["bad", "good"]), np.ones(2))}, None
    )
    training = TrainingSet(
        Corpus(df, {"shop": np.bincount(values[:, 1] > 0.5)[None]}),
        {"shop": feature_space},
        df,
    )
    specs = [
        ForestSpec("shop", (WORDS,), min_leaf, trees=4) for min_leaf in range(1, 9)
    ]
    monkeypatch.setattr(forest_training, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(
        RDD,
        "groupByKey",
        lambda rdd, count: task_counts.append(count) or group_by_key(rdd, count),
    )

    standalone_fit = grow_forests(training, specs[:1], max_depth=2)[specs[0]]
    assert set(task_counts) == {4}
    task_counts.clear()
    concurrent_fit = grow_forests(training, specs, max_depth=2)[specs[0]]
    assert set(task_counts) == {1}
    assert len(standalone_fit.nodes["tree"]) > 4
    np.testing.assert_equal(concurrent_fit.nodes, standalone_fit.nodes)
