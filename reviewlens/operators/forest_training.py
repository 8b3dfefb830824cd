"""Train random forests and convert them to the node arrays used for scoring and explanations.

Spark ML is used when the training data fits in one task; otherwise ``large_forests`` applies the same algorithm.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from reviewlens.models.classifiers import LEAF, Forest, safe_divide
from reviewlens.models.features import HYBRID
from reviewlens.operators.large_forests import grow_trees
from reviewlens.operators.split import SEED
from reviewlens.operators.training_set import TrainingSet
from reviewlens.session import run_concurrently
from reviewlens.sources.small_tables import collect_small
from reviewlens.sources.storage import scratch_folder

LOGGER = logging.getLogger(__name__)

TREES = 200
MAX_DEPTH = 30

# Tree size grows with the training set and a model must fit in one process, so larger datasets are downsampled.
MAX_REVIEWS_SETTING = "spark.reviewlens.forest.maxReviews"
DEFAULT_MAX_REVIEWS = 500_000
MAX_NODES = 10_000_000

# Each task sends a histogram per active node regardless of its row count, so avoid small partitions.
ROWS_PER_TASK = 12_000
# Trees are independent, so fitting subforests concurrently uses more cores without sending more histograms.
TREES_PER_FIT = 100
CONCURRENT_FITS = 8
# Histogram memory budget. Nodes that do not fit are deferred to the next pass over the data.
HISTOGRAM_MB = 256

NODE_COLUMNS = (
    "treeID",
    "nodeData.id AS id",
    "nodeData.rawCount AS reviews",
    "greatest(nodeData.gain, 0D) * (nodeData.impurityStats[0] + nodeData.impurityStats[1]) AS gain",
    f"if(nodeData.leftChild < 0, {LEAF}, nodeData.split.featureIndex) AS feature",
    "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS cut",
    "greatest(nodeData.leftChild, 0) AS left",
    "greatest(nodeData.rightChild, 0) AS right",
    "nvl(try_divide(nodeData.impurityStats[1], nodeData.impurityStats[0] + nodeData.impurityStats[1]), 0.5D) AS vote",
)
UNDECIDED_ROOT = {
    "id": 0,
    "reviews": 0,
    "gain": 0.0,
    "feature": LEAF,
    "cut": 0.0,
    "left": 0,
    "right": 0,
    "vote": 0.5,
}


@dataclass(frozen=True)
class ForestSpec:
    """Configuration of a class-balanced forest trained on term weights, behavioral features or both."""

    dataset: str
    blocks: tuple[str, ...] = HYBRID
    min_leaf: int = 2
    without_fold: int | None = None
    trees: int = TREES


@dataclass(frozen=True)
class FittedForest:
    """A fully grown forest that can be pruned to smaller configurations without retraining."""

    blocks: tuple[str, ...]
    width: int
    nodes: dict[str, np.ndarray]

    def forest(self, trees: int | None = None, min_split: int = 2) -> Forest:
        """Return the first ``trees`` trees, pruning nodes with fewer than ``min_split`` reviews to leaves.

        A feature's influence is its share of a tree's impurity decrease, averaged over the trees.
        """
        num_nodes = (
            len(self.nodes["tree"])
            if trees is None
            else np.searchsorted(self.nodes["tree"], trees)
        )
        nodes = {name: values[:num_nodes] for name, values in self.nodes.items()}
        feature = np.where(nodes["reviews"] < min_split, LEAF, nodes["feature"])
        is_split = feature != LEAF
        tree_ids = nodes["tree"][is_split]
        gain = nodes["gain"][is_split]
        importances = np.bincount(
            feature[is_split],
            safe_divide(gain, np.bincount(tree_ids, gain)[tree_ids]),
            self.width,
        )
        roots = np.flatnonzero(np.diff(nodes["tree"], prepend=-1))
        node_arrays = (nodes[name] for name in ("cut", "left", "right", "vote"))
        return Forest(
            self.blocks,
            safe_divide(importances, importances.sum()),
            roots,
            feature,
            *node_arrays,
        )

    def votes(self, min_split: int) -> np.ndarray:
        """Return each original leaf's vote under ``min_split`` pruning, so one traversal covers all settings."""
        vote = self.nodes["vote"].copy()
        pruned_nodes = np.flatnonzero(
            (self.nodes["reviews"] < min_split) & (self.nodes["feature"] != LEAF)
        )
        for _ in range(min_split):
            vote[self.nodes["left"][pruned_nodes]] = vote[
                self.nodes["right"][pruned_nodes]
            ] = vote[pruned_nodes]
        return vote


def grow_forests(
    training: TrainingSet, specs: Sequence[ForestSpec], max_depth: int = MAX_DEPTH
) -> dict[ForestSpec, FittedForest]:
    """Fit the forests concurrently. ``training`` must contain the feature blocks they use."""
    unique_specs = list(dict.fromkeys(specs))
    batches = [
        unique_specs[start : start + CONCURRENT_FITS]
        for start in range(0, len(unique_specs), CONCURRENT_FITS)
    ]
    spec_tasks = [
        (spec, task)
        for batch in batches
        for spec in batch
        for task in _build_fit_tasks(training, spec, max_depth, batch)
    ]
    tasks = [task for _, task in spec_tasks]
    nodes_by_spec = defaultdict(list)
    for (spec, _), nodes in zip(
        spec_tasks,
        run_concurrently(training.vectors.sparkSession, tasks, CONCURRENT_FITS),
    ):
        nodes_by_spec[spec].append(nodes)
    return {
        spec: FittedForest(
            spec.blocks,
            training.spaces[spec.dataset].width(spec.blocks),
            _merge_subforest_nodes(tables),
        )
        for spec, tables in nodes_by_spec.items()
    }


def _build_fit_tasks(
    training: TrainingSet, spec: ForestSpec, max_depth: int, batch: Sequence[ForestSpec]
) -> list[Callable[[], pa.Table]]:
    """Build the independent fit tasks for one forest. ``batch`` lists the forests trained concurrently."""
    if _needs_large_trainer(training, spec):
        return [
            partial(
                _fit_large_forest,
                training,
                spec,
                max_depth,
                sum(_needs_large_trainer(training, other) for other in batch),
            )
        ]
    return [
        partial(_fit_subforest, training, spec, start, max_depth)
        for start in range(0, spec.trees, TREES_PER_FIT)
    ]


def _needs_large_trainer(training: TrainingSet, spec: ForestSpec) -> bool:
    num_reviews = min(
        int(training.corpus.label_counts(spec.dataset, spec.without_fold).sum()),
        _get_max_reviews(training),
    )
    return (
        training.spaces[spec.dataset].width(spec.blocks) > 0
        and num_reviews > ROWS_PER_TASK
    )


def _fit_large_forest(
    training: TrainingSet, spec: ForestSpec, max_depth: int, side_by_side: int
) -> pa.Table:
    num_features = training.spaces[spec.dataset].width(spec.blocks)
    class_weights = training.corpus.label_counts(spec.dataset, spec.without_fold)[
        ::-1
    ].astype(float)
    max_nodes = MAX_NODES * math.ceil(spec.trees / TREES_PER_FIT)
    examples = _prepare_examples(training, spec)
    return grow_trees(
        examples,
        num_features,
        class_weights,
        spec.trees,
        spec.min_leaf,
        max_depth,
        max_nodes,
        side_by_side,
    )


def _get_max_reviews(training: TrainingSet) -> int:
    return int(
        training.vectors.sparkSession.conf.get(
            MAX_REVIEWS_SETTING, str(DEFAULT_MAX_REVIEWS)
        )
    )


def _fit_subforest(
    training: TrainingSet, spec: ForestSpec, first_tree: int, max_depth: int
) -> pa.Table:
    num_trees = min(TREES_PER_FIT, spec.trees - first_tree)
    if not training.spaces[spec.dataset].width(spec.blocks):
        return pa.Table.from_pylist([UNDECIDED_ROOT] * num_trees)
    estimator = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=spec.min_leaf,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        cacheNodeIds=True,
        maxMemoryInMB=HISTOGRAM_MB,
        # Spark ML adds the partition index to the seed, so space subforest seeds far apart to avoid collisions.
        seed=SEED + (first_tree << 20),
    )
    return _nodes(
        training.vectors.sparkSession, estimator.fit(_prepare_examples(training, spec))
    )


def _prepare_examples(training: TrainingSet, spec: ForestSpec) -> DataFrame:
    """Partition and sort the training rows deterministically, so the same reviews always produce the same trees.

    Each class is weighted by the other class's review count. Integer weights sum exactly in any order.
    """
    examples = training.examples(spec.dataset, spec.blocks, spec.without_fold)
    label_counts = training.corpus.label_counts(spec.dataset, spec.without_fold)
    num_reviews = int(label_counts.sum())
    limit = _get_max_reviews(training)
    if num_reviews > limit:
        LOGGER.warning(
            "A %s forest sees %d of %d reviews; see %s",
            spec.dataset,
            limit,
            num_reviews,
            MAX_REVIEWS_SETTING,
        )
        examples = examples.filter(pmod("seed", lit(num_reviews)) < limit)
    label = col("label").alias("label", metadata={"ml_attr": {"type": "binary"}})
    weight = lit(label_counts[::-1].astype(float).tolist())[col("label")]
    return (
        examples.repartition(math.ceil(min(num_reviews, limit) / ROWS_PER_TASK), "seed")
        .sortWithinPartitions("seed")
        .select("features", label, weight.alias("weight"))
    )


def _nodes(spark: SparkSession, model: RandomForestClassificationModel) -> pa.Table:
    """Save the model and read back its nodes, ordered by tree and node id. Ids start at 0 in each tree."""
    with scratch_folder(spark) as scratch:
        model.write().session(spark).save(scratch.path)
        table = collect_small(
            (scratch / "data").read_table().selectExpr(*NODE_COLUMNS),
            "tree nodes",
            MAX_NODES,
        )
    return table.sort_by([("treeID", "ascending"), ("id", "ascending")]).drop_columns(
        "treeID"
    )


def _merge_subforest_nodes(subforests: Sequence[pa.Table]) -> dict[str, np.ndarray]:
    table = pa.concat_tables(subforests)
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    local_ids = nodes.pop("id")
    offsets = np.arange(table.num_rows, dtype=np.int32) - local_ids
    return nodes | {
        "tree": np.cumsum(local_ids == 0) - 1,
        "left": nodes["left"] + offsets,
        "right": nodes["right"] + offsets,
    }
