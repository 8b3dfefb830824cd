"""Hyperparameter tuning for the hybrid forest, using grid search with three-fold cross-validation.

A smaller forest is a prefix of a larger one, and increasing ``min_split`` only prunes nodes. All eight
parameter combinations are therefore evaluated from one forest per fold, instead of training twenty-four.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, posexplode, struct, unwrap_udt

from reviewlens.models.classifiers import Forest
from reviewlens.models.features import HYBRID
from reviewlens.models.sparse import SparseRows
from reviewlens.operators.forest_training import MAX_DEPTH, ForestSpec, FittedForest
from reviewlens.operators.metrics import verdict_metrics
from reviewlens.operators.model_calls import make_per_dataset_udf
from reviewlens.operators.split import NUM_FOLDS
from reviewlens.operators.training_set import TrainingSet
from reviewlens.session import run_concurrently
from reviewlens.sources.small_tables import collect_small


class ForestParams(NamedTuple):
    max_depth: int | None
    min_split: int
    trees: int


# Parameter grid: maximum depth (None for unlimited), minimum samples to split a node, and number of trees.
MAX_DEPTHS = (None, 30)
MIN_SPLITS = (2, 5)
TREE_COUNTS = (100, 200)
PARAM_GRID = tuple(
    ForestParams(*values) for values in product(MAX_DEPTHS, MIN_SPLITS, TREE_COUNTS)
)

GRID_SCHEMA = (
    "dataset string, setting_no int, max_depth int, min_split int, trees int, f1_fold0 double, "
    "f1_fold1 double, f1_fold2 double, mean_f1 double, chosen boolean, replaced_by string"
)


class GridResult(NamedTuple):
    """F1 scores for one dataset, by parameter combination and fold."""

    f1: np.ndarray

    @property
    def chosen(self) -> ForestParams:
        return PARAM_GRID[np.argmax(self.f1.mean(axis=1))]

    def rows(self, dataset: str) -> list[tuple]:
        """Return the results as ``GRID_SCHEMA`` rows, noting where an equivalent parameter value was substituted."""
        return [
            (
                dataset,
                setting_no,
                *params,
                *f1,
                mean,
                params == self.chosen,
                _describe_param_override(params),
            )
            for setting_no, (params, f1, mean) in enumerate(
                zip(PARAM_GRID, self.f1, self.f1.mean(axis=1)), start=1
            )
        ]


def build_fold_forest_specs(datasets: Sequence[str]) -> list[ForestSpec]:
    """Return one forest spec per dataset and fold, as required by ``cross_validate_grid``."""
    return [
        ForestSpec(dataset, without_fold=fold)
        for dataset in datasets
        for fold in range(NUM_FOLDS)
    ]


def cross_validate_grid(
    training: TrainingSet, forests: Mapping[ForestSpec, FittedForest]
) -> dict[str, GridResult]:
    """Compute F1 from out-of-fold predictions for each dataset, parameter combination and fold."""
    datasets = training.corpus.datasets
    inputs = struct(*(unwrap_udt(block).alias(block) for block in HYBRID))

    def evaluate_fold(fold: int) -> pa.Table:
        fold_forests = {
            dataset: forests[ForestSpec(dataset, without_fold=fold)]
            for dataset in datasets
        }
        models = {
            dataset: (
                fitted.forest(),
                {min_split: fitted.votes(min_split) for min_split in MIN_SPLITS},
            )
            for dataset, fitted in fold_forests.items()
        }
        predict_udf = make_per_dataset_udf(
            training.vectors.sparkSession, models, _predict_param_grid, "array<double>"
        )
        scored = (
            training.vectors.filter(col("fold") == fold)
            .withColumn("by_setting", predict_udf(col("dataset"), inputs))
            .select(
                "dataset",
                "label",
                posexplode("by_setting").alias("setting", "probability"),
            )
        )
        return collect_small(
            verdict_metrics(scored, ["dataset", "setting"]), "fold scores"
        )

    results = {
        dataset: GridResult(np.zeros((len(PARAM_GRID), NUM_FOLDS)))
        for dataset in datasets
    }
    fold_metrics = run_concurrently(
        training.vectors.sparkSession,
        [partial(evaluate_fold, fold) for fold in range(NUM_FOLDS)],
    )
    for fold, metrics in enumerate(fold_metrics):
        for row in metrics.to_pylist():
            results[row["dataset"]].f1[row["setting"], fold] = row["f1"]
    return results


def _describe_param_override(params: ForestParams) -> str | None:
    return f"max_depth {MAX_DEPTH}" if params.max_depth is None else None


def _predict_param_grid(
    model: tuple[Forest, Mapping[int, np.ndarray]], vectors: pa.StructArray
) -> pa.Array:
    forest, votes = model
    leaves = forest.leaves(
        SparseRows.side_by_side(
            [SparseRows.from_vectors(block) for block in vectors.flatten()]
        )
    )
    leaf_votes = {
        min_split: node_votes.take(leaves) for min_split, node_votes in votes.items()
    }
    probabilities = [
        leaf_votes[params.min_split][:, : params.trees].mean(axis=1)
        for params in PARAM_GRID
    ]
    return pa.FixedSizeListArray.from_arrays(
        np.column_stack(probabilities).ravel(), len(PARAM_GRID)
    )
