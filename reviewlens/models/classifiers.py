"""Fitted classifiers. Each of the seven models is either a linear model with sigmoid outputs or a random forest."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reviewlens.models.features import (
    CHARS,
    HASHED,
    HYBRID,
    TOP_WORDS,
    WORDS,
    FeatureSpace,
)
from reviewlens.models.sparse import SparseRows

NAIVE_BAYES = "naive_bayes"
LOGISTIC_REGRESSION = "logistic_regression"
LINEAR_SVM = "linear_svm"
TEXT_FOREST = "text_random_forest"
HASHED_LOGISTIC = "lstm_proxy"
WORD_CHAR_LOGISTIC = "bert_proxy"
HYBRID_FOREST = "hybrid_rf"

# The feature blocks used by each model.
MODEL_BLOCKS = {
    NAIVE_BAYES: (WORDS,),
    LOGISTIC_REGRESSION: (WORDS,),
    LINEAR_SVM: (WORDS,),
    TEXT_FOREST: (WORDS,),
    HASHED_LOGISTIC: (HASHED,),
    WORD_CHAR_LOGISTIC: (TOP_WORDS, CHARS),
    HYBRID_FOREST: HYBRID,
}
ALL_MODELS = tuple(MODEL_BLOCKS)
SELECTABLE_MODELS = (LOGISTIC_REGRESSION, NAIVE_BAYES, TEXT_FOREST, HYBRID_FOREST)
DEPLOYED_MODELS = (LOGISTIC_REGRESSION, HYBRID_FOREST)

LEAF = -1
LEVELS_PER_SWEEP = 6
# Number of (review, tree) pairs traversed at once, sized so that their nodes stay in the CPU cache.
TRAVERSAL_BATCH_SIZE = 1 << 14


def sigmoid(margin: np.ndarray) -> np.ndarray:
    exp_neg_abs = np.exp(-np.abs(margin))
    return np.where(margin >= 0, 1, exp_neg_abs) / (1 + exp_neg_abs)


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Return ``numerator / denominator``, or 0 where the denominator is not positive."""
    return numerator / np.where(denominator > 0, denominator, np.inf)


@dataclass(frozen=True)
class LinearClassifier:
    """A classifier that averages one or more sigmoids, each with a row of ``coefficients`` and an intercept.

    ``influence`` holds the feature importances used to list the top words behind a verdict.
    """

    blocks: tuple[str, ...]
    influence: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray

    def probability(self, features: SparseRows) -> np.ndarray:
        probabilities = [
            sigmoid(
                intercept
                + features.row_sums(features.values * coefficients[features.columns])
            )
            for coefficients, intercept in zip(self.coefficients, self.intercepts)
        ]
        return sum(probabilities) / len(probabilities)


@dataclass(frozen=True)
class Forest:
    """Decision trees stored consecutively in flat node arrays; ``roots`` holds each tree's root index.

    A review goes to the ``left`` child if its ``feature`` value is at most the threshold ``cut``, else to ``right``.
    At leaf nodes, ``feature`` is ``LEAF`` and ``vote`` is the tree's prediction.
    """

    blocks: tuple[str, ...]
    influence: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    vote: np.ndarray

    def probability(self, features: SparseRows) -> np.ndarray:
        return self.vote[self.leaves(features)].mean(axis=1)

    def leaves(self, features: SparseRows) -> np.ndarray:
        """Return each review's leaf index in each tree, traversing the trees in batches, a few levels per pass."""
        used_features, slots, children = self._lookups
        entries = features.entry_numbers(used_features)
        values = np.append(0.0, features.values)
        n_rows = features.height
        leaves = self.roots.repeat(n_rows)
        for start in range(0, len(leaves), TRAVERSAL_BATCH_SIZE):
            active = start + np.flatnonzero(
                self.feature.take(leaves[start : start + TRAVERSAL_BATCH_SIZE]) != LEAF
            )
            while len(active):
                nodes = leaves.take(active)
                rows = active - active // n_rows * n_rows
                for _ in range(LEVELS_PER_SWEEP):
                    flat_indices = slots.take(nodes).astype(np.intp) * n_rows + rows
                    goes_right = values.take(
                        entries.take(flat_indices)
                    ) > self.cut.take(nodes)
                    nodes = children.take(2 * nodes + goes_right).astype(np.intp)
                leaves[active] = nodes
                active = active[self.feature.take(nodes) != LEAF]
        return np.ascontiguousarray(leaves.reshape(len(self.roots), n_rows).T)

    @cached_property
    def _lookups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The features used in splits, each node's index into them, and its two children. A leaf points to itself."""
        is_split = self.feature != LEAF
        is_used = np.bincount(self.feature[is_split]) > 0
        # ``LEAF`` (-1) indexes the extra slot at the end.
        slots = np.append(np.cumsum(is_used) - 1, 0).astype(np.int32)
        node_ids = np.arange(len(is_split), dtype=np.int32)
        children = np.stack(
            [np.where(is_split, child, node_ids) for child in (self.left, self.right)],
            axis=1,
            dtype=np.int32,
        )
        return np.flatnonzero(is_used), slots.take(self.feature), children.ravel()


Classifier = LinearClassifier | Forest


@dataclass(frozen=True)
class ModelSuite:
    """A dataset's classifiers, keyed by name, and the feature space they were fitted on."""

    features: FeatureSpace
    classifiers: Mapping[str, Classifier]

    def only(self, names: Collection[str]) -> "ModelSuite":
        return ModelSuite(
            self.features,
            {name: model for name, model in self.classifiers.items() if name in names},
        )


# Model suites keyed by dataset name.
Suites = Mapping[str, ModelSuite]


def model_names(suites: Suites) -> list[str]:
    return sorted({name for suite in suites.values() for name in suite.classifiers})
