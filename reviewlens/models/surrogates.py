"""Local linear surrogate models (LIME) that explain individual predictions of a hybrid forest.

A review is randomly perturbed, the forest scores the samples, and a ridge regression weighted by
proximity to the original review estimates each feature's contribution (Ribeiro, Singh and Guestrin,
"Why Should I Trust You?", KDD 2016).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reviewlens.models.classifiers import LEAF, Forest
from reviewlens.models.features import FeatureSpace
from reviewlens.models.sparse import SparseRows, flatten

# Number of texts and behavior vectors scored per explanation, including the original.
WORD_SAMPLES = 500
BEHAVIOR_SAMPLES = 5000

# Control how fast a sample's weight decays with squared cosine distance or the number of mismatched behaviors.
WORD_KERNEL_RATE = 8.0
BEHAVIOR_KERNEL_SCALE = 11.25
RIDGE_PENALTY = 1.0

# The Korobov generator that spreads 4,999 points most evenly over ten dimensions.
LATTICE_GENERATOR = 316

# Perturbed samples of a long text are scored in batches of about this many tokens.
TOKENS_PER_BATCH = 1_000_000


def fit_ridge(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted ridge regression with an unpenalized intercept and return its coefficients.

    Solves the primal or the dual system, whichever is smaller.
    """
    sqrt_weights = np.sqrt(weights)
    design = (design - weights @ design / weights.sum()) * sqrt_weights[:, None]
    target = (target - weights @ target / weights.sum()) * sqrt_weights
    n_samples, n_features = design.shape
    if n_features <= n_samples:
        return np.linalg.solve(
            design.T @ design + RIDGE_PENALTY * np.eye(n_features), design.T @ target
        )
    return design.T @ np.linalg.solve(
        design @ design.T + RIDGE_PENALTY * np.eye(n_samples), target
    )


def compute_word_weights(
    space: FeatureSpace,
    forest: Forest,
    words: pa.Array,
    word_tokens: pa.ListArray,
    behaviors: np.ndarray,
    seed: int,
) -> dict[str, float]:
    """Compute the surrogate weight of each distinct word in a text by dropping random subsets of words."""
    if not len(words):
        return {}
    encoded = words.dictionary_encode()
    n_distinct = len(encoded.dictionary)
    word_positions, tokens = flatten(word_tokens)
    token_word_ids = encoded.indices.to_numpy()[word_positions]

    rng = np.random.default_rng(abs(seed))
    n_removed = np.append(
        0, rng.integers(1, n_distinct, WORD_SAMPLES - 1, endpoint=True)
    )
    word_masks = rng.permuted(np.arange(n_distinct) >= n_removed[:, None], axis=1)

    def score_batch(batch: np.ndarray) -> np.ndarray:
        sample_indices, token_indices = np.nonzero(batch[:, token_word_ids])
        terms = space.weigh_tokens(
            sample_indices, tokens.take(token_indices), len(batch)
        )
        scaled_behaviors = SparseRows.from_dense(
            np.tile(space.scaler.standardise(behaviors), (len(batch), 1))
        )
        return forest.probability(SparseRows.side_by_side([terms, scaled_behaviors]))

    batches = np.array_split(
        word_masks,
        min(WORD_SAMPLES * len(tokens) // TOKENS_PER_BATCH + 1, WORD_SAMPLES),
    )
    kernel_weights = np.exp(
        -WORD_KERNEL_RATE * (1 - np.sqrt(word_masks.mean(axis=1))) ** 2
    )
    word_weights = fit_ridge(
        word_masks,
        np.concatenate([score_batch(batch) for batch in batches]),
        kernel_weights,
    )
    return dict(zip(encoded.dictionary.to_pylist(), word_weights))


def compute_behavior_weights(
    space: FeatureSpace,
    forest: Forest,
    terms: SparseRows,
    behaviors: np.ndarray,
    quantiles: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield, per review, the surrogate weight of each behavior feature being in its observed quartile.

    ``quantiles`` holds evenly spaced quantiles of the dataset, one column per behavior feature. Samples
    are drawn from these quantiles and shared by all reviews in the dataset.
    """
    samples = sample_behavior_vectors(quantiles)
    quartiles = quantiles[np.arange(1, 4) * (len(quantiles) + 1) // 4 - 1]
    sample_bins, review_bins = (
        (values[:, None] > quartiles).sum(axis=1) for values in (samples, behaviors)
    )
    scaled_behaviors = SparseRows.from_dense(space.scaler.standardise(behaviors))
    original_scores = forest.probability(
        SparseRows.side_by_side([terms, scaled_behaviors])
    )
    score_matrix = score_combinations(forest, terms, space.scaler.standardise(samples))
    for bins, original_score, sample_scores in zip(
        review_bins, original_scores, score_matrix
    ):
        matches = (np.vstack([bins, sample_bins]) == bins).astype(float)
        kernel_weights = np.exp(
            (matches.sum(axis=1) - len(bins)) / BEHAVIOR_KERNEL_SCALE
        )
        yield fit_ridge(
            matches, np.append(original_score, sample_scores), kernel_weights
        )


def sample_behavior_vectors(quantiles: np.ndarray) -> np.ndarray:
    """Sample ``len(quantiles)`` behavior vectors from a randomly shifted lattice (quasi-Monte Carlo).

    Within each vector, the ten features are independent draws. The lattice covers their combinations
    more evenly than i.i.d. sampling, which makes the weights several times more accurate.
    """
    n_samples, n_features = quantiles.shape
    strides = [pow(LATTICE_GENERATOR, power, n_samples) for power in range(n_features)]
    shifts = np.random.default_rng(0).integers(n_samples, size=n_features)
    return np.take_along_axis(
        quantiles,
        (np.outer(np.arange(n_samples), strides) + shifts) % n_samples,
        axis=0,
    )


def score_combinations(
    forest: Forest, terms: SparseRows, behaviors: np.ndarray
) -> np.ndarray:
    """Return the forest's probability for every (text, behavior vector) pair.

    A pair reaches a leaf if the text satisfies the term splits on its path and the vector satisfies
    the behavior splits. The two are evaluated separately and combined with a matrix product.
    """
    total = np.zeros((terms.height, len(behaviors)), np.float32)
    used_terms = np.unique(
        forest.feature[(forest.feature != LEAF) & (forest.feature < terms.width)]
    )
    values = dict(zip(used_terms, terms.to_dense(used_terms).T)) | dict(
        enumerate(behaviors.T.copy(), start=terms.width)
    )
    for root in forest.roots:
        leaves = []
        stack = [(root, np.ones(terms.height, bool), np.ones(len(behaviors), bool))]
        while stack:
            node, text_mask, behavior_mask = stack.pop()
            if forest.feature[node] == LEAF:
                leaves.append((text_mask * forest.vote[node], behavior_mask))
                continue
            goes_left = values[forest.feature[node]] <= forest.cut[node]
            for child, branch_mask in (
                (forest.left[node], goes_left),
                (forest.right[node], ~goes_left),
            ):
                if forest.feature[node] >= terms.width:
                    stack.append((child, text_mask, behavior_mask & branch_mask))
                elif (text_mask & branch_mask).any():
                    stack.append((child, text_mask & branch_mask, behavior_mask))
        votes, behavior_masks = (
            np.array(arrays, np.float32) for arrays in zip(*leaves)
        )
        total += votes.T @ behavior_masks
    return total / len(forest.roots)
