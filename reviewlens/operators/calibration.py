"""Platt scaling: fit one sigmoid per group to calibrate scores into probabilities.

See Platt, "Probabilistic Outputs for Support Vector Machines" (1999).
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reviewlens.models.classifiers import sigmoid

SCORE_DECIMALS = 4
MAX_ITERATIONS = 100
GRADIENT_TOLERANCE = 1e-9
MIN_STEP_SIZE = 1e-6

FIT_SCHEMA = (
    "positives bigint, negatives bigint, distinct_scores int, slope double, intercept double, "
    "loss double, rounds int, converged boolean"
)


def fit_sigmoids(scored: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Fit a ``slope`` and ``intercept`` per group by minimizing cross-entropy against smoothed labels.

    Spark first counts positives and negatives per score, rounded to four decimals. The fit runs on those
    counts, so its input size is bounded by the score range regardless of the group's row count.
    """
    counts = scored.groupBy(
        *keys, F.round(score_col, SCORE_DECIMALS).cast("double").alias("score")
    ).agg(F.sum("label").alias("positives"), F.sum(1 - col("label")).alias("negatives"))

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        return (
            group[list(keys)].head(1).assign(**_fit_sigmoid(group.sort_values("score")))
        )

    schema = StructType([*scored.select(*keys).schema, *StructType.fromDDL(FIT_SCHEMA)])
    return counts.groupBy(*keys).applyInPandas(fit_group, schema)


def _fit_sigmoid(counts: pd.DataFrame) -> dict:
    """Fit a sigmoid using Newton's method, halving any step that would increase the loss."""
    scores, positives, negatives = (
        counts[name].to_numpy() for name in ("score", "positives", "negatives")
    )
    total_positives = positives.sum()
    total_negatives = negatives.sum()
    n_rows = total_positives + total_negatives
    weights = (positives + negatives) / n_rows
    target = (
        positives * ((total_positives + 1) / (total_positives + 2))
        + negatives / (total_negatives + 2)
    ) / n_rows
    mean = weights @ scores
    scale = np.ptp(scores) or 1.0
    design = np.column_stack([(scores - mean) / scale, np.ones(len(scores))])

    def compute_loss(candidate_params: np.ndarray) -> float:
        margins = design @ candidate_params
        return weights @ np.logaddexp(0, margins) - target @ margins

    params = np.zeros(2)
    for iteration in range(MAX_ITERATIONS):
        probabilities = sigmoid(design @ params)
        gradient = design.T @ (weights * probabilities - target)
        if converged := bool(np.abs(gradient).max() < GRADIENT_TOLERANCE):
            break
        step = np.linalg.lstsq(
            (design.T * weights * probabilities * (1 - probabilities)) @ design,
            gradient,
        )[0]
        while np.abs(step).max() > MIN_STEP_SIZE and compute_loss(
            params - step
        ) > compute_loss(params):
            step /= 2
        params -= step
    return {
        "positives": total_positives,
        "negatives": total_negatives,
        "distinct_scores": len(scores),
        "slope": params[0] / scale,
        "intercept": params[1] - params[0] * mean / scale,
        "loss": compute_loss(params),
        "rounds": iteration,
        "converged": converged,
    }
