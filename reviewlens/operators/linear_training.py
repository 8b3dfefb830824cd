"""Training for the linear classifiers: naive Bayes, logistic regression and the calibrated SVM."""

import logging
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit, when

from reviewlens.models.classifiers import LinearClassifier
from reviewlens.models.features import CHARS, WORDS
from reviewlens.operators.calibration import fit_sigmoids
from reviewlens.operators.large_logistic import Solution, minimise_log_loss
from reviewlens.operators.split import NUM_FOLDS
from reviewlens.operators.training_set import TrainingSet
from reviewlens.operators.vectors import explode_sparse_vector
from reviewlens.session import run_concurrently
from reviewlens.sources.small_tables import collect_small

LOGGER = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
LOGISTIC_TOLERANCE = 1e-10
SVM_TOLERANCE = 1e-3
NAIVE_BAYES_SMOOTHING = 1.0

# Each solver iteration is one Spark job, so small inputs are coalesced into a few partitions.
ROWS_PER_TASK = 25_000
ROWS_PER_TASK_WITH_NGRAMS = 4_000
MIN_TASKS = 2
# Above this many reviews, estimating the Hessian costs less than the iterations it saves.
LARGE_DATASET_THRESHOLD = 100_000

# The value of every feature in the preconditioner row, and the row's contribution to each feature's sum of squares.
PRECONDITIONER_VALUE = 1e9
PRECONDITIONER_SUM_SQUARES = 50.0


class LogisticFit(NamedTuple):
    classifier: LinearClassifier
    rounds: int
    converged: bool


def fit_naive_bayes(training: TrainingSet) -> dict[str, LinearClassifier]:
    """Fit multinomial naive Bayes on term weights with unsmoothed priors, for all datasets in one aggregation."""
    widths = {
        dataset: training.spaces[dataset].width([WORDS])
        for dataset in training.corpus.datasets
    }
    term_sums = collect_small(
        training.vectors.select("dataset", "label", explode_sparse_vector(WORDS))
        .groupBy("dataset", "label", "index")
        .agg(F.sum("value").alias("weight")),
        "term sums",
        limit=2 * sum(widths.values()),
    )

    def fit_dataset(dataset: str) -> LinearClassifier:
        dataset_sums = term_sums.filter(pc.field("dataset") == dataset)
        smoothed = np.full((2, widths[dataset]), NAIVE_BAYES_SMOOTHING)
        smoothed[
            dataset_sums["label"].to_numpy(), dataset_sums["index"].to_numpy()
        ] += dataset_sums["weight"].to_numpy()
        genuine, deceptive = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return _build_classifier(
            [WORDS], [deceptive - genuine], [_prior_log_odds(training, dataset)]
        )

    return {dataset: fit_dataset(dataset) for dataset in widths}


def fit_logistic(
    training: TrainingSet, dataset: str, blocks: Sequence[str]
) -> LogisticFit:
    """Minimise the class-balanced log loss plus ``0.5 * ||coefficients||^2``. The intercept is not regularised."""
    if not training.spaces[dataset].width(blocks):
        return LogisticFit(
            _build_classifier(blocks, [[]], [0.0]), rounds=0, converged=True
        )
    solve = (
        _solve_large
        if training.corpus.train_sizes[dataset] > LARGE_DATASET_THRESHOLD
        else _solve_small
    )
    coefficients, intercept, iterations, converged = solve(training, dataset, blocks)
    if not converged:
        LOGGER.warning(
            "The logistic regression on %s of %s did not converge",
            "+".join(blocks),
            dataset,
        )
    return LogisticFit(
        _build_classifier(blocks, [coefficients], [intercept]), iterations, converged
    )


def fit_calibrated_svm(training: TrainingSet, dataset: str) -> LinearClassifier:
    """Fit one SVM per fold, calibrating each on its held-out fold. The classifier averages their probabilities."""
    if not training.spaces[dataset].width([WORDS]):
        return _build_classifier([WORDS], [[]], [_prior_log_odds(training, dataset)])
    fit_jobs = [partial(_fit_svm, training, dataset, fold) for fold in range(NUM_FOLDS)]
    models = run_concurrently(training.vectors.sparkSession, fit_jobs)

    df = training.vectors.filter(col("dataset") == dataset).select(
        "fold", "label", col(WORDS).alias("features")
    )
    for model in models:
        df = model.transform(df)
    margin = coalesce(
        *(
            when(col("fold") == n, vector_to_array(col(f"margin{n}"))[1])
            for n in range(NUM_FOLDS)
        )
    )
    sigmoids = collect_small(
        fit_sigmoids(df.withColumn("margin", margin), ["fold"], "margin"), "folds"
    )
    slopes, offsets = (
        sigmoids.sort_by("fold")[name].to_numpy() for name in ("slope", "intercept")
    )
    return _build_classifier(
        [WORDS],
        [slope * model.coefficients.toArray() for slope, model in zip(slopes, models)],
        slopes * [model.intercept for model in models] + offsets,
    )


def _solve_small(
    training: TrainingSet, dataset: str, blocks: Sequence[str]
) -> Solution:
    examples_df, reg_param = _build_weighted_examples(training, dataset, blocks)
    model = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=LOGISTIC_TOLERANCE,
    ).fit(examples_df)
    iterations = model.summary.totalIterations
    return Solution(
        model.coefficients.toArray(),
        model.intercept,
        iterations,
        converged=iterations < MAX_ITERATIONS,
    )


def _solve_large(
    training: TrainingSet, dataset: str, blocks: Sequence[str]
) -> Solution:
    corpus = training.corpus
    vectors_df = training.vectors.filter(col("dataset") == dataset)
    width = training.spaces[dataset].width(blocks)
    num_rows = corpus.train_sizes[dataset]
    return minimise_log_loss(
        vectors_df,
        blocks,
        width,
        num_rows,
        corpus.class_weights(dataset),
        MAX_ITERATIONS,
    )


def _fit_svm(training: TrainingSet, dataset: str, fold: int) -> LinearSVCModel:
    examples_df, reg_param = _build_weighted_examples(
        training, dataset, [WORDS], without_fold=fold
    )
    svm = LinearSVC(
        regParam=reg_param,
        standardization=False,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=SVM_TOLERANCE,
    )
    return (
        svm.fit(examples_df).setRawPredictionCol(f"margin{fold}").setPredictionCol("")
    )


def _build_weighted_examples(
    training: TrainingSet,
    dataset: str,
    blocks: Sequence[str],
    without_fold: int | None = None,
) -> tuple[DataFrame, float]:
    """Return the weighted rows for one Spark ML fit, and the ``regParam`` equivalent to ``C=1`` on the summed loss."""
    examples_df = training.examples(dataset, blocks, without_fold)
    num_rows = int(training.corpus.label_counts(dataset, without_fold).sum())
    weight = lit(training.corpus.class_weights(dataset, without_fold).tolist())[
        col("label")
    ]
    weighted_df = examples_df.select(
        "features", "label", weight.alias("weight")
    ).unionByName(
        _build_preconditioner_row(training, training.spaces[dataset].width(blocks))
    )
    num_tasks = math.ceil(
        num_rows / (ROWS_PER_TASK_WITH_NGRAMS if CHARS in blocks else ROWS_PER_TASK)
    )
    return weighted_df.coalesce(max(MIN_TASKS, num_tasks)), 1 / num_rows


def _build_preconditioner_row(training: TrainingSet, width: int) -> DataFrame:
    """Build a synthetic row that preconditions the solver without moving the optimum.

    Spark ML divides every feature by its standard deviation. With a penalty on the unscaled
    coefficients, rare terms make the problem so ill-conditioned that a fit takes up to a thousand
    iterations. This row sets a lower bound on every feature's variance, which cuts that to a few
    dozen. Its weight is so small that no gradient component changes by more than
    ``PRECONDITIONER_SUM_SQUARES / PRECONDITIONER_VALUE``.
    """
    return training.vectors.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(array_repeat(lit(PRECONDITIONER_VALUE), width)).alias(
            "features"
        ),
        lit(0).alias("label"),
        lit(PRECONDITIONER_SUM_SQUARES / PRECONDITIONER_VALUE**2).alias("weight"),
    )


def _prior_log_odds(training: TrainingSet, dataset: str) -> float:
    genuine, deceptive = training.corpus.label_counts(dataset)
    return math.log(deceptive / genuine)


def _build_classifier(
    blocks: Sequence[str], coefficients: Sequence, intercepts: Sequence[float]
) -> LinearClassifier:
    coefficients = np.array(coefficients, float)
    return LinearClassifier(
        tuple(blocks),
        np.abs(coefficients.mean(axis=0)),
        coefficients,
        np.array(intercepts),
    )
