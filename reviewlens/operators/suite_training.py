"""Train any subset of the seven classifiers on every dataset in a corpus."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reviewlens.models.classifiers import (
    HASHED_LOGISTIC,
    HYBRID_FOREST,
    LINEAR_SVM,
    LOGISTIC_REGRESSION,
    MODEL_BLOCKS,
    NAIVE_BAYES,
    TEXT_FOREST,
    WORD_CHAR_LOGISTIC,
    Classifier,
    ModelSuite,
    Suites,
)
from reviewlens.models.features import FeatureSpace
from reviewlens.operators.feature_fitting import fit_feature_spaces
from reviewlens.operators.forest_training import ForestSpec, grow_forests
from reviewlens.operators.linear_training import (
    fit_calibrated_svm,
    fit_logistic,
    fit_naive_bayes,
)
from reviewlens.operators.training_set import Corpus, TrainingSet, training_set
from reviewlens.operators.tuning import (
    GRID_SCHEMA,
    GridResult,
    cross_validate_grid,
    build_fold_forest_specs,
)
from reviewlens.session import run_concurrently
from reviewlens.sources.small_tables import create_local_dataframe

FORESTS = (TEXT_FOREST, HYBRID_FOREST)
LOGISTIC_MODELS = (LOGISTIC_REGRESSION, HASHED_LOGISTIC, WORD_CHAR_LOGISTIC)


class FitResult(NamedTuple):
    """A fitted classifier with optional solver convergence details or grid search results."""

    dataset: str
    model: str
    classifier: Classifier
    rounds: int | None = None
    converged: bool | None = None
    grid: GridResult | None = None


class TrainingResult(NamedTuple):
    suites: Suites
    fits: Sequence[FitResult]

    def convergence_report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (fit.dataset, fit.model, fit.rounds, fit.converged)
            for fit in self.fits
            if fit.rounds is not None
        ]
        return create_local_dataframe(
            spark, rows, "dataset string, model string, rounds int, converged boolean"
        )

    def grid_report(self, spark: SparkSession) -> DataFrame:
        rows = [
            row for fit in self.fits if fit.grid for row in fit.grid.rows(fit.dataset)
        ]
        return create_local_dataframe(spark, rows, GRID_SCHEMA)


def train_models(
    corpus: Corpus, stop_words: Sequence[str], models: Sequence[str], tune: bool = False
) -> TrainingResult:
    """Fit the feature spaces and the requested models on the training split only.

    Features are computed once and all fits run concurrently. If ``tune`` is true, the hybrid forest's
    hyperparameters are selected by cross-validation.
    """
    if not corpus.datasets:
        return TrainingResult({}, [])
    blocks = list(
        dict.fromkeys(block for model in models for block in MODEL_BLOCKS[model])
    )
    feature_spaces = fit_feature_spaces(
        corpus.train, corpus.train_sizes, stop_words, blocks
    )
    with training_set(corpus, feature_spaces, blocks) as training:
        actions = [
            partial(
                _fit_forests,
                training,
                [model for model in FORESTS if model in models],
                tune,
            )
        ]
        if NAIVE_BAYES in models:
            actions.append(partial(_fit_naive_bayes, training))
        for dataset in corpus.datasets:
            actions += [
                partial(_fit_logistic, training, dataset, name)
                for name in LOGISTIC_MODELS
                if name in models
            ]
            if LINEAR_SVM in models:
                actions.append(partial(_fit_svm, training, dataset))
        fits = [
            fit
            for results in run_concurrently(corpus.rows.sparkSession, actions)
            for fit in results
        ]
    suites = {
        dataset: ModelSuite(
            feature_space,
            {fit.model: fit.classifier for fit in fits if fit.dataset == dataset},
        )
        for dataset, feature_space in feature_spaces.items()
    }
    return TrainingResult(suites, fits)


def train_forest_variants(
    corpus: Corpus,
    feature_spaces: Mapping[str, FeatureSpace],
    variants: Mapping[str, tuple[str, ...]],
    min_leaf: int,
) -> Suites:
    """Train an untuned forest per dataset and variant. ``variants`` maps model names to feature blocks."""
    dataset_specs = {
        dataset: {
            name: ForestSpec(dataset, blocks, min_leaf)
            for name, blocks in variants.items()
        }
        for dataset in corpus.datasets
    }
    if not dataset_specs:
        return {}
    with training_set(
        corpus, feature_spaces, sorted(set().union(*variants.values()))
    ) as training:
        forests = grow_forests(
            training,
            [spec for specs in dataset_specs.values() for spec in specs.values()],
        )
    return {
        dataset: ModelSuite(
            feature_spaces[dataset],
            {name: forests[spec].forest() for name, spec in specs.items()},
        )
        for dataset, specs in dataset_specs.items()
    }


def _fit_naive_bayes(training: TrainingSet) -> list[FitResult]:
    return [
        FitResult(dataset, NAIVE_BAYES, classifier)
        for dataset, classifier in fit_naive_bayes(training).items()
    ]


def _fit_logistic(training: TrainingSet, dataset: str, model: str) -> list[FitResult]:
    return [
        FitResult(dataset, model, *fit_logistic(training, dataset, MODEL_BLOCKS[model]))
    ]


def _fit_svm(training: TrainingSet, dataset: str) -> list[FitResult]:
    return [FitResult(dataset, LINEAR_SVM, fit_calibrated_svm(training, dataset))]


def _fit_forests(
    training: TrainingSet, models: Sequence[str], tune: bool
) -> list[FitResult]:
    datasets = training.corpus.datasets
    specs = {
        (dataset, model): ForestSpec(dataset, MODEL_BLOCKS[model])
        for dataset in datasets
        for model in models
    }
    forests = grow_forests(
        training,
        [*specs.values(), *(build_fold_forest_specs(datasets) if tune else [])],
    )
    grid_results = cross_validate_grid(training, forests) if tune else {}

    def build_fit_result(dataset: str, model: str) -> FitResult:
        full_forest = forests[specs[dataset, model]]
        if model == HYBRID_FOREST and (grid := grid_results.get(dataset)):
            return FitResult(
                dataset,
                model,
                full_forest.forest(grid.chosen.trees, grid.chosen.min_split),
                grid=grid,
            )
        return FitResult(dataset, model, full_forest.forest())

    return [build_fit_result(dataset, model) for dataset, model in specs]
