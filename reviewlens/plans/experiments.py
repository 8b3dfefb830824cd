"""Evaluation of trained model suites, plus ablation and cross-domain experiments."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reviewlens.errors import InvalidInputError
from reviewlens.models.classifiers import (
    ALL_MODELS,
    HASHED_LOGISTIC,
    HYBRID_FOREST,
    TEXT_FOREST,
    WORD_CHAR_LOGISTIC,
    Suites,
)
from reviewlens.models.features import HYBRID, FeatureSpace
from reviewlens.operators import experiments
from reviewlens.operators.feature_fitting import fit_feature_spaces
from reviewlens.operators.metrics import roc_points, verdict_metrics
from reviewlens.operators.scoring import score
from reviewlens.operators.training_set import Corpus
from reviewlens.plans.training import read_corpus, train_and_publish
from reviewlens.session import run_concurrently
from reviewlens.sources.model_store import ModelStore, load_suites, read_saved_table
from reviewlens.sources.small_tables import create_local_dataframe
from reviewlens.sources.storage import Folder, resolve_job_folder, materialize
from reviewlens.sources.tables import REVIEWS, read_stop_words
from reviewlens.sources.versions import VersionedOutput, publish_job_outputs

# Models included in the ROC curve figure.
ROC_MODELS = (HYBRID_FOREST, WORD_CHAR_LOGISTIC, TEXT_FOREST, HASHED_LOGISTIC)


class SavedTraining(NamedTuple):
    """The model suites and train/test split published by a training run."""

    corpus: Corpus
    suites: Suites

    @classmethod
    def load(
        cls, spark: SparkSession, versions: Mapping[str, Folder]
    ) -> "SavedTraining":
        """Load the given versions, raising an error if one is missing its split or any of the seven models."""
        suites = load_suites(versions)
        for dataset, suite in suites.items():
            if missing := [
                name for name in ALL_MODELS if name not in suite.classifiers
            ]:
                raise InvalidInputError(
                    f"{versions[dataset].path} is incomplete: it lacks {', '.join(missing)}"
                )
        return cls(load_split(spark, versions), suites)

    @property
    def spaces(self) -> dict[str, FeatureSpace]:
        return {dataset: suite.features for dataset, suite in self.suites.items()}


def evaluate_model_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compare the seven classifiers on each dataset's held-out reviews.

    Uses the models and split saved in ``models_dir`` (default: the job's ``models`` folder) and never overwrites
    them. Trains first only if ``models_dir`` is unset and no saved models exist. Writes ``metrics`` per dataset,
    the hybrid forest's ``confusion_matrix`` and a ``metrics.md`` report.
    """
    job = resolve_job_folder(spark, output_dir)
    artifacts = _load_or_train(spark, data_dir, job, models_dir)
    with VersionedOutput(job).publish() as run:
        return write_evaluation(artifacts, run)


def figure_data_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write the source tables for the four result figures and return the ROC curves.

    Writes ``roc_curves``, ``performance``, ``confusion_matrix`` and ``behavior_importance``. The
    models and split are resolved as in ``evaluate_model_suite``.
    """
    job = resolve_job_folder(spark, output_dir)
    artifacts = _load_or_train(spark, data_dir, job, models_dir)
    with VersionedOutput(job).publish() as run:
        return write_figure_tables(artifacts, run)


def ablation_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the contribution of text and behavioural features by training a forest on each set and on both.

    Writes the result to ``ablation``.
    """
    corpus = read_corpus(spark, data_dir)
    feature_spaces = fit_feature_spaces(
        corpus.train, corpus.train_sizes, read_stop_words(spark, data_dir), HYBRID
    )
    with publish_job_outputs(spark, output_dir) as run:
        return (run / "ablation").write_report(
            experiments.ablation(corpus, feature_spaces)
        )


def cross_domain_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how well a forest trained on one dataset generalises to another. Writes ``cross_domain``."""
    corpus = read_corpus(spark, data_dir)
    feature_spaces = fit_feature_spaces(
        corpus.train, corpus.train_sizes, read_stop_words(spark, data_dir), HYBRID
    )
    with publish_job_outputs(spark, output_dir) as run:
        return (run / "cross_domain").write_report(
            experiments.cross_domain(corpus, feature_spaces, corpus)
        )


def write_evaluation(artifacts: SavedTraining, run: Folder) -> DataFrame:
    metrics = materialize(experiments.evaluate(artifacts.corpus, artifacts.suites))

    def write_metrics(dataset: str) -> None:
        (run / "metrics").for_dataset(dataset).write_report(
            metrics.filter(col("dataset") == dataset).drop("dataset")
        )

    write_tasks = [partial(write_metrics, dataset) for dataset in artifacts.suites]
    run_concurrently(
        run.spark, [*write_tasks, partial(_write_confusion_matrix, metrics, run)]
    )
    run.write_text("metrics.md", experiments.format_metrics_markdown(metrics))
    return metrics


def write_figure_tables(artifacts: SavedTraining, run: Folder) -> DataFrame:
    def write_metric_tables() -> DataFrame:
        keys = ["dataset", "model"]
        scored = score(artifacts.corpus.held_out, artifacts.suites, ALL_MODELS)
        scores = materialize(scored.select(*keys, "label", "probability"))
        metrics = verdict_metrics(scores, keys)
        (run / "performance").write_report(
            metrics.unpivot(keys, ["accuracy", "f1"], "metric", "score")
        )
        _write_confusion_matrix(metrics, run)
        return (run / "roc_curves").write_table(
            roc_points(scores.filter(col("model").isin(*ROC_MODELS)), keys)
        )

    def write_importances() -> None:
        importances = experiments.rank_behaviors(artifacts.corpus, artifacts.spaces)
        (run / "behavior_importance").write_report(importances, "dataset", "rank")

    curves, _ = run_concurrently(run.spark, [write_metric_tables, write_importances])
    return curves


def load_split(spark: SparkSession, versions: Mapping[str, Folder]) -> Corpus:
    if not versions:
        return Corpus.from_reviews(create_local_dataframe(spark, [], REVIEWS.schema))
    return Corpus.from_split(read_saved_table(versions, "split"))


def _load_or_train(
    spark: SparkSession, data_dir: str, job: Folder, models_dir: str | None
) -> SavedTraining:
    store = ModelStore(
        job / "models" if models_dir is None else Folder(spark, str(models_dir))
    )
    if models_dir is not None or store.current():
        return SavedTraining.load(spark, store.require_current())
    corpus = read_corpus(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    return SavedTraining.load(spark, train_and_publish(corpus, stop_words, store))


def _write_confusion_matrix(metrics: DataFrame, run: Folder) -> None:
    (run / "confusion_matrix").write_report(
        experiments.confusion_matrix(metrics), "dataset", desc("actual")
    )
