"""Jobs that train, retrain and publish model suites."""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from reviewlens.errors import MissingInputError
from reviewlens.functions.text import is_blank
from reviewlens.functions.verdicts import verdict
from reviewlens.models.classifiers import (
    ALL_MODELS,
    LOGISTIC_REGRESSION,
    SELECTABLE_MODELS,
)
from reviewlens.operators.experiments import evaluate
from reviewlens.operators.feedback import (
    AUGMENTED_KEY,
    ORIGIN_BASE,
    ORIGIN_FEEDBACK,
    augment_with_feedback,
)
from reviewlens.operators.metrics import classification_metrics
from reviewlens.operators.scoring import score
from reviewlens.operators.screening import screen_submissions
from reviewlens.operators.split import TEST, TRAIN, stratify
from reviewlens.operators.suite_training import train_models
from reviewlens.operators.training_set import Corpus
from reviewlens.session import run_concurrently
from reviewlens.sources.model_store import ModelStore, load_suites
from reviewlens.sources.prediction_log import read_predictions
from reviewlens.sources.review_csv import import_review_files
from reviewlens.sources.small_tables import collect_small, create_local_dataframe
from reviewlens.sources.storage import Folder, resolve_job_folder, materialize
from reviewlens.sources.tables import (
    REVIEWS,
    STOP_WORDS,
    list_dataset_names,
    read_distinct_submissions,
    read_stop_words,
)
from reviewlens.sources.versions import (
    VersionedOutput,
    read_version_note,
    publish_job_outputs,
)

LOGGER = logging.getLogger(__name__)


def train_model_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Train the seven classifiers for one or all datasets, and score the held-out reviews with the saved models.

    Each dataset gets a new version in ``models`` with its features, classifiers, split and tuning result.
    """
    corpus = read_corpus(spark, data_dir, dataset)
    store = ModelStore(resolve_job_folder(spark, output_dir) / "models")
    versions = train_and_publish(corpus, read_stop_words(spark, data_dir), store)
    scores = score(corpus.held_out, load_suites(versions), ALL_MODELS)
    return scores.select("review_id", "model", "dataset", "label", "probability")


def train_and_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the default classifier, publish it to ``models``, and screen the submissions with the published model."""
    trained = train_models(
        read_corpus(spark, data_dir),
        read_stop_words(spark, data_dir),
        [LOGISTIC_REGRESSION],
    )
    suites = load_suites(
        ModelStore(resolve_job_folder(spark, output_dir) / "models").publish(
            trained.suites
        )
    )
    submissions = read_distinct_submissions(spark, data_dir).filter(
        ~is_blank(col("review_text"))
    )
    return score(submissions, suites, [LOGISTIC_REGRESSION]).select(
        "submission_id",
        "dataset",
        "probability",
        verdict(col("probability"), col("threshold")).alias("verdict"),
    )


def train_from_review_files(
    spark: SparkSession,
    data_dir: str,
    review_files: Mapping[str, str],
    output_dir: str | None = None,
) -> DataFrame:
    """Import each dataset's CSV file or directory as the corpus, then train and publish the default classifier.

    Writes ``reviews.parquet`` and the stop words from ``data_dir`` to the run directory, so any training job can use
    it as a data directory. Returns the imported reviews with their ``split`` and, if held out, their ``probability``.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    with VersionedOutput(job_dir).publish() as run_dir:
        reviews = (run_dir / f"{REVIEWS.name}.parquet").write_table(
            import_review_files(spark, review_files)
        )
        (run_dir / f"{STOP_WORDS.name}.parquet").write_table(
            STOP_WORDS.read(spark, data_dir)
        )
    corpus = read_corpus(spark, run_dir.path)
    trained = train_models(
        corpus, read_stop_words(spark, run_dir.path), [LOGISTIC_REGRESSION]
    )
    suites = load_suites(
        ModelStore(job_dir / "models").publish(trained.suites, split=corpus.rows)
    )
    scores = score(corpus.held_out, suites, [LOGISTIC_REGRESSION]).select(
        "review_id", "probability"
    )
    splits_with_scores = (
        stratify(reviews).select("review_id", "split").join(scores, "review_id", "left")
    )
    return reviews.join(splits_with_scores, "review_id", "left")


def selectable_model_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the four user-selectable models, publish them to ``models``, and screen the submissions.

    Each submission is scored by the published model its user selected. This includes naive Bayes and the
    text forest, which cannot be stored in the deployed model tables.
    """
    trained = train_models(
        read_corpus(spark, data_dir),
        read_stop_words(spark, data_dir),
        SELECTABLE_MODELS,
    )
    suites = load_suites(
        ModelStore(resolve_job_folder(spark, output_dir) / "models").publish(
            trained.suites
        )
    )
    return screen_submissions(
        read_distinct_submissions(spark, data_dir), suites
    ).select(
        "submission_id",
        "dataset",
        "model_key",
        "status",
        "probability",
        "verdict",
        "trust_score",
    )


def feedback_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str] | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Retrain all classifiers on the base reviews plus the labels that users confirmed or corrected.

    Writes the augmented ``training_sets`` and the ``metrics``. A dataset's models in ``models`` are replaced
    only when all seven are trained and saved. Datasets without base reviews are skipped. Labels are read from
    the prediction log in ``log_dir`` if provided, otherwise from the ``predictions`` table.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    reviews = REVIEWS.read_spread(spark, data_dir)
    available_datasets = list_dataset_names(reviews)
    for missing_dataset in sorted(set(datasets or ()) - set(available_datasets)):
        LOGGER.warning("Skipping %s: it has no base reviews", missing_dataset)
    selected_datasets = [
        name for name in available_datasets if not datasets or name in datasets
    ]
    with VersionedOutput(job_dir).publish() as run_dir:
        augmented = augment_with_feedback(
            reviews, read_predictions(spark, data_dir, log_dir), selected_datasets
        )
        corpus = Corpus.from_reviews(
            (run_dir / "training_sets").write_table(augmented, ["dataset"]),
            AUGMENTED_KEY,
        )
        versions = train_and_publish(
            corpus, read_stop_words(spark, data_dir), ModelStore(job_dir / "models")
        )
        counts = corpus.rows.groupBy("dataset").agg(
            count_if(col("origin") == ORIGIN_BASE).alias("base_rows"),
            count_if(col("origin") == ORIGIN_FEEDBACK).alias("feedback_rows"),
            count_if(col("split") == TRAIN).alias("train_rows"),
            count_if(col("split") == TEST).alias("test_rows"),
        )
        metrics = evaluate(corpus, load_suites(versions)).join(counts, "dataset")
        return (run_dir / "metrics").write_report(
            metrics.select("dataset", "model", *counts.columns[1:], "f1", "auc")
        )


def retraining_gain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Compare the default classifier trained with and without feedback on the same held-out set.

    Writes the result to ``comparison``.
    """
    base = read_corpus(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    is_feedback = col("origin") == ORIGIN_FEEDBACK
    augmented = augment_with_feedback(
        base.rows, read_predictions(spark, data_dir, log_dir), base.datasets
    ).withColumns(
        {
            "split": when(is_feedback, TRAIN).otherwise(col("split")),
            "fold": when(is_feedback, 0).otherwise(col("fold")),
        }
    )

    def train_and_evaluate(variant: str, corpus: Corpus) -> DataFrame:
        suites = train_models(corpus, stop_words, [LOGISTIC_REGRESSION]).suites
        scored_reviews = score(base.held_out, suites, [LOGISTIC_REGRESSION])
        scores = materialize(scored_reviews.select("dataset", "label", "probability"))
        train_counts = [
            (name, variant, corpus.label_counts(name).sum()) for name in corpus.datasets
        ]
        return (
            create_local_dataframe(
                spark, train_counts, "dataset string, variant string, train_rows bigint"
            )
            .join(
                classification_metrics(scores, ["dataset"]).withColumnRenamed(
                    "reviews", "test_reviews"
                ),
                "dataset",
            )
            .join(
                scores.groupBy("dataset").agg(
                    avg("probability").alias("mean_probability")
                ),
                "dataset",
            )
            .select(
                "dataset",
                "variant",
                "train_rows",
                "test_reviews",
                "auc",
                "mean_probability",
            )
        )

    variants = {"base": base, "with_feedback": Corpus.from_split(augmented)}
    base_df, retrained_df = run_concurrently(
        spark, [partial(train_and_evaluate, *item) for item in variants.items()]
    )
    with publish_job_outputs(spark, output_dir) as run_dir:
        return (run_dir / "comparison").write_report(base_df.unionByName(retrained_df))


def read_corpus(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> Corpus:
    """Read the reviews and split them into train and test sets. If ``dataset`` is given, read only it; it must exist."""
    reviews = REVIEWS.read_spread(spark, data_dir)
    if dataset is not None:
        reviews = reviews.filter(col("dataset") == dataset)
        if reviews.isEmpty():
            raise MissingInputError(
                f"{data_dir} has no reviews of the dataset {dataset}"
            )
    return Corpus.from_reviews(reviews)


def train_and_publish(
    corpus: Corpus, stop_words: Sequence[str], store: ModelStore
) -> dict[str, Folder]:
    """Train and tune the full model suite for each dataset in the corpus, and return the published versions."""
    spark = store.folder.spark
    trained = train_models(corpus, stop_words, ALL_MODELS, tune=True)
    return store.publish(
        trained.suites,
        _compute_input_fingerprints(corpus, stop_words),
        split=corpus.rows,
        grid=trained.grid_report(spark),
        convergence=trained.convergence_report(spark),
    )


def find_stale_datasets(
    corpus: Corpus, stop_words: Sequence[str], store: ModelStore
) -> list[str]:
    """Return the datasets whose current version is missing or is not a full suite trained on exactly this input."""
    versions = store.current()
    return [
        name
        for name, fingerprint in _compute_input_fingerprints(corpus, stop_words).items()
        if read_version_note(versions.get(name)) != fingerprint
    ]


def _compute_input_fingerprints(
    corpus: Corpus, stop_words: Sequence[str]
) -> dict[str, str]:
    row_hash = xxhash64(to_json(struct(*sorted(corpus.rows.columns))))
    checksums = corpus.rows.groupBy("dataset").agg(
        count("*").alias("reviews"),
        F.sum(row_hash.cast("decimal(20)")).cast("string").alias("checksum"),
        xxhash64(lit(json.dumps(sorted(stop_words)))).alias("stop_words"),
    )
    rows = collect_small(checksums, "datasets").to_pylist()
    return {row["dataset"]: json.dumps(row | {"models": ALL_MODELS}) for row in rows}
