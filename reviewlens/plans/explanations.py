"""Jobs that explain the deployed models' verdicts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewlens.errors import InvalidInputError
from reviewlens.functions.verdicts import DECEPTIVE, DEFAULT_THRESHOLD
from reviewlens.models.classifiers import HYBRID_FOREST, LOGISTIC_REGRESSION, Suites
from reviewlens.operators.explanations import (
    explain_behaviors,
    explain_outcomes,
    explain_verdicts,
    explain_words,
    format_outcomes_report,
    get_top_contributions,
)
from reviewlens.operators.rejects import SCORED
from reviewlens.operators.screening import screen_submissions, submission_status
from reviewlens.operators.skew import repartition_evenly
from reviewlens.operators.split import is_labelled
from reviewlens.sources.deployed_models import (
    load_deployed_models,
    load_screening_models,
)
from reviewlens.sources.small_tables import create_local_dataframe
from reviewlens.sources.storage import Folder
from reviewlens.sources.tables import REVIEWS, SUBMISSIONS, read_distinct_submissions
from reviewlens.sources.versions import publish_job_outputs


def explained_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    review: Mapping[str, object] | None = None,
) -> DataFrame:
    """Compute each submission's verdict, trust score, top terms and text signals, and write them to ``results``.

    If provided, ``review`` is screened instead of the submissions table. It maps submission columns to values
    and must include ``review_text`` and ``dataset``.
    """
    suites = load_screening_models(spark, data_dir, models_dir)
    submissions = (
        read_distinct_submissions(spark, data_dir)
        if review is None
        else _create_submission_df(spark, review)
    )
    with publish_job_outputs(spark, output_dir) as run:
        return (run / "results").write_table(explain_verdicts(submissions, suites))


def top_contributing_words(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the top twelve terms by contribution for each scored submission."""
    suites = load_screening_models(spark, data_dir, models_dir)
    scorable = read_distinct_submissions(spark, data_dir).filter(
        submission_status(suites) == SCORED
    )
    return get_top_contributions(scorable, suites, "submission_id")


def word_explanations(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the five words that most affect the score of each submission flagged by the forest."""
    suites = load_screening_models(spark, data_dir, models_dir)
    explanations = explain_words(
        _get_forest_flagged_submissions(spark, data_dir, suites),
        suites,
        ["submission_id"],
    )
    return explanations.withColumnRenamed("item", "word")


def behavior_explanations(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the five behavioural features that most affect the score of each submission flagged by the forest."""
    suites = load_screening_models(spark, data_dir, models_dir)
    flagged = _get_forest_flagged_submissions(spark, data_dir, suites)
    explanations = explain_behaviors(
        flagged, suites, REVIEWS.read_spread(spark, data_dir), ["submission_id"]
    )
    return explanations.withColumnRenamed("item", "behavior")


def explanation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explain one example of each outcome (TP, FP, TN, FN) for each deployed forest.

    Writes the ``explanations`` table and an ``explanations.txt`` report.
    """
    reviews = REVIEWS.read_spread(spark, data_dir)
    explanations = explain_outcomes(
        reviews.filter(is_labelled()), load_deployed_models(spark, data_dir), reviews
    )
    with publish_job_outputs(spark, output_dir) as run:
        return write_explanations(explanations, run)


def write_explanations(explanations: DataFrame, run: Folder) -> DataFrame:
    stored = (run / "explanations").write_table(explanations)
    run.write_text("explanations.txt", format_outcomes_report(stored))
    return stored.select(
        "dataset",
        "outcome",
        "kind",
        "rank",
        "review_id",
        "probability",
        "item",
        "weight",
    )


def _create_submission_df(
    spark: SparkSession, review: Mapping[str, object]
) -> DataFrame:
    if not {"review_text", "dataset"} <= review.keys() <= set(SUBMISSIONS.columns):
        raise InvalidInputError(
            f"a review needs review_text and dataset; it may have {', '.join(SUBMISSIONS.columns)}"
        )
    values = {
        "submission_id": 1,
        "model_key": LOGISTIC_REGRESSION,
        "threshold": DEFAULT_THRESHOLD,
        **review,
    }
    return create_local_dataframe(
        spark, [[values.get(name) for name in SUBMISSIONS.columns]], SUBMISSIONS.schema
    )


def _get_forest_flagged_submissions(
    spark: SparkSession, data_dir: str, suites: Suites
) -> DataFrame:
    """Return flagged submissions, repartitioned evenly because explaining one costs as much as scoring hundreds."""
    submissions = read_distinct_submissions(spark, data_dir).filter(
        col("model_key") == HYBRID_FOREST
    )
    return repartition_evenly(
        screen_submissions(submissions, suites).filter(col("verdict") == DECEPTIVE),
        "submission_id",
    )
