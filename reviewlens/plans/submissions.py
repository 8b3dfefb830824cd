"""Jobs that screen individually submitted reviews and log their verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewlens.functions import verdicts
from reviewlens.operators.rejects import SCORED, get_rejected_rows
from reviewlens.operators.screening import screen, screen_submissions, submission_status
from reviewlens.session import run_concurrently
from reviewlens.sources.deployed_models import load_screening_models
from reviewlens.sources.prediction_log import (
    MANUAL,
    PredictionLog,
    make_log_id,
    open_log,
    submissions_to_log_rows,
)
from reviewlens.sources.storage import resolve_job_folder
from reviewlens.sources.tables import (
    PREDICTIONS,
    SUBMISSIONS,
    read_distinct_submissions,
)
from reviewlens.sources.versions import VersionedOutput


def submission_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute each submission's verdict, trust score and trust band using the user's selected model and threshold.

    Writes all ``results``, the ``unscored`` submissions with their reason and a CSV ``export``, and
    logs each scored submission once.
    """
    job = resolve_job_folder(spark, output_dir)
    suites = load_screening_models(spark, data_dir, models_dir)
    screened = screen_submissions(
        read_distinct_submissions(spark, data_dir), suites
    ).withColumns(
        {
            "deceptive_pct": verdicts.deceptive_pct(col("probability"), digits=2),
            "trust_band": verdicts.trust_band(col("trust_score")),
        }
    )
    with VersionedOutput(job).publish() as run:
        results = (run / "results").write_table(screened)
        unscored = get_rejected_rows(
            results.select(*SUBMISSIONS.columns, "status"), SCORED
        )
        export = results.filter(col("status") == SCORED).select(
            "submission_id",
            "review_text",
            "verdict",
            col("deceptive_pct").alias("deceptive_probability_%"),
            "trust_score",
            col("threshold").alias("threshold_used"),
        )
        run_concurrently(
            spark,
            [
                lambda: (run / "unscored").write_table(unscored),
                lambda: (run / "export").write_csv(export),
                lambda: open_log(job, log_dir).append(submissions_to_log_rows(results)),
            ],
        )
    return results.select(
        "submission_id",
        "status",
        "probability",
        "verdict",
        "trust_score",
        "deceptive_pct",
        "trust_band",
    )


def prediction_log_append(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Idempotently append the scored submissions to the prediction log and return their stored rows.

    The log is first backfilled with missing rows from ``predictions``.
    """
    log = PredictionLog(resolve_job_folder(spark, log_dir)).start_from(
        PREDICTIONS.read(spark, data_dir)
    )
    suites = load_screening_models(spark, data_dir, models_dir)
    submissions = read_distinct_submissions(spark, data_dir).filter(
        submission_status(suites) == SCORED
    )
    stored = log.append(submissions_to_log_rows(screen(submissions, suites)))
    submission_ids = (
        SUBMISSIONS.read(spark, data_dir).select("submission_id").distinct()
    )
    appended = submission_ids.withColumn(
        "id", make_log_id(MANUAL, ["submission_id"])
    ).join(stored, "id")
    return appended.select("submission_id", *PREDICTIONS.columns)
