"""End-to-end jobs that connect screening, feedback and reporting through a shared prediction log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count_distinct, lit, when

from reviewlens.errors import InvalidInputError
from reviewlens.operators.feedback import label_from_feedback
from reviewlens.operators.summaries import daily_log_counts
from reviewlens.plans.feedback import augmented_training_set, merge_clicks
from reviewlens.plans.live_quality import feedback_model_metrics
from reviewlens.plans.products import product_url_screening
from reviewlens.plans.submissions import prediction_log_append, submission_screening
from reviewlens.plans.uploads import bulk_csv_screening
from reviewlens.plans.usage import usage_dashboard
from reviewlens.session import run_concurrently
from reviewlens.sources.prediction_log import (
    CSV_UPLOAD,
    MANUAL,
    URL_SCRAPE,
    make_log_id,
    open_log,
)
from reviewlens.sources.storage import resolve_job_folder
from reviewlens.sources.tables import (
    FEEDBACK_EVENTS,
    PREDICTIONS,
    SUBMISSION_FEEDBACK,
    SUBMISSIONS,
)
from reviewlens.sources.versions import VersionedOutput

CHANNELS = {
    MANUAL: submission_screening,
    CSV_UPLOAD: bulk_csv_screening,
    URL_SCRAPE: product_url_screening,
}


def closed_feedback_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Log new predictions, merge feedback on new and existing ones, and rebuild reports and training data.

    Refreshes ``feedback_events`` and ``submission_feedback`` (each with audit and quarantine tables), ``dashboard``,
    ``live_quality`` and ``training``. Returns each log row with the training label derived from its feedback.
    To retrain on these labels, pass the same log to ``feedback_retraining``.
    """
    job = resolve_job_folder(spark, output_dir)
    log = open_log(job, log_dir)
    log_dir = log.folder.create().path
    prediction_log_append(spark, data_dir, log_dir, models_dir)

    log_id = when(
        col("submission_id").isNotNull(), make_log_id(MANUAL, ["submission_id"])
    )
    feedback = {
        FEEDBACK_EVENTS.name: FEEDBACK_EVENTS.read(spark, data_dir),
        SUBMISSION_FEEDBACK.name: SUBMISSION_FEEDBACK.read(spark, data_dir).withColumn(
            "prediction_id", log_id
        ),
    }
    run_concurrently(
        spark,
        [
            partial(merge_clicks, events, log, VersionedOutput(job / name))
            for name, events in feedback.items()
        ],
    )

    def write_live_quality() -> None:
        with VersionedOutput(job / "live_quality").publish() as run:
            (run / "metrics").write_report(
                feedback_model_metrics(spark, data_dir, log_dir)
            )

    run_concurrently(
        spark,
        [
            lambda: usage_dashboard(spark, data_dir, (job / "dashboard").path, log_dir),
            lambda: augmented_training_set(
                spark, data_dir, (job / "training").path, log_dir
            ),
            write_live_quality,
        ],
    )
    submission_ids = (
        SUBMISSIONS.read(spark, data_dir)
        .select("submission_id")
        .distinct()
        .withColumn("id", log_id)
    )
    row_key = coalesce(
        concat(lit("s"), col("submission_id").cast("string")), "id"
    ).alias("row_key")
    rows = log.read().join(submission_ids, "id", "left")
    return rows.select(
        row_key,
        "review_text",
        "predicted_label",
        "user_feedback",
        label_from_feedback().alias("label"),
    )


def all_channel_logging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    models_dir: str | None = None,
    channels: Sequence[str] = tuple(CHANNELS),
) -> DataFrame:
    """Screen submissions, uploads and product URLs concurrently into a shared log, and return its daily row counts.

    Each channel writes its results and rejected rows to its own folder: manual, csv_upload or
    url_scrape. A failed channel can be rerun independently. Refreshes ``dashboard`` at the end.
    """
    if unknown := set(channels) - set(CHANNELS):
        raise InvalidInputError(
            f"unknown channels {sorted(unknown)}; choose from {list(CHANNELS)}"
        )
    job = resolve_job_folder(spark, output_dir)
    log = open_log(job, log_dir)
    channel_tasks = [
        partial(
            screening_job,
            spark,
            data_dir,
            (job / name).path,
            log.folder.path,
            models_dir,
        )
        for name, screening_job in CHANNELS.items()
        if name in channels
    ]
    run_concurrently(
        spark,
        [partial(log.start_from, PREDICTIONS.read(spark, data_dir)), *channel_tasks],
    )
    usage_dashboard(spark, data_dir, (job / "dashboard").path, log.folder.create().path)
    product_count = count_distinct("product_asin").alias("products")
    return daily_log_counts(
        log.as_logged(), ["source", "dataset_used", "model_used"], product_count
    )
