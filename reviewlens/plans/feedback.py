"""Jobs that merge user feedback into the prediction log and convert it to training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewlens.operators.feedback import (
    APPLIED,
    SUPERSEDED,
    audit_clicks,
    augment_with_feedback,
    feedback_to_training_rows,
)
from reviewlens.operators.rejects import get_rejected_rows
from reviewlens.sources.prediction_log import PredictionLog, open_log, read_predictions
from reviewlens.sources.storage import Folder, resolve_job_folder
from reviewlens.sources.tables import (
    FEEDBACK_EVENTS,
    PREDICTIONS,
    REVIEWS,
    list_dataset_names,
)
from reviewlens.sources.versions import VersionedOutput, publish_job_outputs


def feedback_event_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Classify each feedback event as applied, superseded or rejected. Writes ``audit`` and ``quarantine``."""
    with publish_job_outputs(spark, output_dir) as run:
        audit = _write_audit(
            FEEDBACK_EVENTS.read(spark, data_dir),
            read_predictions(spark, data_dir, log_dir),
            run,
        )
    return audit.select("feedback_id", "deliveries", "status")


def feedback_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Merge feedback events into the stored log, keeping the latest valid event for each prediction.

    The log is first backfilled with missing rows from ``predictions``. Events can be merged in any
    order and across any number of runs. Each run also writes ``audit`` and ``quarantine``.
    """
    job = resolve_job_folder(spark, output_dir)
    log = open_log(job, log_dir).start_from(PREDICTIONS.read(spark, data_dir))
    merge_clicks(FEEDBACK_EVENTS.read(spark, data_dir), log, VersionedOutput(job))
    return log.read().select(
        "id", "predicted_label", "created_at", "user_feedback", "feedback_id", "changed"
    )


def feedback_training_rows(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Convert predictions that users confirmed or corrected into labelled training rows."""
    return feedback_to_training_rows(read_predictions(spark, data_dir, log_dir))


def augmented_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Augment each dataset with the feedback-labelled reviews. Writes ``training_sets``, partitioned by dataset."""
    reviews = REVIEWS.read(spark, data_dir)
    augmented = augment_with_feedback(
        reviews, read_predictions(spark, data_dir, log_dir), list_dataset_names(reviews)
    )
    with publish_job_outputs(spark, output_dir) as run:
        return (run / "training_sets").write_table(augmented, partition_by=["dataset"])


def merge_clicks(
    events: DataFrame, log: PredictionLog, audits: VersionedOutput
) -> None:
    """Validate events against the log, publish the audit and apply the latest valid event for each prediction."""
    with audits.publish() as run:
        log.apply_feedback(
            _write_audit(events, log.as_logged(), run).filter(col("status") == APPLIED)
        )


def _write_audit(events: DataFrame, log: DataFrame, run: Folder) -> DataFrame:
    audit = (run / "audit").write_table(audit_clicks(events, log))
    (run / "quarantine").write_table(get_rejected_rows(audit, APPLIED, SUPERSEDED))
    return audit
