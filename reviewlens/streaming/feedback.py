"""Streaming jobs for user feedback clicks, which may be duplicated, conflicting or late.

The latest click is selected by event time and id, so results are independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from reviewlens.operators.feedback import (
    click,
    click_validation_error,
    get_latest_clicks,
    feedback_to_training_rows,
)
from reviewlens.sources.keyed_table import KeyedTable
from reviewlens.sources.storage import resolve_job_folder, materialize
from reviewlens.sources.tables import FEEDBACK_EVENTS, PREDICTIONS
from reviewlens.streaming.runner import (
    append_to_parquet,
    run_available_now,
    foreach_batch_writer,
    upsert_aggregate,
    read_stream,
    deduplicate_stream,
)

TRAINING_LABELS_SCHEMA = "id string, review_text string, label int, rating int, verified_purchase int, reviewer_review_count int"


def stream_feedback_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest click per prediction into ``latest_feedback`` and route invalid events to ``quarantine``."""
    job_folder = resolve_job_folder(spark, output_dir)
    events_df = read_stream(FEEDBACK_EVENTS, data_dir, job_folder)
    invalid_df = events_df.withColumn("reason", click_validation_error()).filter(
        col("reason").isNotNull()
    )
    latest_df = get_latest_clicks(deduplicate_stream(events_df, "feedback_id"))
    return upsert_aggregate(
        latest_df,
        ["prediction_id"],
        job_folder,
        "latest_feedback",
        append_to_parquet(invalid_df, job_folder, "quarantine"),
    )


def stream_training_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert user-labelled reviews into ``training_labels`` from the prediction and click streams.

    The streams are unioned and aggregated by prediction id. Unlike a stream-stream join, this keeps one
    prediction and one click per id in state, regardless of click count or arrival order. Review text is
    not held in state; it is looked up in the stored predictions for the labels that change.
    """
    job_folder = resolve_job_folder(spark, output_dir)
    prediction_struct = struct("predicted_label", "user_feedback", "created_at")
    predictions_df = read_stream(PREDICTIONS, data_dir, job_folder).select(
        "id", prediction_struct.alias("logged")
    )
    clicks_df = (
        read_stream(FEEDBACK_EVENTS, data_dir, job_folder)
        .filter(click_validation_error().isNull())
        .select(col("prediction_id").alias("id"), click().alias("click"))
    )
    resolved_feedback_df = (
        predictions_df.unionByName(clicks_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("logged").alias("logged"), F.max("click").alias("click"))
        .select(
            "id",
            "logged.created_at",
            coalesce("click.feedback", "logged.user_feedback").alias("user_feedback"),
        )
        .dropna()
    )
    labels_table = KeyedTable(
        job_folder / "training_labels", TRAINING_LABELS_SCHEMA, ["id"]
    )

    def upsert_labels(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        min_micros, max_micros = batch_df.agg(
            unix_micros(F.min("created_at")), unix_micros(F.max("created_at"))
        ).first()
        if min_micros is not None:
            in_time_range = col("created_at").between(
                timestamp_micros(lit(min_micros)), timestamp_micros(lit(max_micros))
            )
            reviews_df = (
                PREDICTIONS.read(batch_df.sparkSession, data_dir)
                .filter(in_time_range)
                .drop("user_feedback")
            )
            labels_table.upsert(
                feedback_to_training_rows(
                    reviews_df.join(batch_df, ["id", "created_at"])
                )
            )

    run_available_now(
        spark,
        foreach_batch_writer(
            resolved_feedback_df, upsert_labels, job_folder, "training_labels"
        ),
    )
    return labels_table.read()
