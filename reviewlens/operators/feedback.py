"""Validate and deduplicate user feedback on predictions, and derive training labels from it."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from reviewlens.functions.behavior import REVIEW_DEFAULTS, column_or_default
from reviewlens.functions.verdicts import CORRECT, DECEPTIVE, INCORRECT
from reviewlens.operators.skew import attach
from reviewlens.operators.split import is_labelled

APPLIED = "applied"
SUPERSEDED = "superseded"

# Placeholder reviewer id and date for training reviews derived from feedback.
FEEDBACK_REVIEWER = "RFEEDBACK"
FEEDBACK_DATE = datetime.date(2024, 1, 1)

# Composite key of an augmented training row (unique within a dataset) and the possible origin values.
AUGMENTED_KEY = ("row_key", "origin")
ORIGIN_BASE = "base"
ORIGIN_FEEDBACK = "feedback"


def click_validation_error() -> Column:
    """Return an event's row-level validation error, or null if it is well-formed."""
    has_id = coalesce(col("prediction_id") != "", lit(False))
    has_valid_value = coalesce(col("feedback").isin(CORRECT, INCORRECT), lit(False))
    return when(~has_id, "no_id").when(~has_valid_value, "bad_value")


def click() -> Column:
    """Build an event struct that sorts by timestamp, then id, so that ``max`` selects the latest click."""
    return struct("given_at", "feedback_id", "feedback")


def get_latest_clicks(events: DataFrame) -> DataFrame:
    """Return the latest valid event and the number of valid ``clicks`` per ``prediction_id``."""
    return (
        events.filter(click_validation_error().isNull())
        .groupBy("prediction_id")
        .agg(F.max(click()).alias("newest"), count("*").alias("clicks"))
        .select(
            "prediction_id",
            "newest.feedback",
            "newest.given_at",
            "newest.feedback_id",
            "clicks",
        )
    )


def audit_clicks(events: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Deduplicate events, adding a ``deliveries`` count and a ``status``: applied, superseded or a rejection reason."""
    deduplicated = events.groupBy(*events.columns).agg(count("*").alias("deliveries"))
    latest_clicks = (
        get_latest_clicks(events)
        .join(
            prediction_log.select(col("id").alias("prediction_id")),
            "prediction_id",
            "left_semi",
        )
        .select("prediction_id", col("feedback_id").alias("winner"))
    )
    status = (
        when(col("winner").isNull(), "unknown_id")
        .when(col("winner") == col("feedback_id"), APPLIED)
        .otherwise(SUPERSEDED)
    )
    joined = attach(
        deduplicated, latest_clicks, ["prediction_id"], row_id="feedback_id"
    )
    return joined.select(
        *deduplicated.columns,
        coalesce(click_validation_error(), status).alias("status"),
    )


def label_from_feedback() -> Column:
    """Derive a label from feedback: the predicted label if confirmed, flipped otherwise, null without feedback."""
    return (
        (col("predicted_label") == DECEPTIVE) == (col("user_feedback") == CORRECT)
    ).cast("int")


def judged(prediction_log: DataFrame) -> DataFrame:
    """Filter to predictions with feedback and add the derived ``label``."""
    return prediction_log.filter(col("user_feedback").isNotNull()).withColumn(
        "label", label_from_feedback()
    )


def cast_to_review_schema(prediction_log: DataFrame) -> DataFrame:
    """Cast prediction log columns to the types of the review schema."""
    return prediction_log.withColumn(
        "verified_purchase", col("verified_purchase").cast("int")
    )


def feedback_to_training_rows(prediction_log: DataFrame) -> DataFrame:
    """Convert predictions with feedback to labelled reviews."""
    return cast_to_review_schema(judged(prediction_log)).select(
        "id",
        "review_text",
        "label",
        column_or_default("rating"),
        column_or_default("verified_purchase"),
        column_or_default("reviewer_review_count"),
        lit(REVIEW_DEFAULTS["product_id"]).alias("product_id"),
    )


def augment_with_feedback(
    reviews: DataFrame, prediction_log: DataFrame, datasets: Sequence[str]
) -> DataFrame:
    """Union each dataset's labelled reviews with all feedback rows, keyed by ``origin`` and ``row_key``.

    The result is always rebuilt from the unchanged base reviews, so reruns never duplicate feedback.
    """
    base_rows = reviews.filter(
        is_labelled() & col("dataset").isin(list(datasets))
    ).select(
        "dataset",
        lit(ORIGIN_BASE).alias("origin"),
        col("review_id").cast("string").alias("row_key"),
        *(name for name in reviews.columns if name not in ("review_id", "dataset")),
    )
    feedback_rows = feedback_to_training_rows(prediction_log).withColumns(
        {
            "origin": lit(ORIGIN_FEEDBACK),
            "reviewer_id": lit(FEEDBACK_REVIEWER),
            "review_date": lit(FEEDBACK_DATE),
            "dataset": explode(lit(list(datasets)).cast("array<string>")),
        }
    )
    return base_rows.unionByName(
        feedback_rows.withColumnRenamed("id", "row_key"), allowMissingColumns=True
    )
