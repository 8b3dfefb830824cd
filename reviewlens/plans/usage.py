"""Usage analytics jobs over the prediction log.

Each job reads the prediction log in ``log_dir`` if provided, otherwise the ``predictions`` table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, substring, when

from reviewlens.functions import verdicts
from reviewlens.functions.times import utc_minute_text
from reviewlens.operators.metrics import threshold_column
from reviewlens.operators.summaries import (
    get_latest_predictions,
    score_histogram,
    usage_aggregates,
    verdict_aggregates,
)
from reviewlens.session import run_concurrently
from reviewlens.sources.prediction_log import read_predictions
from reviewlens.sources.storage import Folder, materialize
from reviewlens.sources.versions import publish_job_outputs

RECENT_PREDICTIONS_LIMIT = 100
PREVIEW_LENGTH = 80

# Log columns shown in the recent predictions list.
RECENT_COLUMNS = (
    "id",
    "review_text",
    "predicted_label",
    "confidence_score",
    "trust_score",
    "model_used",
    "source",
    "user_feedback",
    "created_at",
)


def usage_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Refresh the dashboard: the ``overview`` counts, the ``recent`` predictions and their score ``histogram``.

    All three are computed from the same snapshot of the log's files and are published together.
    """
    predictions = read_predictions(spark, data_dir, log_dir)
    recent_df = _get_recent_predictions(predictions)
    with publish_job_outputs(spark, output_dir) as run_dir:
        overview, *_ = run_concurrently(
            spark,
            [
                lambda: (run_dir / "overview").write_report(
                    predictions.agg(*usage_aggregates())
                ),
                lambda: (run_dir / "histogram").write_report(
                    score_histogram(recent_df, [], "confidence_score")
                ),
                lambda: _export_recent(recent_df, run_dir),
            ],
        )
    return overview


def recent_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Return the latest 100 predictions for display, and export them to ``recent`` as CSV."""
    recent_df = _get_recent_predictions(read_predictions(spark, data_dir, log_dir))
    with publish_job_outputs(spark, output_dir) as run_dir:
        _export_recent(recent_df, run_dir)
    return recent_df.select(
        "rank",
        *RECENT_COLUMNS,
        verdicts.with_ellipsis(substring("review_text", 1, PREVIEW_LENGTH)).alias(
            "preview"
        ),
        utc_minute_text(col("created_at")).alias("created_minute"),
    )


def logged_product_verdicts(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Aggregate logged predictions across all requests into one verdict per product."""
    return (
        read_predictions(spark, data_dir, log_dir)
        .filter(col("product_asin").isNotNull())
        .withColumnRenamed("predicted_label", "verdict")
        .withColumn("probability", verdicts.clamp_probability(col("confidence_score")))
        .groupBy("product_asin")
        .agg(*verdict_aggregates())
    )


def probability_histogram(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compute a ten-bin histogram of logged deception probabilities per dataset and model."""
    predictions = read_predictions(spark, data_dir, log_dir)
    return score_histogram(
        predictions, ["dataset_used", "model_used"], "confidence_score"
    )


def verdict_trust_breakdown(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Count logged predictions by source, predicted label and trust band, with each group's share of its source."""
    return (
        read_predictions(spark, data_dir, log_dir)
        .groupBy(
            "source",
            "predicted_label",
            verdicts.trust_band(col("trust_score")).alias("trust_band"),
        )
        .agg(count("*").alias("predictions"))
        .withColumn(
            "share",
            col("predictions")
            / F.sum("predictions").over(Window.partitionBy("source")),
        )
    )


def threshold_what_if(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Count the logged verdicts that would change at each user-selectable threshold."""

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    was_flagged = col("predicted_label") == verdicts.DECEPTIVE
    is_flagged = col("confidence_score") >= col("threshold")
    return (
        read_predictions(spark, data_dir, log_dir)
        .groupBy("model_used", "predicted_label", "confidence_score")
        .count()
        .withColumn(
            "threshold",
            explode(array(*map(threshold_column, verdicts.USER_THRESHOLDS))),
        )
        .groupBy("model_used", "threshold")
        .agg(
            F.sum("count").alias("predictions"),
            sum_counts_if(is_flagged).alias("flagged"),
            sum_counts_if(is_flagged & ~was_flagged).alias("newly_flagged"),
            sum_counts_if(~is_flagged & was_flagged).alias("newly_cleared"),
        )
    )


def _get_recent_predictions(predictions: DataFrame) -> DataFrame:
    return materialize(
        get_latest_predictions(
            predictions.select(*RECENT_COLUMNS), RECENT_PREDICTIONS_LIMIT
        )
    )


def _export_recent(recent_df: DataFrame, run_dir: Folder) -> None:
    (run_dir / "recent").write_csv(
        recent_df.coalesce(1).sortWithinPartitions("rank").drop("rank")
    )
