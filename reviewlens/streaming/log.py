"""Streaming jobs that maintain the prediction log and its daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewlens.functions.times import utc_date
from reviewlens.operators.screening import screen_submissions
from reviewlens.operators.summaries import daily_log_counts, usage_aggregates
from reviewlens.sources.deployed_models import load_screening_models
from reviewlens.sources.prediction_log import open_log, submissions_to_log_rows
from reviewlens.sources.storage import resolve_job_folder
from reviewlens.sources.tables import PREDICTIONS, SUBMISSIONS
from reviewlens.streaming.runner import (
    run_available_now,
    foreach_batch_writer,
    upsert_aggregate,
    read_stream,
)


def stream_log_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Log each scored submission exactly once and return counts for the whole log by day and source.

    The log is first backfilled with missing rows from ``predictions``. Appends skip existing ids,
    so duplicate deliveries and replayed batches need no streaming state.
    """
    job_folder = resolve_job_folder(spark, output_dir)
    log = open_log(job_folder, log_dir).start_from(PREDICTIONS.read(spark, data_dir))
    suites = load_screening_models(spark, data_dir, models_dir)

    def append_batch(batch_df: DataFrame) -> None:
        log.append(
            submissions_to_log_rows(screen_submissions(batch_df.distinct(), suites))
        )

    run_available_now(
        spark,
        foreach_batch_writer(
            read_stream(SUBMISSIONS, data_dir, job_folder),
            append_batch,
            job_folder,
            "log",
        ),
    )
    return daily_log_counts(log.as_logged(), ["source"])


def stream_daily_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the dashboard's counts per UTC day into ``daily_statistics`` as predictions are logged."""
    job_folder = resolve_job_folder(spark, output_dir)
    log_date = utc_date(col("created_at")).alias("log_date")
    daily_stats_df = (
        read_stream(PREDICTIONS, data_dir, job_folder)
        .groupBy(log_date)
        .agg(*usage_aggregates())
    )
    return upsert_aggregate(
        daily_stats_df, ["log_date"], job_folder, "daily_statistics"
    )
