"""Jobs that validate and screen user-uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from reviewlens.errors import InvalidInputError, MissingInputError
from reviewlens.functions.behavior import REVIEW_DEFAULTS
from reviewlens.operators.display import format_results
from reviewlens.operators.rejects import NO_MODEL, OK
from reviewlens.operators.summaries import score_histogram
from reviewlens.operators.uploads import (
    RECORD_KEY,
    export_files,
    parse_uploads,
    read_exported_files,
    get_rejected_uploads,
    screen_uploads,
    summarise_uploads,
    explode_upload_records,
)
from reviewlens.session import run_concurrently
from reviewlens.sources.deployed_models import load_screening_models
from reviewlens.sources.prediction_log import CSV_UPLOAD, to_log_rows, open_log
from reviewlens.sources.storage import resolve_job_folder, materialize
from reviewlens.sources.tables import CSV_UPLOADS
from reviewlens.sources.versions import VersionedOutput, publish_job_outputs

PREVIEW_RECORDS = 5


def upload_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each uploaded file for screening and report any rejection reason.

    Writes the results to ``validation``, and the rejected files with their reasons to ``quarantine``.
    """
    parsed_df = parse_uploads(CSV_UPLOADS.read_spread(spark, data_dir)).withColumn(
        "records", array_size("records")
    )
    with publish_job_outputs(spark, output_dir) as run_dir:
        validation = (run_dir / "validation").write_table(parsed_df)
        (run_dir / "quarantine").write_table(get_rejected_uploads(validation))
    return validation.select(
        "upload_id", "status", array_size("header").alias("header_fields"), "records"
    )


def upload_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise uploaded files with different schemas into one typed review table, written to ``records``."""
    records = explode_upload_records(
        parse_uploads(CSV_UPLOADS.read_spread(spark, data_dir))
    )
    with publish_job_outputs(spark, output_dir) as run_dir:
        return (run_dir / "records").write_table(
            records.select(*RECORD_KEY, *REVIEW_DEFAULTS)
        )


def upload_summary(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Summarise deceptive review counts and trust scores for each screened upload."""
    return summarise_uploads(_screen_all_uploads(spark, data_dir, models_dir))


def upload_score_histogram(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute a ten-bin histogram of deception probabilities for each upload."""
    return score_histogram(
        _screen_all_uploads(spark, data_dir, models_dir), ["upload_id"], "probability"
    )


def upload_result_table(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Format the per-record results of screened uploads for display."""
    return format_results(_screen_all_uploads(spark, data_dir, models_dir), RECORD_KEY)


def bulk_csv_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Screen uploaded files end to end and return the verdict for every record.

    Runs are incremental: uploads already processed in ``output_dir`` are skipped, and those whose model was
    missing are retried. Each run logs its predictions and publishes a version with ``uploads`` (per-file status),
    ``quarantine``, ``records``, ``previews``, ``summaries`` and ``exports`` (one CSV file per upload).
    """
    job_dir = resolve_job_folder(spark, output_dir)
    output = VersionedOutput(job_dir)
    suites = load_screening_models(spark, data_dir, models_dir)
    processed_df = output.read_all("upload_id bigint, status string", "uploads").filter(
        col("status") != NO_MODEL
    )
    pending_df = CSV_UPLOADS.read_spread(spark, data_dir).join(
        processed_df, "upload_id", "left_anti"
    )
    parsed_df = materialize(parse_uploads(pending_df, suites))
    with output.publish() as run_dir:
        records = (run_dir / "records").write_table(screen_uploads(parsed_df, suites))
        previews = records.filter(col("record_no") <= PREVIEW_RECORDS).select(
            *RECORD_KEY, "header", "fields"
        )
        run_concurrently(
            spark,
            [
                lambda: (run_dir / "uploads").write_table(
                    parsed_df.select("upload_id", "file_name", "status")
                ),
                lambda: (run_dir / "quarantine").write_table(
                    get_rejected_uploads(parsed_df)
                ),
                lambda: (run_dir / "previews").write_table(previews),
                lambda: (run_dir / "summaries").write_table(summarise_uploads(records)),
                lambda: export_files(records, run_dir / "exports"),
                lambda: open_log(job_dir, log_dir).append(
                    to_log_rows(records, CSV_UPLOAD, RECORD_KEY, "uploaded_at")
                ),
            ],
        )
    return output.read_all(records.schema, "records").select(
        *RECORD_KEY, "review_text", "verdict", "trust_score", "deceptive_pct"
    )


def screened_upload_download(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    upload_id: int | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Export one upload, or all valid uploads, as CSV files with verdicts, and read the exports back.

    Raises an error with the reason if the requested upload does not exist or cannot be screened.
    """
    suites = load_screening_models(spark, data_dir, models_dir)
    parsed_df = parse_uploads(CSV_UPLOADS.read_spread(spark, data_dir), suites)
    if upload_id is not None:
        parsed_df = parsed_df.filter(col("upload_id") == upload_id)
        if (upload := parsed_df.select("status").first()) is None:
            raise MissingInputError(f"there is no upload {upload_id}")
        if upload.status != OK:
            raise InvalidInputError(
                f"upload {upload_id} was not screened: {upload.status}"
            )
    with publish_job_outputs(spark, output_dir) as run_dir:
        export_files(screen_uploads(parsed_df, suites), run_dir)
    return read_exported_files(run_dir)


def _screen_all_uploads(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    suites = load_screening_models(spark, data_dir, models_dir)
    return screen_uploads(
        parse_uploads(CSV_UPLOADS.read_spread(spark, data_dir), suites), suites
    )
