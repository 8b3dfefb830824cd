"""Streaming jobs that screen submissions, reviews, uploads and pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from reviewlens.functions.behavior import column_or_default
from reviewlens.models.classifiers import LOGISTIC_REGRESSION
from reviewlens.operators.pages import (
    FETCH_ORDER_COLUMNS,
    PAGE_KEY,
    parse_fetched_pages,
)
from reviewlens.operators.rejects import OK, SCORED, get_rejected_rows
from reviewlens.operators.scoring import score_with_verdicts
from reviewlens.operators.screening import screen_submissions
from reviewlens.operators.summaries import verdict_aggregates
from reviewlens.operators.uploads import (
    parse_uploads,
    get_rejected_uploads,
    screen_uploads,
    summarise_uploads,
)
from reviewlens.session import run_concurrently
from reviewlens.sources.deployed_models import (
    load_deployed_models,
    load_screening_models,
)
from reviewlens.sources.keyed_table import KeyedTable
from reviewlens.sources.storage import Folder, resolve_job_folder, materialize
from reviewlens.sources.tables import CSV_UPLOADS, FETCHED_PAGES, REVIEWS, SUBMISSIONS
from reviewlens.sources.versions import VersionedOutput
from reviewlens.streaming.runner import (
    append_to_parquet,
    run_available_now,
    foreach_batch_writer,
    upsert_aggregate,
    publish_batches,
    read_stream,
    deduplicate_stream,
)

UPLOAD_STATUS_SCHEMA = (
    "upload_id bigint, status string, reviews int, deceptive int, avg_trust double"
)


def stream_submission_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming submissions and score each with its requested model and threshold.

    Appends to ``results``, partitioned by status: ``status=scored`` for verdicts, otherwise the rejection reason.
    """
    job_folder = resolve_job_folder(spark, output_dir)
    submissions_df = deduplicate_stream(
        read_stream(SUBMISSIONS, data_dir, job_folder), "submission_id"
    )
    screened_df = screen_submissions(
        submissions_df, load_screening_models(spark, data_dir, models_dir)
    )
    run_available_now(
        spark,
        append_to_parquet(screened_df, job_folder, "results", partition_by=["status"]),
    )
    scored_df = (
        (job_folder / "results")
        .read_table(screened_df.schema)
        .filter(col("status") == SCORED)
    )
    return scored_df.select(
        "submission_id", "submitted_at", "probability", "verdict", "trust_score"
    )


def stream_product_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming reviews with the linear model and upsert each product's verdict into ``product_verdicts``."""
    job_folder = resolve_job_folder(spark, output_dir)
    model_suites = load_deployed_models(spark, data_dir, with_forests=False)
    products_df = (
        score_with_verdicts(
            read_stream(REVIEWS, data_dir, job_folder),
            model_suites,
            LOGISTIC_REGRESSION,
        )
        .groupBy("dataset", column_or_default("product_id"))
        .agg(*verdict_aggregates(), F.max("review_date").alias("last_review_date"))
        .select(
            "dataset",
            "product_id",
            "reviews",
            "deceptive",
            "avg_trust",
            "last_review_date",
            "product_verdict",
        )
    )
    return upsert_aggregate(
        products_df, ["dataset", "product_id"], job_folder, "product_verdicts"
    )


def stream_upload_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Screen incoming CSV files and return the status of all uploads.

    Each micro-batch adds one version to ``uploads``, with its ``statuses``, scored ``records`` and ``quarantine``.
    """
    job_folder = resolve_job_folder(spark, output_dir)
    model_suites = load_screening_models(spark, data_dir, models_dir)

    def screen_batch(uploads_df: DataFrame, version_folder: Folder) -> None:
        parsed_df = materialize(parse_uploads(uploads_df, model_suites))
        records_df, _ = run_concurrently(
            spark,
            [
                lambda: (version_folder / "records").write_table(
                    screen_uploads(parsed_df, model_suites)
                ),
                lambda: (version_folder / "quarantine").write_table(
                    get_rejected_uploads(parsed_df)
                ),
            ],
        )
        statuses_df = parsed_df.select("upload_id", "file_name", "status")
        (version_folder / "statuses").write_table(
            statuses_df.join(summarise_uploads(records_df), "upload_id", "left")
        )

    run_available_now(
        spark,
        publish_batches(
            read_stream(CSV_UPLOADS, data_dir, job_folder),
            screen_batch,
            job_folder,
            "uploads",
        ),
    )
    return VersionedOutput(job_folder / "uploads").read_all(
        UPLOAD_STATUS_SCHEMA, "statuses"
    )


def stream_page_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming pages, keeping the latest fetch of each, and return their scraped reviews.

    ``pages`` stores one row per page with all its reviews, so an upsert replaces them together. Failed
    fetches and bot checks are also written to ``quarantine``.
    """
    job_folder = resolve_job_folder(spark, output_dir)
    fetches_df = parse_fetched_pages(read_stream(FETCHED_PAGES, data_dir, job_folder))
    pages_table = KeyedTable(
        job_folder / "pages",
        fetches_df.drop("html").schema,
        PAGE_KEY,
        newest_by=FETCH_ORDER_COLUMNS,
    )
    quarantine_table = KeyedTable(
        job_folder / "quarantine",
        get_rejected_rows(fetches_df.drop("reviews"), OK).schema,
        ["fetch_id"],
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        run_concurrently(
            spark,
            [
                lambda: pages_table.upsert(batch_df),
                lambda: quarantine_table.upsert(get_rejected_rows(batch_df, OK)),
            ],
        )

    run_available_now(
        spark, foreach_batch_writer(fetches_df, upsert_batch, job_folder, "pages")
    )
    reviews_df = pages_table.read().select(*PAGE_KEY, "fetch_id", inline("reviews"))
    return reviews_df.select(
        *PAGE_KEY, "review_no", "fetch_id", "review_text", "rating", "verified_purchase"
    )
