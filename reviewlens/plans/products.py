"""Jobs that screen products from submitted URLs and their fetched review pages.

``store_domains`` lists additional stores whose URLs keep their own domain instead of falling back to the default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, inline, lit

from reviewlens.functions.urls import build_review_page_url
from reviewlens.models.classifiers import Suites
from reviewlens.operators.display import format_scraped_results
from reviewlens.operators.pages import (
    FETCH_ORDER_COLUMNS,
    PAGE_KEY,
    resolve_requests,
    kept_reviews,
    get_latest_fetches,
    plan_requests,
    parse_fetched_pages,
    explode_request_pages,
)
from reviewlens.operators.rejects import OK, get_rejected_rows
from reviewlens.operators.screening import screen, mark_missing_model
from reviewlens.operators.summaries import score_histogram, verdict_aggregates
from reviewlens.session import run_concurrently
from reviewlens.sources.deployed_models import load_screening_models
from reviewlens.sources.prediction_log import URL_SCRAPE, to_log_rows, open_log
from reviewlens.sources.storage import Folder, resolve_job_folder, materialize
from reviewlens.sources.tables import FETCHED_PAGES, SCRAPE_REQUESTS
from reviewlens.sources.versions import VersionedOutput, publish_job_outputs

REVIEW_KEY = ("request_id", "review_no")

# Request statuses that a retry may resolve, and the additional store domains the fetcher supports.
RETRYABLE_STATUSES = ("not_fetched", "network_error", "rate_limited", "bot_check")
FETCHED_STORE_DOMAINS = ("links.example",)


def url_product_codes(
    spark: SparkSession, data_dir: str, store_domains: Sequence[str] = ()
) -> DataFrame:
    """Extract the product code and store domain from each submitted URL."""
    requests = plan_requests(SCRAPE_REQUESTS.read(spark, data_dir), store_domains)
    return requests.select("request_id", "product_code", "store_domain")


def crawl_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_domains: Sequence[str] = (),
) -> DataFrame:
    """Write the review pages to fetch to ``crawl_list``, and requests with no product code to ``without_code``."""
    requests = plan_requests(SCRAPE_REQUESTS.read(spark, data_dir), store_domains)
    has_code = col("product_code").isNotNull()
    page_url = build_review_page_url(
        col("store_domain"), col("product_code"), col("page_number")
    )
    pages = explode_request_pages(requests.filter(has_code)).select(
        *PAGE_KEY, "product_code", page_url.alias("page_url")
    )
    with publish_job_outputs(spark, output_dir) as run:
        (run / "without_code").write_table(
            requests.filter(~has_code).select(*SCRAPE_REQUESTS.columns)
        )
        return (run / "crawl_list").write_table(pages)


def page_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify fetches as usable pages, failures or bot checks, and flag the latest attempt for each page.

    Writes all fetches to ``triage``, and rejected fetches with their reason to ``quarantine``.
    """
    fetches = FETCHED_PAGES.read_spread(spark, data_dir)
    latest = get_latest_fetches(fetches.select(*PAGE_KEY, *FETCH_ORDER_COLUMNS)).select(
        "fetch_id", lit(True).alias("latest")
    )
    classified = (
        parse_fetched_pages(fetches)
        .drop("reviews")
        .join(latest, "fetch_id", "left")
        .fillna(False, ["latest"])
    )
    with publish_job_outputs(spark, output_dir) as run:
        triage = (run / "triage").write_table(classified)
        (run / "quarantine").write_table(get_rejected_rows(triage, OK))
    return triage.select("fetch_id", *PAGE_KEY, "status", "latest")


def page_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the individual reviews from every usable page, and write them to ``reviews``."""
    reviews = parse_fetched_pages(FETCHED_PAGES.read_spread(spark, data_dir)).select(
        "fetch_id", inline("reviews")
    )
    with publish_job_outputs(spark, output_dir) as run:
        return (run / "reviews").write_table(reviews)


def scrape_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each request's pages in order, up to its review limit, and return its final status."""
    review_count = coalesce(array_size("reviews"), lit(0))
    return _follow(spark, data_dir).select(
        "request_id", "status", "pages_visited", review_count.alias("kept_reviews")
    )


def refetch_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_domains: Sequence[str] = FETCHED_STORE_DOMAINS,
) -> DataFrame:
    """List the page to refetch for each retryable request, with its attempt count. Writes ``queue``."""
    attempts = (
        FETCHED_PAGES.read(spark, data_dir)
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("attempts"), F.max("fetched_at").alias("last_fetched_at"))
    )
    page_url = build_review_page_url(
        col("store_domain"), col("product_code"), col("page_number")
    ).alias("page_url")
    queue = (
        _follow(spark, data_dir, store_domains)
        .filter(col("status").isin(*RETRYABLE_STATUSES))
        .withColumnsRenamed({"status": "reason", "pages_visited": "page_number"})
        .join(attempts, list(PAGE_KEY), "left")
        .fillna(0, ["attempts"])
        .select(
            "request_id",
            "reason",
            "page_number",
            "attempts",
            "last_fetched_at",
            "store_domain",
            page_url,
        )
    )
    with publish_job_outputs(spark, output_dir) as run:
        return (run / "queue").write_table(queue)


def scraped_result_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Build the per-review results for each screened product. Writes ``results`` and a CSV ``export``."""
    formatted = format_scraped_results(
        _screen_scraped_reviews(spark, data_dir, models_dir)
    )
    with publish_job_outputs(spark, output_dir) as run:
        results = (run / "results").write_table(formatted)
        _export_results(results, run)
    return results


def request_score_histogram(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute a ten-bin histogram of deception probabilities for each screened product's reviews."""
    return score_histogram(
        _screen_scraped_reviews(spark, data_dir, models_dir),
        ["request_id"],
        "probability",
    )


def product_url_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    models_dir: str | None = None,
    store_domains: Sequence[str] = (),
) -> DataFrame:
    """Screen each requested product by scoring the reviews on its fetched pages.

    Writes the scored ``reviews``, ``product_verdicts``, the ``failed`` requests with their reason and
    a CSV ``export`` in which each request's rows are contiguous. Logs each scored review once.
    """
    job = resolve_job_folder(spark, output_dir)
    suites = load_screening_models(spark, data_dir, models_dir)
    resolved_requests = materialize(
        _with_model_status(_follow(spark, data_dir, store_domains), suites)
    )
    requests = resolved_requests.select("request_id", "product_code", "status")
    with VersionedOutput(job).publish() as run:
        reviews = (run / "reviews").write_table(
            screen(kept_reviews(resolved_requests), suites)
        )
        summaries = reviews.groupBy("request_id").agg(
            *verdict_aggregates(count_type="int")
        )
        log_rows = to_log_rows(
            reviews, URL_SCRAPE, REVIEW_KEY, "requested_at", product="product_code"
        )
        product_verdicts, *_ = run_concurrently(
            spark,
            [
                lambda: (run / "product_verdicts").write_table(
                    requests.join(summaries, "request_id", "left")
                ),
                lambda: (run / "failed").write_table(
                    get_rejected_rows(resolved_requests.drop("reviews"), OK)
                ),
                lambda: _export_results(format_scraped_results(reviews), run),
                lambda: open_log(job, log_dir).append(log_rows),
            ],
        )
    return product_verdicts


def _export_results(results: DataFrame, run: Folder) -> None:
    (run / "export").write_csv(
        results.repartition("request_id").sortWithinPartitions(*REVIEW_KEY)
    )


def _follow(
    spark: SparkSession, data_dir: str, store_domains: Sequence[str] = ()
) -> DataFrame:
    requests = SCRAPE_REQUESTS.read(spark, data_dir)
    fetches = FETCHED_PAGES.read_spread(spark, data_dir)
    return resolve_requests(requests, fetches, store_domains)


def _with_model_status(resolved_requests: DataFrame, suites: Suites) -> DataFrame:
    return resolved_requests.withColumn(
        "status", mark_missing_model(col("status"), suites)
    )


def _screen_scraped_reviews(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    suites = load_screening_models(spark, data_dir, models_dir)
    return screen(
        kept_reviews(_with_model_status(_follow(spark, data_dir), suites)), suites
    )
