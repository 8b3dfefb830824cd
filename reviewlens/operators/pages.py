"""Process product requests and the pages retrieved by an external fetcher. This module makes no network calls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    flatten,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from reviewlens.functions import text, urls
from reviewlens.functions.behavior import REVIEW_DEFAULTS
from reviewlens.functions.html_text import parse_review_page, parse_star_rating
from reviewlens.operators.rejects import OK

REVIEWS_PER_PAGE = 10
DEFAULT_MAX_REVIEWS = 15
ANONYMOUS = "Anonymous"

HTTP_OK = 200
HTTP_RATE_LIMITED = 503

PAGE_KEY = ("request_id", "page_number")
FETCH_ORDER_COLUMNS = ("fetched_at", "fetch_id")


def plan_requests(
    requests_df: DataFrame, store_domains: Sequence[str] = ()
) -> DataFrame:
    """Add ``product_code``, ``store_domain``, the review limit ``cap`` and the ``last_page`` needed to reach it."""
    max_reviews = coalesce("max_reviews", lit(DEFAULT_MAX_REVIEWS))
    return requests_df.withColumns(
        {
            "product_code": urls.product_code(col("url")),
            "store_domain": urls.store_domain(col("url"), store_domains),
            "cap": max_reviews,
            "last_page": ceil(max_reviews / REVIEWS_PER_PAGE).cast("int"),
        }
    )


def explode_request_pages(planned_df: DataFrame) -> DataFrame:
    """Return one row per request and ``page_number``. Requests without a product code get one row with a null page."""
    page_numbers = when(col("product_code").isNotNull(), sequence(lit(1), "last_page"))
    return planned_df.withColumn("page_number", explode_outer(page_numbers))


def parse_fetched_pages(fetches_df: DataFrame) -> DataFrame:
    """Add ``status`` and a ``reviews`` array. Failed pages have no reviews; ``html`` is retained only for them."""
    http_status = col("http_status")
    status = (
        when(http_status.isNull(), "network_error")
        .when(http_status == HTTP_RATE_LIMITED, "rate_limited")
        .when(http_status != HTTP_OK, "http_error")
        .when(col("content.bot_check"), "bot_check")
        .otherwise(OK)
    )

    def build_review(raw_review: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("review_no"),
            coalesce(raw_review["name"], lit(ANONYMOUS)).alias("reviewer_name"),
            text.null_to_empty(raw_review["title"]).alias("title"),
            raw_review["body"].alias("review_text"),
            coalesce(
                parse_star_rating(raw_review["star_text"]),
                lit(REVIEW_DEFAULTS["rating"]),
            ).alias("rating"),
            raw_review["badge"].cast("int").alias("verified_purchase"),
        )

    valid_reviews = F.filter("content.reviews", lambda _: ~col("content.bot_check"))
    return (
        fetches_df.withColumn(
            "content", parse_review_page(when(http_status == HTTP_OK, col("html")))
        )
        .withColumns(
            {"status": status, "reviews": transform(valid_reviews, build_review)}
        )
        .withColumn("html", when(col("status") != OK, col("html")))
        .drop("content")
    )


def get_latest_fetches(pages_df: DataFrame) -> DataFrame:
    """Return the latest fetch of each page. Partial aggregation reduces any number of retries before the shuffle."""
    non_key_struct = struct(
        *(name for name in pages_df.columns if name not in PAGE_KEY)
    )
    latest_fetch = max_by(non_key_struct, struct(*FETCH_ORDER_COLUMNS)).alias("newest")
    return pages_df.groupBy(*PAGE_KEY).agg(latest_fetch).select(*PAGE_KEY, "newest.*")


def resolve_requests(
    requests_df: DataFrame, fetches_df: DataFrame, store_domains: Sequence[str] = ()
) -> DataFrame:
    """Process each request's pages in order and add its ``status``, ``pages_visited`` and collected ``reviews``.

    A request has at most a few pages, so its window partition and review array stay small.
    """
    planned_df = plan_requests(requests_df, store_domains)
    page_window = Window.partitionBy("request_id").orderBy("page_number")
    review_count = array_size("reviews")
    cap_reached = F.sum(review_count).over(page_window) >= col("cap")
    terminal_status = (
        when(col("product_code").isNull(), "no_code")
        .when(col("status").isNull(), "not_fetched")
        .when(col("status") != OK, col("status"))
        .when((review_count == 0) & (col("page_number") == 1), "no_reviews")
        .when(
            (review_count == 0)
            | cap_reached
            | (col("page_number") == col("last_page")),
            OK,
        )
    )
    prior_terminal_count = count("ending").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_reviews = flatten(
        sort_array(collect_list(struct("page_number", "reviews")))["reviews"]
    )
    return (
        explode_request_pages(planned_df)
        .join(
            get_latest_fetches(parse_fetched_pages(fetches_df).drop("html")),
            list(PAGE_KEY),
            "left",
        )
        .withColumn("ending", terminal_status)
        .withColumn("visited", prior_terminal_count == 0)
        .filter("visited")
        .groupBy(*planned_df.columns)
        .agg(
            F.max("ending").alias("status"),
            count("page_number").cast("int").alias("pages_visited"),
            when(F.max("ending") == OK, F.slice(sorted_reviews, 1, col("cap"))).alias(
                "reviews"
            ),
        )
    )


def kept_reviews(resolved_df: DataFrame) -> DataFrame:
    """Explode ``ok`` requests into one row per review, numbering ``review_no`` consecutively across pages."""
    request_columns = [name for name in resolved_df.columns if name != "reviews"]
    return (
        resolved_df.filter(col("status") == OK)
        .select(*request_columns, posexplode("reviews").alias("position", "review"))
        .select(*request_columns, "position", "review.*")
        .withColumn("review_no", col("position") + 1)
        .withColumn(
            "reviewer_review_count", lit(REVIEW_DEFAULTS["reviewer_review_count"])
        )
        .drop("position")
    )
