"""Tests for product scrape requests and page parsing, using the standard library's HTML parser as a reference."""

import random

from reviewlens.plans.products import (
    crawl_list,
    page_reviews,
    page_triage,
    product_url_screening,
    refetch_queue,
    request_score_histogram,
    scrape_outcomes,
    scraped_result_table,
)
from reviewlens.plans.products_sql import URL_PRODUCT_CODES
from reviewlens.sources.prediction_log import PredictionLog
from reviewlens.sources.storage import Folder
from reviewlens.streaming.screening import stream_page_reviews
from tests.support import odd_rows
from tests.support.plain_intake import (
    simulate_pagination,
    get_latest_fetches,
    parse_page,
)
from tests.support.plain_models import ReferenceScorer, displayed, histogram, summary
from tests.support.tables import (
    FIRST_VERSION,
    assert_same_rows,
    read_csv_rows,
    group,
    select_columns,
    read_rows,
    collect_rows,
    run_duckdb_query,
    read_parquet_rows,
    write_tables,
)


def parse_fetched_reviews(fetches):
    return [fetch | review for fetch in fetches for review in parse_page(fetch)[1]]


def expected_scrape_results(data_dir):
    product_codes = {
        row["request_id"]: row["product_code"]
        for row in run_duckdb_query(data_dir, URL_PRODUCT_CODES)
    }
    latest_fetches = get_latest_fetches(read_rows(data_dir, "fetched_pages"))
    for request in read_rows(data_dir, "scrape_requests"):
        code = product_codes[request["request_id"]]
        status, pages_visited, reviews = simulate_pagination(
            request, code, latest_fetches
        )
        yield request | {
            "product_code": code,
            "status": status,
            "pages_visited": pages_visited,
            "kept": reviews,
        }


def expected_screening_results(data_dir):
    scorer = ReferenceScorer(data_dir)
    for request in expected_scrape_results(data_dir):
        if request["status"] == "ok" and not scorer.has(request):
            request |= {"status": "no_model", "kept": []}
        yield request | {
            "kept": [scorer.screen(request, review) for review in request["kept"]]
        }


def write_pages_table(folder, html_pages):
    template = odd_rows.fetched_pages()[0]
    pages = [
        template | {"fetch_id": fetch_id, "html": html}
        for fetch_id, html in enumerate(html_pages)
    ]
    return write_tables(folder, fetched_pages=pages)


def test_requests_without_product_code_are_quarantined(spark, odd_dir, out):
    crawl_list(spark, odd_dir, out)
    assert sorted(
        row["request_id"]
        for row in read_parquet_rows(out / FIRST_VERSION / "without_code")
    ) == [12, 13, 14, 15]


def test_page_triage_classifies_fetches_and_quarantines_failures(spark, data_dir, out):
    fetches = read_rows(data_dir, "fetched_pages")
    latest_ids = {fetch["fetch_id"] for fetch in get_latest_fetches(fetches).values()}
    expected = [
        fetch
        | {"status": parse_page(fetch)[0], "latest": fetch["fetch_id"] in latest_ids}
        for fetch in fetches
    ]
    result = page_triage(spark, data_dir, out)
    assert_same_rows(collect_rows(result), select_columns(expected, *result.columns))
    reasons = {
        row["fetch_id"]: row["reason"]
        for row in read_parquet_rows(out / FIRST_VERSION / "quarantine")
    }
    assert reasons == {
        row["fetch_id"]: row["status"] for row in expected if row["status"] != "ok"
    }


def test_page_reviews_match_reference_parser(spark, data_dir):
    result = page_reviews(spark, data_dir)
    assert_same_rows(
        collect_rows(result),
        select_columns(
            parse_fetched_reviews(read_rows(data_dir, "fetched_pages")), *result.columns
        ),
    )


def test_extracts_review_fields_from_edge_case_page(spark, tmp_path):
    first, *others = sorted(
        page_reviews(
            spark, write_pages_table(tmp_path, [odd_rows.EDGE_CASE_PAGE])
        ).collect()
    )
    assert tuple(first) == (0, 1, "AnnB.", "first", "one & two three four 5 < 6", 4, 1)
    assert [(row.rating, row.verified_purchase) for row in others] == [
        (5, 0),
        (5, 0),
        (5, 0),
        (0, 0),
        (5, 1),
        (5, 1),
    ]


def test_fuzzed_html_parsing_matches_reference_parser(spark, tmp_path):
    # Synthetic pages with deliberately malformed HTML.
    rng = random.Random(3)
    fragments = [
        *['<div data-hook="review">', "<span data-hook=review-body>"] * 3,
        *[
            "<div>",
            "</div>",
            "<span>",
            "</span>",
            "</i>",
            "</a>",
            "<br>",
            "<span/>",
            "<!-- c -->",
            " a ",
            "b",
            "&lt;",
        ],
        *[
            "<i data-hook='review-star-rating'>",
            '<span class="a-icon-alt">',
            "3.5 ",
            '<a data-hook="review-title">',
        ],
        *[
            '<span class="a-profile-name">',
            '<span data-hook="avp-badge">',
            "<script></div>x</script>",
        ],
    ]
    data_dir = write_pages_table(
        tmp_path, ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    )
    result = page_reviews(spark, data_dir)
    assert_same_rows(
        collect_rows(result),
        select_columns(
            parse_fetched_reviews(read_rows(data_dir, "fetched_pages")), *result.columns
        ),
    )


def test_truncated_or_pathological_html_does_not_fail_job(spark, tmp_path):
    # Synthetic pages with deliberately malformed HTML.
    page = odd_rows.EDGE_CASE_PAGE
    malformed = [
        '<div data-hook="review">' * 20_000,
        "<a x='" * 20_000,
        "<!--" * 20_000,
        "<![if]><?&#99999999999;",
    ]
    malformed.append("&#" + "9" * 5000 + ";")
    data_dir = write_pages_table(
        tmp_path, [page[:length] for length in range(len(page))] + malformed
    )
    assert not any(
        "data-hook" in row.review_text
        for row in page_reviews(spark, data_dir).collect()
    )


def test_scrape_outcomes_match_reference(spark, data_dir):
    expected = [
        request | {"kept_reviews": len(request["kept"])}
        for request in expected_scrape_results(data_dir)
    ]
    result = scrape_outcomes(spark, data_dir)
    assert_same_rows(collect_rows(result), select_columns(expected, *result.columns))


def test_refetch_queue_lists_pending_page_for_each_stalled_request(spark, data_dir):
    fetches = group(read_rows(data_dir, "fetched_pages"), "request_id", "page_number")
    domains = {
        row["request_id"]: row["store_domain"]
        for row in run_duckdb_query(data_dir, URL_PRODUCT_CODES)
    }
    queue = {
        row["request_id"]: row for row in collect_rows(refetch_queue(spark, data_dir))
    }
    for request in expected_scrape_results(data_dir):
        if request["status"] in (
            "not_fetched",
            "network_error",
            "rate_limited",
            "bot_check",
        ):
            request_id, page = request["request_id"], request["pages_visited"]
            fetch_times = [
                fetch["fetched_at"] for fetch in fetches.get((request_id, page), [])
            ]
            domain = (
                "links.example"
                if "links.example" in request["url"].lower()
                else domains[request_id]
            )
            *values, url = queue.pop(request_id).values()
            assert values == [
                request_id,
                request["status"],
                page,
                len(fetch_times),
                max(fetch_times, default=None),
                domain,
            ]
            assert url.startswith(
                f"https://www.{domain}/product-reviews/{request['product_code']}/?pageNumber={page}&"
            )
    assert not queue


def test_crawl_list_preserves_configured_store_domains(spark, tmp_path):
    urls = [
        "https://Other.Example/dp/AAAAAAAAAA",
        "https://other-example/dp/AAAAAAAAAA",
    ]
    requests = [
        odd_rows.scrape_requests()[0] | {"request_id": index, "url": url}
        for index, url in enumerate(urls)
    ]
    pages_df = crawl_list(
        spark,
        write_tables(tmp_path, scrape_requests=requests),
        store_domains=["other.EXAMPLE"],
    )
    hosts = [
        row.page_url.split("/")[2] for row in pages_df.orderBy("request_id").collect()
    ]
    assert hosts == ["www.other.example", "www.shop.test"]


def test_scraped_result_table_and_csv_export_match_reference(spark, data_dir, out):
    expected = [
        displayed(review)
        | {
            "request_id": request["request_id"],
            "review_no": review_no,
            "reviewer": review["reviewer_name"],
            "heading": review["title"] or f"Review {review_no}",
        }
        for request in expected_screening_results(data_dir)
        for review_no, review in enumerate(request["kept"], start=1)
    ]
    result = scraped_result_table(spark, data_dir, out)
    assert_same_rows(collect_rows(result), select_columns(expected, *result.columns))
    exported = read_csv_rows(out / FIRST_VERSION / "export")
    assert list(exported[0]) == result.columns
    assert_same_rows(
        select_columns(exported, "stars", "preview"),
        select_columns(expected, "stars", "preview"),
    )


def test_request_score_histogram_matches_reference(spark, data_dir):
    reviews = [
        request | review
        for request in expected_screening_results(data_dir)
        for review in request["kept"]
    ]
    assert_same_rows(
        collect_rows(request_score_histogram(spark, data_dir)),
        histogram(reviews, "request_id"),
    )


def test_product_verdicts_are_exported_and_logged_once(spark, data_dir, out):
    product_url_screening(spark, data_dir, out)
    result = product_url_screening(spark, data_dir, out)

    requests = list(expected_screening_results(data_dir))
    exported = group(read_csv_rows(out / FIRST_VERSION / "export"), "request_id")
    for request in requests:
        request |= dict.fromkeys(result.columns[3:])
        if request["kept"]:
            request |= summary(request["kept"])
            request["product_verdict"] = (
                "Suspicious Product"
                if request["pct_deceptive"] >= 50
                else "Mostly Genuine"
            )
        assert select_columns(
            exported.get(str(request["request_id"]), []), "verdict"
        ) == select_columns(request["kept"], "verdict")
    assert_same_rows(collect_rows(result), select_columns(requests, *result.columns))
    assert len(read_parquet_rows(out / FIRST_VERSION / "failed")) == sum(
        request["status"] != "ok" for request in requests
    )

    logged = collect_rows(PredictionLog(Folder(spark, str(out / "log"))).read())
    expected = [
        {
            "source": "url_scrape",
            "product_asin": request["product_code"],
            "predicted_label": review["verdict"],
        }
        for request in requests
        for review in request["kept"]
    ]
    assert_same_rows(select_columns(logged, *expected[0]), expected)


def test_stream_keeps_reviews_from_latest_fetch_per_page(spark, data_dir):
    expected = parse_fetched_reviews(
        get_latest_fetches(read_rows(data_dir, "fetched_pages")).values()
    )
    result = stream_page_reviews(spark, data_dir)
    assert_same_rows(collect_rows(result), select_columns(expected, *result.columns))
