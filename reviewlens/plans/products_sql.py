"""DuckDB SQL for the product URL jobs."""

URL_PRODUCT_CODES = r"""
SELECT request_id,
       upper(coalesce(
           nullif(regexp_extract(lowered, '/dp/([a-z0-9]{10})', 1), ''),
           nullif(regexp_extract(lowered, '/product/([a-z0-9]{10})', 1), ''),
           nullif(regexp_extract(lowered, '[?&]asin=([a-z0-9]{10})', 1), '')
       )) AS product_code,
       coalesce(nullif(regexp_extract(lowered, 'shop\.[a-z.]{2,6}'), ''), 'shop.test') AS store_domain
FROM (SELECT request_id, lower(regexp_replace(url, '[^[:ascii:]]', ' ', 'g')) AS lowered FROM scrape_requests)
"""

CRAWL_LIST = f"""
SELECT request_id, page_number, product_code,
       'https://www.' || store_domain || '/product-reviews/' || product_code || '/?pageNumber=' || page_number
           || '&sortBy=recent&reviewerType=all_reviews' AS page_url
FROM (
    SELECT *, unnest(generate_series(1, (coalesce(max_reviews, 15) + 9) // 10))::INT AS page_number
    FROM scrape_requests JOIN ({URL_PRODUCT_CODES}) USING (request_id)
    WHERE product_code IS NOT NULL
)
"""
