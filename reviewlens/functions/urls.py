"""Extract product codes and store domains from user-supplied URLs, and build review page URLs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

# Patterns that precede the ten-character product code in a URL, in priority order.
PRODUCT_CODE_PREFIXES = ("/dp/", "/product/", "[?&]asin=")
PRODUCT_CODE_PATTERN = "[A-Z0-9]{10}"

# The store's regional domain pattern, the fallback domain and the review page URL template.
STORE_DOMAIN_PATTERN = r"shop\.[a-z.]{2,6}"
DEFAULT_STORE_DOMAIN = "shop.test"
REVIEW_PAGE_URL = "https://www.%s/product-reviews/%s/?pageNumber=%d&sortBy=recent&reviewerType=all_reviews"


def product_code(url: Column) -> Column:
    """Return the uppercased product code after the first matching prefix, or null if none matches."""
    return upper(
        coalesce(
            *(
                _extract_first_match(url, f"{prefix}({PRODUCT_CODE_PATTERN})")
                for prefix in PRODUCT_CODE_PREFIXES
            )
        )
    )


def store_domain(
    url: Column,
    extra_domains: Sequence[str] = (),
    pattern: str = STORE_DOMAIN_PATTERN,
    default: str = DEFAULT_STORE_DOMAIN,
) -> Column:
    """Extract the domain, ignoring case: try ``extra_domains`` in order, then ``pattern``, else use ``default``."""
    matches = (
        _extract_first_match(url, f"({domain})")
        for domain in (*map(re.escape, extra_domains), pattern)
    )
    return lower(coalesce(*matches, lit(default)))


def build_review_page_url(domain: Column, code: Column, page_number: Column) -> Column:
    return format_string(REVIEW_PAGE_URL, domain, code, page_number)


def _extract_first_match(url: Column, pattern: str) -> Column:
    return get(regexp_extract_all(url, lit("(?i)" + pattern), 1), 0)
