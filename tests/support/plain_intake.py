"""Reference parsers for uploads and scraped pages, built on the standard library's CSV and HTML parsers."""

import csv
import io
import math
import re
from html.parser import HTMLParser

from tests.support.plain_models import strip, words

LONE_CR_PLACEHOLDER = "\N{SYMBOL FOR CARRIAGE RETURN}"


def parse_upload(content):
    """Parse a CSV upload and return its status, header and records."""
    text = re.sub(
        "\r(?!\n)",
        LONE_CR_PLACEHOLDER,
        (content or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"),
    )
    csv.field_size_limit(1 << 30)
    *rows, last_row = [
        row for row in csv.reader(io.StringIO(text + "\nEND", newline="")) if row
    ]
    rows = [[field.replace(LONE_CR_PLACEHOLDER, "\r") for field in row] for row in rows]
    if last_row != ["END"] or not rows or any(len(row) > len(rows[0]) for row in rows):
        return "unreadable", None, None
    header, *records = rows
    return (
        (
            "missing_column"
            if "review_text" not in header
            else "ok" if records else "empty"
        ),
        header,
        records,
    )


def parse_upload_reviews(upload):
    status, header, records = parse_upload(upload["content"])
    for record_no, record in enumerate(records if status == "ok" else [], start=1):
        fields = dict(reversed(list(zip(header, record + [""] * len(header)))))
        yield {
            "upload_id": upload["upload_id"],
            "record_no": record_no,
            "review_text": fields["review_text"],
            "rating": parse_int(fields.get("rating", ""), 5),
            "verified_purchase": parse_int(fields.get("verified_purchase", ""), 0),
            "reviewer_review_count": parse_int(
                fields.get("reviewer_review_count", ""), 1
            ),
            "product_id": fields.get("product_id") or "P00000",
        }


def parse_int(value, default):
    return (
        int(value.partition(".")[0])
        if re.fullmatch(r"-?[0-9]{1,9}(\.[0-9]+)?", value.strip(" "))
        else default
    )


class HtmlNode:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.children = []

    def pieces(self):
        for child in self.children:
            if isinstance(child, str):
                yield from filter(None, [strip(child)])
            elif child.tag not in ("script", "style"):
                yield from child.pieces()

    def find_all(self, tag, hook=None, css_class=None):
        for child in self.children:
            if isinstance(child, HtmlNode):
                matches_hook = hook and child.attributes.get("data-hook") == hook
                if child.tag == tag and (
                    matches_hook
                    or css_class in (child.attributes.get("class") or "").split()
                ):
                    yield child
                yield from child.find_all(tag, hook, css_class)

    def find(self, tag, hook=None, css_class=None):
        return next(self.find_all(tag, hook, css_class), None)


class HtmlTreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [HtmlNode("page", [])]

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(node := HtmlNode(tag, attrs))
        if tag not in ("br", "img", "meta", "input", "hr", "link"):
            self.path.append(node)

    def handle_endtag(self, tag):
        if depths := [depth for depth, node in enumerate(self.path) if node.tag == tag]:
            del self.path[depths[-1] :]
        else:
            self.handle_comment(tag)

    def handle_comment(self, data):
        self.path[-1].children.append(HtmlNode("comment", []))

    def handle_data(self, data):
        children = self.path[-1].children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def extract_text(node, separator=" ", default=""):
    return separator.join(node.pieces()) if node else default


def parse_page(fetch):
    """Parse a fetched page and return its status and reviews."""
    if fetch["http_status"] != 200:
        return {None: "network_error", 503: "rate_limited"}.get(
            fetch["http_status"], "http_error"
        ), []
    builder = HtmlTreeBuilder()
    builder.feed(fetch["html"] or "")
    builder.close()
    page = builder.path[0]
    if re.search(
        "captcha|enter the characters you see below", extract_text(page).lower()
    ):
        return "bot_check", []
    review_divs = [
        div
        for div in page.find_all("div", "review")
        if extract_text(div.find("span", "review-body"))
    ]
    return "ok", [
        {"review_no": review_no, **parse_review(div)}
        for review_no, div in enumerate(review_divs, start=1)
    ]


def parse_review(div):
    icon = div.find("i", "review-star-rating") or div.find(
        "i", "cmps-review-star-rating"
    )
    rating_text, *_ = words(
        extract_text(icon and icon.find("span", css_class="a-icon-alt"))
    ) or [""]
    return {
        "reviewer_name": extract_text(
            div.find("span", css_class="a-profile-name"), "", "Anonymous"
        ),
        "title": extract_text(
            div.find("a", "review-title") or div.find("span", "review-title")
        ),
        "review_text": extract_text(div.find("span", "review-body")),
        "rating": (
            int(float(rating_text))
            if re.fullmatch(r"[0-9]+\.?[0-9]*", rating_text)
            else 5
        ),
        "verified_purchase": int(div.find("span", "avp-badge") is not None),
    }


def get_latest_fetches(fetches):
    sorted_fetches = sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    )
    return {
        (fetch["request_id"], fetch["page_number"]): fetch for fetch in sorted_fetches
    }


def simulate_pagination(request, product_code, latest_fetches):
    """Return a scrape request's final status, number of pages visited and collected reviews."""
    if product_code is None:
        return "no_code", 0, []
    max_reviews = request["max_reviews"] or 15
    collected_reviews = []
    for page_number in range(1, math.ceil(max_reviews / 10) + 1):
        fetch = latest_fetches.get((request["request_id"], page_number))
        status, page_reviews = parse_page(fetch) if fetch else ("not_fetched", [])
        if status != "ok":
            return status, page_number, []
        collected_reviews += page_reviews
        if not page_reviews or len(collected_reviews) >= max_reviews:
            break
    return (
        "ok" if collected_reviews else "no_reviews",
        page_number,
        collected_reviews[:max_reviews],
    )
