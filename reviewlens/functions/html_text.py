"""Extract reviews from raw HTML pages.

Finding where an element ends requires tracking tag nesting, which no built-in function does, so
this step runs in a Python UDF. The parser accepts any input: unclosed elements end with their
parent or the page, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_extract
from pyspark.sql.pandas.types import from_arrow_type

from reviewlens.functions.text import WHITE_SPACE

# Review fields in the store's markup, keyed by (tag, data-hook) or by span class.
DATA_HOOK_FIELDS = {
    ("div", "review"): "review",
    ("span", "review-body"): "body",
    ("i", "review-star-rating"): "stars",
    ("i", "cmps-review-star-rating"): "foreign_stars",
    ("span", "avp-badge"): "badge",
    ("a", "review-title"): "title_link",
    ("span", "review-title"): "title",
}
SPAN_CLASSES = {"a-icon-alt": "star_text", "a-profile-name": "name"}
CONTAINERS = {"review", "stars", "foreign_stars"}

# Phrases in the visible text that identify a bot-check page.
BOT_CHECK_PHRASES = ("captcha", "enter the characters you see below")

# HTML void elements, and the characters with the Unicode White_Space property.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SPACES = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<hidden>script|style)(?=[\s/>]){ATTRIBUTES_PATTERN}.*?(?:</(?P=hidden)(?=[\s/>])[^>]*+>?|\Z)
            | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES_PATTERN})>
            | /?[a-z].*
            | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")
SELF_CLOSING_SUFFIXES = ('"/', "'/", " /")
STAR_RATING_PATTERN = rf"\A([0-9]+)(?:\.[0-9]*)?(?:{WHITE_SPACE}|\z)"

REVIEW_TYPE = pa.struct(
    {
        "name": pa.string(),
        "title": pa.string(),
        "body": pa.string(),
        "star_text": pa.string(),
        "badge": pa.bool_(),
    }
)
PAGE_TYPE = pa.struct({"bot_check": pa.bool_(), "reviews": pa.list_(REVIEW_TYPE)})


def parse_review_page(html: Column) -> Column:
    """Parse a page into a struct with a bot-check flag and the raw fields of each review that has a body."""

    @arrow_udf(from_arrow_type(PAGE_TYPE))
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_PageParser(page.as_py() or "").content() for page in pages], PAGE_TYPE
        )

    # Prevent the optimizer from duplicating the UDF call in filters, which would parse each page again.
    return parse_pages.asNondeterministic()(html)


def parse_star_rating(star_text: Column) -> Column:
    """Parse the integer part of a rating such as ``4.5 of 5 stars``. Return null if there is no leading number."""
    return regexp_extract(star_text, STAR_RATING_PATTERN, 1).try_cast("int")


@dataclass
class _Element:
    """An HTML element of a review, with its range of text nodes and the first descendant matching each field."""

    start: int
    end: int | None = None
    first: dict = field(default_factory=dict)


class _PageParser:
    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.reviews: list[_Element] = []
        self.open: list[tuple[str, _Element | None]] = []
        self.open_tags: Counter = Counter()
        self.containers: list[_Element] = []
        position = 0
        for match in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
        self._add_text(html[position:])

    def content(self) -> dict:
        visible_text = " ".join(self.pieces).lower()
        reviews = (self._review(element.first) for element in self.reviews)
        return {
            "bot_check": any(phrase in visible_text for phrase in BOT_CHECK_PHRASES),
            "reviews": [review for review in reviews if review["body"]],
        }

    def _review(self, fields: dict[str, _Element]) -> dict:
        stars = fields.get("stars") or fields.get("foreign_stars")
        return {
            "name": self._text(fields.get("name"), separator=""),
            "title": self._text(fields.get("title_link") or fields.get("title")),
            "body": self._text(fields.get("body")),
            "star_text": self._text(stars and stars.first.get("star_text")),
            "badge": "badge" in fields,
        }

    def _text(self, element: _Element | None, separator: str = " ") -> str | None:
        return (
            separator.join(self.pieces[element.start : element.end])
            if element
            else None
        )

    def _add_text(self, raw_text: str) -> None:
        if "&" in raw_text:
            raw_text = unescape(
                OVERLONG_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
        if text := raw_text.strip(SPACES):
            self.pieces.append(text)

    def _open(self, tag: str, attributes: str) -> None:
        field_names = _match_review_fields(tag, attributes)
        self.open.append(
            (tag, self._start_element(field_names) if field_names else None)
        )
        self.open_tags[tag] += 1
        if (
            tag in VOID_TAGS
            or attributes == "/"
            or attributes.endswith(SELF_CLOSING_SUFFIXES)
        ):
            self._close(tag)

    def _start_element(self, field_names: list[str]) -> _Element:
        element = _Element(len(self.pieces))
        for field_name in field_names:
            for container in reversed(self.containers):
                if container.first.setdefault(field_name, element) is not element:
                    break
        if not CONTAINERS.isdisjoint(field_names):
            self.containers.append(element)
        if "review" in field_names:
            self.reviews.append(element)
        return element

    def _close(self, tag: str) -> None:
        while self.open_tags[tag]:
            innermost_tag, element = self.open.pop()
            self.open_tags[innermost_tag] -= 1
            if element:
                element.end = len(self.pieces)
                if self.containers and self.containers[-1] is element:
                    self.containers.pop()
            if innermost_tag == tag:
                return


def _match_review_fields(tag: str, attributes: str) -> list[str]:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in reversed(ATTRIBUTE_PATTERN.findall(attributes))
    }
    classes = attrs.get("class", "").split() if tag == "span" else ()
    field_names = [
        DATA_HOOK_FIELDS.get((tag, attrs.get("data-hook"))),
        *map(SPAN_CLASSES.get, classes),
    ]
    return [field_name for field_name in field_names if field_name]
