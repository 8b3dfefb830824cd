"""Features derived from review metadata and writing style, and default values for missing fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from reviewlens.functions.text import WHITE_SPACE, WORD_PATTERN, null_to_empty

# Fill values for null review columns.
REVIEW_DEFAULTS = {
    "review_text": "",
    "rating": 5,
    "verified_purchase": 0,
    "reviewer_review_count": 1,
    "product_id": "P00000",
}

# The ten behavioural features, in model input order.
BEHAVIOR_FEATURES = (
    "verified_purchase",
    "rating",
    "rating_extremity",
    "review_length_chars",
    "review_length_words",
    "avg_word_length",
    "capital_ratio",
    "exclamation_count",
    "question_count",
    "reviewer_review_count",
)

NEUTRAL_RATING = 3.0


def column_or_default(name: str) -> Column:
    """Return the named review column with nulls replaced by its default value."""
    return coalesce(col(name), lit(REVIEW_DEFAULTS[name])).alias(name)


def behaviors(text: Column) -> list[Column]:
    """Compute the ten behavioural features from ``text`` and the row's metadata, as named double columns."""
    counts = _CharacterCounts(text)
    uppercase_count = counts.count_unusual("[A-Z]")
    features = {
        "verified_purchase": column_or_default("verified_purchase"),
        "rating": column_or_default("rating"),
        "rating_extremity": F.abs(column_or_default("rating") - NEUTRAL_RATING),
        "review_length_chars": counts.characters,
        "review_length_words": counts.words,
        "avg_word_length": counts.avg_word_length,
        "capital_ratio": _safe_ratio(
            uppercase_count, uppercase_count + counts.ascii_lower_case
        ),
        "exclamation_count": _count_occurrences(counts.unusual, "!"),
        "question_count": _count_occurrences(counts.unusual, "?"),
        "reviewer_review_count": column_or_default("reviewer_review_count"),
    }
    return [features[name].cast("double").alias(name) for name in BEHAVIOR_FEATURES]


def extract_style_features(text: Column) -> list[Column]:
    """Compute the style features shown with a verdict. Unlike the model features, they cover all Unicode scripts."""
    counts = _CharacterCounts(text)
    letter_count = counts.ascii_lower_case + counts.count_unusual(r"\p{L}")
    uppercase_count = counts.count_unusual(r"\p{Lu}")
    return [
        counts.characters.alias("characters"),
        counts.words.alias("words"),
        counts.avg_word_length.alias("avg_word_length"),
        letter_count.alias("letters"),
        uppercase_count.alias("capitals"),
        _safe_ratio(uppercase_count, letter_count).alias("caps_ratio"),
        _count_occurrences(counts.unusual, "!").alias("exclamations"),
        _count_occurrences(counts.unusual, "?").alias("questions"),
    ]


class _CharacterCounts:
    """Character count expressions for a text column.

    Reviews consist mostly of plain spaces and a-z. These are removed in one pass, so the other
    counts only have to scan the short remainder, ``unusual``.
    """

    def __init__(self, text: Column):
        text = null_to_empty(text)
        self.characters = length(text)
        self.unusual = regexp_replace(text, "[a-z ]+", "")
        non_space_count = self.characters - _count_occurrences(text, " ")
        other_whitespace_count = self.count_unusual(WHITE_SPACE)
        split_word_count = size(array_remove(split(text, " "), ""))
        self.ascii_lower_case = non_space_count - length(self.unusual)
        self.words = when(other_whitespace_count == 0, split_word_count).otherwise(
            regexp_count(text, lit(WORD_PATTERN))
        )
        self.avg_word_length = _safe_ratio(
            non_space_count - other_whitespace_count, self.words
        )

    def count_unusual(self, character_class: str) -> Column:
        return length(self.unusual) - length(
            regexp_replace(self.unusual, character_class + "+", "")
        )


def _count_occurrences(text: Column, ascii_character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(ascii_character)))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))
