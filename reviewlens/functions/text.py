"""Split review text into words, tokens and terms. Null text is treated as empty."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from reviewlens.functions.arrays import bind

WHITE_SPACE = r"\p{IsWhite_Space}"
NOT_WHITE_SPACE = r"\P{IsWhite_Space}"
WORD_PATTERN = NOT_WHITE_SPACE + "+"
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
ASCII_PUNCTUATION = r"\p{Punct}"

HASH_BUCKETS = 512


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or whitespace-only."""
    return ~null_to_empty(text).rlike(NOT_WHITE_SPACE)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def words(text: Column) -> Column:
    """Split on Unicode whitespace, preserving case and punctuation."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Extract lowercased runs of two or more letters, numbers or underscores, in any Unicode script."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(TOKEN_PATTERN), 0)


def normalize_for_tokenization(text: Column) -> Column:
    """Return a string whose ``tokens`` are delimited only by ASCII characters. ASCII text only needs lowercasing."""
    lowered = lower(null_to_empty(text))
    return when(octet_length(lowered) == length(lowered), lowered).otherwise(
        array_join(tokens(text), " ")
    )


def clean_words(text: Column, stop_words: Sequence[str]) -> Column:
    """Return lowercased words after removing ASCII punctuation, stop words and single-character words."""
    without_punctuation = regexp_replace(lower(text), ASCII_PUNCTUATION, " ")
    return F.filter(
        words(without_punctuation),
        lambda word: (length(word) >= 2) & ~word.isin(*stop_words),
    )


def terms(text: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words and return the remaining unigrams followed by their bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, size(unigrams))
        return concat(
            unigrams,
            transform(
                next_tokens, lambda token, i: concat(unigrams[i], lit(" "), token)
            ),
        )

    return bind(
        F.filter(tokens(text), lambda token: ~token.isin(*stop_words)), append_bigrams
    )


def token_buckets(text: Column) -> Column:
    """Return the hash bucket of each token, including stop words."""
    return transform(tokens(text), lambda token: pmod(F.hash(token), lit(HASH_BUCKETS)))
