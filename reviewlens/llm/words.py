"""Whitespace tokenization. Throughout this package, words are delimited by ASCII whitespace only."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")
