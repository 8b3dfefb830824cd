"""Tests for tokenization and per-batch term counting. All texts are synthetic."""

from collections import Counter

from pyspark.sql.functions import col

from reviewlens.functions import text
from reviewlens.models.features import split_tokens
from reviewlens.models.sparse import unflatten
from reviewlens.operators.feature_fitting import count_terms
from reviewlens.sources.small_tables import create_local_dataframe

STOP_WORDS = ["the", "très"]
TEXTS = [
    None,
    "",
    "a",
    "ok",
    "The soup, THE soup: a 5_star soup x2!",
    "é très BON, très bon \N{EM DASH} café\N{NO-BREAK SPACE}noir 日 日本語 ½² good\N{GRINNING FACE}food",
    "İİ ΟΔΟΣ cafe\N{COMBINING ACUTE ACCENT}s",
    "o\N{KELVIN SIGN} then",
    " ".join(f"ab{chr(code)}cd" for code in range(128)),
    "the the",
]


def reviews(spark, copies):
    return create_local_dataframe(
        spark,
        [("shop", review_text) for review_text in TEXTS * copies],
        "dataset string, review_text string",
    )


def test_split_tokens_matches_spark_tokenization(spark):
    text_col = col("review_text")
    normalized, tokens = (
        reviews(spark, 1)
        .select(text.normalize_for_tokenization(text_col), text.tokens(text_col))
        .toArrow()
        .columns
    )
    assert (
        unflatten(*split_tokens(normalized.combine_chunks()), len(TEXTS)).to_pylist()
        == tokens.to_pylist()
    )
    for row_index in range(len(TEXTS)):
        assert (
            split_tokens(normalized.combine_chunks().slice(row_index, 1))[1].to_pylist()
            == tokens[row_index].as_py()
        )


def test_count_terms_emits_one_row_per_term_per_batch(spark):
    train_df = reviews(spark, 50).coalesce(1)
    terms = (
        train_df.select(text.terms(col("review_text"), STOP_WORDS))
        .toArrow()[0]
        .to_pylist()
    )
    doc_freqs, term_freqs = (
        Counter(term for doc_terms in terms for term in collection_type(doc_terms))
        for collection_type in (set, list)
    )
    expected = [
        ("shop", term, doc_freqs[term], term_freqs[term]) for term in sorted(term_freqs)
    ]
    assert sorted(map(tuple, count_terms(train_df, STOP_WORDS).collect())) == expected
