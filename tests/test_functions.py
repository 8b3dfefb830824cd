"""Tests for column expressions on hand-picked values."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lower

from reviewlens.functions import text, times, urls, verdicts
from reviewlens.functions.arrays import value_counts
from reviewlens.functions.behavior import behaviors
from reviewlens.models.features import char_grams
from reviewlens.sources.small_tables import create_local_dataframe
from reviewlens.sources.tables import REVIEWS
from tests.support import odd_rows, plain_models
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values, value_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {value_type}"
        )
        return df.select(column_fn(col("value"))).toArrow()[0].to_pylist()

    return apply_to_values


def test_words_tokens_and_terms_match_reference(apply):
    texts = odd_rows.EDGE_CASE_TEXTS
    stop_words = odd_rows.STOP_WORDS
    assert apply(text.words, texts) == list(map(plain_models.words, texts))
    assert apply(text.tokens, texts) == list(map(plain_models.tokens, texts))
    assert apply(text.is_blank, texts) == [
        not plain_models.words(value) for value in texts
    ]
    for stop_list in (stop_words, []):
        expected = [plain_models.terms(value, stop_list) for value in texts]
        assert apply(lambda value: text.terms(value, stop_list), texts) == expected


def test_char_ngrams_stay_within_padded_words(apply):
    rows, ngrams = char_grams(
        pa.array(
            apply(lambda value: text.words(lower(value)), odd_rows.EDGE_CASE_TEXTS)
        )
    )
    expected = [
        (row, ngram)
        for row, value in enumerate(odd_rows.EDGE_CASE_TEXTS)
        for ngram in plain_models.char_ngrams(value)
    ]
    assert sorted(zip(rows, ngrams.to_pylist())) == sorted(expected)


def test_value_counts(apply):
    assert apply(value_counts, [[3, 1, 3, 3], [], None], "array<int>") == [
        [{"value": 1, "count": 1}, {"value": 3, "count": 3}],
        [],
        None,
    ]


def test_behavior_features_are_computed_independently_per_review(spark, odd_dir):
    actual_df = REVIEWS.read(spark, odd_dir).select(
        "review_id", *behaviors(col("review_text"))
    )
    expected = [
        {"review_id": row["review_id"]}
        | {name: float(value) for name, value in plain_models.behaviors(row).items()}
        for row in odd_rows.reviews()
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_deceptive_threshold_is_inclusive(apply):
    assert apply(verdicts.verdict, [0.55, 0.5499, None], "double") == [
        "Deceptive",
        "Genuine",
        None,
    ]


def test_trust_scores_round_half_up_and_map_to_bands(apply):
    assert apply(verdicts.trust_score, [0.1875, 0.0, 1.0], "double") == [
        81.3,
        100.0,
        0.0,
    ]
    bands = apply(verdicts.trust_band, [70.0, 69.9, 40.0, 39.9, None], "double")
    assert bands == ["High Trust", "Moderate", "Moderate", "Low Trust", None]


def test_invalid_probabilities_are_clamped(apply):
    assert apply(
        verdicts.clamp_probability, [float("nan"), None, -0.1, 1.2, 0.4], "double"
    ) == [0, 0, 0, 1, 0.4]


def test_star_and_verified_mark_formatting(apply):
    assert apply(verdicts.stars, [2, 0, -1], "int") == ["⭐⭐", "", ""]
    assert apply(verdicts.verified_mark, [1, 2, 0, None], "int") == ["✓", "✓", "—", "—"]


def test_calendar_values_are_in_utc(apply):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999, tzinfo=UTC),
    ]
    assert apply(times.utc_minute_text, timestamps, "timestamp") == [
        "2024-03-10 02:30",
        "1969-12-31 23:59",
    ]
    assert apply(times.utc_week_start, timestamps, "timestamp") == [
        date(2024, 3, 4),
        date(1969, 12, 29),
    ]


def test_store_domain_accepts_custom_pattern_and_default(apply):
    def extract_domain(url):
        return urls.store_domain(
            url, pattern=r"market\.[a-z.]{2,6}", default="market.test"
        )

    input_urls = ["https://MARKET.n.test/dp/x", "https://shop.test", None]
    assert apply(extract_domain, input_urls) == [
        "market.n.test",
        "market.test",
        "market.test",
    ]
