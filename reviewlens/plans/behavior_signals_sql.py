"""DuckDB SQL reference implementation of the behavioural feature jobs."""

from reviewlens.plans.corpus_sql import TRAIN_REVIEWS

WORD_PATTERN = r"[^\t-\r\x{85}\p{Z}]+"
DISTINCT_SUBMISSIONS = "SELECT DISTINCT submission_id AS review_id, * FROM submissions"

SAVED_SCALERS = """
SELECT dataset, unnest(behavior_names) AS behavior, unnest(behavior_means) AS mean, unnest(behavior_scales) AS scale
FROM saved_models
"""


def build_behaviors_sql(reviews: str) -> str:
    return f"""
SELECT review_id,
       coalesce(verified_purchase, 0)::DOUBLE AS verified_purchase,
       coalesce(rating, 5)::DOUBLE AS rating,
       abs(coalesce(rating, 5)::DOUBLE - 3) AS rating_extremity,
       length(text)::DOUBLE AS review_length_chars,
       len(words)::DOUBLE AS review_length_words,
       coalesce(list_avg([length(word) FOR word IN words]), 0) AS avg_word_length,
       len(regexp_extract_all(text, '[A-Z]')) / greatest(len(regexp_extract_all(text, '[A-Za-z]')), 1) AS capital_ratio,
       len(regexp_extract_all(text, '!'))::DOUBLE AS exclamation_count,
       len(regexp_extract_all(text, '[?]'))::DOUBLE AS question_count,
       coalesce(reviewer_review_count, 1)::DOUBLE AS reviewer_review_count
FROM (SELECT *, coalesce(review_text, '') AS text, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM ({reviews}))
"""


def build_behavior_values_sql(reviews: str) -> str:
    return f"""
SELECT review_id, dataset, behavior, value
FROM (UNPIVOT ({build_behaviors_sql(reviews)}) ON COLUMNS(* EXCLUDE review_id) INTO NAME behavior VALUE value)
JOIN (SELECT review_id, dataset FROM ({reviews})) USING (review_id)
"""


BEHAVIOR_FEATURES = build_behaviors_sql("FROM reviews")

UNICODE_TEXT_SIGNALS = rf"""
SELECT submission_id,
       length(text)::INT AS characters,
       len(pieces)::INT AS words,
       coalesce(list_avg([length(piece) FOR piece IN pieces]), 0) AS avg_word_length,
       len(regexp_extract_all(text, '\pL'))::INT AS letters,
       len(regexp_extract_all(text, '\p{{Lu}}'))::INT AS capitals,
       capitals / greatest(letters, 1) AS caps_ratio,
       len(regexp_extract_all(text, '!'))::INT AS exclamations,
       len(regexp_extract_all(text, '[?]'))::INT AS questions
FROM (
    SELECT submission_id, coalesce(review_text, '') AS text, regexp_extract_all(text, '{WORD_PATTERN}') AS pieces
    FROM ({DISTINCT_SUBMISSIONS})
)
"""

SCALER_STATISTICS = f"""
SELECT dataset, behavior, count(*) AS train_reviews,
       if(count(DISTINCT value) = 1, min(value), avg(value)) AS mean,
       if(count(DISTINCT value) = 1, 1, stddev_pop(value)) AS scale
FROM ({build_behavior_values_sql(TRAIN_REVIEWS)})
GROUP BY dataset, behavior
"""

SCALED_BEHAVIOR_FEATURES = f"""
SELECT review_id AS submission_id, behavior, value AS raw_value,
       (value - mean) / scale AS scaled, greatest(scaled, 0) AS non_negative
FROM ({build_behavior_values_sql(DISTINCT_SUBMISSIONS)}) JOIN ({SAVED_SCALERS}) USING (dataset, behavior)
"""

PRODUCT_RATING_DEVIATION = """
SELECT review_id,
       if(product_id IS NULL, NULL, count(rating) OVER product) AS product_ratings,
       if(product_id IS NULL, NULL, avg(rating) OVER product) AS product_mean,
       rating - product_mean AS deviation
FROM reviews
WINDOW product AS (PARTITION BY dataset, product_id)
"""
