"""DuckDB SQL equivalents of the text feature jobs."""

from reviewlens.functions.behavior import BEHAVIOR_FEATURES
from reviewlens.plans.behavior_signals_sql import (
    SCALER_STATISTICS,
    WORD_PATTERN,
    build_behavior_values_sql,
)
from reviewlens.plans.corpus_sql import TRAIN_REVIEWS

# DuckDB's lower() does not implement the Unicode final sigma rule.
LOWER_CASE_TEXT = r"lower(regexp_replace(review_text, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def build_term_counts_sql(reviews_sql: str) -> str:
    return rf"""
WITH tokens AS (
    SELECT review_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT review_id, regexp_extract_all({LOWER_CASE_TEXT}, '[\pL\pN_]{{2,}}') AS found FROM ({reviews_sql}))
), kept AS (
    SELECT review_id, token, token || ' ' || lead(token) OVER (PARTITION BY review_id ORDER BY place) AS pair
    FROM tokens WHERE token NOT IN (SELECT word FROM stop_words)
)
SELECT review_id, token AS term, 1 AS ngram_size, count(*)::INT AS occurrences FROM kept GROUP BY ALL
UNION ALL
SELECT review_id, pair, 2, count(*)::INT FROM kept WHERE pair IS NOT NULL GROUP BY ALL
"""


def build_vocabulary_sql(term_counts_sql: str, vocab_size: int) -> str:
    return f"""
WITH train AS (SELECT review_id, dataset, count(*) OVER (PARTITION BY dataset) AS documents FROM ({TRAIN_REVIEWS}))
SELECT dataset, term, count(*) AS doc_count, sum(occurrences)::BIGINT AS total_count,
       ln((1 + documents) / (1 + doc_count)) + 1 AS idf
FROM ({term_counts_sql}) JOIN train USING (review_id)
GROUP BY dataset, term, documents
HAVING doc_count BETWEEN 2 AND 0.95 * documents
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY total_count DESC, term) <= {vocab_size}
"""


def build_term_weights_sql(reviews_sql: str, vocabulary_sql: str) -> str:
    """Build the query for L2-normalised TF-IDF weights.

    Squares are summed in sorted order so that identical texts get bitwise-identical weights.
    """
    return f"""
SELECT review_id, term, dataset,
       raw / sqrt(list_sum(list_sort(list(raw * raw) OVER (PARTITION BY review_id, dataset)))) AS weight
FROM (
    SELECT review_id, term, dataset, (1 + ln(occurrences)) * idf AS raw
    FROM ({build_term_counts_sql(reviews_sql)})
    JOIN (SELECT review_id, dataset FROM ({reviews_sql})) USING (review_id)
    JOIN ({vocabulary_sql}) USING (dataset, term)
)
"""


CLEAN_REVIEW_TEXT = f"""
WITH words AS (
    SELECT review_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT review_id,
               regexp_extract_all(regexp_replace({LOWER_CASE_TEXT}, '[[:punct:]]', ' ', 'g'), '{WORD_PATTERN}') AS found
        FROM reviews
    )
)
SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY place), '') AS clean_text, count(word)::INT AS kept_words
FROM reviews LEFT JOIN (FROM words ANTI JOIN stop_words USING (word) WHERE length(word) >= 2) USING (review_id)
GROUP BY review_id
"""

REVIEW_TERM_COUNTS = build_term_counts_sql("FROM reviews")

REVIEW_GRAM_COUNTS = f"""
WITH words AS (
    SELECT review_id, ' ' || unnest(regexp_extract_all({LOWER_CASE_TEXT}, '{WORD_PATTERN}')) || ' ' AS word FROM reviews
), sized AS (
    SELECT *, unnest([2, 3, 4]) AS size FROM words
), placed AS (
    SELECT *, unnest(range(1, length(word) - size + 2)) AS start FROM sized
)
SELECT review_id, substring(word, start, size) AS term, count(*) AS occurrences FROM placed GROUP BY ALL
"""

WORD_VOCABULARY = f"""
SELECT dataset, term, (row_number() OVER (PARTITION BY dataset ORDER BY term) - 1)::INT AS term_index,
       doc_count, total_count, idf
FROM ({build_vocabulary_sql(REVIEW_TERM_COUNTS, 5000)})
"""

CHAR_NGRAM_VOCABULARY = f"""
SELECT dataset, term AS gram, doc_count, total_count, idf FROM ({build_vocabulary_sql(REVIEW_GRAM_COUNTS, 2500)})
"""

TFIDF_WEIGHTS = build_term_weights_sql("FROM reviews", WORD_VOCABULARY)

HYBRID_FEATURE_MATRIX = f"""
WITH vocabulary AS ({WORD_VOCABULARY})
SELECT review_id, term_index AS feature_index, weight AS feature_value
FROM ({build_term_weights_sql("FROM reviews", "FROM vocabulary")}) JOIN vocabulary USING (dataset, term)
UNION ALL
SELECT review_id, (coalesce(terms, 0) + list_position({list(BEHAVIOR_FEATURES)}, behavior) - 1)::INT, (value - mean) / scale
FROM ({build_behavior_values_sql("FROM reviews")})
JOIN ({SCALER_STATISTICS}) USING (dataset, behavior)
LEFT JOIN (SELECT dataset, count(*) AS terms FROM vocabulary GROUP BY dataset) USING (dataset)
"""
