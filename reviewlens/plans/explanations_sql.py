"""DuckDB SQL for the explanation jobs that do not use random perturbations."""

from reviewlens.plans.behavior_signals_sql import (
    DISTINCT_SUBMISSIONS,
    UNICODE_TEXT_SIGNALS,
)
from reviewlens.plans.submissions_sql import SUBMISSION_SCREENING
from reviewlens.plans.text_features_sql import build_term_weights_sql

TOP_CONTRIBUTING_WORDS = f"""
WITH contributions AS (
    SELECT submission_id, term,
           weight * CASE WHEN model_key = 'logistic_regression' THEN abs(coefficient)
                         WHEN model_key = 'hybrid_rf' AND dataset IN (SELECT dataset FROM saved_trees) THEN importance
                    END AS contribution
    FROM ({build_term_weights_sql(DISTINCT_SUBMISSIONS, "FROM saved_terms")})
    JOIN saved_terms USING (dataset, term)
    JOIN saved_models USING (dataset)
    JOIN ({DISTINCT_SUBMISSIONS}) USING (review_id, dataset)
)
SELECT submission_id, row_number() OVER (PARTITION BY submission_id ORDER BY contribution DESC, term)::INT AS rank,
       term, contribution
FROM contributions
WHERE contribution > 0
QUALIFY rank <= 12
"""

EXPLAINED_VERDICTS = f"""
WITH terms AS (
    SELECT submission_id, list(term ORDER BY rank) AS terms, list(contribution ORDER BY rank) AS amounts
    FROM ({TOP_CONTRIBUTING_WORDS}) GROUP BY submission_id
), details AS (
    SELECT submission_id, 'scored' AS status, coalesce(terms, []) AS top_terms, coalesce(amounts, []) AS contributions,
           exclamations, questions, caps_ratio, avg_word_length
    FROM ({UNICODE_TEXT_SIGNALS}) LEFT JOIN terms USING (submission_id)
)
SELECT * EXCLUDE (deceptive_pct) FROM ({SUBMISSION_SCREENING}) LEFT JOIN details USING (submission_id, status)
"""
