"""DuckDB SQL for the feedback jobs."""


def build_training_rows_sql(log_sql: str) -> str:
    return f"""
SELECT id, review_text, ((predicted_label = 'Deceptive') = (user_feedback = 'correct'))::INT AS label,
       coalesce(rating, 5) AS rating, coalesce(verified_purchase, false)::INT AS verified_purchase,
       coalesce(reviewer_review_count, 1) AS reviewer_review_count, 'P00000' AS product_id
FROM ({log_sql})
WHERE user_feedback IS NOT NULL
"""


AUDITED_EVENTS = """
SELECT *, coalesce(defect, if(row_number() OVER newest_first = 1, 'applied', 'superseded')) AS status
FROM (
    SELECT *, CASE WHEN coalesce(prediction_id, '') = '' THEN 'no_id'
                   WHEN coalesce(feedback, '') NOT IN ('correct', 'incorrect') THEN 'bad_value'
                   WHEN prediction_id NOT IN (SELECT id FROM predictions) THEN 'unknown_id' END AS defect
    FROM (SELECT *, count(*) AS deliveries FROM feedback_events GROUP BY ALL)
)
WINDOW newest_first AS (PARTITION BY prediction_id, defect ORDER BY given_at DESC, feedback_id DESC)
"""

FEEDBACK_EVENT_AUDIT = f"SELECT feedback_id, deliveries, status FROM ({AUDITED_EVENTS})"

MERGED_LOG = f"""
SELECT predictions.* REPLACE (coalesce(feedback, user_feedback) AS user_feedback), feedback_id,
       coalesce(feedback, user_feedback) IS DISTINCT FROM predictions.user_feedback AS changed
FROM predictions LEFT JOIN ({AUDITED_EVENTS}) ON id = prediction_id AND status = 'applied'
"""

FEEDBACK_MERGE = f"SELECT id, predicted_label, created_at, user_feedback, feedback_id, changed FROM ({MERGED_LOG})"

FEEDBACK_TRAINING_ROWS = build_training_rows_sql("FROM predictions")

AUGMENTED_TRAINING_SET = f"""
SELECT dataset, 'base' AS origin, review_id::VARCHAR AS row_key, * EXCLUDE (review_id, dataset)
FROM reviews WHERE label IN (0, 1)
UNION ALL
SELECT unnest((SELECT list(DISTINCT dataset) FROM reviews)), 'feedback', id, review_text, rating, verified_purchase,
       'RFEEDBACK', product_id, DATE '2024-01-01', reviewer_review_count, label
FROM ({FEEDBACK_TRAINING_ROWS})
"""
