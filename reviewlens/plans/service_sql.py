"""DuckDB SQL for the closed feedback loop."""

from reviewlens.plans.feedback_sql import MERGED_LOG
from reviewlens.plans.submissions_sql import SCORED_SUBMISSIONS

CLOSED_FEEDBACK_LOOP = f"""
WITH standing AS (
    SELECT submission_id, last(feedback ORDER BY given_at, feedback_id) AS feedback
    FROM submission_feedback WHERE feedback IN ('correct', 'incorrect') GROUP BY submission_id
), logged AS (
    SELECT id AS row_key, review_text, predicted_label, user_feedback FROM ({MERGED_LOG})
    UNION ALL
    SELECT 's' || submission_id, review_text[:2000], verdict, feedback
    FROM ({SCORED_SUBMISSIONS}) LEFT JOIN standing USING (submission_id)
)
SELECT *, ((predicted_label = 'Deceptive') = (user_feedback = 'correct'))::INT AS label FROM logged
"""
