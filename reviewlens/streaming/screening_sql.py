"""DuckDB SQL equivalents of the screening streams' final results."""

from reviewlens.plans.deployed_sql import SAVED_LINEAR_SCORES
from reviewlens.plans.submissions_sql import SCORED_SUBMISSIONS

STREAM_SUBMISSION_SCORING = f"""
SELECT submission_id, submitted_at, probability, verdict, trust_score FROM ({SCORED_SUBMISSIONS})
"""

STREAM_PRODUCT_VERDICTS = f"""
SELECT dataset, coalesce(product_id, 'P00000') AS product_id, count(*) AS reviews,
       count(*) FILTER (verdict = 'Deceptive') AS deceptive, avg(100 * (1 - probability)) AS avg_trust,
       max(review_date) AS last_review_date,
       if(2 * deceptive >= count(*), 'Suspicious Product', 'Mostly Genuine') AS product_verdict
FROM reviews JOIN ({SAVED_LINEAR_SCORES}) USING (review_id)
GROUP BY 1, 2
"""
