"""DuckDB SQL for submission screening."""

from reviewlens.plans.behavior_signals_sql import DISTINCT_SUBMISSIONS, WORD_PATTERN
from reviewlens.plans.deployed_sql import build_selected_model_scores_sql

NON_BLANK_SUBMISSIONS = (
    f"{DISTINCT_SUBMISSIONS} WHERE regexp_matches(review_text, '{WORD_PATTERN}')"
)

SCORED_SUBMISSIONS = f"""
SELECT *, if(probability >= threshold, 'Deceptive', 'Genuine') AS verdict,
       floor(100 * (1 - probability) * 10 + 0.5) / 10 AS trust_score
FROM ({build_selected_model_scores_sql(NON_BLANK_SUBMISSIONS)})
WHERE probability IS NOT NULL
"""

SUBMISSION_SCREENING = f"""
SELECT submission_id,
       CASE WHEN probability IS NOT NULL THEN 'scored' WHEN written THEN 'no_model' ELSE 'blank' END AS status,
       probability, verdict, trust_score, floor(100 * probability * 100 + 0.5) / 100 AS deceptive_pct,
       CASE WHEN trust_score >= 70 THEN 'High Trust' WHEN trust_score >= 40 THEN 'Moderate'
            WHEN trust_score < 40 THEN 'Low Trust' END AS trust_band
FROM (SELECT DISTINCT submission_id, regexp_matches(review_text, '{WORD_PATTERN}') AS written FROM submissions)
LEFT JOIN ({SCORED_SUBMISSIONS}) USING (submission_id)
"""
