"""DuckDB SQL equivalents of the usage analytics jobs."""

USAGE_COUNTS = """
count(*) AS total, count(*) FILTER (predicted_label = 'Deceptive') AS deceptive, total - deceptive AS genuine,
floor(1000 * deceptive / greatest(total, 1) + 0.5) / 10 AS pct_deceptive, count(user_feedback) AS with_feedback
"""

USAGE_DASHBOARD = f"SELECT {USAGE_COUNTS} FROM predictions"

RECENT_PREDICTIONS = """
SELECT row_number() OVER (ORDER BY created_at DESC, id)::INT AS rank, id, review_text, predicted_label,
       confidence_score, trust_score, model_used, source, user_feedback, created_at,
       substring(review_text, 1, 80) || '…' AS preview,
       strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%d %H:%M') AS created_minute
FROM predictions
QUALIFY rank <= 100
"""

LOGGED_PRODUCT_VERDICTS = """
SELECT product_asin, count(*) AS reviews, count(*) FILTER (predicted_label = 'Deceptive') AS deceptive,
       count(*) - deceptive AS genuine, 100 * deceptive / count(*) AS pct_deceptive,
       avg(100 * (1 - least(greatest(confidence_score, 0), 1))) AS avg_trust,
       if(2 * deceptive >= count(*), 'Suspicious Product', 'Mostly Genuine') AS product_verdict
FROM predictions
WHERE product_asin IS NOT NULL
GROUP BY product_asin
"""

PROBABILITY_HISTOGRAM = """
SELECT dataset_used, model_used, bin_start, count(*) FILTER (inside) AS predictions, avg(inside::INT) AS share
FROM (
    SELECT *, (percent >= bin_start OR bin_start = 0) AND (percent < bin_start + 10 OR bin_start = 90) AS inside
    FROM (SELECT *, 100 * confidence_score AS percent, unnest(range(0, 100, 10))::INT AS bin_start FROM predictions)
)
GROUP BY dataset_used, model_used, bin_start
"""

VERDICT_TRUST_BREAKDOWN = """
SELECT source, predicted_label,
       CASE WHEN trust_score >= 70 THEN 'High Trust' WHEN trust_score >= 40 THEN 'Moderate' ELSE 'Low Trust' END
           AS trust_band,
       count(*) AS predictions, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM predictions
GROUP BY source, predicted_label, trust_band
"""

THRESHOLD_WHAT_IF = """
SELECT model_used, threshold, count(*) AS predictions,
       count(*) FILTER (confidence_score >= threshold) AS flagged,
       count(*) FILTER (confidence_score >= threshold AND predicted_label = 'Genuine') AS newly_flagged,
       count(*) FILTER (confidence_score < threshold AND predicted_label = 'Deceptive') AS newly_cleared
FROM (SELECT *, (unnest(range(30, 81, 5)) * 0.01)::DECIMAL(3, 2) AS threshold FROM predictions)
GROUP BY model_used, threshold
"""
