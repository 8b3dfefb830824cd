"""DuckDB SQL equivalents of the log streams' final results."""

from reviewlens.plans.submissions_sql import SCORED_SUBMISSIONS
from reviewlens.plans.usage_sql import USAGE_COUNTS

LOG_DATE = "make_timestamp(epoch_us(created_at))::DATE"

STREAM_LOG_APPEND = f"""
SELECT {LOG_DATE} AS log_date, source, count(*) AS predictions, count(*) AS distinct_ids,
       count(*) FILTER (predicted_label = 'Deceptive') AS deceptive, sum(length(review_text))::BIGINT AS text_chars
FROM (
    SELECT created_at, source, predicted_label, review_text FROM predictions
    UNION ALL
    SELECT submitted_at, 'manual', verdict, substring(review_text, 1, 2000) FROM ({SCORED_SUBMISSIONS})
)
GROUP BY log_date, source
"""

STREAM_DAILY_STATISTICS = (
    f"SELECT {LOG_DATE} AS log_date, {USAGE_COUNTS} FROM predictions GROUP BY log_date"
)
