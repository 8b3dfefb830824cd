"""DuckDB SQL equivalents of the feedback streams' final results."""

from reviewlens.plans.feedback_sql import MERGED_LOG, build_training_rows_sql

STREAM_FEEDBACK_RESOLUTION = """
SELECT prediction_id, feedback, given_at, feedback_id, count(*) OVER (PARTITION BY prediction_id) AS clicks
FROM (SELECT DISTINCT * FROM feedback_events WHERE prediction_id <> '' AND feedback IN ('correct', 'incorrect'))
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY given_at DESC, feedback_id DESC) = 1
"""

STREAM_TRAINING_LABELS = (
    f"SELECT * EXCLUDE product_id FROM ({build_training_rows_sql(MERGED_LOG)})"
)
