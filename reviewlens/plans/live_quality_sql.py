"""DuckDB SQL for the live quality jobs."""

MODEL_KEY_COLUMNS = "dataset_used, model_used"

LABELLED_PREDICTIONS = """
SELECT *, confidence_score AS probability, predicted_label = 'Deceptive' AS flag,
       if(user_feedback = 'correct', flag, NOT flag)::INT AS label
FROM predictions WHERE user_feedback IS NOT NULL
"""


def build_metrics_sql(scores_sql: str, keys: str) -> str:
    """Build a query for confusion counts and metrics per group, deriving AUC from the rank sum of the positives."""
    return f"""
SELECT {keys},
       count(*) FILTER (flag AND label = 1) AS tp, count(*) FILTER (flag AND label = 0) AS fp,
       count(*) FILTER (NOT flag AND label = 1) AS fn, count(*) FILTER (NOT flag AND label = 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (sum(mid_rank * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({scores_sql}) WINDOW rising AS (PARTITION BY {keys} ORDER BY probability)
)
GROUP BY {keys}
"""


def build_threshold_sweep_sql(scores_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, threshold,
       count(*) FILTER (probability >= threshold) AS flagged,
       count(*) FILTER (probability >= threshold AND label = 1) AS tp,
       count(*) FILTER (label = 1) AS positives,
       tp / greatest(flagged, 1) AS precision,
       tp / greatest(positives, 1) AS recall
FROM (SELECT *, unnest([0.30, 0.40, 0.50, 0.60, 0.70, 0.80]) AS threshold FROM ({scores_sql}))
GROUP BY {keys}, threshold
"""


FEEDBACK_CONFUSION_MATRIX = f"""
SELECT {MODEL_KEY_COLUMNS},
       if(outcome IN ('TP', 'FN'), 'Deceptive', 'Genuine') AS actual_label,
       if(outcome IN ('TP', 'FP'), 'Deceptive', 'Genuine') AS predicted_label,
       outcome,
       count(*) FILTER (own = outcome) AS predictions,
       first(id ORDER BY created_at, id) FILTER (own = outcome) AS first_id
FROM (
    SELECT {MODEL_KEY_COLUMNS}, id, created_at, if(user_feedback = 'correct', 'T', 'F') || if(flag, 'P', 'N') AS own,
           unnest(['TP', 'TN', 'FP', 'FN']) AS outcome
    FROM ({LABELLED_PREDICTIONS})
)
GROUP BY {MODEL_KEY_COLUMNS}, outcome
"""

FEEDBACK_MODEL_METRICS = f"""
SELECT {MODEL_KEY_COLUMNS}, unnest(['accuracy', 'precision', 'recall', 'f1', 'auc']) AS metric, tp + fp + fn + tn AS judged,
       unnest([accuracy, "precision", recall, f1, auc]) AS score
FROM ({build_metrics_sql(LABELLED_PREDICTIONS, MODEL_KEY_COLUMNS)})
"""

FEEDBACK_ROC_CURVE = f"""
WITH points AS (
    SELECT DISTINCT {MODEL_KEY_COLUMNS}, dense_rank() OVER falling::INT AS point_no, confidence_score,
           sum(label) OVER falling::BIGINT AS tp, sum(1 - label) OVER falling::BIGINT AS fp,
           tp / sum(label) OVER curve AS tpr, fp / sum(1 - label) OVER curve AS fpr
    FROM ({LABELLED_PREDICTIONS})
    WINDOW curve AS (PARTITION BY {MODEL_KEY_COLUMNS}), falling AS (PARTITION BY {MODEL_KEY_COLUMNS} ORDER BY confidence_score DESC)
    QUALIFY min(label) OVER curve < max(label) OVER curve
)
FROM points UNION ALL SELECT {MODEL_KEY_COLUMNS}, 0, NULL, 0, 0, 0, 0 FROM points WHERE point_no = 1
"""

FEEDBACK_THRESHOLD_SWEEP = build_threshold_sweep_sql(
    LABELLED_PREDICTIONS, MODEL_KEY_COLUMNS
)

WEEKLY_FEEDBACK_ACCURACY = """
SELECT model_used, date_trunc('week', make_timestamp(epoch_us(created_at)))::DATE AS week_start,
       count(*) AS predictions, count(user_feedback) AS with_feedback,
       count(*) FILTER (user_feedback = 'correct') AS confirmed,
       confirmed / nullif(with_feedback, 0) AS accuracy,
       sum(with_feedback) OVER (PARTITION BY model_used ORDER BY week_start)::BIGINT AS labels_to_date
FROM predictions
GROUP BY model_used, week_start
"""
