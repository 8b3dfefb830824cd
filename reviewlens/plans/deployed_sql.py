"""DuckDB SQL reference implementation of the deployed model jobs."""

from reviewlens.plans.behavior_signals_sql import (
    SAVED_SCALERS,
    build_behavior_values_sql,
)
from reviewlens.plans.live_quality_sql import (
    build_metrics_sql,
    build_threshold_sweep_sql,
)
from reviewlens.plans.text_features_sql import build_term_weights_sql

LABELLED_REVIEWS = "FROM reviews WHERE label IN (0, 1)"
DEFAULT_VERDICT = "if(probability >= 0.55, 'Deceptive', 'Genuine')"


def build_linear_scores_sql(reviews: str) -> str:
    return f"""
SELECT review_id, count(term)::INT AS known_terms,
       1 / (1 + exp(-intercept - coalesce(sum(weight * coefficient ORDER BY term), 0))) AS probability
FROM (SELECT review_id, dataset FROM ({reviews}))
JOIN saved_models USING (dataset)
LEFT JOIN (
    FROM ({build_term_weights_sql(reviews, "FROM saved_terms")}) JOIN saved_terms USING (dataset, term)
) USING (review_id, dataset)
GROUP BY review_id, intercept
"""


def build_forest_scores_sql(reviews: str) -> str:
    return f"""
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT review_id, 'term' AS kind, term AS feature, weight AS value
    FROM ({build_term_weights_sql(reviews, "FROM saved_terms")})
    UNION ALL
    SELECT review_id, 'behavior', behavior, (value - mean) / scale
    FROM ({build_behavior_values_sql(reviews)}) JOIN ({SAVED_SCALERS}) USING (dataset, behavior)
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM saved_trees
), walk AS (
    SELECT review_id, tree_id, 0 AS node
    FROM ({reviews}) JOIN saved_trees USING (dataset) JOIN saved_models USING (dataset)
    UNION ALL
    SELECT review_id, tree_id, if(coalesce(value, 0) <= cut, left_node, right_node)
    FROM walk JOIN tree_nodes USING (tree_id, node) LEFT JOIN inputs USING (review_id, kind, feature)
    WHERE kind <> 'leaf'
)
SELECT review_id,
       list_avg(list(coalesce(deceptive_weight / nullif(genuine_weight + deceptive_weight, 0), 0) ORDER BY tree_id))
           AS probability
FROM walk JOIN tree_nodes USING (tree_id, node)
WHERE kind = 'leaf'
GROUP BY review_id
"""


def build_selected_model_scores_sql(reviews: str) -> str:
    """Build SQL that adds each review's ``probability`` from its ``model_key`` model, or null if unavailable."""
    return f"""
WITH asked AS MATERIALIZED ({reviews})
FROM asked LEFT JOIN (
    SELECT review_id, probability FROM ({build_linear_scores_sql("FROM asked WHERE model_key = 'logistic_regression'")})
    UNION ALL
    FROM ({build_forest_scores_sql("FROM asked WHERE model_key = 'hybrid_rf'")})
) USING (review_id)
"""


SAVED_LINEAR_SCORES = f"SELECT *, {DEFAULT_VERDICT} AS verdict FROM ({build_linear_scores_sql('FROM reviews')})"

SAVED_FOREST_SCORES = f"SELECT *, {DEFAULT_VERDICT} AS verdict FROM ({build_forest_scores_sql('FROM reviews')})"

CATALOG_PRODUCT_SCREENING = f"""
SELECT dataset, coalesce(product_id, 'P00000') AS product_id, count(*) AS reviews,
       count(*) FILTER (verdict = 'Deceptive') AS deceptive,
       100 * deceptive / count(*) AS pct_deceptive,
       avg(100 * (1 - probability)) AS avg_trust,
       if(2 * deceptive >= count(*), 'Suspicious Product', 'Mostly Genuine') AS product_verdict
FROM reviews JOIN ({SAVED_FOREST_SCORES}) USING (review_id)
GROUP BY 1, 2
"""

MODEL_DISAGREEMENT = f"""
SELECT dataset, coalesce(rating, 5) AS rating, count(*) AS reviews,
       count(*) FILTER (linear.verdict = 'Deceptive' AND forest.verdict = 'Deceptive') AS both_flag,
       count(*) FILTER (linear.verdict = 'Deceptive' AND forest.verdict = 'Genuine') AS only_linear,
       count(*) FILTER (linear.verdict = 'Genuine' AND forest.verdict = 'Deceptive') AS only_forest,
       count(*) FILTER (linear.verdict = 'Genuine' AND forest.verdict = 'Genuine') AS neither,
       avg(abs(linear.probability - forest.probability)) AS mean_gap
FROM reviews
JOIN ({SAVED_LINEAR_SCORES}) AS linear USING (review_id)
JOIN ({SAVED_FOREST_SCORES}) AS forest USING (review_id)
GROUP BY 1, 2
"""

REVIEWS_FOR_EVERY_MODEL = f"""
SELECT row_number() OVER () AS review_id, * EXCLUDE review_id
FROM (
    SELECT *, unnest(['logistic_regression', 'hybrid_rf']) AS model_key
    FROM (
        SELECT * RENAME (dataset AS review_dataset), unnest((SELECT list(dataset) FROM saved_models)) AS dataset
        {LABELLED_REVIEWS}
    )
)
"""

SCORES_OF_EVERY_MODEL = f"""
SELECT dataset AS model_dataset, model_key AS model, review_dataset, label, probability, probability >= 0.5 AS flag
FROM ({build_selected_model_scores_sql(REVIEWS_FOR_EVERY_MODEL)})
WHERE probability IS NOT NULL
"""

SAVED_MODEL_EVALUATION = f"""
SELECT *, greatest(tp + fn, fp + tn) / (tp + fp + fn + tn) AS majority_accuracy,
       tp + fp > 0 AND fn + tn > 0 AND accuracy > majority_accuracy AS passes
FROM ({build_metrics_sql(SCORES_OF_EVERY_MODEL, "model_dataset, model, review_dataset")})
"""

THRESHOLD_ANALYSIS = build_threshold_sweep_sql(
    f"FROM ({build_forest_scores_sql(LABELLED_REVIEWS)}) JOIN reviews USING (review_id)",
    "dataset",
)

LOGGED_REVIEWS = """
SELECT id AS review_id, dataset_used AS dataset, model_used AS model_key, predicted_label, review_text, rating,
       verified_purchase::INT AS verified_purchase, reviewer_review_count
FROM predictions
"""

PREDICTION_LOG_RESCORING = f"""
SELECT review_id AS id, probability, predicted_label AS old_label, {DEFAULT_VERDICT} AS new_label,
       old_label <> new_label AS changed
FROM ({build_selected_model_scores_sql(LOGGED_REVIEWS)})
WHERE probability IS NOT NULL
"""
