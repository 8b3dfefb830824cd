"""DuckDB SQL reference implementation of naive Bayes, the only classifier here with a closed-form solution."""

from reviewlens.plans.corpus_sql import STRATIFIED_SPLIT
from reviewlens.plans.text_features_sql import TFIDF_WEIGHTS

NAIVE_BAYES_SCORES = f"""
WITH parts AS ({STRATIFIED_SPLIT}), weights AS ({TFIDF_WEIGHTS}), priors AS (
    SELECT dataset, ln(sum(label) FILTER (split = 'train') / sum(1 - label) FILTER (split = 'train')) AS prior_odds
    FROM parts
    WHERE dataset IN (SELECT dataset FROM parts GROUP BY dataset HAVING least(sum(label), sum(1 - label)) >= 5)
    GROUP BY dataset
), smoothed AS (
    SELECT dataset, term, 1 + sum(weight * label) AS deceptive, 1 + sum(weight * (1 - label)) AS genuine
    FROM weights JOIN parts USING (review_id, dataset) WHERE split = 'train' GROUP BY dataset, term
), evidence AS (
    SELECT dataset, term, ln(deceptive / sum(deceptive) OVER own) - ln(genuine / sum(genuine) OVER own) AS term_odds
    FROM smoothed WINDOW own AS (PARTITION BY dataset)
)
SELECT review_id, dataset, label, 1 / (1 + exp(-prior_odds - coalesce(sum(weight * term_odds), 0))) AS probability
FROM parts
JOIN priors USING (dataset)
LEFT JOIN (FROM weights JOIN evidence USING (dataset, term)) USING (review_id, dataset)
WHERE split = 'test'
GROUP BY review_id, dataset, label, prior_odds
"""
