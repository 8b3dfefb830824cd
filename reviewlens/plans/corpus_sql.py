"""DuckDB SQL reference implementation of the corpus jobs."""

STRATIFIED_SPLIT = """
WITH placed AS (
    SELECT review_id, dataset, label,
           row_number() OVER (stratum ORDER BY md5(review_id || '|42'), review_id) - 1 AS place,
           count(*) OVER stratum AS size,
           round(size / 5)::BIGINT AS held_out
    FROM reviews WHERE label IN (0, 1)
    WINDOW stratum AS (PARTITION BY dataset, label)
)
SELECT review_id, dataset, label,
       if(place < held_out, 'test', 'train') AS split,
       if(place < held_out, NULL, 3 * (place - held_out) // (size - held_out))::INT AS fold
FROM placed
"""

TRAIN_REVIEWS = f"""
SELECT * FROM reviews WHERE review_id IN (SELECT review_id FROM ({STRATIFIED_SPLIT}) WHERE split = 'train')
"""

CLASS_BALANCE = f"""
SELECT *,
       reviews / sum(reviews) OVER part AS share,
       sum(reviews) OVER part / (count(*) OVER part * reviews) AS class_weight,
       max(reviews) OVER part / sum(reviews) OVER part AS majority_accuracy
FROM (SELECT dataset, split, label, count(*) AS reviews FROM ({STRATIFIED_SPLIT}) GROUP BY ALL)
WINDOW part AS (PARTITION BY dataset, split)
"""

REVIEW_CSV_ROUND_TRIP = """
SELECT * REPLACE (
    nullif(review_text, '') AS review_text, nullif(reviewer_id, '') AS reviewer_id, nullif(product_id, '') AS product_id
)
FROM reviews
"""
