"""DuckDB SQL equivalents of the exact queries in `casebook.plans.search`."""

from casebook.plans.shared_sql import (
    CORPUS,
    DISTANCE,
    FRAUD_CASES,
    QUESTIONS,
    TEXT_LOOKUP,
    nearest_five,
)

NEAREST_TRANSACTIONS = f"""
SELECT query_id, hit_rank, transaction_id, distance, text FROM {nearest_five(QUESTIONS, CORPUS)}
"""

NEAREST_FRAUD_CASES = f"""
SELECT query_id, hit_rank, transaction_id, distance, text FROM {nearest_five(QUESTIONS, FRAUD_CASES)}
"""

NEAREST_SAME_ENCODER = f"""
SELECT query_id, coalesce(hit_rank, 0) AS hit_rank, transaction_id, distance, encoder, distance IS NULL AS refused
FROM {QUESTIONS} LEFT JOIN {nearest_five(QUESTIONS, CORPUS, "q.encoder = c.encoder")} USING (query_id)
"""

_VECTOR_WITH_NORM = (
    "embedding::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS length"
)

NEAREST_BY_COSINE = f"""
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, transaction_id)::INT AS hit_rank,
       transaction_id, similarity
FROM (
    SELECT query_id, transaction_id,
           coalesce(list_dot_product(q.vector, c.vector) / nullif(q.length * c.length, 0), 0) AS similarity
    FROM (SELECT query_id, {_VECTOR_WITH_NORM} FROM {QUESTIONS}) q, (SELECT transaction_id, {_VECTOR_WITH_NORM} FROM {CORPUS}) c
)
QUALIFY hit_rank <= 5
"""

NEAREST_TEXTS_FROM_MAPS = f"""
SELECT query_id, hit_rank, transaction_id, distance, lookup.text
FROM {nearest_five(QUESTIONS, CORPUS)} JOIN {TEXT_LOOKUP} lookup ON id_key = transaction_id::VARCHAR
"""

VECTORS_WITHIN_RADIUS = f"""
WITH measured AS MATERIALIZED (SELECT query_id, transaction_id, {DISTANCE} AS distance FROM {QUESTIONS} q, {CORPUS} c)
SELECT * FROM measured WHERE distance <= 0.25
"""

NEIGHBOUR_EVIDENCE = f"""
WITH facts AS (
    SELECT transaction_id, max(is_fraud) FILTER (is_fraud IN (0, 1)) AS label,
           list(category) AS own_categories, list(country) AS own_countries
    FROM card_transactions GROUP BY ALL
)
SELECT query_id, count(transaction_id)::INT AS n_hits, count(label)::INT AS n_labelled,
       (count(*) FILTER (label = 1))::INT AS n_fraud, avg(label) AS fraud_share, avg(distance) AS mean_distance,
       list_sort(list_distinct(flatten(list(own_categories)))) AS categories,
       list_sort(list_distinct(flatten(list(own_countries)))) AS countries
FROM {QUESTIONS} LEFT JOIN {nearest_five(QUESTIONS, CORPUS)} USING (query_id) LEFT JOIN facts USING (transaction_id)
GROUP BY query_id
"""
