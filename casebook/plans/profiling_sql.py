"""DuckDB SQL that computes exact results for queries in `casebook.plans.profiling`."""

CATEGORY_COUNTS = """
SELECT category, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM card_transactions GROUP BY category
"""

FRAUD_FLAG_COUNTS = """
SELECT is_fraud, count(*) AS n_rows, count(DISTINCT transaction_id) AS n_ids,
       count(*) / sum(count(*)) OVER () AS row_share
FROM card_transactions GROUP BY is_fraud
"""

FRAUD_RATE_BY_SEGMENT = """
SELECT grouping(category, country, device_type)::INT AS rolled_up, category, country, device_type, count(*) AS n_rows,
       count(*) FILTER (is_fraud IN (0, 1)) AS n_labelled, count(*) FILTER (is_fraud = 1) AS n_fraud,
       n_fraud / nullif(n_labelled, 0) AS fraud_rate
FROM card_transactions GROUP BY CUBE (category, country, device_type) HAVING count(*) > 0
"""

_EMPTY_PREDICATES = {
    "transaction_id": "false",
    "user_id": "false",
    "amount": "isnan(value)",
    "category": "trim(value, ' ') = ''",
    "txn_ts": "false",
    "country": "trim(value, ' ') = ''",
    "device_type": "trim(value, ' ') = ''",
    "is_fraud": "false",
}

COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum(copies), 0)::BIGINT AS n_rows,
           coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS n_null, count(value) AS n_distinct,
           coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
           coalesce(sum(copies) FILTER ({is_empty}), 0)::BIGINT AS n_empty
    FROM (SELECT {name} AS value, count(*) AS copies FROM card_transactions GROUP BY ALL)
    """ for name, is_empty in _EMPTY_PREDICATES.items())

HEAVY_USERS = """
SELECT user_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM card_transactions WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY estimated_rows * 1000 >= total_rows
"""
