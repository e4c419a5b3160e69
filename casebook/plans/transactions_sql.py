"""DuckDB SQL equivalents of the queries in `casebook.plans.transactions`."""

from casebook.plans.shared_sql import PAYMENT_COLUMNS

_NULL_COLUMN_NAMES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END"
    for name in PAYMENT_COLUMNS.split(", ")
)

LOAD_TRANSACTION_TABLE = f"""
SELECT {PAYMENT_COLUMNS}, len(null_columns) = 0 AS accepted, null_columns
FROM (SELECT *, list_filter([{_NULL_COLUMN_NAMES}], lambda name: name IS NOT NULL) AS null_columns FROM card_transactions)
"""

EXPLORE_TRANSACTIONS = """
WITH first_rows AS (
    SELECT * FROM card_transactions ORDER BY transaction_id, category NULLS LAST, is_fraud NULLS LAST LIMIT 100
)
SELECT 'category' AS column_name, category AS column_value, count(*) AS n_rows FROM first_rows GROUP BY ALL
UNION ALL
SELECT 'is_fraud', is_fraud::VARCHAR, count(*) FROM first_rows GROUP BY ALL
"""

APPEND_NEW_TRANSACTIONS = f"""
SELECT {PAYMENT_COLUMNS} FROM transaction_feed ANTI JOIN card_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_ts, delivery_id) = 1
"""

UPSERT_TRANSACTIONS = f"""
WITH latest AS (
    SELECT {PAYMENT_COLUMNS} FROM transaction_feed WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_ts DESC, delivery_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM card_transactions ANTI JOIN latest USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN card_transactions USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN card_transactions USING (transaction_id)
"""

DEDUPLICATE_TRANSACTIONS = f"""
SELECT {PAYMENT_COLUMNS}, sum(copies) OVER same_id::BIGINT AS n_copies, count(*) OVER same_id AS n_versions
FROM (SELECT {PAYMENT_COLUMNS}, count(*) AS copies FROM card_transactions GROUP BY ALL)
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY txn_ts DESC, is_fraud DESC, user_id DESC, amount DESC, category DESC, country DESC, device_type DESC
) = 1
"""

SCAN_ID_RANGE = """
SELECT transaction_id, user_id, amount, category, country, device_type FROM card_transactions
WHERE transaction_id BETWEEN 200000 AND 399999
"""
