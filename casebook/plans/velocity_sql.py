"""DuckDB SQL equivalents of the queries in `casebook.plans.velocity`."""

from casebook.plans.shared_sql import with_country_count

_COUNTRY_COUNTS = with_country_count("card_transactions")

COUNTRY_VELOCITY = f"SELECT transaction_id, user_id, txn_ts, n_countries, n_countries >= 3 AS alert FROM {_COUNTRY_COUNTS}"

VELOCITY_ALERT_QUESTIONS = f"""
WITH alerts AS (
    SELECT *, txn_ts > lag(txn_ts) OVER (PARTITION BY user_id ORDER BY txn_ts) + INTERVAL 5 MINUTES AS after_gap
    FROM {_COUNTRY_COUNTS} WHERE n_countries >= 3
)
SELECT user_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(DISTINCT transaction_id) AS n_payments,
       max(n_countries) AS max_countries,
       'A user made ' || max_countries
       || ' purchases in different countries within 5 minutes. Is this fraud?' AS question
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY txn_ts) AS episode FROM alerts)
GROUP BY user_id, episode
"""

VELOCITY_RULE_QUALITY = f"""
SELECT *, n_fraud / nullif(n_labelled, 0) AS fraud_rate,
       sum(n_fraud) OVER (ORDER BY n_countries DESC) / nullif(sum(n_fraud) OVER (), 0) AS fraud_caught
FROM (
    SELECT n_countries, count(*) AS n_rows, count(*) FILTER (is_fraud IN (0, 1)) AS n_labelled,
           count(*) FILTER (is_fraud = 1) AS n_fraud
    FROM {_COUNTRY_COUNTS} GROUP BY ALL
)
"""
