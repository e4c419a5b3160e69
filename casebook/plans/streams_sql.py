"""DuckDB batch queries that reproduce the final output of the streams in `casebook.plans.streams`."""

from casebook.plans.shared_sql import (
    COUNTRY_CODE,
    FIVE_FIELD_TEXT,
    LATEST_STAGED,
    PAYMENT_COLUMNS,
    hashed_vector,
    with_country_count,
)

_DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM transaction_feed)"
_ON_TIME_MESSAGES = f"""(
    SELECT * FROM {_DISTINCT_MESSAGES} WHERE received_ts BETWEEN txn_ts AND txn_ts + INTERVAL 10 MINUTES AND user_id IS NOT NULL
)"""

STREAM_INGEST_TRANSACTIONS = f"""
SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in PAYMENT_COLUMNS.split(", "))} AS accepted FROM {_DISTINCT_MESSAGES}
"""

STREAM_CATEGORY_COUNTS = f"""
SELECT date_trunc('hour', txn_ts) AS hour_start, category, count(*) AS n_deliveries,
       count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (received_ts > txn_ts + INTERVAL 10 MINUTES) AS n_late
FROM {_DISTINCT_MESSAGES} WHERE txn_ts IS NOT NULL GROUP BY ALL
"""

STREAM_EMBED_TRANSACTIONS = f"""
SELECT *, {hashed_vector("text")}::FLOAT[] AS embedding
FROM (
    SELECT transaction_id, delivery_id, {FIVE_FIELD_TEXT} AS text FROM transaction_feed WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_ts DESC, delivery_id DESC) = 1
)
"""

STREAM_INDEX_UPDATES = f"""
SELECT transaction_id, text, embedding, 'enc-base' AS encoder, batch_id FROM {LATEST_STAGED}
UNION ALL SELECT *, NULL FROM vector_index ANTI JOIN {LATEST_STAGED} USING (transaction_id)
"""

STREAM_VELOCITY_WINDOWS = f"""
SELECT user_id, window_start, window_start + INTERVAL 5 MINUTES AS window_end,
       count(DISTINCT {COUNTRY_CODE})::INT AS n_countries, count(*) AS n_deliveries
FROM (SELECT *, date_trunc('minute', txn_ts) - to_minutes(unnest(range(5))) AS window_start FROM {_ON_TIME_MESSAGES})
GROUP BY user_id, window_start HAVING n_countries >= 3
"""

STREAM_VELOCITY_ALERTS = f"""
SELECT delivery_id, transaction_id, user_id, txn_ts, n_countries FROM {with_country_count(_ON_TIME_MESSAGES)}
WHERE n_countries >= 3
"""
