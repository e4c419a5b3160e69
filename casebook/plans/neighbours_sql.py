"""DuckDB SQL equivalents of the exact queries in `casebook.plans.neighbours`."""

from casebook.plans.shared_sql import (
    CORPUS,
    DISTANCE,
    FINITE_AS_FLOATS,
    FRAUD_CASES,
    FRAUD_IDS,
    nearest_five,
)

_EXCLUDE_SELF = "q.query_id <> c.transaction_id"


def _as_queries(corpus: str) -> str:
    return (
        f"(SELECT transaction_id AS query_id, * EXCLUDE transaction_id FROM {corpus})"
    )


def _close_pairs(corpus: str) -> str:
    return f"""
    WITH measured AS MATERIALIZED (
        SELECT q.transaction_id AS low_id, c.transaction_id AS high_id, {DISTANCE} AS distance
        FROM {corpus} q JOIN {corpus} c ON q.transaction_id < c.transaction_id
    )
    SELECT * FROM measured WHERE distance <= 0.02
    """


def _connected_components(corpus: str) -> str:
    return f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({_close_pairs(corpus)}),
    links(node, other) AS (SELECT low_id, high_id FROM pairs UNION ALL SELECT high_id, low_id FROM pairs),
    reached(transaction_id, node) AS (
        SELECT transaction_id, transaction_id FROM {corpus}
        UNION SELECT transaction_id, other FROM reached JOIN links USING (node)
    )
    SELECT transaction_id, min(node) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
    """


_STAGED_QUERIES = f"""(
    SELECT transaction_id AS query_id, embedding::FLOAT[] AS embedding FROM embedding_batches
    WHERE transaction_id IS NOT NULL AND len(embedding) = 384 AND {FINITE_AS_FLOATS}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC, row_no DESC) = 1
)"""

NEAREST_FOR_STAGED_VECTORS = f"""
SELECT query_id AS transaction_id, hit_rank, transaction_id AS neighbour_id, distance
FROM {nearest_five(_STAGED_QUERIES, CORPUS, _EXCLUDE_SELF)}
"""

NEAREST_OWN_HISTORY = f"""
WITH history AS (
    SELECT transaction_id, text, embedding, user_id, txn_ts FROM {CORPUS} JOIN card_transactions USING (transaction_id)
    WHERE user_id IS NOT NULL AND txn_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY txn_ts, user_id) = 1
)
SELECT query_id AS transaction_id, user_id, hit_rank, transaction_id AS neighbour_id, distance
FROM {nearest_five(_as_queries("history"), "history", "q.user_id = c.user_id AND q.txn_ts > c.txn_ts")}
JOIN history USING (transaction_id)
"""

NEIGHBOUR_VOTE_QUALITY = f"""
WITH labelled AS (
    SELECT *, transaction_id IN {FRAUD_IDS} AS fraud FROM {CORPUS}
    WHERE transaction_id IN (SELECT transaction_id FROM card_transactions WHERE is_fraud IN (0, 1))
), tallies AS (
    SELECT query_id AS transaction_id, count(*) FILTER (hits.transaction_id IN {FRAUD_IDS}) AS votes
    FROM {nearest_five(_as_queries("labelled"), "labelled", _EXCLUDE_SELF)} hits GROUP BY query_id
), outcomes AS (
    SELECT min_votes, coalesce(votes, 0) >= min_votes AS flagged, fraud
    FROM range(1, 6) AS levels(min_votes) LEFT JOIN (labelled LEFT JOIN tallies USING (transaction_id)) ON true
)
SELECT min_votes::INT AS min_votes,
       count(*) FILTER (flagged AND fraud) AS true_positives,
       count(*) FILTER (flagged AND NOT fraud) AS false_positives,
       count(*) FILTER (NOT flagged AND fraud) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
FROM outcomes GROUP BY min_votes
"""

LOOKALIKE_PAYMENT_PAIRS = _close_pairs(CORPUS)

LOOKALIKE_PAYMENT_GROUPS = (
    f"SELECT * FROM ({_connected_components(CORPUS)}) WHERE group_size > 1"
)

FRAUD_CASE_GROUPS = _connected_components(FRAUD_CASES)

_RISK_STEPS = ", ".join(f"""risk_{step + 1} AS MATERIALIZED (
        SELECT own.transaction_id, own.known_fraud, if(own.known_fraud, 1, coalesce(avg(near.risk), 0)) AS risk
        FROM risk_{step} own LEFT JOIN edges ON edges.query_id = own.transaction_id
        LEFT JOIN risk_{step} near ON near.transaction_id = edges.transaction_id
        GROUP BY own.transaction_id, own.known_fraud
    )""" for step in range(10))

SPREAD_FRAUD_RISK = f"""
WITH edges AS MATERIALIZED {nearest_five(_as_queries(CORPUS), CORPUS, _EXCLUDE_SELF)},
risk_0 AS (
    SELECT transaction_id, known_fraud, known_fraud::DOUBLE AS risk
    FROM (SELECT transaction_id, transaction_id IN {FRAUD_IDS} AS known_fraud FROM {CORPUS})
),
{_RISK_STEPS}
SELECT * FROM risk_10
"""
