"""DuckDB SQL equivalents of the queries in `casebook.plans.embedding`."""

from casebook.plans.shared_sql import (
    FIVE_FIELD_TEXT,
    FOUR_FIELD_TEXT,
    ID_RANGE,
    SEARCHABLE,
    hashed_vector,
)

TRANSACTION_TEXTS = f"""
SELECT transaction_id, {FOUR_FIELD_TEXT} AS text4, {FIVE_FIELD_TEXT} AS text5 FROM card_transactions
"""

HASHED_TEXT_VECTORS = f"""
SELECT transaction_id, text5 AS text, {hashed_vector("text5")}::FLOAT[] AS embedding FROM ({TRANSACTION_TEXTS})
"""

EMBED_ALL_TRANSACTIONS = f"""
SELECT transaction_id, text4 AS text, {hashed_vector("text4")}::FLOAT[] AS embedding, 'hashed-md5-384' AS encoder
FROM ({TRANSACTION_TEXTS})
"""

EMBED_WIDE_BUCKETS = f"""
SELECT transaction_id, {", ".join(f"embedding[{i + 1}] AS emb_{i}" for i in range(384))},
       ((transaction_id % 10 + 10) % 10)::INT AS bucket
FROM ({EMBED_ALL_TRANSACTIONS})
"""

EMBED_RANGE_BATCHES = f"""
SELECT {ID_RANGE} AS batch_id, transaction_id, text, embedding::DOUBLE[] AS embedding FROM ({HASHED_TEXT_VECTORS})
"""

PLAN_ID_BATCHES = f"""
SELECT *, ceil(n_rows / 50000)::BIGINT AS n_chunks,
       batch_id >= 0 AND count(*) FILTER (batch_id >= 0) OVER (ORDER BY batch_id) = batch_id + 1 AS before_gap,
       batch_id BETWEEN 0 AND 499 AS within_limit
FROM (
    SELECT {ID_RANGE} AS batch_id, count(*) AS n_rows, count(DISTINCT transaction_id) AS n_ids,
           min(transaction_id) AS min_id, max(transaction_id) AS max_id
    FROM card_transactions GROUP BY ALL
)
"""

EMBEDDING_BACKLOG = f"""
WITH attempts AS (
    SELECT transaction_id, coalesce(bool_or({SEARCHABLE}), false) AS sound
    FROM (SELECT transaction_id, embedding FROM vector_index
          UNION ALL SELECT transaction_id, embedding FROM embedding_batches)
    GROUP BY ALL
)
SELECT transaction_id, {ID_RANGE} AS id_range, if(sound IS NULL, 'missing', 'broken') AS reason, count(*) AS n_rows
FROM card_transactions LEFT JOIN attempts USING (transaction_id) WHERE sound IS NOT true GROUP BY ALL
"""

AUDIT_EMBEDDING_BUCKETS = """
WITH ids AS (
    SELECT (transaction_id % 10 + 10) % 10 AS bucket, coalesce(expected, 0) AS e, coalesce(written, 0) AS w
    FROM (SELECT transaction_id, count(*) AS expected FROM card_transactions GROUP BY ALL)
    FULL JOIN (SELECT transaction_id, count(*) AS written FROM wide_embeddings GROUP BY ALL) USING (transaction_id)
)
SELECT bucket::INT AS bucket, coalesce(sum(e), 0)::BIGINT AS expected_rows, coalesce(sum(w), 0)::BIGINT AS written_rows,
       sum(greatest(e - w, 0))::BIGINT AS missing_rows, sum(greatest(w - e, 0))::BIGINT AS surplus_rows,
       count(*) FILTER (e = 0) AS unknown_ids
FROM range(10) AS buckets(bucket) LEFT JOIN ids USING (bucket) GROUP BY ALL
"""

INDEX_COVERAGE = f"""
SELECT {ID_RANGE} AS id_range, count(paid) AS n_payments, count(*) FILTER (paid AND indexed) AS n_indexed,
       count(*) FILTER (fraud) AS n_fraud, count(*) FILTER (fraud AND indexed) AS n_fraud_indexed,
       count(*) FILTER (paid IS NULL) AS n_orphans, n_indexed / nullif(n_payments, 0) AS coverage
FROM (SELECT transaction_id, true AS paid, bool_or(is_fraud = 1) AS fraud FROM card_transactions GROUP BY ALL)
FULL JOIN (SELECT transaction_id, true AS indexed FROM vector_index) USING (transaction_id)
GROUP BY id_range
"""

WIDE_TO_VECTORS = f"""
SELECT transaction_id, embedding, count(*) AS n_copies, count(*) OVER (PARTITION BY transaction_id) AS n_versions
FROM (SELECT transaction_id, [{", ".join(f"emb_{i}" for i in range(384))}] AS embedding FROM wide_embeddings)
WHERE {SEARCHABLE} GROUP BY transaction_id, embedding
"""
