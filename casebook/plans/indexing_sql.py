"""DuckDB equivalents of the queries in `casebook.plans.indexing` that can be expressed in SQL."""

from casebook.plans.shared_sql import (
    FINITE_AS_FLOATS,
    LATEST_STAGED,
    SEARCHABLE,
    TEXT_LOOKUP,
)

VALIDATE_STAGED_VECTORS = f"""
SELECT batch_id, row_no, transaction_id, len(embedding)::INT AS dimension,
       CASE WHEN transaction_id IS NULL THEN 'null_id'
            WHEN text IS NULL THEN 'null_text'
            WHEN embedding IS NULL THEN 'null_vector'
            WHEN len(embedding) <> 384 THEN 'wrong_dimension'
            WHEN {FINITE_AS_FLOATS} THEN 'ok'
            ELSE 'bad_value' END AS status
FROM embedding_batches
"""

BUILD_VECTOR_INDEX = f"SELECT * FROM {LATEST_STAGED}"

UPSERT_VECTOR_INDEX = f"""
WITH staged AS (SELECT transaction_id, text, embedding, 'enc-base' AS encoder FROM {LATEST_STAGED})
SELECT *, 'kept' AS outcome FROM vector_index ANTI JOIN staged USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM staged SEMI JOIN vector_index USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM staged ANTI JOIN vector_index USING (transaction_id)
"""

STAGED_ID_CONFLICTS = f"""
SELECT transaction_id, count(*) AS n_rows, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT text) AS n_texts, count(DISTINCT embedding) FILTER ({SEARCHABLE}) AS n_vectors,
       n_texts > 1 OR n_vectors > 1 AS conflicting
FROM embedding_batches WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

EXPORT_ID_TEXT_MAP = """
SELECT transaction_id::VARCHAR AS id_key, text FROM embedding_batches
WHERE transaction_id IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC, row_no DESC) = 1
"""

IMPORT_ID_TEXT_MAPS = f"""
SELECT id_key, CASE WHEN number::VARCHAR = id_key THEN number END AS transaction_id, text, map_id
FROM (SELECT *, TRY_CAST(id_key AS BIGINT) AS number FROM {TEXT_LOOKUP})
"""

INDEX_SUMMARY = """
SELECT encoder, len(embedding)::INT AS dimension, count(*) AS n_vectors, count(*) - count(text) AS n_without_text,
       count(*) - count(length) AS n_broken, count(*) FILTER (length = 0) AS n_zero,
       min(length) AS min_length, avg(length) AS mean_length, max(length) AS max_length
FROM (
    SELECT *, CASE WHEN len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
                   THEN sqrt(coalesce(list_sum(list_transform(embedding, lambda x: x::DOUBLE ** 2)), 0)) END AS length
    FROM vector_index
)
GROUP BY ALL
"""
