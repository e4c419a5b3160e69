"""DuckDB SQL equivalents of the queries in `casebook.plans.training` that do not need a trained model."""

from casebook.plans.shared_sql import hashed_vector

PREPARE_TRAINING_PAIRS = """
SELECT pair_id, text1, text2, pairs.label::FLOAT AS label,
       CASE WHEN text1 IS NULL OR text2 IS NULL THEN 'null_text'
            WHEN pairs.label IS NULL OR isnan(pairs.label) THEN 'no_label'
            WHEN abs(pairs.label) > 1 THEN 'out_of_range'
            ELSE 'ok' END AS status
FROM labeled_pairs pairs
"""

_COSINES = f"""(
    SELECT pair_id, label,
           coalesce(list_dot_product(a, b) / nullif(sqrt(list_dot_product(a, a) * list_dot_product(b, b)), 0), 0)
           AS cosine
    FROM (SELECT *, {hashed_vector("text1")} AS a, {hashed_vector("text2")} AS b FROM ({PREPARE_TRAINING_PAIRS}))
    WHERE status = 'ok'
)"""

PAIR_COSINES = f"""
SELECT *, if((cosine - label) ** 2 < 1e-12, 0, (cosine - label) ** 2) AS squared_error FROM {_COSINES}
"""

PAIR_COSINE_LOSS = f"""
SELECT count(*) AS training_samples, (SELECT count(*) FROM labeled_pairs) - count(*) AS n_rejected,
       avg(label) AS mean_label, avg(cosine) AS mean_cosine, avg((cosine - label) ** 2) AS loss
FROM {_COSINES}
"""
