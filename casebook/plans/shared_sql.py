"""DuckDB SQL fragments shared by the `_sql` modules."""

PAYMENT_COLUMNS = (
    "transaction_id, user_id, amount, category, txn_ts, country, device_type, is_fraud"
)

_SCIENTIFIC_FORMS = ", ".join(
    f"printf('%.{decimals}E', amount)" for decimals in range(1, 17)
)
AMOUNT_TEXT = rf"""CASE
    WHEN isnan(amount) THEN 'NaN'
    WHEN isinf(amount) THEN replace(amount::VARCHAR, 'inf', 'Infinity')
    WHEN amount = 0 OR (abs(amount) >= 0.001 AND abs(amount) < 1e7) THEN amount::VARCHAR
    ELSE regexp_replace(list_filter([{_SCIENTIFIC_FORMS}], lambda form: form::DOUBLE = amount)[1], 'E\+?(-?)0*', 'E\1')
END"""
FOUR_FIELD_TEXT = f"concat_ws(' ', user_id, {AMOUNT_TEXT}, category, country)"
FIVE_FIELD_TEXT = (
    f"concat_ws(' ', user_id, {AMOUNT_TEXT}, category, country, device_type)"
)

ID_RANGE = "(transaction_id // 200000 - (transaction_id % 200000 < 0)::BIGINT)"
COUNTRY_CODE = "nullif(translate(trim(country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"
WHITE_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"

SEARCHABLE = "(len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384)"
FINITE_AS_FLOATS = (
    "len(list_filter(embedding, lambda x: isfinite(TRY_CAST(x AS FLOAT)))) = 384"
)
QUESTIONS = f"(SELECT * FROM query_vectors WHERE {SEARCHABLE})"
CORPUS = f"(SELECT * FROM vector_index WHERE {SEARCHABLE})"
FRAUD_IDS = "(SELECT transaction_id FROM card_transactions WHERE is_fraud = 1)"
FRAUD_CASES = f"(SELECT * FROM {CORPUS} WHERE transaction_id IN {FRAUD_IDS})"

LATEST_STAGED = f"""(
    SELECT transaction_id, text, embedding::FLOAT[] AS embedding, batch_id,
           count(*) OVER (PARTITION BY transaction_id) AS n_staged
    FROM embedding_batches
    WHERE transaction_id IS NOT NULL AND text IS NOT NULL AND len(embedding) = 384 AND {FINITE_AS_FLOATS}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC, row_no DESC) = 1
)"""

TEXT_LOOKUP = """(
    SELECT entry.key AS id_key, entry.value ->> '$' AS text, map_id
    FROM (SELECT map_id, CASE WHEN json_valid(map_json) THEN map_json END AS document FROM text_map_files),
         json_each(document) AS entry
    WHERE json_type(document) = 'OBJECT' AND entry.type = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY entry.key ORDER BY map_id DESC, entry.id DESC) = 1
)"""

DISTANCE = "list_sum(list_transform(list_zip(q.embedding, c.embedding), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ** 2))"
INTEGER_DISTANCE = "round(list_distance(q.embedding, c.embedding) ** 2)"


def nearest_five(
    queries: str, corpus: str, join_condition: str = "true", distance: str = DISTANCE
) -> str:
    """Build SQL for a brute-force top-five search, joining queries `q` to corpus rows `c` on `join_condition`."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, transaction_id, text)::INT AS hit_rank
        FROM (SELECT q.query_id, c.transaction_id, c.text, {distance} AS distance
              FROM {queries} q JOIN {corpus} c ON {join_condition})
        QUALIFY hit_rank <= 5
    )"""


def hashed_vector(text_col: str) -> str:
    """Build SQL that encodes the words in `text_col` as 384 doubles using signed feature hashing."""
    signed_buckets = f"""list_transform(
        list_filter(string_split({text_col}, ' '), lambda word: word <> ''),
        lambda word: (('0x' || md5(word)[1:4])::INT % 384 + 1) * (1 - 2 * (('0x' || md5(word)[5:6])::INT % 2)))"""
    return f"""list_transform([{signed_buckets}], lambda cells: list_transform(range(1, 385), lambda cell: CASE
        WHEN cell NOT IN cells AND -cell NOT IN cells THEN 0
        ELSE list_sum(list_transform(cells, lambda hit: (hit = cell)::INT - (hit = -cell)::INT))::DOUBLE END))[1]"""


def short_prompt(text_col: str, examples_col: str) -> str:
    """Build SQL that formats the service's prompt from a text and a list of examples."""
    return (
        f"""'A user just did the following transaction: "' || {text_col} || '". Here are similar past fraud examples: '"""
        f""" || coalesce(array_to_string({examples_col}, '; '), '') || '. Is this suspicious? Why?'"""
    )


def hashed_prompts(queries: str, corpus: str) -> str:
    """Build SQL that retrieves examples and formats a prompt for each (query_id, text) row.

    Both the queries and the corpus are encoded with signed feature hashing.
    """
    encoded = [
        f"(SELECT *, {hashed_vector('text')} AS embedding FROM {relation})"
        for relation in (queries, corpus)
    ]
    return f"""(
        SELECT query_id, text, coalesce(ids, []) AS example_ids, coalesce(gaps, []) AS distances,
               coalesce(texts, []) AS examples, {short_prompt("text", "texts")} AS prompt
        FROM {queries} LEFT JOIN (
            SELECT query_id, list(transaction_id ORDER BY hit_rank) AS ids, list(distance ORDER BY hit_rank) AS gaps,
                   list(text ORDER BY hit_rank) AS texts
            FROM {nearest_five(*encoded, distance=INTEGER_DISTANCE)} GROUP BY query_id
        ) USING (query_id)
    )"""


def with_country_count(transactions: str) -> str:
    """Build SQL that adds each user's distinct country count over a trailing five-minute window.

    Transactions with a null user id or timestamp are dropped.
    """
    return f"""(
        SELECT *, count(DISTINCT {COUNTRY_CODE}) OVER (
            PARTITION BY user_id ORDER BY txn_ts RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND CURRENT ROW
        )::INT AS n_countries
        FROM {transactions} WHERE user_id IS NOT NULL AND txn_ts IS NOT NULL
    )"""
