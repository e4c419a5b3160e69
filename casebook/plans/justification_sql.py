"""DuckDB SQL equivalents of the queries in `casebook.plans.justification`.

Response wording depends on the text generator, so the justification queries stop at prompt construction.
"""

from casebook.plans.shared_sql import (
    CORPUS,
    FIVE_FIELD_TEXT,
    FRAUD_CASES,
    QUESTIONS,
    WHITE_SPACE,
    hashed_prompts,
    nearest_five,
    short_prompt,
)


def _with_examples(corpus: str) -> str:
    return f"""(
        SELECT query_id, text, coalesce(texts, []) AS examples FROM {QUESTIONS} LEFT JOIN (
            SELECT query_id, list(text ORDER BY hit_rank) AS texts FROM {nearest_five(QUESTIONS, corpus)}
            WHERE text IS NOT NULL GROUP BY query_id
        ) USING (query_id)
    )"""


SHORT_PROMPTS = f"SELECT query_id, examples, {short_prompt('text', 'examples')} AS prompt FROM {_with_examples(CORPUS)}"

LONG_FRAUD_PROMPTS = f"""
SELECT query_id, len(examples)::INT AS n_examples,
       'A user just did the following transaction: "' || text
       || '".\n\nHere are some similar examples from past fraud cases:\n'
       || coalesce(array_to_string(examples, '; '), '')
       || '\n\nBased on these patterns, explain whether the current transaction is suspicious and why.\n' AS prompt
FROM {_with_examples(FRAUD_CASES)}
"""

_REQUESTS_WITH_TEXT = (
    "(SELECT request_id AS query_id, text FROM review_requests WHERE text <> '')"
)
_ENTRIES_WITH_TEXT = (
    "(SELECT transaction_id, text FROM vector_index WHERE text IS NOT NULL)"
)

REQUEST_PROMPTS = f"""
SELECT query_id AS request_id, * EXCLUDE query_id FROM {hashed_prompts(_REQUESTS_WITH_TEXT, _ENTRIES_WITH_TEXT)}
"""

_DELIVERY_TEXTS = f"(SELECT DISTINCT delivery_id AS query_id, {FIVE_FIELD_TEXT} AS text FROM transaction_feed)"
_FRAUD_TEXTS = f"(SELECT DISTINCT transaction_id, {FIVE_FIELD_TEXT} AS text FROM card_transactions WHERE is_fraud = 1)"

DELIVERY_PROMPTS = f"""
SELECT query_id AS delivery_id, example_ids, prompt FROM {hashed_prompts(_DELIVERY_TEXTS, _FRAUD_TEXTS)}
"""

_CLEANED_OUTPUT = f"regexp_replace(replace(raw_output, prompt, ''), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"

STRIP_PROMPT_ECHO = f"""
SELECT answer_id, (if(prompt = '', 0, 1) * (len(string_split(raw_output, prompt)) - 1))::INT AS n_echoes,
       {_CLEANED_OUTPUT} AS justification
FROM model_answers
"""

VALIDATE_REQUESTS = f"""
SELECT request_id,
       CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN blank THEN 'blank'
            WHEN first_id <> request_id THEN 'repeat' ELSE 'new' END AS status,
       CASE WHEN NOT blank THEN first_id END AS first_request_id, coalesce(length(text), 0)::INT AS n_characters
FROM (
    SELECT *, regexp_full_match(text, '{WHITE_SPACE}*') AS blank,
           first(request_id) OVER (PARTITION BY text ORDER BY submitted_ts, request_id) AS first_id
    FROM review_requests
)
"""

REQUEST_ANSWER_REPORT = f"""
SELECT request_id, coalesce(text, '') AS request_text, count(answers.answer_id) AS n_answers,
       max(answers.answer_id) FILTER (cleaned <> '') AS answer_id,
       arg_max(cleaned, answers.answer_id) FILTER (cleaned <> '') AS justification
FROM review_requests LEFT JOIN (SELECT *, {_CLEANED_OUTPUT} AS cleaned FROM model_answers) answers USING (request_id)
GROUP BY request_id, text
"""
