"""Operators for submitted payment descriptions and their language model answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import (
    count_prompt_echoes,
    has_text,
    strip,
    strip_prompt_echo,
)
from casebook.operators.keyed import with_group_minimum


def triage_requests(requests: DataFrame) -> DataFrame:
    """Assign each request a `status`: `missing`, `blank`, `new`, or `repeat` (a duplicate of `first_request_id`).

    Texts are compared by SHA-256 digest to avoid shuffling long strings.
    """
    hashed_requests = requests.select(
        "request_id",
        F.struct("submitted_ts", "request_id").alias("turn"),
        F.zeroifnull(F.length("text")).alias("n_characters"),
        F.when(has_text(strip("text")), F.unhex(F.sha2("text", 256))).alias("digest"),
    )
    first_id = F.col("first_turn.request_id")
    status = (
        F.when(F.col("n_characters") == 0, "missing")
        .when(F.col("digest").isNull(), "blank")
        .when(first_id != F.col("request_id"), "repeat")
        .otherwise("new")
    )
    return with_group_minimum(hashed_requests, "digest", "turn", "first_turn").select(
        "request_id",
        status.alias("status"),
        first_id.alias("first_request_id"),
        "n_characters",
    )


def clean_answers(answers: DataFrame) -> DataFrame:
    """Add `justification` (`raw_output` without echoed prompts) and `n_echoes` (the number of echoes removed)."""
    return answers.withColumns(
        {
            "n_echoes": count_prompt_echoes("raw_output", "prompt"),
            "justification": strip_prompt_echo("raw_output", "prompt"),
        }
    )


def build_answer_report(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Return every request with its answer count and latest non-empty answer."""
    non_empty_answer = F.when(
        has_text("justification"), F.struct("answer_id", "justification")
    )
    answer_summary = (
        clean_answers(answers)
        .groupBy("request_id")
        .agg(F.count("*").alias("n_answers"), F.max(non_empty_answer).alias("newest"))
    )
    return requests.join(answer_summary, "request_id", "left").select(
        "request_id",
        F.coalesce("text", F.lit("")).alias("request_text"),
        F.zeroifnull("n_answers").alias("n_answers"),
        "newest.answer_id",
        "newest.justification",
    )
