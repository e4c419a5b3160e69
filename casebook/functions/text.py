"""Column expressions for formatting payments as text and cleaning generated text."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUR_FIELDS = ("user_id", "amount", "category", "country")
FIVE_FIELDS = (*FOUR_FIELDS, "device_type")

# Unicode's White_Space characters and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def format_amount(amount: Column) -> Column:
    """Format `amount` as the shortest string that round-trips, e.g. 40.0, 12.35, NaN, 1.25E7 or 5.0E-4.

    Java before version 19 prints extra digits for some extreme values. They are trimmed here so
    that a payment's text, and hence its embedding, is the same on every cluster.
    """
    magnitude = F.abs(amount)
    is_extreme = ((magnitude >= 1e16) & (magnitude < float("inf"))) | (
        (magnitude > 0) & (magnitude < 1e-7)
    )
    candidates = [F.format_string(f"%.{decimals}E", amount) for decimals in (14, 15)]
    shortest = F.coalesce(
        *(
            F.when(candidate.cast("double") == amount, candidate)
            for candidate in candidates
        )
    )
    trimmed = F.regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    return F.coalesce(F.when(is_extreme, trimmed), amount.cast("string"))


def payment_text(fields: Sequence[str] = FIVE_FIELDS) -> Column:
    """Build the encoder input by joining `fields` with single spaces, skipping nulls."""
    parts = [
        format_amount(F.col(name)) if name == "amount" else F.col(name).cast("string")
        for name in fields
    ]
    return F.concat_ws(" ", *parts)


def normalize_country_code(country: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters; return null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(country), string.ascii_lowercase, string.ascii_uppercase),
        F.lit(""),
    )


def has_text(text: Column | str) -> Column:
    """Check that `text` is neither null nor empty."""
    return F.coalesce(text, F.lit("")) != ""


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_prompt_echo(output: Column | str, prompt: Column | str) -> Column:
    """Remove every literal occurrence of `prompt` from a language model's `output` and trim whitespace."""
    return strip(F.replace(output, prompt, F.lit("")))


def count_prompt_echoes(output: Column | str, prompt: Column | str) -> Column:
    """Count the occurrences of `prompt` that `strip_prompt_echo` removes from `output`."""
    removed_bytes = F.octet_length(output) - F.octet_length(
        F.replace(output, prompt, F.lit(""))
    )
    return (removed_bytes / F.greatest(F.octet_length(prompt), F.lit(1))).cast("int")
