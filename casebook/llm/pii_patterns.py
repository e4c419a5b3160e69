"""Regex detection and validation of structured PII: email and IP addresses, card and international phone numbers."""

import re
from collections.abc import Iterator

import regex

Span = tuple[int, int, int]

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds do not affect the matches. They avoid rescanning a long run from each of its characters.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

MIN_ACCESS_KEY_LENGTH = 20
# Documented access key formats: AWS, GitHub, GitLab, Google, Slack, Stripe and JSON Web Tokens.
ACCESS_KEY_PATTERN = re.compile(
    r"""A[KS]IA[0-9A-Z]{16}
    | gh[pousr]_\w{36,} | github_pat_\w{22,}
    | glpat-[\w-]{20,}
    | AIza[\w-]{35}
    | xox[abprs]-[\w-]{16,}
    | [rs]k_live_\w{16,}
    | eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++""",
    re.ASCII | re.VERBOSE,
)


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_valid_ipv4(match: str) -> bool:
    return all(
        len(part := digits.lstrip("0")) < 3 or (len(part) == 3 and part <= "255")
        for digits in match.split(".")
    )


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _candidates(text: str) -> Iterator[tuple[str, re.Match, bool]]:
    if "@" in text:
        yield from (("email", match, True) for match in _EMAIL.finditer(text))
    if any(digit in text for digit in "0123456789"):
        yield from (
            ("ip", match, _is_valid_ipv4(match[0])) for match in _IP.finditer(text)
        )
        for match in _CARD.finditer(text):
            if len(match[0]) >= 12 and len(digits := _digits(match[0])) >= 12:
                yield "card", match, len(digits) <= 19 and _passes_luhn(digits)
        yield from (
            ("phone", match, 9 <= len(_digits(match[0])) <= 15)
            for match in _PHONE.finditer(text)
        )


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the valid matches (sorted) and the invalid matches as (start, index into `KINDS`, end) spans.

    Matches of the same kind are leftmost and non-overlapping. Substrings of an invalid match are not retried.
    """
    valid_spans, invalid_spans = [], []
    for kind, match, is_valid in _candidates(text):
        (valid_spans if is_valid else invalid_spans).append(
            (match.start(), KINDS.index(kind), match.end())
        )
    return sorted(valid_spans), invalid_spans
