"""Weighted lexicon matching with Aho-Corasick, on text normalized to undo obfuscation."""

import collections
import functools
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np

from casebook.llm.texts import SPACE, character_table, code_points, collapse_spaces

# Cyrillic and Greek letters, digits and symbols commonly substituted for each Latin letter.
# "l" is folded into "i", because "1" and a capital "I" can represent either.
_HOMOGLYPHS = {
    "a": "аαɑ4@",
    "b": "вβь8",
    "c": "сϲ¢",
    "d": "ԁ",
    "e": "еεє3€",
    "g": "ɡ9",
    "h": "нһΗ",
    "i": "lіιıӏ1",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "оοø0",
    "p": "рρ",
    "r": "г",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_HOMOGLYPH_SYMBOLS = [
    ord(symbol) for symbol in _HOMOGLYPH_TO_LATIN if not symbol.isalnum()
]

# Common English insults and threats, weighted by how strongly they indicate toxicity. "*" matches any suffix.
INSULTS = {
    **dict.fromkeys(
        (
            "asshole*",
            "bastard*",
            "bitch*",
            "fuck*",
            "go to hell",
            "kill yourself",
            "scumbag*",
        ),
        1.5,
    ),
    **dict.fromkeys(
        (
            "cretin*",
            "dumbass*",
            "idiot*",
            "imbecile*",
            "loser",
            "losers",
            "moron",
            "morons",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("i hate you", "pathetic", "scum", "shut up", "stupid", "worthless"), 1.0
    ),
    **dict.fromkeys(
        (
            "clown",
            "disgusting",
            "dumb",
            "fool",
            "freak",
            "garbage",
            "jerk",
            "trash",
            "ugly",
        ),
        0.7,
    ),
}
# Allowlist of harmless phrases that contain one of the terms above.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage can",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
    "ugly duckling",
)


def _fold_character(character: str) -> int:
    if unicodedata.category(character) in ("Mn", "Cf"):
        return 0
    normalized = unicodedata.normalize("NFKC", character)[0].lower()[0]
    normalized = _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(
        normalized, normalized
    )
    return ord(normalized) if normalized.isalnum() else SPACE


@functools.cache
def fold_table() -> np.ndarray:
    """Return a lookup table mapping each code point to a lowercase letter or digit, a space, or 0 to drop it."""
    return character_table(_fold_character)


def fold(texts: list[str], table: np.ndarray) -> list[str]:
    """Normalize each text to folded words delimited by single spaces.

    Lowercases the text, removes leftover combining marks and invisible characters, and maps homoglyphs to Latin
    letters. Accented letters are preserved, since they distinguish words in many languages. Runs of three or more
    homoglyph symbols are assumed to be decorative and separate words like any other punctuation.
    """
    codepoints, offsets = code_points(
        [unicodedata.normalize("NFC", text) for text in texts]
    )
    symbol_positions = np.flatnonzero(
        np.isin(codepoints, _HOMOGLYPH_SYMBOLS, kind="sort")
    )
    run_starts = symbol_positions[:-2][
        symbol_positions[2:] - symbol_positions[:-2] == 2
    ]
    codepoints = table.take(codepoints, mode="clip")
    codepoints[run_starts[:, None] + np.arange(3)] = SPACE
    codepoints, offsets = collapse_spaces(codepoints, offsets)
    joined = codepoints.tobytes().decode("utf-32-le")
    return [joined[start:stop] for start, stop in zip(offsets[:-1], offsets[1:])]


def _build_patterns(phrases: Iterable[str]) -> list[str]:
    phrases = list(phrases)
    folded = fold(phrases, fold_table())
    if " " in folded:
        raise ValueError("every phrase of a lexicon needs a letter or digit")
    return [
        pattern[:-1] if phrase.endswith("*") else pattern
        for phrase, pattern in zip(phrases, folded)
    ]


@dataclass(frozen=True)
class Lexicon:
    """Folded patterns, padded with spaces to mark word boundaries. Prefix patterns omit the trailing space."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]


def make_lexicon(
    weights: Mapping[str, float] = INSULTS, exceptions: Iterable[str] = EXCEPTIONS
) -> Lexicon:
    """Build a lexicon from plain-text words and phrases. A trailing `*` matches any suffix."""
    return Lexicon(
        dict(zip(_build_patterns(weights), weights.values())),
        tuple(_build_patterns(exceptions)),
    )


class Matcher:
    """Counts lexicon terms in a single pass over folded text. Term ids follow lexicon order."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for term_id, pattern in [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def count(self, folded_text: str) -> collections.Counter[int]:
        """Count matches per term, excluding those contained in an exception phrase or a longer term."""
        matches = self._automaton.iter(folded_text) if len(self._automaton) else ()
        counts, max_end = collections.Counter(), -1
        for _, negative_end, term_id in sorted(
            (end - length, -end, term_id) for end, (term_id, length) in matches
        ):
            if -negative_end > max_end:
                max_end = -negative_end
                counts[term_id] += 1
        del counts[None]
        return counts
