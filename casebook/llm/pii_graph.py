"""Build a skip-chain graph from texts: token nodes with features, and edges between adjacent and repeated tokens.

A lowercase word is never PII unless it is the value of a secret, so it needs no node. Tokens that differ
only in case, accents or internal punctuation are treated as mentions of the same word.
Shape and context features are weighted by 1 / mention count, so repetition does not accumulate evidence
against a word being PII. A cue before any mention keeps its full weight and applies to all mentions.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd

from casebook.llm import pii_patterns
from casebook.llm.arrays import (
    lengths_to_offsets,
    chained,
    lengths_to_segment_ids,
    concat_ranges,
)
from casebook.llm.skip_chain import Graph, Weights
from casebook.llm.texts import SPACE, character_table, code_points

KINDS = (*pii_patterns.KINDS, "name", "secret")
EMAIL, IP, CARD, PHONE, NAME, SECRET, OUTSIDE = range(len(KINDS) + 1)

_LOWER, _UPPER, _DIGIT, _AT, _DOT, _JOINER, _ASSIGNS, _BREAKS = (
    1 << bit for bit in range(8)
)
_LETTER = _LOWER | _UPPER
_ALNUM = _LOWER | _UPPER | _DIGIT
_SYMBOL_CLASSES = {"@": _AT, ".": _DOT, ":": _ASSIGNS, "=": _ASSIGNS} | dict.fromkeys(
    "-_+%/", _JOINER
)
_SYMBOL_CLASSES |= dict.fromkeys(" \t\"'()", 0)

_WORD, _CAPITALISED, _CAPITALS, _NUMBER, _DOTTED, _GROUPED, _CODE, _ADDRESS = (
    _SHAPES
) = range(8)
_LENGTH_BINS = (3, 4, 7, 12, 20)
_SPACED, _AFTER_DOT, _ASSIGNED, _APART = _GAPS = range(4)
_NO_CUE, _TITLE, _NAMING, _SECRECY, _CALLING, _KEY_FORM = _CUE_KINDS = range(6)
_NEIGHBOURS, _ONE_PHRASE, _SKIP = _EDGE_KINDS = range(3)

# Cue words that precede PII, in English, German, French and Spanish.
_CUES = {
    _TITLE: "mr mrs ms dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    _NAMING: "name surname author patient customer vorname nachname prénom nombre apellido",
    _SECRECY: "password passwd pwd passphrase secret token passwort contraseña "
    "api_key access_key private_key secret_key secret_access_key access_token auth_token client_secret",
    _CALLING: "tel phone telephone mobile fax telefon téléphone teléfono",
}
_SHAPE_FEATURES = len(_SHAPES) * (len(_LENGTH_BINS) + 1)
_NEIGHBOUR_FEATURES = len(_SHAPES) * len(_GAPS) * len(_SHAPES)


def prior_weights() -> Weights:
    """Return the initial weights: PII requires a cue, and phrases and repeated mentions favour the same label."""
    shapes = np.zeros((len(KINDS) + 1, len(_SHAPES), len(_LENGTH_BINS) + 1))
    shapes[:OUTSIDE] = -8
    shapes[NAME, _CAPITALISED] = shapes[PHONE, _NUMBER : _GROUPED + 1] = -2
    shapes[SECRET, :, :2] = -16
    cues = np.zeros((len(KINDS) + 1, len(_CUE_KINDS), len(_GAPS), len(_SHAPES)))
    cues[NAME, _TITLE, [_SPACED, _AFTER_DOT], _CAPITALISED] = cues[
        NAME, _NAMING, _ASSIGNED, _CAPITALISED
    ] = 12
    cues[SECRET, _SECRECY, _ASSIGNED] = cues[
        PHONE, _CALLING, :_APART, _NUMBER : _GROUPED + 1
    ] = 12
    cues[SECRET, _KEY_FORM] = 16
    neighbours = np.zeros((len(KINDS) + 1, _NEIGHBOUR_FEATURES))
    feature_weights = [
        table.reshape(len(table), -1) for table in (shapes, neighbours, cues)
    ]
    edge_weights = {_NEIGHBOURS: 0.0, _ONE_PHRASE: 6.0, _SKIP: 10.0}
    return Weights(
        np.hstack(feature_weights),
        np.array([edge_weights[kind] for kind in _EDGE_KINDS]),
    )


def _encode_character(character: str) -> int:
    """Pack the character class into the low byte and the lowercase, unaccented code point into the higher bits."""
    if character.isalpha() or unicodedata.category(character) == "Mn":
        char_class = _UPPER if character.isupper() else _LOWER
    else:
        char_class = (
            _DIGIT if character.isdecimal() else _SYMBOL_CLASSES.get(character, _BREAKS)
        )
    base_char, *marks = unicodedata.normalize("NFD", lower := character.lower()[0])
    return (
        ord(base_char if all(map(unicodedata.combining, marks)) else lower) << 8
        | char_class
    )


class Nodes(NamedTuple):
    """Per-node token location, pattern-assigned label (-1 if none), and whether it directly follows the prior node."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    known: np.ndarray
    follows: np.ndarray


def _token_shapes(first_char_class: np.ndarray, classes: np.ndarray) -> np.ndarray:
    has_letters = classes & _LETTER > 0
    has_digits = classes & _DIGIT > 0
    conditions = {
        _ADDRESS: classes & _AT > 0,
        _CODE: has_letters & has_digits,
        _DOTTED: has_digits & (classes & _DOT > 0),
        _GROUPED: has_digits & (classes & _JOINER > 0),
        _NUMBER: has_digits,
        _CAPITALS: classes & _LOWER == 0,
        _CAPITALISED: first_char_class == _UPPER,
    }
    return np.select(list(conditions.values()), list(conditions), _WORD)


def _find_access_key_tokens(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[int]:
    """Return the indices of tokens that match an access key format. These need no cue word."""
    return [
        token
        for token in np.flatnonzero(
            ends - starts >= pii_patterns.MIN_ACCESS_KEY_LENGTH
        ).tolist()
        if pii_patterns.ACCESS_KEY_PATTERN.fullmatch(
            chars[starts[token] : ends[token]].tobytes().decode("utf-32-le")
        )
    ]


class GraphBuilder:
    """Build token graphs. A token is a run of alphanumerics, optionally joined by single signs like `.`, `-` or `@`."""

    def __init__(self):
        self._characters = character_table(_encode_character)
        cues = {word: kind for kind, words in _CUES.items() for word in words.split()}
        kind_by_hash = dict(
            zip(
                self._tokens(code_points(list(cues))[0])[-1], cues.values(), strict=True
            )
        )
        self._cue_spellings = pd.Index(list(kind_by_hash), dtype=np.uint64)
        self._cue_kinds = np.array([*kind_by_hash.values(), _NO_CUE])

    def _tokens(self, chars: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each token's start, end, shape, preceding gap type and normalised spelling hash."""
        encoded = self._characters.take(chars, mode="clip")
        classes = encoded.astype(np.uint8)
        is_alnum = classes & _ALNUM > 0
        in_token = is_alnum.copy()
        in_token[1:-1] |= (
            (classes[1:-1] & (_AT | _DOT | _JOINER) > 0) & is_alnum[:-2] & is_alnum[2:]
        )
        bounds = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        starts, ends = bounds[::2], bounds[1::2]
        run_classes = np.bitwise_or.reduceat(classes, np.append(0, bounds))
        delims = run_classes[:-1:2]
        gaps = np.select(
            [delims == 0, delims == _DOT, delims == _ASSIGNS],
            [_SPACED, _AFTER_DOT, _ASSIGNED],
            _APART,
        )
        normalised = (encoded >> 8)[is_alnum]
        lengths = (
            ends
            - starts
            - np.diff(np.searchsorted(np.flatnonzero(in_token & ~is_alnum), bounds))[
                ::2
            ]
        )
        positions = concat_ranges(np.zeros_like(starts), lengths).view(np.uint64)
        hashes = np.add.reduceat(
            chained(positions, normalised), lengths_to_offsets(lengths)[:-1]
        )
        return (
            starts,
            ends,
            _token_shapes(classes[starts], run_classes[1::2]),
            gaps,
            hashes,
        )

    def build(
        self, texts: list[str], known_spans: list[list[pii_patterns.Span]]
    ) -> tuple[Graph, Nodes]:
        """Build the graph for `texts`, with no edges across texts. Later `known_spans` take precedence on overlap."""
        chars, bounds = code_points(texts)
        starts, ends, shapes, gaps, hashes = self._tokens(chars)
        text_ids = lengths_to_segment_ids(np.diff(np.searchsorted(starts, bounds)))
        is_text_start = np.diff(text_ids, prepend=-1) != 0
        gaps[is_text_start] = _APART
        cues = np.where(
            is_text_start,
            _NO_CUE,
            np.roll(self._cue_kinds[self._cue_spellings.get_indexer(hashes)], 1),
        )
        cues[_find_access_key_tokens(chars, starts, ends)] = _KEY_FORM
        prev_shapes = np.where(is_text_start, _WORD, np.roll(shapes, 1))
        labels = np.full(len(starts), -1, np.int8)
        for offset, spans in zip(bounds + 1, known_spans):
            for start, label, end in spans:
                labels[
                    np.searchsorted(ends, offset + start, "right") : np.searchsorted(
                        starts, offset + end
                    )
                ] = label

        word_keys = chained(hashes, text_ids.astype(np.uint64))
        secret_word_keys = word_keys[
            ((cues == _SECRECY) & (gaps == _ASSIGNED)) | (cues == _KEY_FORM)
        ]
        tokens = np.flatnonzero(
            (shapes != _WORD) | pd.Index(word_keys).isin(secret_word_keys)
        )
        shapes = shapes[tokens]
        gaps = gaps[tokens]
        cues = cues[tokens]
        lengths = ends[tokens] - starts[tokens]
        linkable = np.flatnonzero(lengths >= np.where(shapes == _CAPITALISED, 3, 4))
        mentions = pd.Series(linkable).groupby(word_keys[tokens[linkable]], sort=False)
        first_mention = mentions.transform("min").to_numpy()
        mention_weights = np.ones(len(tokens))
        mention_weights[linkable] = 1 / mentions.transform("size").to_numpy()
        features = [
            shapes * (len(_LENGTH_BINS) + 1) + np.digitize(lengths, _LENGTH_BINS),
            _SHAPE_FEATURES
            + (prev_shapes[tokens] * len(_GAPS) + gaps) * len(_SHAPES)
            + shapes,
            _SHAPE_FEATURES
            + _NEIGHBOUR_FEATURES
            + (cues * len(_GAPS) + gaps) * len(_SHAPES)
            + shapes,
        ]

        follows = (np.diff(tokens, prepend=-2) == 1) & (gaps == _SPACED)
        right = np.flatnonzero(follows)
        numeric = np.isin(shapes, (_NUMBER, _DOTTED, _GROUPED))
        is_name = (
            (shapes[right] == _CAPITALISED)
            & (shapes[right - 1] == _CAPITALISED)
            & (cues[right] == _NO_CUE)
        )
        is_phrase = (is_name & (chars[starts[tokens[right]] - 1] == SPACE)) | (
            numeric[right] & numeric[right - 1]
        )
        skip_edges = np.array([first_mention, linkable])[:, first_mention != linkable]
        edge_kinds = np.append(
            np.where(is_phrase, _ONE_PHRASE, _NEIGHBOURS),
            np.full(skip_edges.shape[1], _SKIP),
        )
        values = np.array([mention_weights, mention_weights, cues != _NO_CUE])
        graph = Graph(
            np.array(features),
            values,
            np.hstack([[right - 1, right], skip_edges]),
            edge_kinds,
        )
        offsets = bounds[text_ids[tokens]] + 1
        return graph, Nodes(
            text_ids[tokens],
            starts[tokens] - offsets,
            ends[tokens] - offsets,
            labels[tokens],
            follows,
        )
