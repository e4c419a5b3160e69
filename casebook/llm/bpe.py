"""Byte-level BPE encoding and decoding from a `tokenizers` JSON file, without a shuffle.

Within a chunk of texts, each distinct word is pre-tokenized and merged once; see `merge_tree` for the merge step.
"""

import json
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from casebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    to_offsets_and_bytes,
    iter_batch_slices,
)
from casebook.llm.merge_tree import Merger
from casebook.llm.texts import (
    MAX_LETTER_CODE_POINT,
    SPACE,
    map_texts,
    with_struct_fields,
)

# Byte-level BPE pre-tokenization: splits text into pieces whose boundaries no merge can cross.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_CHUNK_BYTES = 4 * 2**20
_DECODE_BATCH_SIZE = 1 << 20


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _unsupported_alphanumerics() -> frozenset[str]:
    """Return the `regex` letters and digits that the older Unicode tables in `tokenizers` treat as symbols."""
    unassigned = "".join(
        char
        for char in map(chr, range(MAX_LETTER_CODE_POINT))
        if unicodedata.category(char) == "Cn"
    )
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return frozenset(
        char
        for char in regex.findall(r"[\p{L}\p{N}]", unassigned)
        if len(pretokenize(f"!{char}")) == 1
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [model.get(option) for option in options]
    for token in config["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Select the lists at `indices` and concatenate them within each segment defined by `offsets`."""
    selected = lists.take(indices)
    return to_list_array(
        np.diff(selected.offsets.to_numpy()[offsets]), selected.flatten()
    )


@dataclass
class Tokenizer:
    """A byte-level BPE tokenizer holding the merge rules, the bytes of each token id and the added tokens."""

    merger: Merger
    spellings: pa.BinaryArray
    added: dict[str, int]
    too_new: frozenset[str]

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split before each space guaranteed to start a piece. Returns the words and each text's word offsets."""
        offsets, data = to_offsets_and_bytes(texts)
        is_word_start = np.arange(256) > SPACE
        is_word_start[
            [*_MULTIBYTE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self.added)]
        ] = False
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[spaces[is_word_start[data[spaces + 1]]]] = is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return to_binary_array(splits, data).view(
            pa.string()
        ).dictionary_encode(), np.searchsorted(splits, offsets)

    def _split(self, words: list[str]) -> list[list[str]]:
        """Pre-tokenize each word into pieces. An added token is always a separate piece."""
        added_pattern = regex.compile(r"(\L<added>)", added=list(self.added))
        joined = " ".join(words)
        if not added_pattern.search(joined) and self.too_new.isdisjoint(joined):
            return list(map(_PRETOKENIZE_PATTERN.findall, words))
        translation_table = dict.fromkeys(map(ord, self.too_new), "!")

        def pretokenize(part: str) -> list[str]:
            matches = _PRETOKENIZE_PATTERN.finditer(part.translate(translation_table))
            return (
                [part]
                if part in self.added
                else [part[match.start() : match.end()] for match in matches]
            )

        return [
            [piece for part in added_pattern.split(word) for piece in pretokenize(part)]
            for word in words
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, text_offsets = self._words(texts)
        word_pieces = self._split(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        pieces = pa.array(
            [*self.added, *(piece for word in word_pieces for piece in word)],
            pa.string(),
        ).dictionary_encode()
        added_ids = pa.array(
            [[token_id] for token_id in self.added.values()], pa.list_(pa.int32())
        )
        ids_by_piece = pa.concat_arrays(
            [added_ids, self.merger.encode(pieces.dictionary[len(added_ids) :])]
        )
        ids_by_word = _concat_lists(
            ids_by_piece,
            pieces.indices[len(added_ids) :],
            lengths_to_offsets(list(map(len, word_pieces))),
        )
        return _concat_lists(ids_by_word, words.indices, text_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings))
        )
        offsets, data = to_offsets_and_bytes(
            self.spellings.take(valid_ids).fill_null(b"")
        )
        texts = to_binary_array(
            offsets[lengths_to_offsets(token_ids.value_lengths().to_numpy())], data
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file on the driver. Raises `ValueError` unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    vocab = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_bytes = [b""] * (max([*vocab.values(), *added_tokens.values()]) + 1)
    for token, token_id in (vocab | added_tokens).items():
        token_bytes[token_id] = (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    merger = Merger(
        np.array(
            [vocab[char] for char in sorted(alphabet, key=alphabet.get)], np.int32
        ),
        np.array(
            [vocab[left] << 30 | vocab[right] for left, right in merges], np.int64
        ),
        np.array([vocab[left + right] for left, right in merges], np.int32),
    )
    return Tokenizer(
        merger,
        pa.array(token_bytes, pa.binary()),
        added_tokens,
        _unsupported_alphanumerics(),
    )


def encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids` for the full text, without truncating, padding or inserting special tokens.

    Null or empty text yields an empty list. An added token that appears in the text maps to its own id. Rows
    are encoded independently, so duplicates are preserved and no other column is read.

    Empty input yields no rows. An existing `token_ids` column is overwritten; other columns pass through.
    """
    return documents.withColumn(
        "token_ids", map_texts(tokenizer.encode, "array<int>", _CHUNK_BYTES)
    )


def round_trip(
    documents: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Add `token_ids` as in `encode_documents`, and decode them to `decoded_text` in the same task.

    If `packed`, `token_ids` is a binary column of little-endian 32-bit integers, as used in training files.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        output_ids = (
            to_binary_array(
                4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            )
            if packed
            else ids
        )
        return to_struct_array(token_ids=output_ids, decoded_text=tokenizer.decode(ids))

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded_text string"
    return with_struct_fields(
        documents, map_texts(encode_and_decode, schema, _CHUNK_BYTES)
    )


def decode_tokens(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode `token_ids` to text (empty for null). Skips null and unknown ids; invalid UTF-8 becomes U+FFFD."""

    def decode(id_lists: pa.Array) -> pa.Array:
        batch_slices = iter_batch_slices(
            id_lists.value_lengths().to_numpy(), _DECODE_BATCH_SIZE
        )
        return pa.concat_arrays(
            [tokenizer.decode(id_lists[batch_slice]) for batch_slice in batch_slices]
        )

    return F.arrow_udf(decode, "string")(
        F.coalesce(token_ids, F.array().cast("array<int>"))
    )
