"""Text utilities for Arrow batches: size-bounded chunking and vectorised word and character tokenisation."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_offsets_and_bytes,
    chained,
    iter_batch_slices,
)
from casebook.session import unique_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 2**20
SPACE = ord(" ")
# Unicode has no letters or digits at or above this code point.
MAX_LETTER_CODE_POINT = 0x3FFFF


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a composite key of `doc_id` and a text hash, to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` on row boundaries into chunks of at most `chunk_bytes` of `text`, or a single row."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, in size-bounded chunks that never split a text."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_batch_slices(
                pc.binary_length(texts).to_numpy(), chunk_bytes
            ):
                yield func(texts[row_slice])

    return F.arrow_udf(apply_in_chunks, return_type)(text_or_empty())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any columns of the same name."""
    temp_col = unique_name("fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


class Words(NamedTuple):
    """A batch of tokenised texts, stored in `content` with one space after each word.

    Word `i` begins at byte `starts[i]`, and text `t` spans the words from `bounds[t]` to `bounds[t + 1]`.
    """

    content: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def phrases(self, first: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each non-empty range `[first, stop)`."""
        content = self.content
        ends = self.starts[stop] - 1
        return [
            content[start:end]
            for start, end in zip(self.starts[first].tolist(), ends.tolist())
        ]

    def numbered(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = to_binary_array(self.starts, self.content).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def phrase_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word. N-grams may cross text boundaries."""
        word_ids, vocabulary = self.numbered()
        unigram_hashes = np.pad(word_hashes(vocabulary)[word_ids], (0, length))
        hashes = np.zeros(len(word_ids), np.uint64)
        for offset in range(length):
            hashes = chained(hashes, unigram_hashes[offset : offset + len(word_ids)])
        return hashes


def split_words(texts: pa.Array, sentinel: bytes = b"") -> Words:
    """Tokenise each text into matches of `WORD_PATTERN`, appending `sentinel` to each text if given."""
    offsets, content = to_offsets_and_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), sentinel, b"", b" ")
    )
    is_whitespace = (content == SPACE) | ((content >= 0x09) & (content <= 0x0D))
    is_word_end = is_whitespace.copy()
    is_word_end[:1] = False
    is_word_end[1:] &= ~is_whitespace[:-1]
    keep_mask = is_word_end | ~is_whitespace
    content = content[keep_mask]
    ends = np.flatnonzero(is_word_end[keep_mask])
    content[ends] = SPACE
    return Words(
        content.tobytes(),
        np.append(0, ends + 1),
        np.searchsorted(np.flatnonzero(is_word_end), offsets),
    )


def word_hashes(words: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def character_table(map_char: Callable[[str], int]) -> np.ndarray:
    """Build a lookup table of `map_char` results by code point. Read it with `take(points, mode="clip")`."""
    return np.fromiter(
        (map_char(chr(point)) for point in range(MAX_LETTER_CODE_POINT)),
        np.uint32,
        MAX_LETTER_CODE_POINT,
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of `texts`, each padded with a space on both sides."""
    joined = "".join(f" {text} " for text in texts)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        [len(text) + 2 for text in texts]
    )


def collapse_spaces(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove zeros from translated `code_points` output and collapse consecutive spaces within each text."""
    zero_indices = np.flatnonzero(points == 0)
    points = np.delete(points, zero_indices)
    offsets = offsets - np.searchsorted(zero_indices, offsets)
    is_space = points == SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
