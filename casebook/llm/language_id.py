"""Language identification with hyperdimensional profiles.

Every letter is a random vector of +1 and -1. An n-gram binds its letters by multiplying their vectors,
each rotated by its distance from the end, and a text's profile bundles all its n-grams by summing them. A
language's prototype is the profile of all its training texts, and a text is assigned the language whose
prototype has the highest cosine similarity (Joshi, Halseth and Kanerva, "Language Geometry Using Random
Indexing", 2016).
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.arrow import to_vectors, normalize_rows
from casebook.llm.arrays import to_struct_array, lengths_to_segment_ids
from casebook.llm.texts import (
    CHUNK_BYTES,
    SPACE,
    character_table,
    code_points,
    map_texts,
    collapse_spaces,
    text_chunks,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_BIND_BATCH_SIZE = 512
_TEXT_BATCH_SIZE = 1024


def _normalize_letter(character: str) -> int:
    if character.isalpha():
        return ord(character.lower()[0])
    return 0 if unicodedata.category(character).startswith("M") else SPACE


@dataclass(frozen=True)
class Profiler:
    """Encodes texts as profiles, lower-casing letters and collapsing separators to a space; `ngram` is at most 3."""

    dimension: int = 4096
    ngram: int = 3
    letters: np.ndarray = field(
        default_factory=lambda: character_table(_normalize_letter), repr=False
    )

    def letter_vectors(self, codes: np.ndarray) -> np.ndarray:
        """Derive each code point's vector from its hash, so all tasks agree without a shared lookup table."""
        digests = b"".join(
            hashlib.shake_128(chr(code).encode()).digest(self.dimension // 8)
            for code in codes
        )
        return (
            1 - 2 * np.unpackbits(np.frombuffer(digests, np.uint8)).view(np.int8)
        ).reshape(-1, self.dimension)

    def bundle(
        self, texts: list[str], profile_ids: np.ndarray, num_profiles: int
    ) -> np.ndarray:
        """Return `num_profiles` profiles, each summing the n-gram vectors of the texts `profile_ids` maps to it."""
        codes, offsets = code_points(texts)
        codes, offsets = collapse_spaces(self.letters.take(codes, mode="clip"), offsets)
        text_ids = lengths_to_segment_ids(np.diff(offsets))
        profiles = np.zeros((num_profiles, self.dimension), np.float32)
        for start in range(0, len(codes), CHUNK_BYTES):
            window = slice(start, start + CHUNK_BYTES + self.ngram - 1)
            self._add(profiles, codes[window], text_ids[window], profile_ids)
        return profiles

    def _add(
        self,
        profiles: np.ndarray,
        codes: np.ndarray,
        text_ids: np.ndarray,
        profile_ids: np.ndarray,
    ) -> None:
        """Bind each distinct n-gram once, and add it to `profiles` in place by multiplying with a count matrix."""
        letter_ids, alphabet = pd.factorize(codes)
        num_profiles = len(profiles)
        shape = (len(alphabet),) * self.ngram
        end_text_ids = text_ids[self.ngram - 1 :]
        starts = np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
        ngram_letters = [letter_ids[offset:][starts] for offset in range(self.ngram)]
        ngram_ids, ngrams = pd.factorize(np.ravel_multi_index(ngram_letters, shape))
        pair_keys, pair_counts = np.unique(
            ngram_ids * num_profiles + profile_ids[text_ids[starts]], return_counts=True
        )

        vectors = self.letter_vectors(alphabet)
        rotated = [
            np.roll(vectors, self.ngram - 1 - offset, axis=1)
            for offset in range(self.ngram)
        ]
        for start in range(0, len(ngrams), _BIND_BATCH_SIZE):
            batch_letters = np.unravel_index(
                ngrams[start : start + _BIND_BATCH_SIZE], shape
            )
            ngram_vectors = np.prod(
                [table[idx] for table, idx in zip(rotated, batch_letters)],
                axis=0,
                dtype=np.int8,
            )
            batch = slice(
                *np.searchsorted(
                    pair_keys,
                    [start * num_profiles, (start + len(ngram_vectors)) * num_profiles],
                )
            )
            profile_rows, inverse = np.unique(
                pair_keys[batch] % num_profiles, return_inverse=True
            )
            counts = np.zeros((len(profile_rows), len(ngram_vectors)), np.float32)
            counts[inverse, pair_keys[batch] // num_profiles - start] = pair_counts[
                batch
            ]
            profiles[profile_rows] += counts @ ngram_vectors.astype(np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model with one unit-norm row in `prototypes` for each of the sorted `languages`."""

    profiler: Profiler
    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    documents: DataFrame, profiler: Profiler | None = None
) -> LanguageProfiles:
    """Fit one prototype per `lang` by bundling the full `text` of its rows.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are counted each time. Raises
    `ValueError` for more than `MAX_LANGUAGES` languages, since every task must hold all prototypes in memory.
    """
    profiler = profiler or Profiler()
    examples = documents.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    lang_index = pd.Index(languages)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), profiler.dimension), np.int64)
        for chunk in text_chunks(batches):
            lang_ids, profile_ids = np.unique(
                lang_index.get_indexer(chunk["lang"].to_pylist()), return_inverse=True
            )
            sums[lang_ids] += profiler.bundle(
                chunk["text"].to_pylist(), profile_ids, len(lang_ids)
            ).astype(np.int64)
        lang_ids = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"language": lang_ids, "sums": to_vectors(sums[lang_ids])}
        )

    partials = examples.mapInArrow(
        bundle_partition, "language long, sums array<long>"
    ).select("language", F.posexplode("sums"))
    language, position, total = (
        partials.groupBy("language", "pos").agg(F.sum("col")).toArrow().columns
    )
    prototypes = np.zeros((len(languages), profiler.dimension))
    prototypes[language.to_numpy(), position.to_numpy()] = total.to_numpy()
    is_fitted = prototypes.any(axis=1)
    return LanguageProfiles(
        profiler,
        lang_index[is_fitted].tolist(),
        normalize_rows(prototypes[is_fitted], np.float64),
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `score`, its cosine similarity clipped at 0, using only the full `text`.

    A text that is null or has no letters is labelled `und` with score 0, as is every text if no language was
    fitted. Identical texts get identical results, and ties go to the language that sorts first.

    Empty input gives empty output. Other columns are preserved, unless an added column of the same name
    overwrites them.
    """
    labels = pa.array([UNDETERMINED, *profiles.languages], pa.string())

    def predict(texts: list[str]) -> pa.StructArray:
        text_profiles = profiles.profiler.bundle(
            texts, np.arange(len(texts)), len(texts)
        )
        scores = np.round(
            normalize_rows(text_profiles, np.float64) @ profiles.prototypes.T, 12
        )
        scores = np.column_stack(
            [np.where(text_profiles.any(axis=1), -2.0, 0.0), scores]
        )
        return to_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)),
            score=scores.max(axis=1).clip(0, 1),
        )

    def predict_in_batches(texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        return pa.concat_arrays([predict(batch.to_pylist()) for batch in batches])

    return with_struct_fields(
        documents, map_texts(predict_in_batches, "lang_pred string, score double")
    )
