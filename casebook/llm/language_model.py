"""Document scoring with an unpruned n-gram model of the corpus, stored in sharded Elias-Fano tries.

The model interpolates counts. For three words u, v, w, with c a training count and p the add-0.1 unigram model,

    P(w | u, v) = (PRIOR * p(w) + c(v w) + BOOST * c(u v w)) / (PRIOR + c(v) + BOOST * c(u v)),

which sums to 1 over the vocabulary and one unknown token. The numerator depends only on n-grams that end
in w, and the denominator only on those that end in v. Each trie node therefore stores both for its own
n-gram and each token contributes the next token's denominator, so shards keyed by the last word are independent.

To avoid skew, a word too frequent for one shard is further partitioned by the preceding word, and so on.
The counts of those frequent n-grams form a small lookup table that is replicated to every task.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm import ngram_trie, task_files
from casebook.llm.arrays import lengths_to_offsets, chained, lengths_to_segment_ids
from casebook.llm.exchange import ScatterGather, shard_count, total_text_bytes
from casebook.llm.ngram_trie import (
    STEPS_PER_DECADE,
    Ngrams,
    Trie,
    unpack_logs,
    quantise_logs,
)
from casebook.llm.texts import split_words, text_chunks, text_or_empty, word_hashes
from casebook.session import new_work_dir
from casebook.sources import files
from casebook.sources.versions import Version, VersionedFolder

ORDER = 3
SHARD_BYTES = 8 * 2**20
SMOOTHING_COUNT = 0.1
PRIOR = 2000.0
BOOST = 4.0

_CHUNK_BYTES = 8 * 2**20
_MAX_FREQUENT_NGRAMS = 1 << 21
_SAMPLE_MODULUS = 16
# Texts are lower-cased first, so no word can collide with this token.
_END_TOKEN = b"END"
# Logarithms are summed as fixed-point integers, so the sums do not depend on how their terms were sharded.
_BASE_STEPS_PER_DECADE = 2**32
_SUMS = ("n_known", "base_steps", "steps")

Terms = dict[str, np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """Model metadata sent to every task: corpus totals, `frequent` n-gram hashes and their training counts."""

    order: int
    shards: int
    folder: str
    frequent: pd.Index
    frequent_counts: np.ndarray
    texts: int = 0
    tokens: int = 0
    vocabulary: int = 0

    @property
    def smoothed_tokens(self) -> float:
        return self.tokens + SMOOTHING_COUNT * (self.vocabulary + 1)

    @property
    def weights(self) -> np.ndarray:
        """The weight of one n-gram occurrence in its numerator and the next token's denominator, by n-gram length."""
        count_weights = [
            PRIOR / self.smoothed_tokens,
            *(BOOST**depth for depth in range(self.order - 1)),
            0.0,
        ]
        return np.array(list(itertools.pairwise(count_weights)))

    @property
    def floors(self) -> np.ndarray:
        """The numerator of an unknown token and the denominator of the token that follows it."""
        return np.array([PRIOR / self.smoothed_tokens * SMOOTHING_COUNT, PRIOR])


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[Ngrams, np.ndarray]:
    """Return the n-gram ending at each token and the token count per text.

    History fingerprints are zero-padded at the start of each text.
    """
    words = split_words(pc.ascii_lower(texts), _END_TOKEN)
    word_ids, vocabulary = words.numbered()
    hashes = word_hashes(vocabulary)
    history = [(hashes >> 32).astype(np.uint32)[word_ids]]
    for _ in range(1, order):
        history.append(np.roll(history[-1], 1))
        history[-1][words.bounds[:-1]] = 0
    return Ngrams(vocabulary, hashes, word_ids, history[1:]), words.counts


def _suffix_hashes(ngrams: Ngrams) -> Iterator[np.ndarray]:
    return itertools.accumulate(
        ngrams.history, chained, initial=ngrams.hashes[ngrams.word]
    )


def _frequent_suffixes(
    ngrams: Ngrams, model: NgramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the suffixes of each n-gram in the frequent n-gram table.

    Returns their row indices by suffix length (-1 if absent) and the hash of the shortest absent suffix.
    """
    suffix_rows = np.full((model.order, len(ngrams.word)), -1, np.int32)
    suffix_rows[0], hashes = (
        model.frequent.get_indexer(ngrams.hashes)[ngrams.word],
        ngrams.hashes[ngrams.word],
    )
    for depth, fingerprints in enumerate(ngrams.history, 1):
        active = np.flatnonzero(suffix_rows[depth - 1] >= 0)
        hashes[active] = chained(hashes[active], fingerprints[active])
        suffix_rows[depth, active] = model.frequent.get_indexer(hashes[active])
    return suffix_rows, hashes


def _frequent_ngrams(documents: DataFrame, order: int, min_count: float) -> pd.Index:
    """Return the hashes of frequent n-grams, estimated from a sample. They affect only routing, not scores."""

    def count_repeated_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            for hashes in _suffix_hashes(_extract_ngrams(chunk["text"], order)[0]):
                hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {"hash": hashes[counts > 1], "count": counts[counts > 1]}
                )

    sample = documents.where(
        F.xxhash64("doc_id", "text") % _SAMPLE_MODULUS == 0
    ).select("text")
    counts = (
        sample.mapInArrow(count_repeated_ngrams, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    frequent = counts.where(F.col("count") * _SAMPLE_MODULUS >= min_count).orderBy(
        F.desc("count"), "hash"
    )
    return pd.Index(
        frequent.limit(_MAX_FREQUENT_NGRAMS)
        .toArrow()["hash"]
        .to_numpy()
        .view(np.uint64)
    )


def _with_totals(model: NgramModel, train_df: DataFrame) -> NgramModel:
    """Return a copy of `model` with the text, token, vocabulary and frequent n-gram counts of `train_df`."""
    texts_row, tokens_row, words_row = range(
        len(model.frequent), len(model.frequent) + 3
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            ngrams, _ = _extract_ngrams(chunk["text"], model.order)
            rows, _ = _frequent_suffixes(ngrams, model)
            counts = np.append(
                np.bincount(rows[rows >= 0], minlength=texts_row),
                [len(chunk), len(ngrams.word)],
            )
            seen = np.flatnonzero(counts)
            ones = np.ones(len(ngrams.words), np.int64)
            yield pa.record_batch(
                {
                    "row": seen,
                    "word": pa.nulls(len(seen), pa.binary()),
                    "count": counts[seen],
                }
            )
            yield pa.record_batch(
                {"row": ones * words_row, "word": ngrams.words, "count": ones}
            )

    counts = train_df.select("text").mapInArrow(
        count_partition, "row long, word binary, count long"
    )
    counts = counts.groupBy("row", "word").agg(
        F.when(F.isnull("word"), F.sum("count")).otherwise(1).alias("count")
    )
    aggregated = counts.groupBy("row").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(words_row + 1, np.int64)
    totals[aggregated["row"].to_numpy()] = aggregated["count"].to_numpy()
    num_texts, num_tokens, vocab_size = totals[
        [texts_row, tokens_row, words_row]
    ].tolist()
    counts = np.append(totals[:texts_row], 0)
    return replace(
        model,
        frequent_counts=counts,
        texts=num_texts,
        tokens=num_tokens,
        vocabulary=vocab_size,
    )


def _token_terms(
    ngrams: Ngrams, suffix_rows: np.ndarray, model: NgramModel, trie: Trie | None
) -> Terms:
    """Compute each token's contribution to its text's `_SUMS` from the frequent n-gram table and optional trie."""
    # N-grams with the same longest frequent suffix have the same values, so compute them once per suffix.
    longest = functools.reduce(
        lambda shorter, longer: np.where(longer < 0, shorter, longer), suffix_rows
    )
    suffixes = np.full((len(model.frequent_counts), model.order), -1)
    suffixes[longest] = suffix_rows.T
    codes = quantise_logs(
        model.floors + model.frequent_counts[suffixes] @ model.weights
    )[longest]
    counts = model.frequent_counts[model.frequent.get_indexer(ngrams.hashes)]
    steps = unpack_logs(codes).astype(np.int32)
    if trie is not None:
        counts = np.maximum(counts, trie.look_up(ngrams, codes))
        # Values never decrease along a trie path, so the larger one belongs to the longer matched suffix.
        steps = np.maximum(steps, unpack_logs(codes))
    has_next_token = ngrams.word != ngrams.words.index(_END_TOKEN + b" ").as_py()
    return {
        "n_known": (counts > 0).view(np.int8)[ngrams.word],
        "base_steps": np.rint(
            np.log10(counts + SMOOTHING_COUNT) * _BASE_STEPS_PER_DECADE
        ).astype(np.int64)[ngrams.word],
        "steps": steps[:, 0] - steps[:, 1] * has_next_token,
    }


def _sum_terms(terms: pa.Table, *keys: str) -> pa.Table:
    sums = terms.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in _SUMS]
    )
    return sums.rename_columns({f"{name}_sum": name for name in _SUMS})


def _shard_terms(
    shard_id: int,
    ngrams: Ngrams,
    train_idx: np.ndarray | None,
    model: NgramModel,
    keep: bool,
) -> Terms:
    """Compute token terms from the shard's trie file, first building it from the n-grams at `train_idx` if given."""
    suffix_rows, _ = _frequent_suffixes(ngrams, model)
    shard_path = f"{model.folder}/shard-{shard_id}.arrow"
    if train_idx is None:
        trie = (
            ngram_trie.open_mapped(shard_path)
            if task_files.exists(shard_path)
            else None
        )
        return _token_terms(ngrams, suffix_rows, model, trie)

    def get_frequent_counts(depth: int, positions: np.ndarray) -> np.ndarray:
        return model.frequent_counts[suffix_rows[depth, positions]]

    with task_files.own_folder(f"{model.folder}/attempt") as attempt_dir:
        tmp_path = f"{attempt_dir}/trie.arrow"
        ngram_trie.write(
            ngram_trie.build(
                ngrams, train_idx, get_frequent_counts, model.weights, model.floors
            ),
            tmp_path,
        )
        terms = _token_terms(
            ngrams, suffix_rows, model, ngram_trie.open_mapped(tmp_path)
        )
        if keep:
            task_files.publish(tmp_path, shard_path)
    return terms


def _score_documents(
    documents: DataFrame, model: NgramModel, learn: bool, keep: bool = False
) -> DataFrame:
    model = replace(
        model, folder=files.qualify_path(documents.sparkSession, model.folder)
    )
    history_cols = [f"before_{distance}" for distance in range(1, model.order)]

    def build_requests(chunk: pa.RecordBatch) -> tuple[pa.Table, pa.Table]:
        """Score frequent n-grams locally and build shard requests for the rest, sorted for better compression."""
        ngrams, token_counts = _extract_ngrams(chunk["text"], model.order)
        (suffix_rows, hashes), text_ids = _frequent_suffixes(
            ngrams, model
        ), lengths_to_segment_ids(token_counts)
        local, remote = np.flatnonzero(suffix_rows[-1] >= 0), np.flatnonzero(
            suffix_rows[-1] < 0
        )
        local_terms = _token_terms(
            ngrams._replace(word=ngrams.word[local]), suffix_rows[:, local], model, None
        )
        local_offsets = np.searchsorted(local, lengths_to_offsets(token_counts))
        state = {
            "doc_id": chunk["doc_id"],
            "trained_on": chunk["trained_on"],
            "n_tokens": token_counts,
        }
        state |= {
            name: np.diff(lengths_to_offsets(terms)[local_offsets])
            for name, terms in local_terms.items()
        }

        remote = remote[
            np.argsort(
                ngrams.word[remote].astype(np.int64) << 32
                | (ngrams.history[0][remote] if history_cols else 0)
            )
        ]
        requests = {
            "to": (hashes[remote] % np.uint64(model.shards)).astype(np.int32),
            "asker": 2 * text_ids[remote]
            + chunk["trained_on"].to_numpy(zero_copy_only=False)[text_ids[remote]],
            "word": ngrams.words.take(ngrams.word[remote]),
        }
        return pa.table(state), pa.table(
            requests
            | {
                name: values[remote]
                for name, values in zip(history_cols, ngrams.history)
            }
        )

    def handle_requests(requests: pa.Table) -> pa.Table:
        words = requests["word"].chunk(0).dictionary_encode()
        requester_tags = requests["asker"].to_numpy()
        history = [requests[name].to_numpy() for name in history_cols]
        ngrams = Ngrams(
            words.dictionary,
            word_hashes(words.dictionary),
            words.indices.to_numpy(),
            history,
        )
        train_idx = (
            np.flatnonzero(requester_tags & 1).astype(np.int32) if learn else None
        )
        terms = _shard_terms(requests["to"][0].as_py(), ngrams, train_idx, model, keep)
        return _sum_terms(
            pa.table({"chunk": requests["chunk"], "text": requester_tags >> 1} | terms),
            "chunk",
            "text",
        )

    def merge_responses(state: pa.Table, responses: pa.Table | None) -> pa.Table:
        for name in _SUMS if responses else ():
            totals = state[name].to_numpy().copy()
            np.add.at(totals, responses["text"].to_numpy(), responses[name].to_numpy())
            state = state.drop_columns(name).append_column(name, pa.array(totals))
        return state

    schema = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_steps long, steps long"
    first_denominator = PRIOR + model.texts * model.weights[:, 1].sum()
    base_sum = F.col("base_steps") / _BASE_STEPS_PER_DECADE
    sums = ScatterGather(
        model.shards, _CHUNK_BYTES, build_requests, handle_requests, merge_responses
    ).run(documents, schema)
    return sums.select(
        "doc_id",
        "trained_on",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (base_sum - F.col("n_tokens") * math.log10(model.smoothed_tokens)).alias(
            "base_score"
        ),
        (F.col("steps") / STEPS_PER_DECADE - math.log10(first_denominator)).alias(
            "score"
        ),
    )


def _prepare_documents(documents: DataFrame, is_training: Column) -> DataFrame:
    trained_on = F.coalesce(is_training, F.lit(False)).alias("trained_on")
    return documents.select(
        F.col("doc_id").cast("long"), trained_on, text_or_empty().alias("text")
    )


def _init_model(
    documents: DataFrame, folder: str, order: int, shard_bytes: int
) -> NgramModel:
    total_bytes = total_text_bytes(documents)
    num_shards = shard_count(documents, total_bytes, shard_bytes)
    # At about six bytes per token, an n-gram is frequent once it accounts for 5% of a shard.
    frequent = _frequent_ngrams(documents, order, total_bytes / num_shards / 120)
    return _with_totals(
        NgramModel(order, num_shards, folder, frequent, np.zeros(0)),
        documents.where("trained_on"),
    )


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    order: int = ORDER,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the rows where `is_training` is true and score all rows in one pass, without persisting the tries.

    Tokens are the ASCII-lower-cased words plus one end token; a null or empty text has only the end token.
    Returns `doc_id`, `trained_on`, `n_tokens`, `n_known`, `train_tokens`, and the log10 probabilities
    `base_score` (the unigram model) and `score` for each input row. Duplicate rows are counted and scored each
    time, ids may be null, and without training rows every token is unknown. History words are identified by
    32-bit fingerprints. Each shard handles about `shard_bytes` of text; this does not affect the scores.

    Empty input gives empty output, and other columns are ignored regardless of their names.
    """
    documents = _prepare_documents(documents, is_training)
    model = _init_model(
        documents, new_work_dir(documents.sparkSession, "ngrams"), order, shard_bytes
    )
    return _score_documents(documents, model, learn=True)


def train(
    documents: DataFrame,
    folder: str,
    order: int = ORDER,
    shard_bytes: int = SHARD_BYTES,
) -> Version:
    """Train on all `documents` and publish the model and their `scores` to `folder`.

    `folder` must be accessible from every executor.
    """
    documents, version = (
        _prepare_documents(documents, F.lit(True)),
        VersionedFolder(documents.sparkSession, folder).draft(),
    )
    model = _init_model(documents, version.path_of("tries"), order, shard_bytes)
    version.write("scores", _score_documents(documents, model, learn=True, keep=True))
    frequent = {
        "hash": model.frequent.to_numpy().view(np.int64),
        "count": model.frequent_counts[:-1],
    }
    version.write(
        "frequent", documents.sparkSession.createDataFrame(pa.table(frequent))
    )
    totals = {
        "texts": model.texts,
        "tokens": model.tokens,
        "vocabulary": model.vocabulary,
    }
    return version.publish(order=order, shards=model.shards, **totals)


def score(documents: DataFrame, folder: str) -> DataFrame:
    """Score `documents` with the latest model that `train` published to `folder`; see `train_and_score` for details."""
    version = VersionedFolder(documents.sparkSession, folder).current()
    hashes, counts = (
        column.to_numpy() for column in version.read("frequent").toArrow().columns
    )
    frequent = {
        "frequent": pd.Index(hashes.view(np.uint64)),
        "frequent_counts": np.append(counts, 0),
    }
    model = NgramModel(folder=version.path_of("tries"), **frequent, **version.facts)
    return _score_documents(
        _prepare_documents(documents, F.lit(False)), model, learn=False
    )
