"""Substring deduplication: remove passages found in an earlier document, using one FM-index per shard.

Searching every shard for every document would be quadratic, so passages are partitioned by content. A window's
anchor (its minimizer) is the minimum hash of its half-length phrases. Identical windows have the same anchor,
and adjacent windows usually share one. A segment is a run of windows with the same anchor.

1. Count the anchors. A segment whose anchor occurs in no other document cannot be a duplicate and is not shuffled.
2. Partition the remaining segments by anchor. Each shard indexes its segments and queries the index with them;
   the matching statistics identify the intervals that also occur in a document with a smaller id.
3. Join the intervals back to their documents and remove the words they cover.

To avoid skew, segments with a hot anchor are split into single windows, each partitioned by its own hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from casebook.llm.exchange import ScatterGather, shard_count, total_text_bytes
from casebook.llm.fm_index import FMIndex
from casebook.llm.texts import Words, row_key, split_words, text_chunks, text_or_empty
from casebook.session import checkpoint

WINDOW_WORDS = 13
SHARD_WORDS = 1_000_000
HOT_ANCHOR_THRESHOLD = 512

_MAX_RUN_LENGTH = 32
_COUNT_SHARD_BYTES = 48 * 2**20
_COUNT_CHUNK_BYTES = 4 * 2**20
_SEARCH_BATCH_SIZE = 8192
# Anchor frequency classes. Each value also approximates the segment's shuffle load relative to a typical segment.
_ALONE, _SHARED, _CROWDED = 0, 1, 3
_MAX_ID = np.iinfo(np.int64).max
_KEY_SCHEMA = "key struct<doc_id long, text_hash long>"
_INTERVAL_SCHEMA = f"{_KEY_SCHEMA}, first int, stop int"


class _Segments(NamedTuple):
    """Segment `s` belongs to text `text[s]` and contains `windows[s]` windows starting at word `first[s]`."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def _split_segments(words: Words, window: int) -> _Segments:
    phrase_length = max(window // 2, 1)
    anchors = words.phrase_hashes(phrase_length)
    for _ in range(window - phrase_length):
        anchors = np.minimum(anchors[:-1], anchors[1:])
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    text_ids = lengths_to_segment_ids(window_counts)
    anchors = anchors[starts]
    is_run_start = np.diff(text_ids, prepend=-1) != 0
    is_run_start[1:] |= anchors[1:] != anchors[:-1]
    run_offsets = starts - np.maximum.accumulate(np.where(is_run_start, starts, 0))
    heads = np.flatnonzero(run_offsets % _MAX_RUN_LENGTH == 0)
    return _Segments(
        text_ids[heads],
        starts[heads],
        np.diff(heads, append=len(starts)),
        anchors[heads],
    )


def _anchor_frequencies(documents: DataFrame, window: int, crowded: int) -> DataFrame:
    """Return `marks` (one byte per segment) and their sum `load` for each `key` sharing an anchor with another row."""
    num_shards = shard_count(documents, total_text_bytes(documents), _COUNT_SHARD_BYTES)

    def build_requests(chunk: pa.RecordBatch) -> tuple[pa.Table, pa.Table]:
        """Return the chunk state and one request per distinct anchor.

        The state's `back` column holds each segment's offset from the first occurrence of its anchor.
        """
        segments = _split_segments(split_words(chunk["text"]), window)
        codes, anchors = pd.factorize(segments.anchor)
        first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        backrefs = to_list_array(
            np.bincount(segments.text, minlength=len(chunk)),
            np.arange(len(codes)) - first_idx[codes],
        )
        # 32 bits suffice within a shard: hash collisions cause extra searches but never a missed duplicate.
        quotients, shard_ids = np.divmod(anchors, np.uint64(num_shards))
        is_shared = (
            np.bincount(codes, segments.text != segments.text[first_idx[codes]]) > 0
        )
        requests = {
            "to": shard_ids.astype(np.int32),
            "anchor": quotients.astype(np.uint32),
            "segment": first_idx,
        }
        requests |= {"count": np.bincount(codes), "shared": is_shared}
        return pa.table({"key": chunk["key"], "back": backrefs}), pa.table(requests)

    def classify_anchors(requests: pa.Table) -> pa.Table:
        codes, _ = pd.factorize(requests["anchor"].to_numpy())
        totals = np.bincount(codes, requests["count"].to_numpy())[codes]
        is_shared = np.bincount(codes, 1 + requests["shared"].to_numpy())[codes] > 1
        marks = pa.array(np.where(totals >= crowded, _CROWDED, _SHARED))
        return (
            requests.select(["chunk", "segment"])
            .append_column("mark", marks)
            .filter(is_shared)
        )

    def merge_responses(state: pa.Table, responses: pa.Table | None) -> pa.Table:
        backrefs = state["back"].combine_chunks()
        marks = np.full(len(backrefs.values), _ALONE, np.uint8)
        bounds = backrefs.offsets.to_numpy()
        if responses:
            marks[responses["segment"].to_numpy()] = responses["mark"].to_numpy()
        marks = marks[np.arange(len(marks)) - backrefs.values.to_numpy()]
        load = np.diff(lengths_to_offsets(marks)[bounds])
        return pa.table(
            {"key": state["key"], "marks": to_binary_array(bounds, marks), "load": load}
        ).filter(load > 0)

    scatter_gather = ScatterGather(
        num_shards,
        _COUNT_CHUNK_BYTES,
        build_requests,
        classify_anchors,
        merge_responses,
    )
    return scatter_gather.run(
        documents, f"{_KEY_SCHEMA}, marks binary, load long"
    ).distinct()


def _ranks(keys: pa.StructArray) -> np.ndarray:
    """Return the dense rank of each `doc_id` in ascending order, nulls last."""
    return np.unique(
        keys.field("doc_id").fill_null(_MAX_ID).to_numpy(), return_inverse=True
    )[1].astype(np.int32)


def _min_rank_per_group(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the minimum rank for each zero-based group id."""
    min_ranks = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(ranks.dtype).max, ranks.dtype
    )
    np.minimum.at(min_ranks, group_ids, ranks)
    return min_ranks


def _route_segments(
    chunk: pa.RecordBatch, window: int, num_shards: int
) -> pa.RecordBatch:
    """Assign a chunk's marked segments to shards. `passage` is null for duplicates resolved within the chunk."""
    words = split_words(chunk["text"])
    segments = _split_segments(words, window)
    marks = np.frombuffer(b"".join(chunk["marks"].to_pylist()), np.uint8)
    shared, hot = (
        _Segments(*(array[marks == mark] for array in segments))
        for mark in (_SHARED, _CROWDED)
    )
    hot_starts = concat_ranges(hot.first, hot.windows)
    window_hashes = (
        words.phrase_hashes(window)[hot_starts] if len(hot_starts) else hot.anchor
    )
    hot = _Segments(
        np.repeat(hot.text, hot.windows),
        hot_starts,
        np.ones_like(hot_starts),
        window_hashes,
    )
    text_ids, first, window_counts, shard_keys = map(np.concatenate, zip(shared, hot))
    stop = first + window_counts + window - 1
    passages = pa.array(words.phrases(first, stop), pa.binary())

    # A single window can occur in a third of all documents, so only its earliest copies in the chunk query the index.
    codes = passages[len(shared.text) :].dictionary_encode().indices.to_numpy()
    ranks = _ranks(chunk["key"])[hot.text]
    resolved = np.append(
        np.zeros(len(shared.text), bool),
        ranks > _min_rank_per_group(codes, ranks)[codes],
    )
    shard_keys[resolved] = (
        chunk["spread"].to_numpy().view(np.uint64)[text_ids[resolved]]
    )
    extends_previous = np.append(
        False, resolved[1:] & resolved[:-1] & (first[1:] < stop[:-1])
    )[: len(first)]
    heads = np.flatnonzero(~extends_previous)
    text_ids = text_ids[heads]
    first = first[heads]
    stop = np.maximum.reduceat(stop, heads)
    return pa.record_batch(
        {
            "key": chunk["key"].take(text_ids),
            "first": (first - words.bounds[text_ids]).astype(np.int32),
            "stop": (stop - words.bounds[text_ids]).astype(np.int32),
            "passage": passages.take(pa.array(heads, mask=resolved[heads])),
            "shard": (shard_keys[heads] % np.uint64(num_shards)).astype(np.int32),
        }
    )


def _search_shard(segments: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the intervals of `segments` that also occur in a segment with a smaller `doc_id`."""
    passages = segments["passage"].dictionary_encode()
    ranks = _ranks(segments["key"])
    codes = passages.indices.to_numpy()
    words = split_words(passages.dictionary)
    min_ranks, (symbols, _) = _min_rank_per_group(codes, ranks), words.numbered()
    index = FMIndex(symbols, words.bounds, min_ranks)

    # All later copies of a passage have the same result, so they share a single query.
    row_queries = pd.DataFrame(
        {
            "question": 2 * codes + (ranks > min_ranks[codes]),
            "row": np.arange(len(codes)),
        }
    )
    queries = np.unique(row_queries["question"])
    matches = []
    for batch in np.split(
        queries, range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE)
    ):
        passage_ids, is_later = np.divmod(batch, 2)
        first = words.bounds[passage_ids]
        stop = words.bounds[passage_ids + 1]
        hits, start, end = index.long_matches(
            symbols, first, stop, min_ranks[passage_ids] + is_later, window
        )
        matches.append(
            pd.DataFrame(
                {
                    "question": batch[hits],
                    "start": start - first[hits],
                    "words": end - start,
                }
            )
        )
    matches = row_queries.merge(pd.concat(matches), on="question")
    matched = segments.select(["key", "first"]).take(matches["row"].to_numpy())
    first = matched["first"].to_numpy() + matches["start"].to_numpy(np.int32)
    yield pa.record_batch(
        {
            "key": matched["key"],
            "first": first,
            "stop": first + matches["words"].to_numpy(np.int32),
        }
    )


def _remove_intervals(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the words covered by `intervals` from each text."""
    words = split_words(chunk["text"])
    intervals = chunk["intervals"]
    offsets = np.repeat(
        words.bounds[:-1], intervals.value_lengths().fill_null(0).to_numpy()
    )
    first, stop = (
        offsets + endpoints.to_numpy() for endpoints in intervals.flatten().flatten()
    )
    depth = np.cumsum(
        np.bincount(first, minlength=len(words.starts))
        - np.bincount(stop, minlength=len(words.starts))
    )
    keep_mask = depth[:-1] == 0
    lengths = np.diff(words.starts)
    content = np.frombuffer(words.content, np.uint8)[
        np.repeat(keep_mask, lengths)
    ].tobytes()
    byte_offsets = lengths_to_offsets(lengths * keep_mask)[words.bounds].tolist()
    texts = [
        content[start : max(start, end - 1)]
        for start, end in zip(byte_offsets, byte_offsets[1:])
    ]
    return pa.record_batch(
        {
            "doc_id": chunk["key"].field("doc_id"),
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(~keep_mask)[words.bounds]),
            "kept_text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed` and `kept_text` (the remaining words joined
    by single spaces). Windows are matched exactly against the original input. Repeats within a text or among
    rows with the same id are kept, as are texts shorter than a window. Null ids sort last.
    Each index holds about `shard_words` words, and an anchor with at least `crowded` segments is treated as a
    hot key; neither setting affects the result.

    Null text is treated as empty. Empty input returns an empty result, and other columns are ignored.
    """
    documents = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    marks = checkpoint(_anchor_frequencies(documents, window, crowded))
    total_load = marks.agg(F.sum("load")).first()[0] or 0
    num_shards = shard_count(documents, total_load * window * 1.5, shard_words)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = (batch.filter(batch["marks"].is_valid()) for batch in batches)
        return (
            _route_segments(chunk, window, num_shards) for chunk in text_chunks(marked)
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unresolved = []
        for batch in batches:
            yield batch.filter(batch["passage"].is_null()).select(
                ["key", "first", "stop"]
            )
            unresolved.append(batch.filter(batch["passage"].is_valid()))
        if any(map(len, unresolved)):
            yield from _search_shard(pa.concat_batches(unresolved), window)

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_remove_intervals, text_chunks(batches))

    # Both joins keep all documents so that Spark shuffles the texts once and reuses the exchange.
    marked = documents.join(marks.drop("load").hint("shuffle_hash"), "key", "left")
    marked = marked.withColumn("spread", F.xxhash64("key"))
    segments = marked.mapInArrow(
        route_batches, f"{_INTERVAL_SCHEMA}, passage binary, shard int"
    )
    intervals = (
        segments.repartitionById(num_shards, "shard")
        .mapInArrow(search, _INTERVAL_SCHEMA)
        .repartition("key")
    )
    intervals = intervals.groupBy("key").agg(
        F.collect_set(F.struct("first", "stop")).alias("intervals")
    )
    with_intervals = documents.join(intervals.hint("shuffle_hash"), "key", "left")
    return with_intervals.mapInArrow(
        remove_duplicates, "doc_id long, n_words long, n_removed long, kept_text string"
    )
