"""Exact nearest-neighbour search by equi-join over feature-hashed vectors of very short texts, such as payments.

Each vector is encoded as a few signed feature indices (`words`). The squared distance between two vectors
is at least the size of the symmetric difference of their words. Corpus rows are therefore indexed by their
word subsets, and each query looks up its own subsets. Cost grows with the sum of the input sizes, not their product.

Posting lists are truncated to their top few rows. The last row is a sentinel that carries a lower bound on the
distance of all truncated rows. A query is unresolved if a sentinel ranks in its top k, or if it has too many words
or too few nearby rows. Unresolved queries are returned so the caller can fall back to the general search.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.arrow import to_matrix, to_vectors
from casebook.operators.sizing import broadcast_if_small, count_if_small
from casebook.operators.skew import salted_lookup
from casebook.session import checkpoint

# Try the smaller radius first. It needs half as many lookups and is sufficient for a large corpus.
_REACHES = (2, 4)
_QUERY_WORDS = 6
_CORPUS_WORDS = _QUERY_WORDS + max(_REACHES)
_SPARE_ROWS = 3
_SENTENCE_WORDS = 64
# Maximum number of subset hashes to broadcast (2 MiB).
_MOST_SHORT_LISTS = 2**18
# Candidates are shuffled as one bit-packed long that sorts in hit order: distance, `entry_no`, `cut` (lowest bit).
_DISTANCE_SHIFT = 58


def _words() -> Column:
    """Encode `embedding` as signed 1-based indices, repeated by count. Null for non-integers or too many words."""

    @F.arrow_udf("array<int>")
    def encode_words(vectors: pa.Array) -> pa.Array:
        values = to_matrix(vectors)
        is_encodable = (values == np.rint(values)).all(axis=1) & (
            np.abs(values).sum(axis=1, dtype=float) <= _CORPUS_WORDS
        )
        rows, dims = np.nonzero((values != 0) & is_encodable[:, None])
        counts = values[rows, dims].astype(np.int32)
        offsets = np.searchsorted(rows.repeat(abs(counts)), np.arange(len(values) + 1))
        words = ((dims + 1) * np.sign(counts)).repeat(abs(counts))
        return pa.ListArray.from_arrays(
            offsets, words.astype(np.int32), mask=pa.array(~is_encodable)
        )

    # Mark as nondeterministic so Spark doesn't duplicate the UDF call in a downstream filter.
    return encode_words.asNondeterministic()("embedding")


def _words_to_vector() -> Column:
    """Decode `words` into a dense vector of length `dimension`."""

    @F.arrow_udf("array<float>")
    def decode_words(words: pa.Array, dimension: pa.Array) -> pa.Array:
        vectors = np.zeros((len(words), dimension[0].as_py()), np.float32)
        signed_indices = words.flatten().to_numpy()
        np.add.at(
            vectors,
            (words.value_parent_indices().to_numpy(), abs(signed_indices) - 1),
            np.sign(signed_indices),
        )
        return to_vectors(vectors)

    return decode_words("words", "dimension")


def _squared_word_distance(first: str, second: str) -> Column:
    """Compute the squared distance between the vectors encoded by two word array columns."""

    def pad_words(words: pa.Array) -> np.ndarray:
        padded = pc.list_slice(
            words,
            0,
            pc.max(words.value_lengths()).as_py() or 1,
            return_fixed_size_list=True,
        )
        return padded.flatten().fill_null(0).to_numpy().reshape(len(words), -1).T

    @F.arrow_udf("long")
    def compute_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        words = np.ascontiguousarray(np.vstack([pad_words(left), -pad_words(right)]))
        return pa.array(
            sum(
                (words == word).sum(axis=0) - (words == -word).sum(axis=0)
                for word in words
            )
        )

    return compute_distance.asNondeterministic()(first, second)


def profile_sparsity(corpus: DataFrame) -> tuple[bool, bool]:
    """Return whether at least 90% of `corpus` vectors are sparse, and whether at least 90% are very short.

    The limits are `_SENTENCE_WORDS` and `_QUERY_WORDS` words. Both flags require all vectors to be integer counts.
    """

    @F.arrow_udf("double")
    def count_words(vectors: pa.Array) -> pa.Array:
        values = to_matrix(vectors)
        return pa.array(
            np.abs(values).sum(axis=1, dtype=float),
            mask=(values != np.rint(values)).any(axis=1),
        )

    n_words, n_rows = F.col("n_words"), F.count("*")
    checks = (
        F.count_if(n_words <= max_words) >= 0.9 * n_rows
        for max_words in (_SENTENCE_WORDS, _QUERY_WORDS)
    )
    word_counts = corpus.select(count_words("embedding").alias("n_words"))
    return tuple(
        word_counts.agg(
            *((F.count(n_words) == n_rows) & check for check in checks)
        ).first()
    )


def _explode_subsets(rows: DataFrame, reach: int) -> DataFrame:
    """Explode each row into one row per word `subset` obtained by dropping up to `reach` words."""
    with_masks = rows.withColumn(
        "mask", F.explode(F.expr("sequence(0, (1 << size(words)) - 1)"))
    )
    # xxhash64 skips nulls, so the hash depends only on the retained words.
    subset_words = (
        F.expr(f"IF(getbit(mask, {i}) = 0, get(words, {i}), NULL)")
        for i in range(_CORPUS_WORDS)
    )
    subsets = with_masks.withColumns(
        {"subset": F.xxhash64(*subset_words), "dropped": F.bit_count("mask")}
    )
    return subsets.filter(F.col("dropped") <= reach).drop("mask")


def _build_posting_lists(entries: DataFrame, k: int) -> DataFrame:
    """Keep the entries with the fewest dropped words per `subset`. `cut` is 1 on the last row of a full list."""
    row_number = F.row_number().over(
        Window.partitionBy("subset").orderBy("dropped", "entry_no")
    )
    ranked = _explode_subsets(
        entries.select("entry_no", "words"), max(_REACHES)
    ).withColumn("place", row_number)
    max_length = k + _SPARE_ROWS
    return ranked.filter(F.col("place") <= max_length).withColumn(
        "cut", (F.col("place") == max_length).cast("int")
    )


def _build_lookup_keys(
    queries: DataFrame, postings: DataFrame, reach: int
) -> DataFrame:
    """Return the query subsets whose posting lists may contain an entry within `reach`.

    A subset that drops more than `reach / 2` words can only match entries shorter than its query,
    which are usually rare.
    """
    lookups = _explode_subsets(queries, reach)
    half_radius = reach // 2
    is_short = (F.col("dropped") < reach - half_radius) & (
        F.size("words") - F.col("dropped") < _QUERY_WORDS - half_radius
    )
    short_subsets = checkpoint(
        postings.filter(is_short)
        .select("subset", F.lit(True).alias("listed"))
        .distinct()
    )
    if count_if_small(short_subsets, _MOST_SHORT_LISTS) is None:
        return lookups
    flagged = lookups.join(F.broadcast(short_subsets), "subset", "left")
    return flagged.filter((F.col("dropped") <= half_radius) | F.col("listed")).drop(
        "listed"
    )


def _resolve_top_k(
    queries: DataFrame,
    postings: DataFrame,
    k: int,
    reach: int,
    prev_best: DataFrame,
    prev_max_dropped: int,
) -> DataFrame:
    """Return each query's top `k` candidates as `best`, marked `settled` if they are final and within `reach`.

    Subsets that drop up to `prev_max_dropped` words are skipped, as `prev_best` already holds their top candidates.
    """
    lookups = _build_lookup_keys(queries, postings, reach).filter(
        F.col("dropped") > prev_max_dropped
    )
    lookups = lookups.withColumnsRenamed(
        {"words": "query_words", "dropped": "query_dropped"}
    )
    max_distance = F.when(
        F.col("query_dropped") <= reach // 2, max(_REACHES)
    ).otherwise(reach)
    lower_bound = F.col("query_dropped") + F.col("dropped")
    distance = F.col("distance")
    candidate = (
        F.shiftleft(distance, _DISTANCE_SHIFT)
        + F.shiftleft("entry_no", 1)
        + F.col("cut")
    )
    is_final = F.forall(
        "best",
        lambda packed: (packed % 2 == 0)
        & (F.shiftright(packed, _DISTANCE_SHIFT) <= reach),
    )
    return (
        salted_lookup(lookups, postings, "subset", F.col("query_no"))
        .filter(lower_bound <= max_distance)
        .withColumn(
            "distance",
            F.when(F.col("cut") == 1, lower_bound).otherwise(
                _squared_word_distance("query_words", "words")
            ),
        )
        .filter(distance <= max_distance)
        .select("query_no", candidate.alias("candidate"))
        .union(prev_best.select("query_no", F.explode("best")))
        # A query matches at most one posting list per subset, and those lists are in different partitions.
        .repartition("query_no")
        .groupBy("query_no")
        .agg(F.slice(F.sort_array(F.collect_set("candidate")), 1, k).alias("best"))
        .withColumn("settled", (F.size("best") == k) & is_final)
    )


def _with_query_number(queries: DataFrame) -> DataFrame:
    """Add `query_no`, a surrogate key that is cheaper to shuffle than the ID.

    For short queries, `words` replaces `embedding`, which is set to null.
    """
    encoded = queries.withColumns(
        {"words": _words(), "dimension": F.array_size("embedding")}
    )
    fallback_embedding = F.when(F.array_size("words") <= _QUERY_WORDS, None).otherwise(
        F.col("embedding")
    )
    # Checkpoint before numbering so that a retried task generates the same IDs.
    checkpointed = checkpoint(encoded.withColumn("embedding", fallback_embedding))
    return checkpoint(
        checkpointed.withColumn("query_no", F.monotonically_increasing_id())
    )


def nearest(
    queries: DataFrame, corpus: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Search short word-count vectors. Return the top `k` hits of resolved queries, and the unresolved queries."""
    passthrough_columns = corpus.drop("embedding").columns
    encoded = checkpoint(
        corpus.select(*passthrough_columns, _words().alias("words")).dropna(
            subset="words"
        )
    )
    entries = checkpoint(
        encoded.orderBy(*passthrough_columns).withColumn(
            "entry_no", F.monotonically_increasing_id()
        )
    )
    postings = checkpoint(_build_posting_lists(entries, k))
    keyed_queries = _with_query_number(queries)
    is_short = F.col("embedding").isNull()
    pending = keyed_queries.filter(is_short).select("query_no", "words")
    results = []
    prev_best = pending.limit(0).withColumn("best", F.array().cast("array<long>"))
    prev_max_dropped = -1
    for reach in _REACHES:
        ranked = checkpoint(
            _resolve_top_k(pending, postings, k, reach, prev_best, prev_max_dropped)
        )
        results.append(ranked.filter("settled"))
        prev_best = ranked.filter("NOT settled")
        prev_max_dropped = reach // 2
        pending = checkpoint(pending.join(results[-1], "query_no", "anti"))
    resolved = functools.reduce(DataFrame.union, results)
    hits = resolved.select(
        "query_no", F.posexplode("best").alias("place", "candidate")
    ).select(
        "query_no",
        F.shiftright(F.col("candidate") % 2**_DISTANCE_SHIFT, 1).alias("entry_no"),
        F.shiftright("candidate", _DISTANCE_SHIFT).cast("double").alias("distance"),
        (F.col("place") + 1).alias("hit_rank"),
    )
    hits_with_ids = hits.join(entries, "entry_no").join(
        keyed_queries.select("query_no", "query_id").hint("shuffle_hash"), "query_no"
    )
    unresolved = keyed_queries.join(
        broadcast_if_small(pending.select("query_no")), "query_no", "semi"
    )
    unresolved = unresolved.withColumn("embedding", _words_to_vector()).unionByName(
        keyed_queries.filter(~is_short)
    )
    return hits_with_ids.select(
        "query_id", *passthrough_columns, "distance", "hit_rank"
    ), checkpoint(unresolved.select(*queries.columns))
