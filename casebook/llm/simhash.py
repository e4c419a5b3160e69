"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Probing every tree with every fingerprint would be quadratic, so the 64 bits are split into blocks. Two
fingerprints within Hamming distance k differ in at most k blocks, and therefore share a shard keyed by
some combination of the remaining blocks. Each shard is one BK-tree, probed with its own fingerprints.
A skewed shard is split into trees of bounded size, which are broadcast to its other parts.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm import bk_tree
from casebook.llm.arrays import (
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    iter_batch_slices,
    union_sets,
)
from casebook.llm.texts import map_texts, row_key, split_words
from casebook.operators.graph import connected_components
from casebook.operators.skew import split_key_groups, salted_lookup
from casebook.session import checkpoint, unique_name

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_TREE_NODES = 2048
MAX_BROADCAST_NODES = 1_000_000

_SEED = 42
_TARGET_SHARD_SIZE = 256
_SEARCH_BATCH_SIZE = 50_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text` as a long: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle is counted. A text shorter than
    `shingle_words` forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        text_ids = lengths_to_segment_ids(shingle_counts)
        hashes = map(
            xxhash.xxh64_intdigest,
            words.phrases(starts, starts + widths[text_ids]),
            itertools.repeat(_SEED),
        )
        bit_counts = [
            np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in np.fromiter(hashes, "<u8", len(starts))
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return pa.array(
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return map_texts(compute_simhash, "long")


def shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` match under at least one.

    The number and width of the masks grow with `num_fingerprints` to keep the typical shard small.
    """
    target_bits = min(math.log2(max(num_fingerprints / _TARGET_SHARD_SIZE, 1)), 32)
    blocks_per_mask = max(1, math.ceil(target_bits * max_distance / (64 - target_bits)))
    num_blocks = max_distance + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in itertools.combinations(blocks, blocks_per_mask)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, tree_nodes: int
) -> DataFrame:
    """Build the BK-trees for each shard, one row per tree: `shard`, `parts`, `part`, `nodes` and `slots`."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = _flatten_lists(batch["nodes"])
            yield batch.append_column(
                "slots", to_list_array(sizes, bk_tree.build_trees(nodes, sizes))
            )

    node = F.col("node")
    masks = shard_masks(fingerprints.count(), max_distance)
    masked = fingerprints.select(
        node, F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    )
    sharded = masked.select(
        node, F.xxhash64("mask", node.bitwiseAND(F.col("mask"))).alias("shard")
    )
    parts = split_key_groups(sharded, "shard", node, tree_nodes).repartition(
        "shard", "part"
    )
    groups = parts.groupBy("shard", "parts", "part").agg(
        F.collect_list(node).alias("nodes")
    )
    groups = groups.filter((F.size("nodes") > 1) | (F.col("parts") > 1))
    return groups.mapInArrow(
        build_trees,
        "shard long, parts long, part long, nodes array<long>, slots array<int>",
    )


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, tree_nodes: int, broadcast_nodes: int
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be distinct. Pairs are reduced to a spanning forest within each batch, so a dense
    cluster never emits all of its pairs.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(
                batch["nodes"].value_lengths().to_numpy(), _SEARCH_BATCH_SIZE
            ):
                (nodes, sizes), (slots, _), (probes, probe_counts) = map(
                    _flatten_lists, batch[rows].columns
                )
                values, value_ids = np.unique(
                    np.concatenate([nodes, probes]), return_inverse=True
                )
                roots = np.arange(len(values))
                for probe, node in bk_tree.search(
                    nodes,
                    slots,
                    sizes,
                    probes,
                    lengths_to_segment_ids(probe_counts),
                    max_distance,
                ):
                    union_sets(roots, value_ids[len(nodes) + probe], value_ids[node])
                has_parent = roots != np.arange(len(values))
                yield pa.record_batch(
                    {"node": values[has_parent], "other": values[roots[has_parent]]}
                )

    trees = checkpoint(_build_shard_trees(fingerprints, max_distance, tree_nodes))
    searches = trees.select("nodes", "slots", F.col("nodes").alias("probes"))
    skewed = trees.filter(F.col("parts") > 1)
    if num_skewed_nodes := skewed.agg(F.sum(F.size("nodes"))).first()[0]:
        earlier_parts = F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("part")
        probes = skewed.filter(F.col("part") > 0).select(
            "shard", earlier_parts, F.col("nodes").alias("probes")
        )
        hinted_trees = (
            F.broadcast(skewed)
            if num_skewed_nodes <= broadcast_nodes
            else skewed.hint("merge")
        )
        searches = searches.union(
            probes.join(hinted_trees, ["shard", "part"]).select(*searches.columns)
        )
    return searches.mapInArrow(find_edges, "node long, other long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = MAX_TREE_NODES,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the smallest id in the group) and
    `keeper` (the `row_key` of the row with that id). Texts with no words share fingerprint 0 and are linked
    like any others. Duplicate rows get identical results, and `component_id` is null only if every id in the
    group is null. Skewed shards are split into trees of about `tree_nodes` nodes. If these total more than
    `broadcast_nodes` nodes, they are joined to their probes with a sort-merge join instead of a broadcast join.

    Empty input returns an empty result. Other columns are ignored regardless of their names.
    """
    rows = checkpoint(
        documents.select(
            row_key().alias("key"), fingerprint(shingle_words).alias("node")
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    fingerprints = checkpoint(rows.groupBy("node").agg(F.min(sort_key).alias("first")))
    components = connected_components(
        find_spanning_links(fingerprints, max_distance, tree_nodes, broadcast_nodes)
    )
    members = checkpoint(
        fingerprints.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    canonical_keys = members.groupBy("root").agg(F.min("first")["key"].alias("keeper"))
    canonical_keys = salted_lookup(
        members.drop("first"), canonical_keys, "root", F.col("node")
    )
    return salted_lookup(
        rows, canonical_keys.drop("root"), "node", F.col("key")
    ).select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        "keeper",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group from `find_near_duplicate_groups`: the one with the smallest `doc_id`."""
    key = unique_name("key")
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_keys = groups.select(F.col("keeper").alias(key)).distinct()
    return (
        documents.withColumn(key, row_key())
        .dropDuplicates([key])
        .join(canonical_keys, key, "semi")
        .drop(key)
    )
