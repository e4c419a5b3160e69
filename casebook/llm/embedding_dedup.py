"""Near-duplicate embedding detection by thresholding an NN-descent graph, with recall audited by brute force.

Identical vectors share one node. A node whose neighbour list is still saturated at its maximum size is dense
(`crowded`). Links between dense nodes are never materialized: they are counted exactly, one block pair at a
time, and used to merge connected components.
"""

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.arrow import to_matrix, to_vectors, normalize_rows
from casebook.llm import nn_descent
from casebook.llm.arrays import to_list_array, iter_group_indices
from casebook.llm.nn_descent import DescentConfig, normalize_embeddings
from casebook.operators.graph import connected_components
from casebook.operators.skew import split_key_groups, salted_lookup
from casebook.session import checkpoint

AUDITED_NODES = 1024
MIN_RECALL = 0.95

_ATTEMPTS = 4
_BLOCK_NODES = 1024
_NODES_PER_AUDITED = 50
# Tolerance well above the rounding error of arccos near 1.
_ANGLE_SLACK = 1e-5
_LINKS = "node long, links long"


def _count_links(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, threshold: float
) -> pa.RecordBatch:
    """Sum the `copies` of candidates that meet the threshold as `links`, omitting self-links and unlinked queries."""
    is_linked = (
        normalize_embeddings(queries["embedding"])
        @ normalize_embeddings(candidates["embedding"]).T
        >= threshold
    )
    is_linked &= queries["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
    links = is_linked @ candidates["copies"].to_numpy()
    return pa.record_batch({"node": queries["node"], "links": links}).filter(links > 0)


def _iter_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each row's query block (`own`) and candidate block (`others`) as record batches."""
    for batch in batches:
        for block_pair in zip(batch["own"], batch["others"]):
            yield tuple(
                pa.RecordBatch.from_struct_array(block.values) for block in block_pair
            )


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))


def _find_candidate_block_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the block id pairs (`row`, `column`) not pruned by the triangle inequality on centroids and radii."""

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch["block"]):
                vectors = normalize_embeddings(block.values.field("embedding"))
                centroid = normalize_rows(
                    vectors.sum(axis=0, keepdims=True), np.float64
                )
                radius = _pairwise_angles(centroid, vectors).max(axis=1)
                yield pa.record_batch(
                    {
                        "id": batch["id"][i : i + 1],
                        "centre": to_vectors(centroid),
                        "radius": radius,
                    }
                )

    def prune_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, candidates in _iter_block_pairs(batches):
            angles = _pairwise_angles(
                to_matrix(queries["centre"]), to_matrix(candidates["centre"])
            )
            lower_bounds = (
                angles
                - queries["radius"].to_numpy()[:, None]
                - candidates["radius"].to_numpy()
            )
            row, column = np.nonzero(
                lower_bounds <= math.acos(threshold) + _ANGLE_SLACK
            )
            yield pa.record_batch(
                {
                    "row": queries["id"].take(row),
                    "column": candidates["id"].take(column),
                }
            )

    bounds = blocks.mapInArrow(
        compute_bounds, "id long, centre array<double>, radius double"
    )
    parts = split_key_groups(
        checkpoint(bounds.withColumn("length", F.size("centre"))),
        "length",
        F.col("id"),
        _BLOCK_NODES,
    )
    grouped = parts.groupBy("length", "parts", "part").agg(
        F.collect_list(F.struct(*bounds.columns)).alias("balls")
    )
    grouped = grouped.select(
        "length", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "balls"
    )
    left = grouped.toDF("length", "row", "column", "own")
    right = grouped.toDF("length", "column", "row", "others")
    return left.join(right, ["length", "row", "column"]).mapInArrow(
        prune_pairs, "row long, column long"
    )


def _count_dense_node_links(dense_nodes: DataFrame, threshold: float) -> DataFrame:
    """Return partial `links` counts per node and block, with the node's `root` and the block's root as `other`."""

    def count_block_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for queries, candidates in _iter_block_pairs(batches):
            links = _count_links(queries, candidates, threshold)
            root, other_root = (
                pa.repeat(block["root"][0], len(links))
                for block in (queries, candidates)
            )
            yield links.append_column("root", root).append_column("other", other_root)

    parts = split_key_groups(dense_nodes, "root", F.col("node"), _BLOCK_NODES).groupBy(
        "root", "part"
    )
    block = F.collect_list(F.struct("node", "root", "copies", "embedding"))
    blocks = checkpoint(
        parts.agg(F.min("node").alias("id"), block.alias("block")).select("id", "block")
    )
    adjacency = (
        _find_candidate_block_pairs(blocks, threshold)
        .groupBy("row")
        .agg(F.collect_list("column").alias("columns"))
    )
    replicated = (
        blocks.toDF("row", "block")
        .join(checkpoint(adjacency), "row")
        .select("row", F.explode("columns"), "block")
    )
    pairs = replicated.toDF("row", "column", "own").join(
        replicated.toDF("column", "row", "others"), ["row", "column"]
    )
    return checkpoint(
        pairs.mapInArrow(count_block_links, f"{_LINKS}, root long, other long")
    )


def _compute_link_counts(
    graph: DataFrame, vectors: DataFrame, config: DescentConfig
) -> DataFrame:
    """Return each `node` with its component `root`, `crowded` flag and `links`, the row count of its linked nodes."""
    edges = graph.select("node", F.explode(config.links()["other"]).alias("other"))
    total = F.sum("links")
    nodes = graph.select("node", config.saturated().alias("crowded")).join(
        vectors, "node"
    )
    nodes = nodes.join(connected_components(edges), "node", "left")
    nodes = checkpoint(nodes.withColumn("root", F.coalesce("root", "node")))
    endpoints = nodes.select("node", "crowded", "copies").toDF(
        "other", "to_crowd", "links"
    )
    edges = salted_lookup(
        edges.union(edges.select("other", "node")).distinct(),
        endpoints,
        "other",
        F.col("node"),
    )
    sums = (
        edges.groupBy("node", "to_crowd")
        .agg(total.alias("links"))
        .join(nodes.select("node", "crowded"), "node")
    )
    links = sums.filter(~(F.col("crowded") & F.col("to_crowd"))).select("node", "links")
    dense_nodes = nodes.filter("crowded")
    nodes = nodes.drop("embedding")
    if not dense_nodes.isEmpty():
        dense_links = _count_dense_node_links(dense_nodes, config.threshold)
        merged = connected_components(
            dense_links.select("root", "other").toDF("node", "other")
        ).toDF("root", "merged")
        nodes = salted_lookup(nodes, merged, "root", F.col("node"))
        nodes = nodes.withColumn("root", F.coalesce("merged", "root")).drop("merged")
        links = links.union(dense_links.select("node", "links"))
    return checkpoint(
        nodes.join(
            links.groupBy("node").agg(total.alias("links")), "node", "left"
        ).fillna({"links": 0})
    )


def _pack_blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Pack rows into blocks of equal-dimension vectors in a single column `name`, without a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, indices in iter_group_indices(
                batch["embedding"].value_lengths().to_numpy()
            ):
                for start in range(0, len(indices), _BLOCK_NODES):
                    block = batch.take(
                        indices[start : start + _BLOCK_NODES]
                    ).to_struct_array()
                    yield pa.record_batch({name: to_list_array([len(block)], block)})

    return vectors.mapInArrow(pack, f"{name} array<{vectors.schema.simpleString()}>")


def _count_ground_truth_links(
    vectors: DataFrame, threshold: float, min_sample_size: int
) -> DataFrame:
    """Count non-zero `true_links` by brute force for a 2% hash-based sample of at least `min_sample_size` nodes."""

    def count_block_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for queries, candidates in _iter_block_pairs(batches):
            if len(queries["embedding"][0]) == len(candidates["embedding"][0]):
                yield _count_links(queries, candidates, threshold)

    vectors = vectors.select("node", "copies", "embedding")
    node_hash = F.xxhash64("node")
    lowest_hashes = (
        vectors.select(node_hash.alias("lot")).orderBy("lot").limit(min_sample_size)
    )
    cutoff = lowest_hashes.agg(
        F.greatest(F.max("lot"), F.lit(2**64 // _NODES_PER_AUDITED - 2**63))
    ).first()[0]
    n_blocks = math.ceil(
        max(min_sample_size, vectors.count() / _NODES_PER_AUDITED, 1) / _BLOCK_NODES
    )
    sample_blocks = checkpoint(
        _pack_blocks(vectors.filter(node_hash <= cutoff).repartition(n_blocks), "own")
    )
    links = (
        _pack_blocks(vectors, "others")
        .crossJoin(sample_blocks)
        .mapInArrow(count_block_links, _LINKS)
    )
    return checkpoint(links.groupBy("node").agg(F.sum("links").alias("true_links")))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: DescentConfig = DescentConfig(),
    min_sample_size: int = AUDITED_NODES,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `config.threshold`.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` (the smallest id in the connected
    component), `kept` (whether `vec_id` equals `component_id`) and `audited_recall`. Recall is audited on a 2%
    sample of at least `min_sample_size` vectors. It is averaged over those with true links, separately for dense
    and non-dense nodes; `audited_recall` is the lower mean, or null if no sampled vector has a link. If it is below
    `min_recall`, the graph is reseeded and refined up to three more times, after which a warning is issued.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked. Neither are
    rows with a null id, which are kept. Vectors of different dimensions never link. Duplicate rows link to each other.

    Empty input yields no rows. Other columns are ignored regardless of their names.
    """
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, embedding).alias("embedding")
    )
    digest = F.struct(
        F.xxhash64("embedding").alias("first"),
        F.xxhash64(F.lit(1), "embedding").alias("second"),
    )
    df = df.withColumn("digest", F.when(F.col("embedding").isNotNull(), digest))
    vectors = df.dropna(subset="digest").groupBy("digest")
    vectors = vectors.agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    vectors = checkpoint(vectors.withColumn("node", F.xxhash64("first_id", "digest")))

    graph = nn_descent.empty_graph(vectors, config)
    ground_truth = _count_ground_truth_links(vectors, config.threshold, min_sample_size)
    for attempt in range(_ATTEMPTS):
        graph = nn_descent.refine_graph(
            nn_descent.seed_graph(graph, config, attempt), config
        )
        nodes = _compute_link_counts(graph, vectors, config)
        mean_recall = F.avg(F.col("links") / F.col("true_links")).alias("share")
        recall = (
            nodes.join(ground_truth, "node")
            .groupBy("crowded")
            .agg(mean_recall)
            .agg(F.min("share"))
            .first()[0]
        )
        if recall is None or recall >= min_recall:
            break
    else:
        warnings.warn(
            f"only {recall:.1%} of the audited links were found", stacklevel=2
        )

    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    nodes = salted_lookup(nodes, component_ids, "root", F.col("node"))
    df = salted_lookup(df.drop("embedding"), nodes, "digest", F.col("vec_id"))
    component_id = F.coalesce("component_id", "vec_id")
    return df.select(
        "vec_id",
        F.zeroifnull(F.col("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )
