"""Build a cosine k-NN graph with NN-descent (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", 2011).

Vectors have a `node` id and an `embedding`. The graph has one row per node, with its list capacity `k` and
up to `k` `neighbours`, nearest first. A link is a neighbour that meets the similarity threshold. Nodes are only
compared within candidate pools, one bounded-size part at a time. The initial pools are random-hyperplane LSH
buckets. Later pools hold one node's neighbours, so that nodes are compared with their neighbours' neighbours.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.arrow import to_matrix, to_vectors, normalize_rows
from casebook.llm.arrays import (
    chained,
    iter_group_indices,
    concat_ranges,
    iter_batch_slices,
)
from casebook.operators.skew import split_key_groups, salted_lookup
from casebook.session import checkpoint

_BUCKET_NODES = 128
_MISSED_BY_SEEDING = 0.02
_OTHERS_PER_POOL = 2
_COMPARED_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class DescentConfig:
    """NN-descent settings.

    Neighbour lists start with capacity `neighbours`. A saturated list grows to twice its link count,
    up to `max_neighbours`.
    """

    threshold: float = 0.95
    neighbours: int = 6
    max_neighbours: int = 24
    pool_nodes: int = 256
    max_rounds: int = 12

    def links(self) -> Column:
        """Return the `neighbours` whose cosine similarity meets the threshold."""
        return F.filter(
            "neighbours", lambda neighbour: neighbour["cosine"] >= self.threshold
        )

    def saturated(self) -> Column:
        """Return whether a neighbour list is filled to capacity with links, in which case more may exist."""
        return F.size(self.links()) >= F.col("k")


def normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension in double precision, avoiding overflow."""
    matrix = to_matrix(embeddings).astype(np.float64)
    return normalize_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]),
        np.float64,
    )


def _pairwise_cosines(members: pa.StructArray, size: int) -> np.ndarray:
    vectors = normalize_embeddings(members.field("embedding")).reshape(
        len(members) // size, size, -1
    )
    return vectors @ vectors.transpose(0, 2, 1)


def _select_nearest(
    candidates: np.ndarray, cosines: np.ndarray, descent: DescentConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `max_neighbours` candidates in each row and their cosines, nearest first."""
    order = np.argsort(-cosines, axis=1)[:, : descent.max_neighbours]
    return np.take_along_axis(candidates, order, axis=1), np.take_along_axis(
        cosines, order, axis=1
    )


def _build_proposals(
    members: pa.StructArray,
    candidates: np.ndarray,
    cosines: np.ndarray,
    descent: DescentConfig,
) -> pa.RecordBatch:
    """Propose each member's links and top-ranked candidates, if similar enough to enter its neighbour list.

    Links are proposed even beyond the list's current capacity, since their endpoints may never share a pool again.
    """
    nodes, min_cosine = (members.field(name).to_numpy() for name in ("node", "floor"))
    is_eligible = (cosines >= descent.threshold) | (
        np.arange(cosines.shape[1]) < _OTHERS_PER_POOL
    )
    member, rank = np.nonzero(is_eligible & (cosines > min_cosine[:, None]))
    return pa.record_batch(
        {
            "node": nodes[member],
            "other": candidates[member, rank],
            "cosine": cosines[member, rank],
        }
    )


def _compare_within_pools(
    pools: pa.ListArray, descent: DescentConfig
) -> Iterator[pa.RecordBatch]:
    """Yield proposals for unsplit pools, batching pools with the same size and embedding dimension."""
    members = pools.flatten()
    sizes = pools.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    dimensions = members.field("embedding").value_lengths().to_numpy()[starts]
    for shape, rows in iter_group_indices(sizes << 32 | dimensions):
        for batch in iter_batch_slices(
            sizes[rows] * np.maximum(sizes, dimensions)[rows], _COMPARED_AT_ONCE
        ):
            batch_members = members.take(
                concat_ranges(starts[rows[batch]], sizes[rows[batch]])
            )
            size = shape >> 32
            nodes = batch_members.field("node").to_numpy()
            candidates = np.repeat(nodes.reshape(-1, size), size, axis=0)
            cosines = np.where(
                nodes[:, None] == candidates,
                -np.inf,
                _pairwise_cosines(batch_members, size).reshape(-1, size),
            )
            yield _build_proposals(
                batch_members, *_select_nearest(candidates, cosines, descent), descent
            )


def _compare_across_parts(
    parts: Iterator[pa.StructArray], descent: DescentConfig
) -> pa.RecordBatch:
    """Return proposals for the first part of a split pool, comparing it with itself and then each remaining part."""
    host_members = next(parts)
    nodes = host_members.field("node").to_numpy()
    vectors = normalize_embeddings(host_members.field("embedding"))
    candidates = np.empty((len(nodes), 0), np.int64)
    cosines = np.empty((len(nodes), 0))
    for part in itertools.chain([host_members], parts):
        part_nodes = np.tile(part.field("node").to_numpy(), (len(nodes), 1))
        part_cosines = np.where(
            nodes[:, None] == part_nodes,
            -np.inf,
            vectors @ normalize_embeddings(part.field("embedding")).T,
        )
        candidates, cosines = _select_nearest(
            np.hstack([candidates, part_nodes]),
            np.hstack([cosines, part_cosines]),
            descent,
        )
    return _build_proposals(host_members, candidates, cosines, descent)


def _local_join(
    memberships: DataFrame, graph: DataFrame, descent: DescentConfig
) -> DataFrame:
    """Compare all pairs within each pool and return the proposed (`node`, `other`, `cosine`) edges.

    Oversized pools are split into parts. Each part, identified by `host`, is compared with all parts in one task.
    """

    def key_by_host(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int] | None, pa.Array]]:
        for batch in batches:
            is_unsplit = batch["parts"].to_numpy() == 1
            if is_unsplit.any():
                yield None, batch["members"].filter(is_unsplit)
            split = batch.filter(~is_unsplit)
            for pool, host, part in zip(
                split["pool"].to_pylist(), split["host"].to_pylist(), split["members"]
            ):
                yield (pool, host), part.values

    def compare_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for host_key, group in itertools.groupby(
            key_by_host(batches), lambda item: item[0]
        ):
            if host_key is None:
                for _, pools in group:
                    yield from _compare_within_pools(pools, descent)
            else:
                yield _compare_across_parts((part for _, part in group), descent)

    assignments = split_key_groups(
        memberships, "pool", F.col("node"), descent.pool_nodes
    )
    min_cosine = F.coalesce(F.get("neighbours", F.col("k") - 1)["cosine"], F.lit(-2.0))
    members = salted_lookup(
        assignments,
        graph.select("node", "embedding", min_cosine.alias("floor")),
        "node",
        F.col("pool"),
    )
    members = members.withColumn(
        "host", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    member_list = F.sort_array(F.collect_list(F.struct("node", "floor", "embedding")))
    parts = (
        members.repartition("pool", "host")
        .groupBy("parts", "pool", "host", "part")
        .agg(member_list.alias("members"))
    )
    parts = parts.sortWithinPartitions(
        "parts", "pool", "host", F.col("part") != F.col("host"), "part"
    )
    return parts.mapInArrow(compare_pools, "node long, other long, cosine double")


def _merge_proposals(
    graph: DataFrame, proposals: DataFrame, descent: DescentConfig
) -> DataFrame:
    """Merge proposals into the neighbour lists, flag new entries as `fresh`, and grow saturated lists."""
    nearest_first = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    proposals = proposals.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    ranked = proposals.withColumn("rank", F.row_number().over(nearest_first))
    entry = F.struct("cosine", "other", F.lit(True).alias("fresh"))
    top_proposals = (
        ranked.filter(F.col("rank") <= descent.max_neighbours)
        .groupBy("node")
        .agg(F.collect_list(entry).alias("new"))
    )
    existing = F.transform(
        "neighbours", lambda neighbour: neighbour.withField("fresh", F.lit(False))
    )
    new = F.filter(
        "new",
        lambda neighbour: ~F.array_contains("neighbours.other", neighbour["other"]),
    )
    merged = F.sort_array(F.concat(existing, F.coalesce(new, F.array())), asc=False)
    graph = (
        graph.join(top_proposals, "node", "left")
        .withColumn("neighbours", merged)
        .drop("new")
    )
    should_grow = descent.saturated() & (F.col("k") < descent.max_neighbours)
    k = F.when(
        should_grow, F.least(2 * F.size(descent.links()), F.lit(descent.max_neighbours))
    ).otherwise(F.col("k"))
    graph = graph.withColumns({"enlarged": should_grow, "k": k})
    return checkpoint(
        graph.withColumn("neighbours", F.slice("neighbours", 1, F.col("k")))
    )


def empty_graph(vectors: DataFrame, descent: DescentConfig) -> DataFrame:
    """Create a graph with an empty neighbour list for every node."""
    empty_list = F.array().cast(
        "array<struct<cosine double, other long, fresh boolean>>"
    )
    return vectors.select(
        "node",
        "embedding",
        F.lit(descent.neighbours).alias("k"),
        empty_list.alias("neighbours"),
    )


def _bucketed(graph: DataFrame, descent: DescentConfig, seed: int) -> DataFrame:
    """Assign each `node` to random-hyperplane LSH buckets (`pool`), using enough tables for 98% link recall."""
    num_planes = max(math.ceil(math.log2(max(graph.count(), 1) / _BUCKET_NODES)), 1)
    collision_prob = min(
        (1 - math.acos(descent.threshold) / math.pi) ** num_planes, 0.99
    )
    num_tables = math.ceil(math.log(_MISSED_BY_SEEDING) / math.log1p(-collision_prob))

    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        bucket_ids = np.zeros((len(embeddings), num_tables), np.uint64)
        for dimension, rows in iter_group_indices(
            embeddings.value_lengths().to_numpy()
        ):
            vectors = normalize_embeddings(embeddings.take(rows))
            rng = np.random.default_rng([seed, dimension])
            for table in range(num_tables):
                signatures = (
                    vectors @ rng.normal(size=(dimension, num_planes)) > 0
                ) @ (1 << np.arange(num_planes))
                bucket_ids[rows, table] = chained(
                    signatures.view(np.uint64), dimension << 32 | table
                )
        return to_vectors(bucket_ids.view(np.int64))

    return checkpoint(
        graph.select(
            "node",
            F.explode(F.arrow_udf(hash_embeddings, "array<long>")("embedding")).alias(
                "pool"
            ),
        )
    )


def seed_graph(graph: DataFrame, descent: DescentConfig, seed: int) -> DataFrame:
    """Update the neighbour lists with candidates from a new set of random-hyperplane LSH buckets."""
    return _merge_proposals(
        graph, _local_join(_bucketed(graph, descent, seed), graph, descent), descent
    )


def refine_graph(graph: DataFrame, descent: DescentConfig) -> DataFrame:
    """Run up to `max_rounds` local joins, stopping once a round adds at most 0.1% more links and enlarges no list.

    A node's pool contains the node, its neighbours and its reverse neighbours. Unchanged pools are skipped.
    """

    def get_convergence_stats(graph: DataFrame) -> tuple[int, int]:
        return tuple(
            graph.agg(
                F.zeroifnull(F.sum(F.size(descent.links()))), F.count_if("enlarged")
            ).first()
        )

    num_links, _ = get_convergence_stats(graph)
    for _ in range(descent.max_rounds):
        edges = graph.select("node", "enlarged", F.inline("neighbours"))
        node, other, changed = (
            F.col("node"),
            F.col("other"),
            F.col("fresh") | F.col("enlarged"),
        )
        pairs = [
            F.struct(pool.alias("pool"), member.alias("node"))
            for pool in (node, other)
            for member in (node, other)
        ]
        memberships = edges.select(F.inline(F.array(*pairs)), changed.alias("changed"))
        changed_pools = memberships.filter("changed").drop("node").distinct()
        active = (
            salted_lookup(memberships.drop("changed"), changed_pools, "pool", node)
            .filter("changed")
            .drop("changed")
        )
        graph = _merge_proposals(
            graph, _local_join(checkpoint(active.distinct()), graph, descent), descent
        )
        prev_num_links, (num_links, num_enlarged) = num_links, get_convergence_stats(
            graph
        )
        if not num_enlarged and num_links - prev_num_links <= prev_num_links / 1000:
            break
    return graph
