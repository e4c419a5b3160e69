"""Graph algorithms over payments: near-duplicate grouping, k-NN voting and risk propagation."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.vectors import vector_digest
from casebook.operators.keyed import with_group_minimum, with_group_size
from casebook.operators.search import exact
from casebook.operators.search.joins import SearchLimits
from casebook.operators.search.tiles import EXCLUDE_SELF, compress_paths
from casebook.operators.skew import find_hot_keys, replicate_per_salt, with_salt
from casebook.session import checkpoint

NEAR_DUPLICATE_DISTANCE = 0.02

_BATCHES_PER_BLOCK = 100


def hits_to_edges(hits: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert payment-to-payment search hits into edges from `transaction_id` to `neighbour_id`."""
    renamed = hits.withColumnRenamed(
        "transaction_id", "neighbour_id"
    ).withColumnRenamed("query_id", "transaction_id")
    return renamed.select(
        "transaction_id", *extra_columns, "hit_rank", "neighbour_id", "distance"
    )


def build_knn_graph(corpus: DataFrame, k: int = exact.NEIGHBOURS) -> DataFrame:
    """Return edges from each payment to its exact `k` nearest neighbours, excluding itself."""
    corpus = corpus.select("transaction_id", "embedding")
    return hits_to_edges(
        exact.nearest(exact.as_queries(corpus), corpus, k, conditions=[EXCLUDE_SELF])
    )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Apply path compression within bounded blocks of edges to reduce the number of global iterations."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            compress_paths(pa.Table.from_batches(block))
            for block in itertools.batched(batches, _BATCHES_PER_BLOCK)
        )

    return edges.distinct().mapInArrow(compress_partition, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    nodes = (
        _add_reverse_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to `root`, the minimum node of its component. Roots themselves are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): long paths shrink quickly and the edge count never grows.
    """
    node, other = F.col("node"), F.col("other")
    oriented_edges = edges.filter(node != other).select(
        F.greatest(node, other), F.least(node, other)
    )
    edges = checkpoint(oriented_edges.toDF("node", "other").distinct())
    while not _is_star_forest(edges):
        neighbours = with_group_minimum(
            _add_reverse_edges(edges), "node", "other", "lowest"
        )
        large_star = (
            neighbours.filter(other > node)
            .select(other, F.least(node, "lowest"))
            .toDF("node", "other")
        )
        lower_neighbours = with_group_minimum(large_star, "node", "other", "lowest")
        small_star = lower_neighbours.select(
            F.when(other == F.col("lowest"), node).otherwise(other), "lowest"
        )
        edges = checkpoint(small_star.toDF("node", "other").distinct())
    return edges.withColumnRenamed("other", "root")


def group_near_duplicates(
    corpus: DataFrame,
    limit: float = NEAR_DUPLICATE_DISTANCE,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Group payments that are transitively connected by squared distances of at most `limit`.

    Returns every `transaction_id` with `group_id`, the minimum id in its group, and `group_size`.
    Identical vectors are deduplicated before the search, and near-duplicates are linked without enumerating all pairs.
    """
    corpus = checkpoint(
        corpus.select("transaction_id", "embedding", vector_digest().alias("digest"))
    )
    members = checkpoint(
        with_group_minimum(corpus.drop("embedding"), "digest", "transaction_id", "node")
    )
    distinct_vectors = checkpoint(
        corpus.join(members.filter("transaction_id != node"), "transaction_id", "anti")
    )
    roots = connected_components(
        _compress_paths(exact.build_connectivity_edges(distinct_vectors, limit, limits))
    )
    grouped = members.join(roots, "node", "left").select(
        "transaction_id", F.coalesce("root", "node").alias("group_id")
    )
    return with_group_size(grouped, "group_id", "transaction_id", "group_size")


def propagate_risk(nodes: DataFrame, edges: DataFrame, steps: int = 10) -> DataFrame:
    """Add `risk` to (`transaction_id`, `known_fraud`) nodes by propagating it along `edges`.

    Known fraud is fixed at 1. In each step, every other payment gets the mean risk of its neighbours from
    the previous step. Only payments with non-zero risk take part in a step's join. Edges to high-degree nodes
    are salted, and all steps form one query plan so that they reuse a single shuffle of the edges.
    """
    known_fraud = checkpoint(
        nodes.filter("known_fraud").select("transaction_id", F.lit(1.0).alias("risk"))
    )
    adjacency_lists = edges.groupBy("transaction_id").agg(
        F.collect_list("neighbour_id").alias("neighbours")
    )
    edges = checkpoint(
        adjacency_lists.join(known_fraud, "transaction_id", "anti").select(
            "transaction_id",
            F.size("neighbours").alias("degree"),
            F.explode("neighbours").alias("neighbour_id"),
        )
    )
    hot_keys = find_hot_keys(edges, "neighbour_id")
    edges = checkpoint(
        with_salt(edges, hot_keys, "neighbour_id", F.col("transaction_id")).drop(
            "salts"
        )
    )
    risks = known_fraud
    for _ in range(steps):
        salted_risks = replicate_per_salt(
            risks.toDF("neighbour_id", "risk"), hot_keys, "neighbour_id"
        )
        messages = edges.join(salted_risks, ["neighbour_id", "salt"])
        risks = known_fraud.union(
            messages.groupBy("transaction_id").agg(F.sum("risk") / F.max("degree"))
        )
    return nodes.join(risks, "transaction_id", "left").fillna({"risk": 0.0})


def evaluate_knn_votes(labelled_df: DataFrame, k: int = exact.NEIGHBOURS) -> DataFrame:
    """Evaluate how well the fraud labels of a payment's `k` nearest neighbours predict its own `is_fraud`.

    Returns one row per `min_votes` from 1 to `k`, with confusion matrix counts, precision and recall.
    """
    corpus = labelled_df.select(
        "transaction_id", F.col("is_fraud").alias("vote"), "embedding"
    )
    hits = exact.nearest(
        exact.as_queries(corpus.drop("vote")),
        corpus,
        k,
        conditions=[EXCLUDE_SELF],
        self_join=True,
    )
    votes = hits.groupBy(F.col("query_id").alias("transaction_id")).agg(
        F.sum("vote").alias("votes")
    )
    payments = (
        labelled_df.select("transaction_id", "is_fraud")
        .join(votes, "transaction_id", "left")
        .fillna({"votes": 0})
    )
    is_fraud = F.col("is_fraud") == 1
    threshold_counts = [
        F.struct(
            F.lit(min_votes).alias("min_votes"),
            F.count_if((F.col("votes") >= min_votes) & is_fraud).alias(
                "true_positives"
            ),
            F.count_if((F.col("votes") >= min_votes) & ~is_fraud).alias(
                "false_positives"
            ),
            F.count_if((F.col("votes") < min_votes) & is_fraud).alias(
                "false_negatives"
            ),
            F.count_if((F.col("votes") < min_votes) & ~is_fraud).alias(
                "true_negatives"
            ),
        )
        for min_votes in range(1, k + 1)
    ]
    true_positives = F.col("true_positives")
    return (
        payments.agg(F.array(*threshold_counts).alias("thresholds"))
        .select(F.inline("thresholds"))
        .withColumn(
            "flag_precision",
            F.try_divide(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "flag_recall",
            F.try_divide(true_positives, true_positives + F.col("false_negatives")),
        )
    )
