"""Exact similarity joins.

If a row count shows that one side is small, it is broadcast and the other is scanned without a shuffle.
When both are large, the corpus is partitioned into cells and each query probes only the cells that could
contain a hit. Word count vectors don't cluster into such cells, so very short texts are joined on shared
words instead, and longer ones are compared in a plain grid of large tiles, shuffled in sparse form.
"""

import functools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.arrow import to_matrix
from casebook.operators.keyed import split_by_change
from casebook.operators.search import cells, overlap, tiles, tree
from casebook.operators.search.joins import (
    MAX_CELLS,
    SearchLimits,
    TileMatcher,
    broadcast_corpus,
    broadcast_queries,
    join_blocks,
    join_by_cell,
)
from casebook.operators.search.metrics import EUCLIDEAN, Metric
from casebook.operators.search.tiles import (
    EARLIER_ONLY,
    FROM_MIN_ID,
    EXCLUDE_SELF,
    UNLIMITED,
    JoinCondition,
)
from casebook.operators.sizing import broadcast_if_small, count_if_small, spread
from casebook.session import checkpoint

NEIGHBOURS = 5

_FEW_QUERIES = 1024
_CROWD_SAMPLE_ROWS = 1024
_SAMPLED_PER_CROWD = 3
_REACH_SAMPLE_ROWS = 1024
# Shuffling a few replicas of each query is faster than a block nested loop join over the cells.
_MOST_COPIES = 8
_MOST_FINE_CELLS = 64
_LOWEST_ID = -(2**63)


def as_queries(corpus: DataFrame) -> DataFrame:
    """Convert a scanned or checkpointed corpus into self-join queries, distributed across all cores."""
    return spread(corpus).withColumnRenamed("transaction_id", "query_id")


def _hit_schema(queries: DataFrame, corpus: DataFrame, *extra: str) -> str:
    columns = (
        queries.select("query_id").dtypes + corpus.drop("embedding", "cell").dtypes
    )
    return ", ".join(
        [*(f"{name} {dtype}" for name, dtype in columns), "distance double", *extra]
    )


def build_knn_matcher(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    metric: Metric,
    conditions: Sequence[JoinCondition],
) -> TileMatcher:
    """Build a matcher that finds each query's `k` nearest rows within a tile."""
    find_nearest = functools.partial(tiles.nearest_in_tile, k=k)
    return TileMatcher(
        find_nearest, _hit_schema(queries, corpus, "hit_rank int"), metric, conditions
    )


def merge_top_k_hits(hits: DataFrame, k: int, metric: Metric) -> DataFrame:
    """Merge per-tile hits into the top `k` per query. Spark applies the limit in each task before the shuffle."""
    distance = (
        F.rint(F.col("distance") / metric.resolution)
        if metric.resolution
        else F.col("distance")
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        distance, *hits.drop("query_id", "distance", "hit_rank").columns
    )
    return hits.withColumn("hit_rank", F.row_number().over(rank_window)).filter(
        F.col("hit_rank") <= k
    )


def _dedup_key(corpus: DataFrame) -> list[Column]:
    """Return the deduplication key columns. The hash comes first because it is cheap to compare."""
    return [
        F.xxhash64("embedding"),
        *(F.col(name) for name in ("scope", "embedding") if name in corpus.columns),
    ]


def without_surplus_copies(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the first `k` + 1 rows per vector and scope: `k` possible hits, plus one in case the query is among them.

    The rest are dropped in each task before the shuffle, so heavy duplication costs only one scan.
    """
    tiebreak_columns = corpus.drop("embedding").columns
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*_dedup_key(corpus)).orderBy(*tiebreak_columns)
    )
    return (
        corpus.withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )


def _drop_later_duplicates(corpus: DataFrame, k: int) -> DataFrame:
    """For `EARLIER_ONLY` searches, drop duplicates beyond the first `k` + 1 unless they predate one of those rows."""
    dedup_key = F.struct(
        *(part.alias(f"part_{i}") for i, part in enumerate(_dedup_key(corpus)))
    )
    cutoffs = (
        without_surplus_copies(corpus, k)
        .groupBy(dedup_key.alias("vector"))
        .agg(
            F.count("*").alias("copies"),
            F.max("transaction_id").alias("last_id"),
            F.max("txn_ts").alias("last_ts"),
        )
        .filter(F.col("copies") > k)
    )
    is_after_cutoff = (F.col("transaction_id") > F.col("last_id")) & (
        F.col("txn_ts") >= F.col("last_ts")
    )
    return corpus.join(
        cutoffs, (dedup_key == F.col("vector")) & is_after_cutoff, "anti"
    )


def _split_by_duplicate_count(corpus: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Split into rows with too few duplicates to prune and the rest. Only hashes are shuffled to count them."""
    key_columns = [name for name in ("embedding", "scope") if name in corpus.columns]
    hashed = checkpoint(corpus.withColumn("vector_hash", F.xxhash64(*key_columns)))
    frequent_hashes = checkpoint(
        hashed.groupBy("vector_hash").count().filter(F.col("count") > k + 1)
    )
    rare_rows, frequent_rows = split_by_change(
        hashed, frequent_hashes, F.col("vector_hash")
    )
    return rare_rows.drop("vector_hash"), frequent_rows.drop("vector_hash")


def _assign_single_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", F.lit(0).cast("long"))


def _to_self_join_queries(rows: pa.Table) -> pa.Table:
    return rows.rename_columns({"transaction_id": "query_id"}).append_column(
        "outermost", pa.repeat(0, len(rows))
    )


def hits_within_cells(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    match: TileMatcher,
    limits: SearchLimits,
    include_corpus_queries: bool = False,
) -> DataFrame:
    """Return candidate hits that include each query's `k` nearest rows in its assigned `cell`s.

    Large cells are subdivided. A query searches its home subcell first, then only those that could improve on
    its k-th hit there. An undivided cell needs no further probes. If `include_corpus_queries` is set, the corpus
    rows also act as queries, and all must be assigned to cell 0.
    """
    queries, corpus = (
        side.withColumn("cell", F.col("cell").cast("long"))
        for side in (queries, corpus)
    )
    cell_tree = tree.divide(corpus, match.metric, limits.cell_rows, limits)
    if include_corpus_queries and not cell_tree.is_small:
        queries = queries.union(
            corpus.withColumnRenamed("transaction_id", "query_id").select(
                queries.columns
            )
        )
    if not cell_tree.levels:
        return join_by_cell(queries, corpus, match, limits.tile_rows)
    assigned_queries = cell_tree.home_cells(
        queries.withColumn("outermost", F.col("cell"))
    )
    subcell_queries = assigned_queries.filter(F.col("cell") != F.col("outermost"))
    if cell_tree.is_small:
        find_radius = functools.partial(
            tiles.reach_among, k=k, metric=match.metric, tests=match.conditions
        )
        to_queries = _to_self_join_queries if include_corpus_queries else None
        hits = join_blocks(
            subcell_queries,
            cell_tree.rows,
            cell_tree.visits(),
            match,
            limits.tile_rows,
            find_radius,
            to_queries,
        )
        top_level_queries = assigned_queries.filter(F.col("cell") == F.col("outermost"))
        return hits.unionByName(
            join_by_cell(top_level_queries, cell_tree.rows, match, limits.tile_rows)
        )
    home_hits = checkpoint(
        join_by_cell(assigned_queries, cell_tree.rows, match, limits.tile_rows)
    )
    kth_distances = (
        home_hits.filter(F.col("hit_rank") == k)
        .groupBy("query_id")
        .agg(F.min("distance").alias("reach"))
    )
    bounded_queries = subcell_queries.join(
        kth_distances.hint("shuffle_hash"), "query_id", "left"
    ).fillna({"reach": UNLIMITED})
    probes = cell_tree.cells_in_reach(
        bounded_queries.withColumns({"home": F.col("cell"), "cell": F.col("outermost")})
    )
    remaining_probes = probes.filter(F.col("cell") != F.col("home"))
    return home_hits.unionByName(
        join_by_cell(remaining_probes, cell_tree.rows, match, limits.tile_rows)
    )


def _knn_join_by_cell(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    match: TileMatcher,
    limits: SearchLimits,
    self_join: bool = False,
) -> DataFrame:
    """Run a k-NN join with scopes hashed into top-level cells. Small scopes share a tile; large ones are subdivided."""
    prune_duplicates = (
        _drop_later_duplicates
        if EARLIER_ONLY in match.conditions
        else without_surplus_copies
    )
    rare_rows, frequent_rows = _split_by_duplicate_count(corpus, k)
    retained_rows = checkpoint(prune_duplicates(frequent_rows, k))
    corpus, top_level_cell = rare_rows.unionByName(retained_rows), F.lit(0)
    if "scope" in corpus.columns:
        top_level_cell = F.pmod(
            F.xxhash64("scope"),
            F.lit(min(math.ceil(corpus.count() / limits.cell_rows), MAX_CELLS)),
        )
    include_corpus_queries = self_join and "scope" not in corpus.columns
    if include_corpus_queries:
        # Only the pruned duplicates need separate queries, since they are no longer in the corpus.
        queries = (
            frequent_rows.exceptAll(retained_rows)
            .withColumnRenamed("transaction_id", "query_id")
            .select(queries.columns)
        )
        queries = checkpoint(queries)
    sides = (side.withColumn("cell", top_level_cell) for side in (queries, corpus))
    return hits_within_cells(*sides, k, match, limits, include_corpus_queries)


def _knn_join_by_grid(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    match: TileMatcher,
    limits: SearchLimits,
) -> DataFrame:
    sides = _assign_single_cell(queries), _assign_single_cell(
        checkpoint(without_surplus_copies(corpus, k))
    )
    return join_by_cell(*sides, match, 2 * limits.tile_rows, sparse=True)


def _choose_broadcast_side(
    queries: DataFrame, corpus: DataFrame, limits: SearchLimits
) -> DataFrame | None:
    """Return the side to broadcast, if any. The corpus is not counted when there are only a few queries.

    Every Python worker holds several copies of the broadcast side, so it must also fit in one tile.
    """
    max_rows = min(limits.broadcast_rows, limits.tile_rows)
    n_queries = count_if_small(queries, max_rows)
    if n_queries is not None and n_queries <= _FEW_QUERIES:
        return queries
    if count_if_small(corpus, max_rows) is not None:
        return corpus
    return None if n_queries is None else queries


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = NEIGHBOURS,
    metric: Metric = EUCLIDEAN,
    conditions: Sequence[JoinCondition] = (),
    limits: SearchLimits = SearchLimits(),
    self_join: bool = False,
) -> DataFrame:
    """Find each query's `k` nearest corpus rows, or all rows if there are fewer than `k`.

    Returns `query_id`, the corpus columns except `embedding`, `distance` and a 1-based `hit_rank`.
    Ties are broken by the corpus columns, ascending and in column order. If both sides have a
    `scope` column, which must not be null, a query matches only rows in its own scope. `conditions`
    may include `EXCLUDE_SELF` and `EARLIER_ONLY` to filter further. Set `self_join` only if `queries`
    are all rows of `corpus`, as from `as_queries`; a large search then shuffles each vector only once.
    """
    match = build_knn_matcher(queries, corpus, k, metric, conditions)
    broadcast_side = _choose_broadcast_side(queries, corpus, limits)
    is_unfiltered_euclidean = (
        metric is EUCLIDEAN and not conditions and "scope" not in corpus.columns
    )
    are_word_counts, are_short_texts = (
        overlap.profile_sparsity(corpus)
        if broadcast_side is None and is_unfiltered_euclidean
        else (False, False)
    )
    overlap_hits = []
    if are_short_texts:
        *overlap_hits, queries = overlap.nearest(queries, corpus, k)
        broadcast_side = _choose_broadcast_side(queries, corpus, limits)
    if broadcast_side is corpus:
        # Each query is compared with the whole corpus in one tile, so no top-k merge is needed.
        hits = broadcast_corpus(queries, corpus, match)
    elif broadcast_side is queries:
        hits = merge_top_k_hits(broadcast_queries(queries, corpus, match), k, metric)
    elif are_word_counts:
        hits = merge_top_k_hits(
            _knn_join_by_grid(queries, corpus, k, match, limits), k, metric
        )
    else:
        hits = merge_top_k_hits(
            _knn_join_by_cell(queries, corpus, k, match, limits, self_join), k, metric
        )
    return functools.reduce(DataFrame.unionByName, overlap_hits, hits)


def _estimate_cells_probed(cell_tree: tree.CellTree, limit: float) -> float:
    """Estimate the mean number of cells probed per radius query from a bounded sample of rows."""
    sample = cell_tree.rows.orderBy(F.xxhash64("transaction_id")).limit(
        _REACH_SAMPLE_ROWS
    )
    sample_queries = sample.withColumns(
        {"outermost": F.lit(0).cast("long"), "reach": F.lit(float(limit))}
    ).toArrow()
    return len(cell_tree.visits()(sample_queries).flatten()) / len(sample_queries)


def _build_one_way_probes(
    cell_tree: tree.CellTree, limit: float, silent: DataFrame
) -> DataFrame:
    """Return the `cell_tree` rows whose IDs are not in `silent` as queries, one row per `cell` to probe.

    A cell is probed only from itself and lower-numbered cells, unless it contains `silent` rows. `least_id` is the
    lowest ID a query must report: its own ID in its home cell, and unbounded in any other cell.
    """
    silent = broadcast_if_small(silent.select("transaction_id"))
    queries = cell_tree.rows.join(silent, "transaction_id", "anti").withColumnRenamed(
        "transaction_id", "query_id"
    )
    queries = queries.withColumns({"home": F.col("cell"), "reach": F.lit(float(limit))})
    passive_cells = cell_tree.rows.join(silent, "transaction_id", "semi").select(
        "cell", F.lit(True).alias("passive")
    )
    probes = cell_tree.cells_in_reach(_assign_single_cell(queries))
    probes = probes.join(
        F.broadcast(checkpoint(passive_cells.distinct())), "cell", "left"
    )
    min_id = F.when(F.col("cell") == F.col("home"), F.col("query_id")).otherwise(
        _LOWEST_ID
    )
    required_probes = probes.filter((F.col("cell") >= F.col("home")) | F.col("passive"))
    return required_probes.withColumn("least_id", min_id).drop("home", "passive")


def _radius_join(
    queries: DataFrame,
    corpus: DataFrame,
    limit: float,
    match: TileMatcher,
    limits: SearchLimits,
    silent: DataFrame | None = None,
) -> DataFrame:
    """Run a radius join. With `silent`, `queries` is the corpus minus those IDs, and pairs may match in either direction."""
    queries = queries.withColumn("reach", F.lit(float(limit)))
    broadcast_side = _choose_broadcast_side(queries, corpus, limits)
    if broadcast_side is queries:
        return broadcast_queries(queries, corpus, match)
    if broadcast_side is corpus:
        return broadcast_corpus(queries, corpus, match)
    # Smaller cells reduce comparisons but increase the number of cells each query probes.
    cell_rows = min(
        max(corpus.count() / _MOST_FINE_CELLS, limits.cell_rows / 4), limits.cell_rows
    )
    cell_tree = tree.divide(
        _assign_single_cell(corpus), match.metric, cell_rows, limits
    )
    if cell_tree.is_small:
        avg_cells_probed = _estimate_cells_probed(cell_tree, limit)
        if (
            avg_cells_probed if silent is None else (avg_cells_probed + 1) / 2
        ) > _MOST_COPIES:
            assigned_queries = cell_tree.home_cells(
                _assign_single_cell(queries).withColumn("outermost", F.col("cell"))
            )
            return join_blocks(
                assigned_queries,
                cell_tree.rows,
                cell_tree.visits(),
                match,
                limits.tile_rows,
            )
    if silent is None:
        probes = cell_tree.cells_in_reach(_assign_single_cell(queries))
    else:
        probes = _build_one_way_probes(cell_tree, limit, silent)
    # Use larger tiles: a cell has more probes than rows, and its rows are replicated for each tile of probes.
    return join_by_cell(probes, cell_tree.rows, match, 2 * limits.tile_rows)


def search_within_radius(
    queries: DataFrame,
    corpus: DataFrame,
    limit: float,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return all corpus rows at a squared distance of at most `limit` from each query, with no cap on hits."""
    match = TileMatcher(tiles.within_reach_in_tile, _hit_schema(queries, corpus))
    return _radius_join(queries, corpus, limit, match, limits)


def find_close_pairs(
    corpus: DataFrame, limit: float, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Return each (`low_id`, `high_id`) pair with a squared `distance` of at most `limit` exactly once."""
    corpus = corpus.select("transaction_id", "embedding").filter(
        F.col("transaction_id").isNotNull()
    )
    queries = as_queries(corpus).withColumn("least_id", F.col("query_id"))
    match = TileMatcher(
        tiles.within_reach_in_tile,
        _hit_schema(queries, corpus),
        conditions=[EXCLUDE_SELF, FROM_MIN_ID],
    )
    hits = _radius_join(queries, corpus, limit, match, limits, silent=corpus.limit(0))
    id_columns = "query_id", "transaction_id"
    return hits.select(
        F.least(*id_columns).alias("low_id"),
        F.greatest(*id_columns).alias("high_id"),
        "distance",
    )


def _find_dense_cluster_representatives(
    corpus: DataFrame, n_rows: int, limit: float
) -> DataFrame:
    """Return one representative query for each dense cluster found in a bounded sample.

    Representatives are more than three radii apart, so no close pair spans two of their neighbourhoods.
    """
    sample = (
        cells.sample_rows(corpus, n_rows, _CROWD_SAMPLE_ROWS, "crowd")
        .limit(2 * _CROWD_SAMPLE_ROWS)
        .toArrow()
    )
    vectors = to_matrix(sample["embedding"])
    is_selected = np.zeros(len(sample), bool)
    lower_bounds = EUCLIDEAN.bounds(vectors)(vectors, slice(0, len(vectors)))
    n_neighbours = (lower_bounds <= limit).sum(axis=1)
    for row in np.argsort(-n_neighbours):
        is_selected[row] = (
            n_neighbours[row] >= _SAMPLED_PER_CROWD
            and (lower_bounds[row, is_selected] > 10 * limit).all()
        )
    return corpus.sparkSession.createDataFrame(
        sample.take(np.flatnonzero(is_selected))
    ).toDF("query_id", "embedding")


def build_connectivity_edges(
    corpus: DataFrame, limit: float, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Build (`node`, `other`) edges, at most one per ID and tile, with the same connected components as `find_close_pairs`.

    Each dense cluster of near-duplicates is linked through a representative and then excluded from the
    queries, which avoids pairwise comparisons within the cluster.
    """
    corpus = corpus.select("transaction_id", "embedding")
    match = TileMatcher(
        tiles.links_in_tile, "node long, other long", conditions=[EXCLUDE_SELF]
    )
    n_rows = corpus.count()
    if n_rows <= limits.tile_rows:
        return _radius_join(as_queries(corpus), corpus, limit, match, limits)
    cluster_edges = checkpoint(
        search_within_radius(
            _find_dense_cluster_representatives(corpus, n_rows, limit),
            corpus,
            limit,
            limits,
        ).drop("distance")
    )
    unclustered_rows = checkpoint(corpus.join(cluster_edges, "transaction_id", "anti"))
    return _radius_join(
        as_queries(unclustered_rows), corpus, limit, match, limits, silent=cluster_edges
    ).union(cluster_edges)
