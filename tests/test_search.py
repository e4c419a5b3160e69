"""Test that every exact search strategy matches a brute-force search on synthetic vectors."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casebook.functions.arrow import to_vectors
from casebook.operators import graph
from casebook.operators.search import exact, overlap, tiles
from casebook.operators.search.joins import SearchLimits
from casebook.operators.search.metrics import COSINE, EUCLIDEAN, SquaredEuclidean
from casebook.operators.search.tiles import EARLIER_ONLY, EXCLUDE_SELF
from casebook.schemas import DIMENSION
from tests.helpers import (
    assert_same_rows,
    pairwise_squared_distances,
    make_vector_dataframe,
)

SHUFFLE_LIMITS = SearchLimits(broadcast_rows=20, tile_rows=150, cell_rows=60)
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limits", [SearchLimits(), SHUFFLE_LIMITS], ids=["broadcast", "shuffled"]
)


def clustered(n_rows: int, seed: int = 0) -> np.ndarray:
    """Generate points around 12 centroids. A third are exact duplicates, and one is the zero vector."""
    centroids = np.random.default_rng(99).normal(size=(12, DIMENSION)) / 20
    rng = np.random.default_rng(seed)
    points = (
        centroids[rng.integers(12, size=n_rows)]
        + rng.normal(size=(n_rows, DIMENSION)) / 200
    )
    points[::3], points[1] = centroids[0], 0
    return points


def word_counts(
    n_rows: int, seed: int = 0, cells_per_word: tuple[int, ...] = (3, 6, 40, DIMENSION)
) -> np.ndarray:
    """Generate sparse signed word counts so that most distances tie. Some rows are scaled to mimic long texts."""
    rng = np.random.default_rng(seed)
    counts = np.zeros((n_rows, DIMENSION))
    for n_buckets in cells_per_word:
        np.add.at(
            counts,
            (np.arange(n_rows), rng.integers(n_buckets, size=n_rows)),
            rng.choice([-1, 1], n_rows),
        )
    counts[5] *= 3000
    counts[6] *= 9
    counts[7] = 0
    return counts


def nearly_equal(n_rows: int, seed: int = 0) -> np.ndarray:
    """Generate points whose distances are far below the rounding error of a float32 dot product."""
    return (
        clustered(3)[2]
        + np.random.default_rng(seed).normal(size=(n_rows, DIMENSION)) * 1e-7
    )


def extreme(n_rows: int, seed: int = 0) -> np.ndarray:
    """Generate vectors whose norms span the float32 range. Half are quantized to a coarse grid before scaling."""
    points = clustered(n_rows, seed)
    points[::2] = np.rint(points[::2] * 64) / 64
    return points * np.random.default_rng(seed).choice(
        [1e-40, 1e-20, 1, 1, 1, 1e19, 1e38], (n_rows, 1)
    )


def brute_force_knn(
    distances: np.ndarray, mask: np.ndarray | bool = True, decimals: int | None = None
) -> list[tuple]:
    """Return (query_id, transaction_id, distance, hit_rank) for each query's five nearest rows allowed by `mask`."""
    mask = np.broadcast_to(mask, distances.shape)
    hits = []
    for query_id, row in enumerate(distances):
        order = np.argsort(
            row if decimals is None else row.round(decimals), kind="stable"
        )
        nearest = order[mask[query_id, order]][:5].tolist()
        hits += [
            (query_id, hit_id, float(row[hit_id]), rank)
            for rank, hit_id in enumerate(nearest, 1)
        ]
    return hits


def select_hit_columns(hits):
    return hits.select("query_id", "transaction_id", "distance", "hit_rank")


def search_one_tile(
    queries: np.ndarray, corpus: np.ndarray, metric=EUCLIDEAN
) -> pa.Table:
    query_table, corpus_table = (
        pa.table(
            {
                id_column: np.arange(len(vectors)),
                "embedding": to_vectors(vectors.astype(np.float32)),
            }
        )
        for id_column, vectors in (("query_id", queries), ("transaction_id", corpus))
    )
    return pa.Table.from_batches(
        tiles.nearest_in_tile(
            tiles.Tile(
                query_table, tiles.CorpusBlock(corpus_table, metric), [EXCLUDE_SELF]
            ),
            5,
        )
    )


@pytest.mark.parametrize("make_corpus", [clustered, word_counts, nearly_equal, extreme])
@pytest.mark.parametrize(
    "make_queries", [clustered, word_counts, nearly_equal, extreme]
)
def test_tile_search_matches_brute_force_across_distributions(
    make_queries, make_corpus
):
    queries = make_queries(270 if make_queries is word_counts else 40, seed=1)
    corpus = make_corpus(1100)
    non_self_mask = ~np.eye(len(queries), len(corpus), dtype=bool)
    assert_same_rows(
        search_one_tile(queries, corpus),
        brute_force_knn(pairwise_squared_distances(queries, corpus), non_self_mask),
    )


@pytest.mark.parametrize("jitter", [0, 1e-4], ids=["equal", "near"])
def test_tile_search_avoids_measuring_all_duplicate_pairs(jitter):
    pair_counts = []

    class CountingMetric(SquaredEuclidean):
        def measure(self, queries, corpus):
            pair_counts.append(len(queries))
            return super().measure(queries, corpus)

    points = clustered(900) + jitter * np.random.default_rng(1).normal(
        size=(900, DIMENSION)
    )
    search_one_tile(points, points, CountingMetric())
    assert sum(pair_counts) < 12 * 900


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize("make", [clustered, word_counts, extreme])
def test_nearest_matches_brute_force(spark, make, limits):
    queries, corpus = make(90, seed=1), make(400)
    hits = exact.nearest(
        make_vector_dataframe(spark, queries, "query_id"),
        make_vector_dataframe(spark, corpus),
        limits=limits,
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(pairwise_squared_distances(queries, corpus)),
    )


@pytest.mark.parametrize(
    "cells", [(2, 3, 3, 30, 60), (2, 2, 3, 3, 4, 9)], ids=["payments", "colliding"]
)
def test_overlap_join_resolves_most_queries_exactly(spark, cells):
    queries = word_counts(300, 1, cells)
    corpus = word_counts(1500, 2, cells)
    corpus[10:60] = queries[10:60] + word_counts(50, 3, (DIMENSION,) * 2)
    corpus[60:110] = queries[60:110] + word_counts(50, 4, (DIMENSION,) * 4)
    corpus[::3], queries[::3] = corpus[0], corpus[0]
    corpus_df = make_vector_dataframe(spark, corpus)
    hits, unresolved_df = overlap.nearest(
        make_vector_dataframe(spark, queries, "query_id"), corpus_df, 5
    )
    unresolved_ids = {row.query_id for row in unresolved_df.collect()}
    assert 0 < len(unresolved_ids) < 60
    expected = [
        hit
        for hit in brute_force_knn(pairwise_squared_distances(queries, corpus))
        if hit[0] not in unresolved_ids
    ]
    assert_same_rows(select_hit_columns(hits), expected)


def test_sparsity_profile_reflects_all_rows_regardless_of_order(spark):
    counts = word_counts(3000)
    counts[:250] *= 3
    assert overlap.profile_sparsity(
        make_vector_dataframe(spark, counts).orderBy("transaction_id")
    ) == (True, True)
    assert overlap.profile_sparsity(make_vector_dataframe(spark, 3 * counts)) == (
        True,
        False,
    )
    counts[-1, 0] = 0.5
    assert overlap.profile_sparsity(make_vector_dataframe(spark, counts)) == (
        False,
        False,
    )


@pytest.fixture
def compared_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs, summed over cells, in each shuffle join of a search."""
    pair_counts = []
    original_join = exact.join_by_cell

    def spy_join(queries, corpus, *args):
        cell_sizes = [
            dict(df.groupBy("cell").count().collect()) for df in (queries, corpus)
        ]
        pair_counts.append(
            sum(
                size * cell_sizes[1].get(cell, 0)
                for cell, size in cell_sizes[0].items()
            )
        )
        return original_join(queries, corpus, *args)

    monkeypatch.setattr(exact, "join_by_cell", spy_join)
    return pair_counts


def make_collinear_vectors(positions: np.ndarray) -> np.ndarray:
    return np.pad(positions[:, None], [(0, 0), (0, DIMENSION - 1)])


def test_all_large_scopes_are_split_recursively(spark, compared_pairs):
    positions = np.random.default_rng(0).permutation(3000) / 4
    scopes = np.arange(3000) % 20
    corpus = make_vector_dataframe(
        spark, make_collinear_vectors(positions), scope=scopes
    )
    limits = SearchLimits(broadcast_rows=20, tile_rows=100, cell_rows=20, fan_out=2)
    hits = exact.nearest(exact.as_queries(corpus), corpus, limits=limits)
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(
            np.square(positions[:, None] - positions), scopes[:, None] == scopes
        ),
    )
    assert sum(compared_pairs) < 3000 * 60


def test_grouping_avoids_all_pairs_comparison_within_dense_clusters(
    spark, compared_pairs
):
    positions = np.concatenate(
        [np.linspace(0, 0.05, 300), np.linspace(9, 9.05, 300), np.arange(20, 80)]
    )
    groups = graph.group_near_duplicates(
        make_vector_dataframe(spark, make_collinear_vectors(positions)),
        limits=SHUFFLE_LIMITS,
    )
    assert dict(groups.groupBy("group_size").count().collect()) == {300: 600, 1: 60}
    assert 0 < sum(compared_pairs) < 60 * 400


def test_cell_larger_than_tile_produces_no_duplicate_hits(spark):
    points = np.random.default_rng(0).normal(size=(200, DIMENSION))
    corpus = make_vector_dataframe(spark, points)
    limits = SearchLimits(broadcast_rows=20, tile_rows=70, cell_rows=100)
    hits = exact.nearest(
        exact.as_queries(corpus), corpus, conditions=[EXCLUDE_SELF], limits=limits
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(
            pairwise_squared_distances(points, points), ~np.eye(200, dtype=bool)
        ),
    )


@pytest.mark.parametrize("n_corpus", [0, 3, 15])
def test_nearest_handles_many_queries_against_small_or_empty_corpus(spark, n_corpus):
    queries = clustered(50, seed=1)
    corpus = clustered(15)
    corpus_df = make_vector_dataframe(spark, corpus).filter(
        F.col("transaction_id") < n_corpus
    )
    hits = exact.nearest(
        make_vector_dataframe(spark, queries, "query_id"),
        corpus_df,
        limits=SHUFFLE_LIMITS,
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(
            pairwise_squared_distances(queries, corpus), np.arange(15) < n_corpus
        ),
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_cosine_is_scale_invariant_and_returns_lowest_ids_for_zero_query(spark, limits):
    queries, corpus = (
        clustered(n_rows, n_rows).astype(np.float32).astype(float)
        for n_rows in (60, 300)
    )
    corpus[::2] *= 4
    norm_products = np.outer(
        *(np.linalg.norm(vectors, axis=1) for vectors in (queries, corpus))
    )
    cosines = np.einsum("ik,jk->ij", queries, corpus) / np.where(
        norm_products > 0, norm_products, 1
    )
    input_dfs = make_vector_dataframe(
        spark, queries, "query_id"
    ), make_vector_dataframe(spark, corpus)
    assert_same_rows(
        select_hit_columns(exact.nearest(*input_dfs, metric=COSINE, limits=limits)),
        brute_force_knn(-cosines, decimals=9),
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_query_matches_only_earlier_rows_in_same_scope(spark, limits):
    points = clustered(360)
    rng = np.random.default_rng(3)
    users = np.where(rng.random(360) < 0.5, 1000, rng.integers(40, size=360))
    times = np.arange(360) // 9 + rng.integers(-20, 20, size=360)
    corpus = make_vector_dataframe(spark, points, txn_ts=times, scope=users)
    hits = exact.nearest(
        exact.as_queries(corpus), corpus, conditions=[EARLIER_ONLY], limits=limits
    )
    mask = (users[:, None] == users) & (times[:, None] > times)
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(pairwise_squared_distances(points, points), mask),
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_radius_search_and_close_pairs_match_brute_force(spark, limits):
    points = clustered(240)
    distances = pairwise_squared_distances(points, points)
    corpus = make_vector_dataframe(spark, points)
    close_pairs = [
        (i, j, float(distances[i, j]))
        for i, j in np.argwhere(distances <= 0.019).tolist()
    ]
    assert_same_rows(
        exact.search_within_radius(exact.as_queries(corpus), corpus, 0.019, limits),
        close_pairs,
    )
    assert_same_rows(
        exact.find_close_pairs(corpus, 0.019, limits),
        [pair for pair in close_pairs if pair[0] < pair[1]],
    )


def test_radius_search_includes_boundary_for_word_counts(spark):
    queries = word_counts(270, seed=1)
    corpus = word_counts(1100)
    distances = pairwise_squared_distances(queries, corpus)
    close_pairs = [
        (i, j, float(distances[i, j])) for i, j in np.argwhere(distances <= 4).tolist()
    ]
    input_dfs = make_vector_dataframe(
        spark, queries, "query_id"
    ), make_vector_dataframe(spark, corpus).coalesce(1)
    assert_same_rows(exact.search_within_radius(*input_dfs, 4), close_pairs)


@PARAMETRIZE_JOIN_STRATEGIES
def test_near_duplicate_grouping_is_transitive_through_dense_clusters(spark, limits):
    dense_cluster = np.linspace(60, 60.5, 100)
    positions = np.random.default_rng(5).permutation(
        [*range(120), *range(130, 150), *[140] * 70, *dense_cluster, 200]
    )
    points = np.zeros((len(positions), DIMENSION))
    points[:, 0] = positions / 8
    components = np.digitize(positions, [125, 190])
    members = [
        np.flatnonzero(components == component).tolist() for component in components
    ]
    expected = [(i, group[0], len(group)) for i, group in enumerate(members)]
    assert_same_rows(
        graph.group_near_duplicates(
            make_vector_dataframe(spark, points), limits=limits
        ),
        expected,
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = np.random.default_rng(2).permutation(range(-5, 60)).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
        (100, 500),
    ]
    roots = graph.connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert_same_rows(
        roots,
        [(node, -5) for node in range(-4, 60)]
        + [(node, 100) for node in (*range(101, 300), 500)],
    )
