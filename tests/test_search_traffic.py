"""Test the shuffle volume and per-task data size of large searches on synthetic vectors."""

import dataclasses
import functools

import numpy as np
import pyarrow as pa
import pytest

from casebook.operators import graph, keyed
from casebook.operators.search import exact, joins, overlap, tiles, tree
from casebook.operators.search.joins import SearchLimits
from casebook.operators.search.metrics import EUCLIDEAN
from casebook.operators.search.tiles import EARLIER_ONLY, EXCLUDE_SELF
from casebook.schemas import DIMENSION
from tests.helpers import (
    assert_same_rows,
    pairwise_squared_distances,
    make_vector_dataframe,
)
from tests.test_search import (
    brute_force_knn,
    select_hit_columns,
    make_collinear_vectors,
    word_counts,
)

N_ROWS = 600
NON_SELF_MASK = ~np.eye(N_ROWS, dtype=bool)
MANY_CELL_LIMITS = SearchLimits(broadcast_rows=500, tile_rows=200, cell_rows=20)


def make_unclustered_vectors(seed: int = 0) -> np.ndarray:
    """Generate unclustered points with pairwise squared distances of about 2, so that no cell can be pruned."""
    return np.random.default_rng(seed).normal(size=(N_ROWS, DIMENSION)) / np.sqrt(
        DIMENSION
    )


def assert_bounded_replication(shuffle_bytes: int) -> None:
    assert 1 < shuffle_bytes / (N_ROWS * DIMENSION * 4) < 12


def test_queries_are_not_replicated_per_probed_cell(spark, shuffled):
    points = make_unclustered_vectors()
    corpus = make_vector_dataframe(spark, points).localCheckpoint()
    hits = exact.nearest(
        exact.as_queries(corpus),
        corpus,
        conditions=[EXCLUDE_SELF],
        limits=MANY_CELL_LIMITS,
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(pairwise_squared_distances(points, points), NON_SELF_MASK),
    )
    assert_bounded_replication(shuffled())


def test_knn_voting_shuffles_labels_with_corpus_blocks(spark, shuffled, monkeypatch):
    monkeypatch.setattr(
        exact, "nearest", functools.partial(exact.nearest, limits=MANY_CELL_LIMITS)
    )
    points = make_unclustered_vectors()
    labels = np.arange(N_ROWS) % 2
    votes = (
        labels[
            [
                hit[1]
                for hit in brute_force_knn(
                    pairwise_squared_distances(points, points), NON_SELF_MASK
                )
            ]
        ]
        .reshape(-1, 5)
        .sum(axis=1)
    )
    metrics_df = graph.evaluate_knn_votes(
        make_vector_dataframe(spark, points, is_fraud=labels).localCheckpoint()
    )
    expected = [
        (min_votes, *np.bincount(labels[votes >= min_votes], minlength=2).tolist())
        for min_votes in range(1, 6)
    ]
    assert_same_rows(
        metrics_df.select("min_votes", "false_positives", "true_positives"), expected
    )
    assert_bounded_replication(shuffled())


def test_broadcast_size_does_not_exceed_tile_rows(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        broadcast_sizes.append(len(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    points = make_unclustered_vectors()[:120]
    points[60:] = points[:60] + 0.001
    groups = graph.group_near_duplicates(
        make_vector_dataframe(spark, points), limits=SearchLimits(tile_rows=50)
    )
    assert_same_rows(groups, [(i, i % 60, 2) for i in range(120)])
    assert max(broadcast_sizes, default=0) <= 50


def test_overlap_join_shuffles_query_ids_once_and_matches_shorter_texts(
    spark, shuffled
):
    buckets_per_word = (2, 3, 3, 30, 60)
    id_bytes = 8000
    queries = word_counts(300, 1, buckets_per_word)
    corpus = word_counts(400, 2, buckets_per_word)
    corpus[300:350], corpus[350:] = word_counts(
        50, 3, buckets_per_word[:3]
    ), word_counts(50, 4, buckets_per_word[:1])
    ids = [np.random.default_rng(i).bytes(id_bytes) for i in range(300)]
    query_df = (
        make_vector_dataframe(spark, queries, "position", query_id=pa.array(ids))
        .drop("position")
        .localCheckpoint()
    )
    hits = exact.nearest(
        query_df,
        make_vector_dataframe(spark, corpus),
        limits=SearchLimits(broadcast_rows=200),
    )
    actual = sorted(
        (ids.index(query_id), *rest)
        for query_id, *rest in select_hit_columns(hits).collect()
    )
    assert actual == sorted(
        brute_force_knn(pairwise_squared_distances(queries, corpus))
    )
    assert shuffled() < 4 * 300 * id_bytes


def test_out_of_corpus_queries_have_bounded_replication_across_tree_levels(
    spark, shuffled
):
    queries = make_unclustered_vectors(seed=1)
    corpus = make_unclustered_vectors()
    input_dfs = (
        make_vector_dataframe(spark, queries, "query_id").localCheckpoint(),
        make_vector_dataframe(spark, corpus).localCheckpoint(),
    )
    hits = exact.nearest(
        *input_dfs,
        conditions=[EXCLUDE_SELF],
        limits=dataclasses.replace(MANY_CELL_LIMITS, fan_out=6)
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(pairwise_squared_distances(queries, corpus), NON_SELF_MASK),
    )
    assert_bounded_replication(shuffled())


def test_only_queries_in_split_scopes_use_block_join(spark, monkeypatch):
    query_counts = []
    original_join = exact.join_blocks

    def spy_join(queries, *args):
        query_counts.append(queries.count())
        return original_join(queries, *args)

    monkeypatch.setattr(exact, "join_blocks", spy_join)
    points = make_unclustered_vectors()
    times = np.arange(N_ROWS)
    users = np.where(times % 2, 1000, times % 200)
    corpus = make_vector_dataframe(
        spark, points, txn_ts=times, scope=users
    ).localCheckpoint()
    hits = exact.nearest(
        exact.as_queries(corpus),
        corpus,
        conditions=[EARLIER_ONLY],
        limits=MANY_CELL_LIMITS,
    )
    mask = (users[:, None] == users) & (times[:, None] > times)
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(pairwise_squared_distances(points, points), mask),
    )
    assert 300 <= sum(query_counts) < 350


def test_near_duplicates_are_grouped_across_cells_with_bounded_replication(
    spark, shuffled
):
    points = make_unclustered_vectors()
    points[300:] = points[:300] + make_unclustered_vectors(seed=1)[:300] * 0.8
    groups = graph.group_near_duplicates(
        make_vector_dataframe(spark, points), limit=1, limits=MANY_CELL_LIMITS
    )
    assert_same_rows(groups, [(i, i % 300, 2) for i in range(N_ROWS)])
    assert_bounded_replication(shuffled())


@pytest.mark.parametrize("limit", [1.6, 0], ids=["wide", "zero"])
def test_close_pairs_are_unique_with_bounded_replication(spark, shuffled, limit):
    points = make_unclustered_vectors()
    points[:10] = points[10]
    distances = pairwise_squared_distances(points, points)
    close_pairs = [
        (i, j, float(distances[i, j]))
        for i, j in np.argwhere(distances <= limit).tolist()
    ]
    actual = exact.find_close_pairs(
        make_vector_dataframe(spark, points).localCheckpoint(), limit, MANY_CELL_LIMITS
    )
    assert_same_rows(actual, [pair for pair in close_pairs if pair[0] < pair[1]])
    assert_bounded_replication(shuffled())


def test_search_in_split_cells_shuffles_queries_once(spark, shuffled):
    queries = make_unclustered_vectors(seed=1)
    corpus = make_unclustered_vectors()[:70]
    query_df = make_vector_dataframe(
        spark, queries, "query_id", cell=np.zeros(N_ROWS, int)
    ).localCheckpoint()
    corpus_df = make_vector_dataframe(
        spark, corpus, cell=np.zeros(70, int)
    ).localCheckpoint()
    matcher = exact.build_knn_matcher(query_df, corpus_df, 5, EUCLIDEAN, [])
    baseline_bytes = shuffled()
    hits = exact.merge_top_k_hits(
        exact.hits_within_cells(query_df, corpus_df, 5, matcher, MANY_CELL_LIMITS),
        5,
        EUCLIDEAN,
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(pairwise_squared_distances(queries, corpus)),
    )
    assert shuffled() - baseline_bytes < 2 * N_ROWS * DIMENSION * 4


@pytest.mark.parametrize("n_queries", [60, N_ROWS], ids=["few", "crowded"])
def test_queries_find_all_hits_when_assigned_cell_has_few_rows(spark, n_queries):
    queries = make_unclustered_vectors(seed=1)[:n_queries]
    corpus = make_unclustered_vectors()
    queries[::2] = corpus[0] + queries[::2] / 100
    input_dfs = (
        make_vector_dataframe(spark, queries, "query_id").localCheckpoint(),
        make_vector_dataframe(spark, corpus).localCheckpoint(),
    )
    hits = exact.nearest(
        *input_dfs, limits=dataclasses.replace(MANY_CELL_LIMITS, tile_rows=50)
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(pairwise_squared_distances(queries, corpus)),
    )


def test_splitting_one_cell_does_not_checkpoint_all_vectors_again(spark, monkeypatch):
    checkpoint_sizes = []
    original_checkpoint = tree.checkpoint

    def spy_checkpoint(df):
        df = original_checkpoint(df)
        if "embedding" in df.columns:
            checkpoint_sizes.append(("query_id" in df.columns, df.count()))
        return df

    monkeypatch.setattr(tree, "checkpoint", spy_checkpoint)
    queries = make_unclustered_vectors(seed=1)
    corpus = make_unclustered_vectors()
    corpus[:, 0] += np.arange(N_ROWS)
    queries[:, 0] += np.arange(N_ROWS)
    corpus[:100] = corpus[0]
    single_cell = {"cell": np.zeros(N_ROWS, int)}
    query_df = make_vector_dataframe(
        spark, queries, "query_id", **single_cell
    ).localCheckpoint()
    corpus_df = make_vector_dataframe(spark, corpus, **single_cell).localCheckpoint()
    matcher = exact.build_knn_matcher(query_df, corpus_df, 5, EUCLIDEAN, [EXCLUDE_SELF])
    hits = exact.merge_top_k_hits(
        exact.hits_within_cells(query_df, corpus_df, 5, matcher, MANY_CELL_LIMITS),
        5,
        EUCLIDEAN,
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(pairwise_squared_distances(queries, corpus), NON_SELF_MASK),
    )
    assert sum(n_rows for is_query, n_rows in checkpoint_sizes if is_query) == N_ROWS
    assert (
        N_ROWS
        < sum(n_rows for is_query, n_rows in checkpoint_sizes if not is_query)
        < 1.5 * N_ROWS
    )


@pytest.mark.parametrize("broadcast_rows", [500, 20], ids=["small tree", "large tree"])
def test_close_pairs_probes_each_cell_pair_in_one_direction(
    spark, monkeypatch, broadcast_rows
):
    probes, original_join = set(), exact.join_by_cell

    def spy_join(queries, corpus, *args):
        cell_by_id = dict(corpus.select("transaction_id", "cell").collect())
        probes.update(
            (cell_by_id[query_id], cell)
            for query_id, cell in queries.select("query_id", "cell").collect()
        )
        return original_join(queries, corpus, *args)

    monkeypatch.setattr(exact, "join_by_cell", spy_join)
    positions = np.random.default_rng(0).permutation(N_ROWS) // 2
    distances = np.square(positions[:, None] - positions)
    close_pairs = [
        (i, j, float(distances[i, j])) for i, j in np.argwhere(distances <= 9).tolist()
    ]
    corpus = make_vector_dataframe(
        spark, make_collinear_vectors(positions)
    ).localCheckpoint()
    actual = exact.find_close_pairs(
        corpus, 9, dataclasses.replace(MANY_CELL_LIMITS, broadcast_rows=broadcast_rows)
    )
    assert_same_rows(actual, [pair for pair in close_pairs if pair[0] < pair[1]])
    cross_cell_probes = {
        (source, target) for source, target in probes if source != target
    }
    assert cross_cell_probes and not any(
        (target, source) in cross_cell_probes for source, target in cross_cell_probes
    )


def test_small_cells_are_distributed_across_many_partitions(spark):
    corpus = make_vector_dataframe(
        spark, make_unclustered_vectors(), cell=np.arange(N_ROWS) // 2
    ).localCheckpoint()
    queries = corpus.withColumnRenamed("transaction_id", "query_id")
    hits = exact.join_by_cell(
        queries,
        corpus,
        exact.build_knn_matcher(queries, corpus, 1, EUCLIDEAN, [EXCLUDE_SELF]),
        50,
    )
    assert hits.rdd.getNumPartitions() > 10
    assert_same_rows(
        hits.select("query_id", "transaction_id"), [(i, i ^ 1) for i in range(N_ROWS)]
    )


def test_cell_splits_in_same_task_receive_each_corpus_row_once(spark):
    corpus = make_vector_dataframe(
        spark, make_unclustered_vectors(), cell=np.arange(N_ROWS) // 60
    ).localCheckpoint()
    queries = corpus.withColumnRenamed("transaction_id", "query_id")
    actual = joins._with_search_radius(
        queries,
        corpus,
        lambda query_rows, corpus_rows: np.full(
            len(query_rows), float(len(corpus_rows))
        ),
        50,
    )
    assert_same_rows(
        actual.select("query_id", "reach"), [(i, 60.0) for i in range(N_ROWS)]
    )


@pytest.mark.parametrize("most_hashes", [100, 1], ids=["listed", "too many to list"])
def test_deduplication_shuffles_only_heavily_duplicated_vectors(
    spark, shuffled, monkeypatch, most_hashes
):
    monkeypatch.setattr(keyed, "_MOST_BLOCKS", most_hashes)
    monkeypatch.setattr(
        exact, "hits_within_cells", lambda queries, corpus, *args: corpus
    )
    points = make_unclustered_vectors()
    points[:120], points[200:206], points[300:307] = points[0], points[200], points[300]
    corpus = make_vector_dataframe(spark, points).localCheckpoint()
    baseline_bytes = shuffled()
    queries = corpus.withColumnRenamed("transaction_id", "query_id")
    matcher = exact.build_knn_matcher(queries, corpus, 5, EUCLIDEAN, [EXCLUDE_SELF])
    retained_ids = exact._knn_join_by_cell(
        queries, corpus, 5, matcher, MANY_CELL_LIMITS
    ).select("transaction_id")
    assert_same_rows(
        retained_ids, [(i,) for i in range(N_ROWS) if i not in (*range(6, 120), 306)]
    )
    assert shuffled() - baseline_bytes < 0.2 * N_ROWS * DIMENSION * 4


@pytest.mark.parametrize(
    ("partitions", "most_copies"), [(4, 0.5), (1, 1.5)], ids=["even", "in one task"]
)
def test_cell_assignment_repartitions_vectors_at_most_once(
    spark, shuffled, partitions, most_copies
):
    corpus = (
        make_vector_dataframe(
            spark, make_unclustered_vectors(), cell=np.zeros(N_ROWS, int)
        )
        .repartition(partitions)
        .localCheckpoint()
    )
    baseline_bytes = shuffled()
    split_result = tree.divide(corpus, EUCLIDEAN, 190, MANY_CELL_LIMITS)
    assert (
        split_result.rows.count() == N_ROWS
        and split_result.rows.rdd.getNumPartitions() == 4
    )
    assert shuffled() - baseline_bytes < most_copies * N_ROWS * DIMENSION * 4


def test_duplicate_index_rows_produce_duplicate_hits(spark):
    queries = make_unclustered_vectors(seed=1)
    points = make_unclustered_vectors()[:300]
    points[:40] = points[0]
    texts = pa.array([None if i % 3 else "" for i in range(300)])
    base_df = make_vector_dataframe(spark, points, text=texts)
    hits = exact.nearest(
        make_vector_dataframe(spark, queries, "query_id"),
        base_df.union(base_df),
        limits=MANY_CELL_LIMITS,
    )
    expected = brute_force_knn(
        pairwise_squared_distances(queries, points.repeat(2, axis=0))
    )
    assert_same_rows(
        select_hit_columns(hits),
        [(query_id, row_index // 2, *rest) for query_id, row_index, *rest in expected],
    )


def test_search_in_split_cells_shuffles_corpus_once(spark, shuffled, monkeypatch):
    queries = (
        make_unclustered_vectors()[::2] + make_unclustered_vectors(seed=1)[::2] / 100
    )
    corpus = make_unclustered_vectors()
    query_df = make_vector_dataframe(
        spark, queries, "query_id", cell=np.zeros(len(queries), int)
    ).localCheckpoint()
    corpus_df = make_vector_dataframe(
        spark, corpus, cell=np.zeros(N_ROWS, int)
    ).localCheckpoint()
    split_result = tree.divide(corpus_df, EUCLIDEAN, 60, MANY_CELL_LIMITS)
    monkeypatch.setattr(tree, "divide", lambda *_: split_result)
    matcher = exact.build_knn_matcher(query_df, corpus_df, 5, EUCLIDEAN, [])
    baseline_bytes = shuffled()
    hits = exact.merge_top_k_hits(
        exact.hits_within_cells(query_df, corpus_df, 5, matcher, MANY_CELL_LIMITS),
        5,
        EUCLIDEAN,
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(pairwise_squared_distances(queries, corpus)),
    )
    assert shuffled() - baseline_bytes < 1.3 * (len(queries) + N_ROWS) * DIMENSION * 4


@pytest.mark.parametrize("tile_rows", [2, 50])
def test_block_join_is_exact_for_any_query_to_corpus_ratio(spark, tile_rows):
    query_cells = np.repeat([0, 1, 2, 3], [1, 12, 9, 3])
    corpus_cells = np.repeat([0, 1, 2, 4], [9, 12, 2, 3])
    queries = make_unclustered_vectors(seed=1)[: len(query_cells)]
    corpus = make_unclustered_vectors()[: len(corpus_cells)]
    query_df = make_vector_dataframe(
        spark, queries, "query_id", cell=query_cells
    ).localCheckpoint()
    corpus_df = make_vector_dataframe(
        spark, corpus, cell=corpus_cells
    ).localCheckpoint()
    matcher = exact.build_knn_matcher(query_df, corpus_df, 5, EUCLIDEAN, [])
    compute_radius = functools.partial(
        tiles.reach_among, k=5, metric=EUCLIDEAN, tests=[]
    )

    def probe_all_cells(rows):
        return pa.array([[*range(5)]] * len(rows))

    hits = joins.join_blocks(
        query_df, corpus_df, probe_all_cells, matcher, tile_rows, compute_radius
    )
    assert_same_rows(
        select_hit_columns(exact.merge_top_k_hits(hits, 5, EUCLIDEAN)),
        brute_force_knn(pairwise_squared_distances(queries, corpus)),
    )


def test_knn_voting_shuffles_vectors_once_for_both_join_sides(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(tree, "_SAMPLE_ROWS_PER_CHILD", 2)
    monkeypatch.setattr(
        exact, "nearest", functools.partial(exact.nearest, limits=MANY_CELL_LIMITS)
    )
    points = make_unclustered_vectors()
    labels = np.arange(N_ROWS) % 2
    votes = (
        labels[
            [
                hit[1]
                for hit in brute_force_knn(
                    pairwise_squared_distances(points, points), NON_SELF_MASK
                )
            ]
        ]
        .reshape(-1, 5)
        .sum(axis=1)
    )
    labelled_df = make_vector_dataframe(
        spark, points, is_fraud=labels
    ).localCheckpoint()
    baseline_bytes = shuffled()
    expected = [
        (min_votes, *np.bincount(labels[votes >= min_votes], minlength=2).tolist())
        for min_votes in range(1, 6)
    ]
    assert_same_rows(
        graph.evaluate_knn_votes(labelled_df).select(
            "min_votes", "false_positives", "true_positives"
        ),
        expected,
    )
    assert shuffled() - baseline_bytes < 2 * N_ROWS * DIMENSION * 4


@pytest.mark.parametrize(
    "changes",
    [{}, {"broadcast_rows": 20}, {"cell_rows": 500}],
    ids=["small tree", "large tree", "one cell"],
)
def test_self_join_handles_duplicate_vectors_and_duplicate_rows(spark, changes):
    points = make_unclustered_vectors()[:200]
    points[:60] = points[0]
    base_df = make_vector_dataframe(
        spark, points, text=pa.array([None if i % 3 else "" for i in range(200)])
    )
    corpus = base_df.union(base_df.filter("transaction_id % 5 = 1")).localCheckpoint()
    limits = dataclasses.replace(MANY_CELL_LIMITS, **changes)
    hits = exact.nearest(
        exact.as_queries(corpus),
        corpus,
        1,
        conditions=[EXCLUDE_SELF],
        limits=limits,
        self_join=True,
    )
    assert_same_rows(
        select_hit_columns(hits),
        brute_force_knn(
            pairwise_squared_distances(points, points), NON_SELF_MASK[:200, :200]
        )[::5],
    )


def test_expanding_search_radius_does_not_repeat_nearest_subset_lookups(
    spark, monkeypatch
):
    dropped_per_lookup = []
    original_lookup = overlap.salted_lookup

    def spy_lookup(df, *args):
        dropped_per_lookup.append(
            {
                row.query_dropped
                for row in df.select("query_dropped").distinct().collect()
            }
        )
        return original_lookup(df, *args)

    monkeypatch.setattr(overlap, "salted_lookup", spy_lookup)
    queries = word_counts(200, 1, (2, 3, 3, 30, 60))
    corpus = word_counts(400, 2, (2, 3, 3, 30, 60))
    corpus[10:60] = queries[10:60] + word_counts(50, 3, (DIMENSION,) * 3)
    hits, unresolved_df = overlap.nearest(
        make_vector_dataframe(spark, queries, "query_id"),
        make_vector_dataframe(spark, corpus),
        5,
    )
    unresolved_ids = {row.query_id for row in unresolved_df.collect()}
    expected = [
        hit
        for hit in brute_force_knn(pairwise_squared_distances(queries, corpus))
        if hit[0] not in unresolved_ids
    ]
    assert_same_rows(select_hit_columns(hits), expected)
    assert (
        len(unresolved_ids) < 100
        and {0, 1} <= dropped_per_lookup[0] - dropped_per_lookup[1]
    )
