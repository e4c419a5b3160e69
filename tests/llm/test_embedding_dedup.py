"""Test NN-descent and its near-duplicate links against a brute-force all-pairs comparison."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm import embedding_dedup, nn_descent
from casebook.llm.embedding_dedup import find_near_duplicate_vectors
from casebook.llm.nn_descent import DescentConfig
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    find_connected_components,
    to_row_multiset,
)

SCHEMA = "vec_id long, embedding array<double>"


def is_valid_vector(vec_id, vector):
    return (
        vec_id is not None
        and vector
        and any(vector)
        and None not in vector
        and all(map(math.isfinite, vector))
    )


def is_near_duplicate(left, right):
    if not (is_valid_vector(*left) and is_valid_vector(*right)) or len(left[1]) != len(
        right[1]
    ):
        return False
    return (
        np.divide(left[1], math.hypot(*left[1]))
        @ np.divide(right[1], math.hypot(*right[1]))
        >= 0.95
    )


def test_pairs_chains_clusters_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(200, 16))
    chain = [[math.cos(i / 4), math.sin(i / 4), *[0.0] * 14] for i in range(10)]
    cluster = base_vectors[0] + rng.normal(size=(90, 16)) * 0.08
    adjacent_clusters = (
        np.repeat(
            [base_vectors[40], base_vectors[40] + base_vectors[41] / 5], 40, axis=0
        )
        + rng.normal(size=(80, 16)) * 0.001
    )
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[1:20] * 3 + 0.01,
            chain,
            cluster,
            adjacent_clusters,
            [base_vectors[30]] * 40,
        ]
    ).tolist()
    vectors += [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors += [[1e300, 1e300], [1e-300, 1e-300], [-1.0, -1.0]]
    rows = [
        *enumerate(vectors, -5),
        (0, vectors[5]),
        (1, vectors[100]),
        (None, vectors[30]),
    ]

    adjacency = [
        [i != j and is_near_duplicate(row, rows[j]) for j in range(len(rows))]
        for i, row in enumerate(rows)
    ]
    components = find_connected_components(
        len(rows), lambda left, right: adjacency[left][right]
    )
    min_ids = [min(rows[i][0] for i in component) for component in components]
    expected = (
        (row[0], sum(links), min_id, row[0] == min_id)
        for row, links, min_id in zip(rows, adjacency, min_ids)
    )
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0))
        )
    )
    assert to_row_multiset(
        actual, "vec_id", "n_links", "component_id", "kept"
    ) == collections.Counter(expected)
    assert actual.first().audited_recall == 1


def test_refinement_finds_neighbors_missed_by_seeding(spark):
    rng = np.random.default_rng(1)
    config = DescentConfig(neighbours=3, max_neighbours=12)
    vectors = (
        np.repeat(rng.normal(size=(20, 16)), 10, axis=0)
        + rng.normal(size=(200, 16)) * 0.02
    )
    nodes = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA).toDF(
        "node", "embedding"
    )
    graph = nn_descent.empty_graph(nodes, config)
    node = F.col("node")
    next_in_ring = F.struct(
        F.lit(0.99), node - node % 10 + (node + 1) % 10, F.lit(True)
    )
    ring_graph = graph.withColumn(
        "neighbours", F.array(next_in_ring).cast(graph.schema["neighbours"].dataType)
    )
    for row in nn_descent.refine_graph(
        ring_graph.withColumn("enlarged", F.lit(False)), config
    ).collect():
        assert row.k == 12
        assert {row.node, *(entry.other for entry in row.neighbours)} == {
            row.node // 10 * 10 + i for i in range(10)
        }


def count_exact_neighbors(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return ((unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1).tolist()


def collect_duplicate_groups(spark, vectors):
    return sorted(
        find_near_duplicate_vectors(
            spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
        ).collect()
    )


@pytest.mark.parametrize("size", [10, 1100])
def test_single_links_merge_dense_clusters(spark, size):
    # Three clusters on a circle and an isolated fourth. Only the outlier pairs (0.05, 0.35) and (0.45, 0.75) bridge clusters.
    angles = np.concatenate(
        [[0.05, 0.35, 0.45, 0.75], np.repeat([0, 0.4, 0.8, 1.13], size)]
    )
    vectors = np.random.default_rng(3).normal(size=(len(angles), 16)) * 0.0005
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    actual = collect_duplicate_groups(spark, vectors)
    expected = count_exact_neighbors(vectors)
    assert collections.Counter(row.component_id for row in actual) == {
        0: 3 * size + 4,
        3 * size + 4: size,
    }
    assert [row.n_links for row in actual] == expected


def test_pairs_within_large_cluster_match_brute_force(spark):
    rng = np.random.default_rng(4)
    cluster = 1 + rng.normal(size=(4000, 256)) * 0.32
    vectors = np.vstack([cluster, cluster[:300] + rng.normal(size=(300, 256)) * 0.03])
    actual = [row.n_links for row in collect_duplicate_groups(spark, vectors)]
    expected = count_exact_neighbors(vectors)
    assert sum(actual) == sum(expected)
    assert actual == expected


def test_pool_size_does_not_affect_neighbor_lists(spark):
    vectors = np.random.default_rng(6).normal(size=(200, 4))
    nodes = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA).toDF(
        "node", "embedding"
    )
    neighbor_lists = []
    for config in DescentConfig(), DescentConfig(pool_nodes=2):
        graph = nn_descent.seed_graph(nn_descent.empty_graph(nodes, config), config, 0)
        neighbor_lists.append(dict(graph.select("node", "neighbours.other").collect()))
    assert neighbor_lists[0] == neighbor_lists[1]


def restrict_bucketed_nodes(monkeypatch, condition):
    """Bucket only the nodes matching `condition`, so that the recall audit has missed links to detect."""
    original_bucketed = nn_descent._bucketed
    monkeypatch.setattr(
        nn_descent,
        "_bucketed",
        lambda graph, *args: original_bucketed(graph.filter(condition), *args),
    )


def test_audit_reports_missed_links(spark, monkeypatch):
    restrict_bucketed_nodes(monkeypatch, F.col("embedding")[0] > 0)
    base_vectors = np.random.default_rng(2).normal(size=(100, 16))
    embeddings = spark.createDataFrame(
        enumerate(np.vstack([base_vectors, base_vectors + 0.01]).tolist()), SCHEMA
    )
    with pytest.warns(UserWarning, match="audited links"):
        actual = find_near_duplicate_vectors(
            embeddings, DescentConfig(pool_nodes=4, max_rounds=0)
        ).collect()
    assert (
        0
        < actual[0].audited_recall
        == pytest.approx(np.mean([row.n_links for row in actual]))
    )


def test_dense_cluster_does_not_mask_missed_pairs_in_audit(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(3, 16))
    cluster = 100 + rng.normal(size=(200, 16))
    restrict_bucketed_nodes(monkeypatch, F.col("embedding")[0] > 50)
    monkeypatch.setattr(embedding_dedup, "_ATTEMPTS", 1)
    with pytest.warns(UserWarning, match="audited links"):
        assert (
            collect_duplicate_groups(
                spark, np.vstack([base_vectors, base_vectors + 0.01, cluster])
            )[0].audited_recall
            == 0
        )


def test_audit_sample_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_NODES", 32)
    rows = [(node, 1, [1.0, node * 1e-6, 0.0][: 2 + node % 2]) for node in range(5000)]
    vectors = spark.createDataFrame(
        rows, "node long, copies long, embedding array<double>"
    )
    audited = embedding_dedup._count_ground_truth_links(vectors, 0.95, 10).collect()
    assert 70 < len(audited) < 130
    assert {row.true_links for row in audited} == {2499}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_tables_without_links(spark, rows):
    assert find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA)
    ).collect() == [(1, 0, 1, True, None)] * len(rows)
