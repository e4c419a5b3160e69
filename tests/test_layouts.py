"""Test approximate search, clustering, compression and dimensionality reduction against direct computations."""

import numpy as np
import pytest

from casebook.jobs import layouts
from casebook.plans.indexing import (
    cluster_index_vectors,
    compress_index_vectors,
    reduce_vector_dimensions,
)
from casebook.plans.search import approx_nearest_transactions
from casebook.schemas import VECTOR_INDEX
from casebook.sources.tables import read_table
from casebook.sources.vector_index import INDEX, read_index
from tests import odd_tables
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    get_valid_vectors,
    pairwise_squared_distances,
    vector,
    write_parquet_rows,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def indexed(data_dir: str) -> dict[int, np.ndarray]:
    return get_valid_vectors(odd_tables.read(data_dir, "vector_index"))


def align_with_corpus(result_df, corpus: dict[int, np.ndarray]):
    """Return `result_df` as a pandas DataFrame in `corpus` order, along with the matrix of corpus vectors."""
    rows = result_df.toPandas().set_index("transaction_id")
    assert sorted(rows.index) == sorted(corpus)
    return rows.loc[list(corpus)], np.stack(list(corpus.values()))


def assert_accurate_hits(
    hits, queries: dict, corpus: dict, exclude_self: bool = False
) -> None:
    """Assert five ranked hits per query with exact distances, and overall recall@5 of at least 90%, allowing ties."""
    distances = pairwise_squared_distances(
        np.stack(list(queries.values())), np.stack(list(corpus.values()))
    )
    if exclude_self:
        np.fill_diagonal(distances, np.inf)
    rows = sorted(map(tuple, hits.collect()))
    n_correct = 0
    assert len(rows) == 5 * len(queries)
    for query_id, query_distances in zip(queries, distances):
        distance_by_id = dict(zip(corpus, query_distances))
        ranks, hit_ids, hit_distances = zip(
            *(row[1:] for row in rows if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5)
        assert list(zip(hit_distances, hit_ids)) == sorted(
            {(distance_by_id[hit_id], hit_id) for hit_id in hit_ids}
        )
        assert hit_distances[0] == 0 or query_distances.min() > 0
        n_correct += sum(
            distance <= np.sort(query_distances)[4] for distance in hit_distances
        )
    assert n_correct >= 0.9 * len(rows)


def test_approximate_search_recall_is_at_least_90_percent(spark, data_dir):
    queries = get_valid_vectors(odd_tables.read(data_dir, "query_vectors"), "query_id")
    assert_accurate_hits(
        approx_nearest_transactions(spark, data_dir), queries, indexed(data_dir)
    )


def test_layouts_record_encoder_and_approximate_index_retains_all_ids(spark, folder):
    index = make_dataframe(
        spark, [(i, None, vector(min(i, 9)), "mine") for i in range(30)], VECTOR_INDEX
    )
    for write_layout in (
        layouts.cluster_index,
        layouts.compress_index,
        layouts.reduce_index,
    ):
        write_layout(index, folder)
        assert read_index(spark, folder, "mine").count() == 30
    version = layouts.build_approximate_index(index, folder)
    id_dfs = [
        version.read(table).select("transaction_id")
        for table in (INDEX, "surplus_copies")
    ]
    assert_same_rows(id_dfs[0].union(id_dfs[1]), zip(range(30)))


def test_clustering_converges_to_compact_cells(spark, data_dir):
    rows, points = align_with_corpus(
        cluster_index_vectors(spark, data_dir), indexed(data_dir)
    )
    cells, assignments, sizes = np.unique(
        rows.cell, return_inverse=True, return_counts=True
    )
    centroid_distances = np.stack(
        [
            np.square(points - points[rows.cell == cell].mean(axis=0)).sum(axis=1)
            for cell in cells
        ]
    )
    assert (
        0 <= cells.min()
        and cells.max() < 64
        and (rows.cell_size == sizes[assignments]).all()
    )
    assert np.allclose(
        rows.distance,
        centroid_distances[assignments, np.arange(len(points))],
        atol=1e-12,
    )
    assert (rows.distance <= centroid_distances.min(axis=0) + 1e-12).mean() >= 0.95
    assert rows.distance.sum() <= 0.5 * np.square(points - points.mean(axis=0)).sum()
    assert len(set(zip(map(tuple, points), rows.cell))) == len(set(map(tuple, points)))


def test_cells_are_individually_readable_and_independent_of_input_partitioning(
    spark, odd_dir, folder
):
    index = read_table(spark, odd_dir, "vector_index")
    first, second = (
        layouts.cluster_index(df, folder, n_cells=4)
        for df in (index, index.repartition(7))
    )
    assert_same_rows(
        *(
            version.read(INDEX).select("transaction_id", "cell")
            for version in (first, second)
        )
    )
    centroid = first.read("centres").first()
    assert (
        spark.read.parquet(f"{first.path_of(INDEX)}/cell={centroid.cell}").count()
        == centroid.cell_size
    )


def assert_packing_preserves_locality(spark, data_dir: str) -> None:
    rows, points = align_with_corpus(
        compress_index_vectors(spark, data_dir), indexed(data_dir)
    )
    assert rows.packed.map(len).max() <= 400
    assert (
        np.square(np.stack(rows.restored) - points).sum(axis=1)
        <= 0.003 * np.square(points).sum(axis=1)
    ).all()
    assert len(set(zip(map(tuple, points), rows.packed))) == len(
        set(map(tuple, points))
    )


def test_compression_round_trip_stays_within_error_bound(spark, data_dir):
    assert_packing_preserves_locality(spark, data_dir)


def test_compression_error_bound_holds_for_edge_cases(spark, tmp_path):
    edge_cases = [
        vector(1, -1),
        vector(),
        vector(-0.0),
        [0.25] * 384,
        vector(3e38, -3e38, 1),
        vector(1e-40, -1e-40),
    ]
    rows = [(i, None, embedding, "any") for i, embedding in enumerate(edge_cases)]
    write_parquet_rows(tmp_path / "vector_index.parquet", rows, VECTOR_INDEX)
    assert_packing_preserves_locality(spark, str(tmp_path))


def test_projection_retains_variance_of_top_principal_components(spark, data_dir):
    rows, points = align_with_corpus(
        reduce_vector_dimensions(spark, data_dir), indexed(data_dir)
    )
    centred = points - points.mean(axis=0)
    reduced = np.stack(rows.reduced)
    assert reduced.shape == (len(points), 32) and np.allclose(reduced.mean(axis=0), 0)
    assert np.square(reduced).sum() == pytest.approx(
        np.square(np.linalg.svdvals(centred)[:32]).sum()
    )
    assert (rows.residual >= 0).all()
    assert np.allclose(
        rows.residual, np.square(centred).sum(axis=1) - np.square(reduced).sum(axis=1)
    )
