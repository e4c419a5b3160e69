"""K-means partitioning of vectors into cells."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.arrow import row_bytes, row_dots, to_matrix
from casebook.functions.draws import uniform
from casebook.operators.matrices import reduce_matrix
from casebook.operators.search.metrics import EUCLIDEAN
from casebook.schemas import DIMENSION

ROUNDING_TOLERANCE = 1e-11

_SEED = 42
_SEED_CANDIDATES = 2048
_SAMPLE_ROWS_PER_CELL = 128
_SAMPLE_ROWS_PER_TASK = 4096
_MAX_SCORES_PER_CHUNK = 2**22


def iter_centroid_scores(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (slice, scores) in bounded chunks: squared distances to all centroids minus each point's squared norm."""
    squared_norms = row_dots(centroids, centroids)
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // len(centroids))
    for start in range(0, len(points), chunk_size):
        rows = slice(start, start + chunk_size)
        yield rows, squared_norms - 2 * (points[rows].astype(np.float64) @ centroids.T)


def find_nearest_cells(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's nearest cell. Scores within rounding error tie, so identical points always share a cell."""
    cells = np.empty(len(points), np.int32)
    for rows, scores in iter_centroid_scores(points, centroids):
        min_scores = scores.min(axis=1)
        tie_threshold = min_scores + ROUNDING_TOLERANCE * (
            np.abs(min_scores) + row_dots(points[rows], points[rows])
        )
        cells[rows] = (scores <= tie_threshold[:, None]).argmax(axis=1)
    return cells


def accumulate_by_cell(
    combine: np.ufunc, totals: np.ndarray, cells: np.ndarray, values: np.ndarray
) -> None:
    order = np.argsort(cells, kind="stable")
    unique_cells, offsets = np.unique(cells[order], return_index=True)
    totals[unique_cells] = combine(
        totals[unique_cells], combine.reduceat(values[order], offsets)
    )


def nearest_cell_column(centroids: np.ndarray) -> Column:
    """Return a column with the index of the centroid nearest to `embedding`."""

    @F.arrow_udf("int")
    def nearest_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(find_nearest_cells(to_matrix(vectors), centroids))

    # Mark the UDF nondeterministic so Spark evaluates it once instead of duplicating it in a join's null filter.
    return nearest_cell.asNondeterministic()("embedding")


def sample_rows(
    corpus: DataFrame, n_rows: int, sample_size: int, salt: str
) -> DataFrame:
    """Sample about `sample_size` of the `n_rows` rows in `corpus`, deterministically for any partitioning."""
    return corpus.filter(
        uniform(_SEED, salt, "transaction_id", "embedding") < sample_size / n_rows
    )


def _select_seed_points(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Select up to `n_clusters` initial centroids from distinct, randomly ordered `points`.

    Half are sampled uniformly so that dense regions get proportionally more cells, and half by k-means++.
    """
    if len(points) <= n_clusters:
        return points
    rng = np.random.default_rng(_SEED)
    squared_norms = row_dots(points, points)
    selected = [0]
    min_distances = np.full(len(points), np.inf)
    while len(selected) < n_clusters:
        min_distances = np.minimum(
            min_distances,
            squared_norms
            + squared_norms[selected[-1]]
            - 2 * (points @ points[selected[-1]]),
        ).clip(1e-300)
        selected.append(
            len(selected)
            if 2 * len(selected) < n_clusters
            else rng.choice(len(points), p=min_distances / min_distances.sum())
        )
    return points[selected]


def fit_local_centroids(
    points: np.ndarray, n_clusters: int, n_iterations: int = 3
) -> np.ndarray:
    """Fit up to `n_clusters` k-means centroids to randomly ordered `points` within a single task."""
    distinct_indices = np.unique(
        row_bytes(points).dictionary_encode().indices.to_numpy(), return_index=True
    )[1]
    points = points.astype(np.float64)
    centroids = _select_seed_points(
        points[distinct_indices[:_SEED_CANDIDATES]], n_clusters
    )
    for _ in range(n_iterations):
        cells = find_nearest_cells(points, centroids)
        sums = np.zeros_like(centroids)
        accumulate_by_cell(np.add, sums, cells, points)
        non_empty_cells, sizes = np.unique(cells, return_counts=True)
        centroids = sums[non_empty_cells] / sizes[:, None]
    return centroids


def _init_centroids(sample: DataFrame, n_clusters: int) -> np.ndarray:
    distinct_vectors = sample.select(
        F.xxhash64("embedding").alias("draw"), "embedding"
    ).dropDuplicates(["draw"])
    candidates = (
        distinct_vectors.orderBy("draw")
        .limit(max(n_clusters, min(16 * n_clusters, _SEED_CANDIDATES)))
        .toArrow()
    )
    return _select_seed_points(
        to_matrix(candidates["embedding"]).astype(np.float64), n_clusters
    )


@dataclass(frozen=True)
class Clustering:
    """K-means result: per-cell `means` and `sizes` after assigning each row to the nearest of `centres`."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def _run_lloyd_iteration(
    vectors: DataFrame, centroids: np.ndarray, earlier: np.ndarray | None = None
) -> tuple[Clustering, float]:
    """Return the clustering for `centroids` and the fraction of rows reassigned since the `earlier` centroids."""
    shape = (len(centroids), centroids.shape[1] + 2)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        for batch in batches:
            points = to_matrix(batch["embedding"])
            cells = find_nearest_cells(points, centroids)
            is_reassigned = cells != (
                cells if earlier is None else find_nearest_cells(points, earlier)
            )
            accumulate_by_cell(
                np.add,
                totals,
                cells,
                np.column_stack([np.ones(len(cells)), is_reassigned, points]),
            )
        return totals

    totals = reduce_matrix(vectors.select("embedding"), aggregate_partition, shape)
    sizes = totals[:, :1]
    n_reassigned = totals[:, 1]
    sums = totals[:, 2:]
    means = np.where(sizes > 0, sums / sizes.clip(1), centroids)
    return (
        Clustering(centroids, means, sizes.ravel().astype(np.int64)),
        n_reassigned.sum() / sizes.sum(),
    )


def fit_centroids(
    corpus: DataFrame, n_rows: int, n_clusters: int, n_iterations: int = 2
) -> np.ndarray:
    """Fit up to `n_clusters` k-means centroids on a sample of `corpus`, whose row count `n_rows` must be positive."""
    sample_size = n_clusters * _SAMPLE_ROWS_PER_CELL
    sample = sample_rows(corpus, n_rows, sample_size, "centres").select("embedding")
    sample = sample.repartition(
        math.ceil(sample_size / _SAMPLE_ROWS_PER_TASK)
    ).persist()
    try:
        centroids = _init_centroids(sample, n_clusters)
        for _ in range(n_iterations):
            centroids = _run_lloyd_iteration(sample, centroids)[0].means
    finally:
        sample.unpersist()
    return centroids


def fit_kmeans(
    corpus: DataFrame, n_clusters: int, tolerance: float = 0.04
) -> Clustering:
    """Run k-means on all rows until the fraction closer to another cell's mean is at most `tolerance`."""
    n_rows = corpus.count()
    if not n_rows:
        return Clustering(
            np.zeros((1, DIMENSION)), np.zeros((1, DIMENSION)), np.zeros(1, np.int64)
        )
    clustering, _ = _run_lloyd_iteration(
        corpus, fit_centroids(corpus, n_rows, n_clusters)
    )
    while True:
        next_clustering, reassigned_fraction = _run_lloyd_iteration(
            corpus, clustering.means, earlier=clustering.centres
        )
        if reassigned_fraction <= tolerance:
            return clustering
        clustering = next_clustering


def distance_to_mean(clustering: Clustering) -> Column:
    """Return a column with the squared distance from `embedding` to the mean of its `cell`."""

    @F.arrow_udf("double")
    def distance(vectors: pa.Array, cell: pa.Array) -> pa.Array:
        return pa.array(
            EUCLIDEAN.measure(to_matrix(vectors), clustering.means[cell.to_numpy()])
        )

    return distance("embedding", "cell")
