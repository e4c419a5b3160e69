"""Vector distance metrics: cheap lower bounds for whole blocks and exact distances for individual pairs."""

import functools

import numpy as np

from casebook.functions.arrow import row_cosines, row_dots, normalize_rows

# Sparse accumulation beats a matrix product with at most this many nonzeros per query and at least this many rows.
_SPARSE_CELLS = 48
_SPARSE_CORPUS_ROWS = 1024
# Vectors up to this squared norm have squared distances below 2**15, which fit in int16.
_SPARSE_SQUARE = 4096
_COSINE_RESOLUTION = 1e-9


def _dot_product_error_bound(vectors: np.ndarray) -> float:
    """Return a strict upper bound on the relative rounding error of a dot product in the dtype of `vectors`."""
    return (vectors.shape[1] + 16) * float(np.finfo(vectors.dtype).eps) + 1e-12


def _augment_vectors(vectors: np.ndarray, *columns: np.ndarray | float) -> np.ndarray:
    """Append `columns` to `vectors`, upcasting to float64 only if a product could overflow."""
    extra = np.column_stack(
        [np.broadcast_to(column, len(vectors)) for column in columns]
    )
    return np.concatenate(
        [vectors, extra],
        axis=1,
        dtype=vectors.dtype if extra.max() < 1e36 else np.float64,
    )


def _is_integer_valued(values: np.ndarray) -> np.ndarray:
    return (values == np.rint(values)).all(axis=1)


class EuclideanBounds:
    """Lower bounds on the squared distances from queries to a block of `corpus` vectors.

    Vectors on a coarse binary grid, such as word counts or quantised values, multiply without rounding
    error. For two such vectors the bound equals the exact distance, so it resolves any number of ties.
    """

    def __init__(self, corpus: np.ndarray):
        self._corpus = corpus
        self._squares = row_dots(corpus, corpus)
        # Use the finest grid on which every sum fits in 24 bits for vectors of twice the median norm.
        self._step = 2.0 ** (
            int(np.ceil(np.log2(max(np.median(self._squares), 1)) / 2)) - 10
        )
        self._largest_square = 2**22 * self._step**2
        self.exact_rows = self.is_exact(corpus)

    def is_exact(self, vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the `vectors` that lie on the grid and within its norm limit."""
        with np.errstate(over="ignore"):
            on_grid = (np.rint(vectors / self._step) * self._step == vectors).all(
                axis=1
            )
        return on_grid & (row_dots(vectors, vectors) <= self._largest_square)

    def _slack(self, exact_mask: np.ndarray) -> np.ndarray:
        return np.where(exact_mask, 0, _dot_product_error_bound(self._corpus))

    @functools.cached_property
    def _right(self) -> np.ndarray:
        tolerance = self._slack(self.exact_rows)
        sq_norms = self._squares
        return _augment_vectors(
            self._corpus,
            1,
            sq_norms - tolerance * (sq_norms + 1e-31),
            -tolerance,
            sq_norms,
        )

    def _by_product(self, queries: np.ndarray, rows: slice | np.ndarray) -> np.ndarray:
        """Compute q^2 + c^2 - 2qc by matrix product, minus each side's rounding tolerance times (q^2 + c^2)."""
        tolerance = self._slack(self.is_exact(queries))
        sq_norms = row_dots(queries, queries)
        left = _augment_vectors(
            queries, sq_norms - tolerance * (sq_norms + 1e-31), 1, sq_norms, -tolerance
        )
        left[:, : queries.shape[1]] *= -2
        return left @ self._right[rows].T

    @functools.cached_property
    def _doubled_cells(self) -> np.ndarray | None:
        """The doubled, transposed corpus with inexact rows zeroed, or None unless it holds small integer counts."""
        if (
            self._largest_square > _SPARSE_SQUARE
            or not _is_integer_valued(self._corpus).all()
        ):
            return None
        return np.ascontiguousarray(
            2 * (self._corpus * self.exact_rows[:, None]).astype(np.int16).T
        )

    def _by_cells(self, queries: np.ndarray, span: slice) -> np.ndarray:
        """Compute the bounds for sparse count vectors, using only each query's nonzero dimensions."""
        sq_norms = np.minimum(self._squares[span], _SPARSE_SQUARE).astype(np.int16)
        bounds = np.add.outer(row_dots(queries, queries).astype(np.int16), sq_norms)
        bound_rows = list(bounds)
        doubled = list(self._doubled_cells[:, span])
        nonzero = np.nonzero(queries)
        for query_idx, dim, count in (
            np.column_stack([*nonzero, queries[nonzero]]).astype(int).tolist()
        ):
            if count == -1:
                bound_rows[query_idx] += doubled[dim]
            else:
                bound_rows[query_idx] -= (
                    doubled[dim] if count == 1 else count * doubled[dim]
                )
        inexact_rows = np.flatnonzero(~self.exact_rows[span])
        if len(inexact_rows):
            bounds[:, inexact_rows] = self._by_product(
                queries, span.start + inexact_rows
            ).clip(0, 2**15 - 2)
        return bounds

    def __call__(self, queries: np.ndarray, span: slice) -> np.ndarray:
        """Return a matrix of bounds with one row per query and one column per corpus row in `span`."""
        use_sparse = (
            span.stop - span.start >= _SPARSE_CORPUS_ROWS
            and np.count_nonzero(queries) <= _SPARSE_CELLS * len(queries)
            and (_is_integer_valued(queries) & self.is_exact(queries)).all()
            and self._doubled_cells is not None
        )
        return (
            self._by_cells(queries, span)
            if use_sparse
            else self._by_product(queries, span)
        )


class CosineBounds:
    """Lower bounds on the negative cosine similarity between queries and a block of `corpus` vectors."""

    def __init__(self, corpus: np.ndarray):
        self._right = _augment_vectors(
            normalize_rows(corpus, corpus.dtype),
            _dot_product_error_bound(corpus) + _COSINE_RESOLUTION,
        )
        self.exact_rows = np.ones(len(corpus), bool)

    def is_exact(self, vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the zero vectors, which are equidistant from all corpus rows."""
        return ~vectors.any(axis=1)

    def __call__(self, queries: np.ndarray, span: slice) -> np.ndarray:
        """Return a matrix of bounds with one row per query and one column per corpus row in `span`."""
        return (
            -_augment_vectors(
                normalize_rows(queries, queries.dtype), ~self.is_exact(queries)
            )
            @ self._right[span].T
        )


class SquaredEuclidean:
    """The squared Euclidean distance."""

    resolution = None
    bounds = EuclideanBounds

    def measure(self, queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
        """Compute row-wise distances between `queries` and `corpus` using sequential summation."""
        return np.square(queries.astype(np.float64) - corpus).cumsum(axis=1)[:, -1]

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Map `vectors` to the Euclidean space used for cell partitioning."""
        return vectors

    def radius(self, distances: np.ndarray) -> np.ndarray:
        """Convert `distances` to Euclidean radii in the partitioning space."""
        return np.sqrt(distances)


class NegativeCosine:
    """Negative cosine similarity, so smaller values are nearer. Ranked to nine decimal places."""

    resolution = _COSINE_RESOLUTION
    bounds = CosineBounds

    def measure(self, queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
        """Compute row-wise distances between `queries` and `corpus`."""
        return -row_cosines(queries, corpus)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Map `vectors` to the Euclidean space used for cell partitioning."""
        return normalize_rows(vectors)

    def radius(self, distances: np.ndarray) -> np.ndarray:
        """Convert `distances` to Euclidean radii in the partitioning space, with a margin for rounding error."""
        return np.sqrt(2 + 2 * distances + 1e-5)


Metric = SquaredEuclidean | NegativeCosine
EUCLIDEAN = SquaredEuclidean()
COSINE = NegativeCosine()
