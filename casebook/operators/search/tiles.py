"""Per-task search kernels for a tile: a bounded block of queries paired with a bounded corpus block.

Pairs are pruned using a cheap lower bound on their distance. Only the remaining candidates are
evaluated in double precision, so results are exact without materializing the cross join.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casebook.functions.arrow import row_bytes, row_dots, to_matrix
from casebook.operators.search.metrics import Metric

_STRIP_ROWS = 256
_PAIRS_PER_CHUNK = 256
_CANDIDATE_COUNT_THRESHOLD = 32
# One exact distance costs about as much as this many double-precision bounds.
_BOUNDS_PER_EXACT_DISTANCE = 128
UNLIMITED = 1e300


@dataclass(frozen=True)
class JoinCondition:
    """A join predicate that keeps pairs for which `compare(query value, corpus value)` is true."""

    query_column: str
    compare: np.ufunc
    corpus_column: str


EXCLUDE_SELF = JoinCondition("query_id", np.not_equal, "transaction_id")
FROM_MIN_ID = JoinCondition("least_id", np.less_equal, "transaction_id")
EARLIER_ONLY = JoinCondition("txn_ts", np.greater, "txn_ts")


class CorpusBlock:
    """Corpus rows preprocessed for reuse across queries, sorted so that ties resolve to the lowest index."""

    def __init__(self, corpus: pa.Table, metric: Metric):
        scope_cols = ["scope"] if "scope" in corpus.column_names else []
        sort_cols = scope_cols + [
            name for name in corpus.column_names if name not in ("scope", "embedding")
        ]
        indices = pc.sort_indices(
            corpus,
            [(name, "ascending") for name in sort_cols],
            null_placement="at_start",
        )
        self.metric = metric
        self.entries = corpus.drop_columns("embedding").take(indices).combine_chunks()
        self.vectors = to_matrix(corpus["embedding"])[indices.to_numpy()]
        self.bounds = metric.bounds(self.vectors)
        self.scopes = self.entries["scope"].unique() if scope_cols else None

    @functools.cached_property
    def fine_bounds(self) -> Callable[[np.ndarray, slice], np.ndarray]:
        """Double-precision version of `bounds`: slower, but tight enough to distinguish near-duplicates."""
        return self.metric.bounds(self.vectors.astype(np.float64))

    @functools.cached_property
    def vector_numbers(self) -> np.ndarray:
        """The dictionary code of each entry's vector. Identical vectors share a code."""
        return row_bytes(self.vectors).dictionary_encode().indices.to_numpy()

    def scope_numbers(self, table: pa.Table) -> np.ndarray:
        """Return the index of each row's scope in this block's scopes, or -1 if it is absent."""
        if self.scopes is None:
            return np.zeros(len(table), np.int32)
        return pc.index_in(table["scope"], self.scopes).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class Strip:
    """A matrix of distance lower `bounds` between the queries indexed by `rows` and the entries in `span`."""

    rows: np.ndarray
    span: slice
    bounds: np.ndarray

    @property
    def barred(self) -> float:
        """The sentinel bound that marks a pair as excluded."""
        return (
            np.inf if self.bounds.dtype.kind == "f" else np.iinfo(self.bounds.dtype).max
        )

    def within(self, limits: np.ndarray) -> np.ndarray:
        """Return a mask of the non-excluded pairs whose lower bound is within their query's limit."""
        max_bound = (
            np.finfo(self.bounds.dtype).max
            if self.bounds.dtype.kind == "f"
            else self.barred - 1
        )
        return (
            self.bounds <= limits.clip(-2, max_bound).astype(self.bounds.dtype)[:, None]
        )

    def pairs(self, mask: np.ndarray) -> np.ndarray:
        """Return the (query index, corpus index) pairs selected by `mask`."""
        row_indices, col_indices = np.divmod(np.flatnonzero(mask), mask.shape[1])
        return np.column_stack([self.rows[row_indices], self.span.start + col_indices])

    def lines_of(self, pairs: np.ndarray) -> np.ndarray:
        """Return each pair's row index in `bounds`."""
        return np.searchsorted(self.rows, pairs[:, 0])


class Tile:
    """A non-empty block of queries and the corpus block to search."""

    def __init__(
        self,
        queries: pa.Table,
        corpus: CorpusBlock,
        conditions: Sequence[JoinCondition],
    ):
        self.corpus = corpus
        self.query_ids = queries["query_id"].combine_chunks()
        self.query_vectors = to_matrix(queries["embedding"])
        has_radius = "reach" in queries.column_names
        self.reach = (
            queries["reach"].to_numpy()
            if has_radius
            else np.full(len(queries), UNLIMITED)
        )
        self.query_scopes = corpus.scope_numbers(queries)
        self.corpus_scopes = corpus.scope_numbers(corpus.entries)
        self.tests = [
            (
                queries[cond.query_column].to_numpy(),
                cond.compare,
                corpus.entries[cond.corpus_column].to_numpy(),
            )
            for cond in conditions
        ]
        if corpus.scopes is not None:
            self.tests.append((self.query_scopes, np.equal, self.corpus_scopes))

    def strips(self) -> Iterator[Strip]:
        """Batch queries by scope and norm, and yield each batch's bounds against the entries in its scopes."""
        order = np.lexsort(
            (row_dots(self.query_vectors, self.query_vectors), self.query_scopes)
        )
        for start in range(0, len(order), _STRIP_ROWS):
            rows = np.sort(order[start : start + _STRIP_ROWS])
            scopes = self.query_scopes[rows]
            span = slice(
                *np.searchsorted(self.corpus_scopes, [scopes.min(), scopes.max() + 1])
            )
            if span.start < span.stop:
                strip = Strip(
                    rows, span, self.corpus.bounds(self.query_vectors[rows], span)
                )
                for query_values, compare, corpus_values in self.tests:
                    np.copyto(
                        strip.bounds,
                        strip.barred,
                        where=~compare(query_values[rows, None], corpus_values[span]),
                    )
                yield strip

    def are_loose(self, strip: Strip, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the `pairs` that need an exact distance because their bound may underestimate it."""
        exact_queries = self.corpus.bounds.is_exact(self.query_vectors[strip.rows])
        return ~(
            exact_queries[strip.lines_of(pairs)]
            & self.corpus.bounds.exact_rows[pairs[:, 1]]
        )

    def distances(self, pairs: np.ndarray) -> np.ndarray:
        """Compute the exact distance for each (query index, corpus index) pair."""
        result, corpus = np.empty(len(pairs)), self.corpus
        for start in range(0, len(pairs), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            result[chunk] = corpus.metric.measure(
                self.query_vectors[pairs[chunk, 0]], corpus.vectors[pairs[chunk, 1]]
            )
        return result

    def hits(self, pairs: np.ndarray, **columns: np.ndarray) -> list[pa.RecordBatch]:
        """Build one result row per pair: `query_id`, the corpus columns except the vector, then `columns`."""
        entries = self.corpus.entries.take(pairs[:, 1])
        corpus_cols = dict(zip(entries.column_names, entries.columns))
        return pa.table(
            {"query_id": self.query_ids.take(pairs[:, 0]), **corpus_cols, **columns}
        ).to_batches(65_536)


def _pop_lowest_bounds(
    strip: Strip, radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's `k` lowest-bound pairs within `radii` and their bounds, marking them excluded in `strip`."""
    row_indices = np.arange(len(strip.rows))
    pairs = []
    bounds = []
    for _ in range(k):
        min_cols = strip.bounds.argmin(axis=1)
        min_bounds = strip.bounds[row_indices, min_cols]
        found = (min_bounds <= radii) & (min_bounds != strip.barred)
        pairs.append(np.column_stack([strip.rows, strip.span.start + min_cols])[found])
        bounds.append(min_bounds[found])
        strip.bounds[row_indices, min_cols] = strip.barred
    return np.concatenate(pairs), np.concatenate(bounds, dtype=np.float64) + 0.0


def _refine_candidates(
    tile: Tile, rows: np.ndarray, span: slice, mask: np.ndarray, k: int
) -> np.ndarray:
    """Narrow `mask` to possible top-`k` pairs using tighter bounds. Expects more than `k` candidates per query."""
    bounds = np.where(
        mask,
        tile.corpus.fine_bounds(tile.query_vectors[rows].astype(np.float64), span),
        np.inf,
    )
    top_pairs, _ = _pop_lowest_bounds(
        Strip(rows, span, bounds.copy()), np.full(len(rows), UNLIMITED), k
    )
    return bounds <= tile.distances(top_pairs).reshape(k, -1).max(axis=0)[:, None]


def _find_candidates(
    tile: Tile, strip: Strip, limits: np.ndarray, k: int
) -> np.ndarray:
    """Return the pairs that may be within their query's limit, pruning excess duplicates and near-duplicates."""
    mask = strip.within(limits)
    for row_mask in mask:
        if np.count_nonzero(row_mask) > k + _CANDIDATE_COUNT_THRESHOLD:
            col_indices = np.flatnonzero(row_mask)
            vector_codes = tile.corpus.vector_numbers[strip.span.start + col_indices]
            order = vector_codes.argsort(kind="stable")
            row_mask[col_indices[order[k:]]] = (
                vector_codes[order[k:]] != vector_codes[order[:-k]]
            )
    refine_threshold = (
        k + _CANDIDATE_COUNT_THRESHOLD + mask.shape[1] // _BOUNDS_PER_EXACT_DISTANCE
    )
    needs_refining = np.array(
        [np.count_nonzero(row_mask) > refine_threshold for row_mask in mask]
    )
    if needs_refining.any():
        mask[needs_refining] = _refine_candidates(
            tile, strip.rows[needs_refining], strip.span, mask[needs_refining], k
        )
    return strip.pairs(mask)


def _iter_strips_in_radius(tile: Tile) -> Iterator[Strip]:
    """Yield the tile's strips, dropping queries with no candidate within their search radius."""
    for strip in tile.strips():
        has_candidates = strip.bounds.min(axis=1) <= tile.reach[strip.rows]
        if has_candidates.all():
            yield strip
        elif has_candidates.any():
            yield Strip(
                strip.rows[has_candidates], strip.span, strip.bounds[has_candidates]
            )


def _iter_nearest_pairs(
    tile: Tile, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's `k` nearest pairs with their distances and ranks, one strip at a time."""
    resolution = tile.corpus.metric.resolution
    for strip in _iter_strips_in_radius(tile):
        radii = tile.reach[strip.rows]
        pairs, distances = _pop_lowest_bounds(strip, radii, k)
        inexact = tile.are_loose(strip, pairs)
        if inexact.any():
            # If a selected pair's distance exceeds its bound, unselected entries may be closer.
            distances[inexact] = tile.distances(pairs[inexact])
            max_distances = np.full(len(radii), -np.inf)
            np.maximum.at(
                max_distances, strip.lines_of(pairs[inexact]), distances[inexact]
            )
            candidates = _find_candidates(
                tile, strip, np.minimum(max_distances, radii), k
            )
            pairs = np.concatenate([pairs, candidates])
            distances = np.concatenate([distances, tile.distances(candidates)])
        order = np.lexsort(
            (
                pairs[:, 1],
                np.rint(distances / resolution) if resolution else distances,
                pairs[:, 0],
            )
        )
        ranks = (
            np.arange(len(order))
            - np.searchsorted(pairs[order, 0], pairs[order, 0])
            + 1
        ).astype(np.int32)
        top_k = order[ranks <= k]
        yield pairs[top_k], distances[top_k], ranks[ranks <= k]


def nearest_in_tile(tile: Tile, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest entries with `distance` and `hit_rank`. May omit those outside its radius."""
    for pairs, distances, ranks in _iter_nearest_pairs(tile, k):
        yield from tile.hits(pairs, distance=distances, hit_rank=ranks)


def reach_among(
    queries: pa.Table,
    corpus: pa.Table,
    k: int,
    metric: Metric,
    tests: Sequence[JoinCondition],
) -> np.ndarray:
    """Return each query's `k`-th nearest distance in a small `corpus`, an upper bound for any superset of it."""
    radii = np.full(len(queries), UNLIMITED)
    if len(corpus) >= k:
        for pairs, distances, ranks in _iter_nearest_pairs(
            Tile(queries, CorpusBlock(corpus, metric), tests), k
        ):
            radii[pairs[ranks == k, 0]] = distances[ranks == k]
    return radii


def within_reach_in_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
    """Yield every entry within each query's search radius, with its `distance`."""
    for strip in tile.strips():
        mask = strip.within(tile.reach[strip.rows])
        pairs = strip.pairs(mask)
        distances = strip.bounds[mask].astype(np.float64) + 0.0
        inexact = tile.are_loose(strip, pairs)
        distances[inexact] = tile.distances(pairs[inexact])
        in_radius = distances <= tile.reach[pairs[:, 0]]
        yield from tile.hits(pairs[in_radius], distance=distances[in_radius])


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge new `edges` into the union-find `roots` and return the lowest node in each node's component."""
    while (roots[edges[:, 0]] != roots[edges[:, 1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=1), roots[edges].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_root_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    non_root = roots != np.arange(len(ids))
    return pa.record_batch({"node": ids[non_root], "other": ids[roots[non_root]]})


def links_in_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
    """Yield at most one (`node`, `other`) edge per id, preserving the connected components of in-radius pairs.

    Already connected pairs are skipped, so a dense cluster costs one distance computation per member.
    """
    id_arrays = [
        tile.query_ids.to_numpy(),
        tile.corpus.entries["transaction_id"].to_numpy(),
    ]
    ids, nodes = np.unique(np.concatenate(id_arrays), return_inverse=True)
    query_nodes, corpus_nodes = np.split(nodes, [len(tile.query_ids)])

    def union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        edges = np.column_stack([query_nodes[pairs[:, 0]], corpus_nodes[pairs[:, 1]]])
        disjoint = roots[edges[:, 0]] != roots[edges[:, 1]]
        return _union_components(
            roots,
            edges[disjoint][
                tile.distances(pairs[disjoint]) <= tile.reach[pairs[disjoint, 0]]
            ],
        )

    roots = np.arange(len(ids))
    for strip in tile.strips():
        radii = tile.reach[strip.rows]
        roots = union_pairs(roots, _pop_lowest_bounds(strip, radii, 1)[0])
        unconnected = (
            roots[query_nodes[strip.rows], None] != roots[corpus_nodes[strip.span]]
        )
        pairs = strip.pairs(strip.within(radii) & unconnected)
        roots = functools.reduce(
            union_pairs, np.split(pairs, range(len(ids), len(pairs), len(ids))), roots
        )
    yield _build_root_edges(ids, roots)


def compress_paths(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite (`node`, `other`) edges to point directly to the lowest id in each connected component."""
    ids, endpoints = np.unique(
        np.column_stack([edges["node"], edges["other"]]), return_inverse=True
    )
    return _build_root_edges(
        ids, _union_components(np.arange(len(ids)), endpoints.reshape(-1, 2))
    )
