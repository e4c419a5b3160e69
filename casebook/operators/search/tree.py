"""Cells within cells, and bounds on how near a cell can come to a query.

Every cell that is too large is divided by k-means, all cells of a level in the same jobs, so the number of
cells follows the corpus. A division's centres and margins are one row of a table; they are broadcast only
while they are few.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.arrow import row_dots, to_matrix, to_vectors
from casebook.operators.search import cells
from casebook.operators.search.cells import ROUNDING_TOLERANCE
from casebook.operators.search.joins import MAX_CELLS, SearchLimits
from casebook.operators.search.metrics import Metric
from casebook.operators.sizing import spread_if_skewed
from casebook.operators.skew import split_key_groups
from casebook.session import checkpoint

_SAMPLE_ROWS_PER_CHILD = 48
# K-means cells are uneven, so only those above this multiple of the wanted size are divided.
_TOLERATED = 3

CellSplit = dict[str, pa.Array]


def _parse_split(row: pa.Table) -> CellSplit:
    return {
        name: row[name].combine_chunks().flatten()
        for name in ("centres", "margins")
        if name in row.schema.names
    }


def _assign_nearest_child(
    rows: pa.Table, division: CellSplit, metric: Metric
) -> pa.Table:
    nearest = cells.find_nearest_cells(
        metric.points(to_matrix(rows["embedding"])), to_matrix(division["centres"])
    )
    return rows.drop_columns("children").append_column(
        "children", to_vectors(nearest[:, None])
    )


def _compute_margins(rows: pa.Table, division: CellSplit, metric: Metric) -> pa.Table:
    """For children a and b, the least lead in score that centre a has over centre b among the rows of a.

    All of a then lies behind a plane that faces centre b, which bounds distances far more tightly than a
    ball does in many dimensions (Ramaswamy and Rose, "Adaptive Cluster Distance Bounding for
    High-Dimensional Indexing", 2011).
    """
    points = metric.points(to_matrix(rows["embedding"]))
    centres = to_matrix(division["centres"])
    homes = to_matrix(rows["children"]).ravel()
    margins = np.full((len(centres), len(centres)), np.inf)
    for part, scores in cells.iter_centroid_scores(points, centres):
        own = scores[
            np.arange(len(scores)), homes[part]
        ] + ROUNDING_TOLERANCE * row_dots(points[part], points[part])
        cells.accumulate_by_cell(
            np.minimum, margins, homes[part], scores - own[:, None]
        )
    return pa.table(
        {"cell": rows["cell"][:1], "margins": to_vectors(margins.reshape(1, -1))}
    )


def _select_children_in_radius(
    rows: pa.Table, division: CellSplit, metric: Metric
) -> pa.Table:
    """Set `children` to those that may hold a row within `reach`; all others provably don't."""
    points = metric.points(to_matrix(rows["embedding"]))
    centres = to_matrix(division["centres"])
    squares = row_dots(centres, centres)
    radius = metric.radius(rows["reach"].to_numpy())
    lists = []
    slopes = 2 * np.sqrt(
        (1 + ROUNDING_TOLERANCE) * (squares[:, None] + squares)
        - 2 * centres @ centres.T
    )
    facing = division["margins"].to_numpy().reshape(
        slopes.shape
    ).T - ROUNDING_TOLERANCE * (squares[:, None] + squares)
    for part, scores in cells.iter_centroid_scores(points, centres):
        home = scores.argmin(axis=1)
        own = scores.min(axis=1) + ROUNDING_TOLERANCE * row_dots(
            points[part], points[part]
        )
        needed = (
            facing[home] + scores - own[:, None] <= slopes[home] * radius[part, None]
        )
        offsets = np.append(0, needed.sum(axis=1).cumsum())
        lists.append(
            pa.ListArray.from_arrays(offsets, needed.nonzero()[1].astype(np.int32))
        )
    return rows.drop_columns("children").append_column(
        "children", pa.concat_arrays(lists)
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The `divisions` of some cells, with `n_children` in all."""

    divisions: DataFrame
    n_children: int
    metric: Metric
    limits: SearchLimits

    @property
    def is_small(self) -> bool:
        # With its margins, a centre takes up to four times the bytes of a vector.
        return 4 * self.n_children <= self.limits.broadcast_rows

    @functools.cached_property
    def shared(self) -> Broadcast:
        """The divisions of a small level by cell, each with the numbers of the cells `below` it."""
        below = F.transform("centres", lambda _, child: F.xxhash64("cell", child))
        table = self.divisions.withColumn("below", below).toArrow()
        by_cell = {
            cell: table.take([at]) for at, cell in enumerate(table["cell"].to_pylist())
        }
        return self.divisions.sparkSession.sparkContext.broadcast(by_cell)

    def apply(
        self,
        rows: DataFrame,
        compute: Callable[[pa.Table, CellSplit, Metric], pa.Table],
        schema: str | None = None,
    ) -> DataFrame:
        """What `compute` makes of the rows of divided cells; without a new `schema`, other rows pass through."""
        metric, names = self.metric, rows.columns

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers = batch["cell"].to_numpy()
                divided = np.isin(numbers, list(shared.value))
                for number in np.unique(numbers[divided]):
                    own = pa.table(batch.filter(numbers == number))
                    yield from compute(
                        own, _parse_split(shared.value[number]), metric
                    ).to_batches()
                if schema is None:
                    yield batch.filter(~divided)

        def meet(own: pa.Table, division: pa.Table) -> pa.Table:
            if len(division):
                return compute(own.select(names), _parse_split(division), metric)
            return own.select(names) if schema is None else pa.table({})

        if self.is_small:
            shared = self.shared
            return rows.mapInArrow(scan, schema or rows.schema)
        parts = split_key_groups(
            rows,
            "cell",
            F.xxhash64(*rows.drop("embedding").columns),
            self.limits.tile_rows,
        )
        copies = checkpoint(
            parts.select("cell", "part").distinct().toDF("divided", "share")
        )
        copies = copies.join(
            self.divisions.withColumnRenamed("cell", "divided"), "divided"
        ).groupBy("divided", "share")
        return (
            parts.groupBy("cell", "part")
            .cogroup(copies)
            .applyInArrow(meet, schema or rows.schema)
        )

    def route(
        self, rows: DataFrame, choose: Callable[[pa.Table, CellSplit, Metric], pa.Table]
    ) -> DataFrame:
        """Add the `children` that `choose` picks for each row; null if its cell isn't divided."""
        return self.apply(
            rows.withColumn("children", F.lit(None).cast("array<int>")), choose
        )


def _descend_to_children(routed: DataFrame) -> DataFrame:
    below = F.transform("children", lambda child: F.xxhash64("cell", child))
    return routed.withColumn(
        "cell", F.explode(F.coalesce(below, F.array("cell")))
    ).drop("children")


@dataclass(frozen=True)
class CellTree:
    """The corpus `rows` with their innermost `cell`, and the `levels` of divisions that lead there."""

    rows: DataFrame
    levels: list[_TreeLevel]

    def home_cells(self, queries: DataFrame) -> DataFrame:
        """Move each query from its outermost `cell` to the innermost one that it would belong to."""
        return self._follow(queries, _assign_nearest_child)

    def cells_in_reach(self, queries: DataFrame) -> DataFrame:
        """Copy each query from its outermost `cell` to all innermost ones that may have a row within `reach`."""
        if not self.is_small:
            return self._follow(queries, _select_children_in_radius)
        visits = self.visits()

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cells",
                    visits(pa.table(batch).append_column("outermost", batch["cell"])),
                )

        schema = queries.withColumn("cells", F.lit(None).cast("array<long>")).schema
        routed = checkpoint(queries.mapInArrow(route, schema))
        return routed.withColumn("cell", F.explode("cells")).drop("cells")

    @property
    def is_small(self) -> bool:
        """Whether there are divisions, and few enough to send them all to every task."""
        return bool(self.levels) and all(level.is_small for level in self.levels)

    def visits(self) -> Callable[[pa.Table], pa.ListArray]:
        """For the tasks of a small tree: lists what `cells_in_reach` finds, without copying the queries.

        They have an `outermost` cell and a `reach`.
        """
        levels = [level.shared for level in self.levels]
        metric = self.levels[0].metric

        def listed(queries: pa.Table) -> pa.ListArray:
            asking = queries.select(["embedding", "reach"]).append_column(
                "children", pa.nulls(len(queries))
            )
            rows = np.arange(len(queries))
            numbers = queries["outermost"].to_numpy()
            for level in levels:
                divided = np.isin(numbers, list(level.value))
                found = [(rows[~divided], numbers[~divided])]
                for number in np.unique(numbers[divided]):
                    own = rows[numbers == number]
                    division = level.value[number]
                    children = _select_children_in_radius(
                        asking.take(own), _parse_split(division), metric
                    )["children"].combine_chunks()
                    below = to_matrix(division["below"])[
                        0, children.flatten().to_numpy()
                    ]
                    found.append(
                        (own[children.value_parent_indices().to_numpy()], below)
                    )
                rows, numbers = map(np.concatenate, zip(*found))
            order = rows.argsort(kind="stable")
            return pa.ListArray.from_arrays(
                np.searchsorted(rows[order], np.arange(len(queries) + 1)),
                numbers[order],
            )

        return listed

    def _follow(self, queries: DataFrame, choose: Callable) -> DataFrame:
        """A small tree routes the queries where they lie, so they are stored once and not on every level."""
        for level in self.levels:
            routed = level.route(queries, choose)
            queries = _descend_to_children(
                routed
                if self.is_small and level is not self.levels[-1]
                else checkpoint(routed)
            )
        return queries


def _fit_child_centroids(
    rows: DataFrame, large: DataFrame, metric: Metric
) -> DataFrame:
    """The `centres` of the `large` cells, each fitted in one task to a sample of bounded size."""

    def fit(sample: pa.Table) -> pa.Table:
        points = metric.points(to_matrix(sample.sort_by("draw")["embedding"]))
        centres = to_vectors(
            cells.fit_local_centroids(points, sample["wanted"][0].as_py())
        )
        return pa.table(
            {
                "cell": sample["cell"][:1],
                "centres": pa.ListArray.from_arrays([0, len(centres)], centres),
            }
        )

    drawn = rows.select(
        "cell", "embedding", F.xxhash64(*rows.columns).alias("draw")
    ).join(F.broadcast(large), "cell")
    sample = drawn.filter(
        F.pmod("draw", F.col("count")) < F.col("wanted") * _SAMPLE_ROWS_PER_CHILD
    )
    return checkpoint(
        sample.groupBy("cell").applyInArrow(
            fit, "cell long, centres array<array<double>>"
        )
    )


def divide(
    corpus: DataFrame, metric: Metric, cell_rows: float, limits: SearchLimits
) -> CellTree:
    """Divide the outermost `cell`s of `corpus` until they have about `cell_rows` rows, or `MAX_CELLS` are made.

    One level more than even cells would need is the last; a mass of copies can't be divided at all.
    Below the first level, only the rows of the cells that are divided again are stored again.
    """
    n_rows = corpus.count()
    rows = corpus
    levels = []
    settled = []
    cell_rows = max(cell_rows, n_rows / MAX_CELLS)
    wanted = F.least(F.ceil(F.col("count") / cell_rows), F.lit(limits.fan_out))
    for _ in range(math.ceil(math.log(max(n_rows / cell_rows, 1), limits.fan_out)) + 1):
        sizes = (
            rows.groupBy("cell").count().filter(F.col("count") > _TOLERATED * cell_rows)
        )
        large = checkpoint(sizes.withColumn("wanted", wanted))
        if not (n_children := large.agg(F.sum("wanted")).first()[0]):
            break
        if levels:
            settled.append(rows.join(F.broadcast(large), "cell", "anti"))
            rows = rows.join(F.broadcast(large), "cell", "semi").select(rows.columns)
        level = _TreeLevel(
            _fit_child_centroids(rows, large, metric), n_children, metric, limits
        )
        routed = checkpoint(
            level.route(
                rows if levels else spread_if_skewed(rows), _assign_nearest_child
            )
        )
        partial = level.apply(
            routed, _compute_margins, "cell long, margins array<double>"
        )
        least = (
            partial.select("cell", F.posexplode("margins"))
            .groupBy("cell", "pos")
            .agg(F.min("col").alias("col"))
        )
        margins = least.groupBy("cell").agg(
            F.sort_array(F.collect_list(F.struct("pos", "col"))).col.alias("margins")
        )
        levels.append(
            _TreeLevel(
                checkpoint(level.divisions.join(margins, "cell")),
                n_children,
                metric,
                limits,
            )
        )
        rows = _descend_to_children(routed)
    return CellTree(functools.reduce(DataFrame.unionByName, settled, rows), levels)
