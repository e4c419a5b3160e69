"""Join strategies that pair query blocks with corpus blocks to form tiles."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.arrow import (
    from_sparse,
    row_bytes,
    to_matrix,
    to_sparse,
    to_vectors,
)
from casebook.operators.search.metrics import EUCLIDEAN, Metric
from casebook.operators.search.tiles import CorpusBlock, JoinCondition, Tile
from casebook.operators.sizing import BROADCAST_ROWS
from casebook.session import checkpoint

MAX_CELLS = 2**20

_TASKS_PER_FULL_TILE = 4
_MAX_TASKS = 2**17
_PARTS_PER_TASK = 4
# Cell sizes are skewed, so with one task per core most cores would wait for the largest cell.
_TASKS_PER_CORE = 3
_HOME_ROWS_PER_QUERY = 2
_VALUE_TYPES = {"array<float>": np.float32, "array<double>": np.float64}
_SPARSE_VECTOR_SCHEMA = "dimension int, places array<int>, values array<float>"

# Given queries and corpus rows from the same cell, returns an upper bound on each query's hit distances.
SearchRadiusFn = Callable[[pa.Table, pa.Table], np.ndarray]


@dataclass(frozen=True)
class SearchLimits:
    """Size limits for tuning a search. They affect performance, never the result.

    broadcast_rows: maximum row count of a broadcast side. Vectors are broadcast only if they fit in a tile.
    tile_rows: number of rows from each side that a task holds in memory at a time.
    cell_rows: average number of corpus rows per cell in an exact search. Smaller cells
        prune more rows, but a query is shuffled once for each cell it probes.
    fan_out: maximum number of child cells per split. A larger corpus needs more levels.
    """

    broadcast_rows: int = BROADCAST_ROWS
    tile_rows: int = 16_384
    cell_rows: int = 8192
    fan_out: int = 256


@dataclass(frozen=True)
class TileMatcher:
    """A per-tile computation and its output `schema`."""

    compute: Callable[[Tile], Iterator[pa.RecordBatch]]
    schema: str
    metric: Metric = EUCLIDEAN
    conditions: Sequence[JoinCondition] = ()

    def __call__(
        self, query_blocks: Iterable[pa.Table], corpus: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        corpus_block = None
        for queries in query_blocks:
            if len(queries) and len(corpus):
                corpus_block = corpus_block or CorpusBlock(corpus, self.metric)
                yield from self.compute(Tile(queries, corpus_block, self.conditions))


def broadcast_queries(
    queries: DataFrame, corpus: DataFrame, match: TileMatcher
) -> DataFrame:
    """Broadcast `queries` and scan the corpus once without a shuffle. The caller must ensure `queries` is small."""
    queries_bc = corpus.sparkSession.sparkContext.broadcast(
        queries.toArrow().combine_chunks()
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from match([queries_bc.value], pa.table(batch))

    return corpus.mapInArrow(scan_partition, match.schema)


def broadcast_corpus(
    queries: DataFrame, corpus: DataFrame, match: TileMatcher
) -> DataFrame:
    """Broadcast `corpus` and match the queries without a shuffle. The caller must ensure `corpus` is small."""
    corpus_bc = queries.sparkSession.sparkContext.broadcast(
        corpus.toArrow().combine_chunks()
    )
    return queries.mapInArrow(
        lambda batches: match(map(pa.table, batches), corpus_bc.value), match.schema
    )


def _count_rows_per_cell(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count `query_rows` and `corpus_rows` for each `cell` with queries. Returns at most `MAX_CELLS` narrow rows."""
    combined = queries.select("cell", F.lit(True).alias("is_query")).union(
        corpus.select("cell", F.lit(False))
    )
    counts = F.count_if("is_query").alias("query_rows"), F.count_if(
        ~F.col("is_query")
    ).alias("corpus_rows")
    return combined.groupBy("cell").agg(*counts).filter("query_rows > 0")


def _plan_tiles(
    queries: DataFrame, corpus: DataFrame, tile_rows: int
) -> tuple[pa.Table, int]:
    """Return the tile plan and the number of tasks it needs.

    For each `cell` present on both sides, the plan has the number of parts per side and the `first_tile` ID.
    Tiles are numbered by descending size so that round-robin assignment balances the tasks.
    """
    cell_sizes = (
        _count_rows_per_cell(queries, corpus).filter("corpus_rows > 0").toArrow()
    )
    fill_ratio = (
        np.column_stack([cell_sizes["query_rows"], cell_sizes["corpus_rows"]])
        / tile_rows
    )
    order = np.argsort(-(fill_ratio / np.ceil(fill_ratio)).prod(axis=1))
    n_parts = np.ceil(fill_ratio[order]).astype(np.int64)
    first_tiles = n_parts.prod(axis=1).cumsum() - n_parts.prod(axis=1)
    names = ["cell", "query_parts", "corpus_parts", "first_tile"]
    by_pairs = _TASKS_PER_FULL_TILE * fill_ratio.prod(axis=1).sum()
    by_rows = (fill_ratio[order] * n_parts[:, ::-1]).sum() / 2
    return pa.table(
        [cell_sizes["cell"].take(order), *n_parts.T, first_tiles], names
    ), int(max(by_pairs, by_rows))


def join_by_cell(
    queries: DataFrame,
    corpus: DataFrame,
    match: TileMatcher,
    tile_rows: int,
    sparse: bool = False,
) -> DataFrame:
    """Match queries with corpus rows on the `cell` join key. Supports up to about `MAX_CELLS` cells.

    A skewed cell is split into a grid of tiles with about `tile_rows` rows per side, which bounds
    task memory and run time regardless of skew. The task count scales with the number of pairs to
    compare or, for many small cells, the number of rows to sort. If `sparse` is set, vectors are
    shuffled in sparse format.
    """
    spark = queries.sparkSession
    plan, required_tasks = _plan_tiles(queries, corpus, tile_rows)
    plan_df = F.broadcast(spark.createDataFrame(plan))
    n_tasks = max(
        spark.sparkContext.defaultParallelism, min(required_tasks, _MAX_TASKS)
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        if sparse:
            df = df.withColumn(
                "embedding", F.arrow_udf(to_sparse, _SPARSE_VECTOR_SCHEMA)("embedding")
            )
        salted = df.join(plan_df, "cell").select(
            "*",
            F.pmod(
                F.xxhash64(*df.drop("embedding").columns), F.col(f"{side}_parts")
            ).alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
        )
        tile_id = F.expr("first_tile + query_part * corpus_parts + corpus_part")
        return salted.select(
            *df.columns, F.lit(side == "query").alias("is_query"), tile_id.alias("tile")
        )

    query_columns = queries.drop("cell").columns
    corpus_columns = corpus.drop("cell").columns

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if sparse:
            rows = rows.drop_columns("embedding").append_column(
                "embedding", from_sparse(rows["embedding"])
            )
        is_query = rows["is_query"].to_numpy()
        yield from match(
            [rows.select(query_columns).filter(is_query)],
            rows.select(corpus_columns).filter(~is_query),
        )

    tiled = assign_tiles(queries, "query", "corpus").unionByName(
        assign_tiles(corpus, "corpus", "query"), allowMissingColumns=True
    )
    tiled = tiled.withColumn(
        "task", (F.col("tile") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return tiled.groupBy("tile", "task").applyInArrow(match_tile, match.schema)


def _partition_by_cell(df: DataFrame, tile_rows: int) -> DataFrame:
    """Range-partition `df` by cell into partitions of up to about `tile_rows` rows, splitting skewed cells."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / tile_rows),
    )
    return df.repartitionByRange(
        n_partitions, "cell", F.xxhash64(*df.drop("embedding").columns)
    )


def _colocate_with_home_rows(
    queries: DataFrame, corpus: DataFrame, tile_rows: int
) -> DataFrame:
    """Co-locate queries with corpus rows from their home cell, about `tile_rows` queries per partition.

    Each query appears once, flagged by `is_query`. Only skewed cells are split. Each part gets a sample
    of corpus rows proportional to its query count, up to the whole cell.
    """
    spark = queries.sparkSession
    cell_sizes = _count_rows_per_cell(queries, corpus).toArrow()
    counts = cell_sizes["query_rows"].to_numpy()
    plan = F.broadcast(
        spark.createDataFrame(
            cell_sizes.append_column("first_row", pa.array(counts.cumsum() - counts))
        )
    )
    n_queries = max(int(counts.sum()), 1)
    total_parts = int(np.ceil(counts / tile_rows).sum())
    n_tasks = max(
        min(spark.sparkContext.defaultParallelism, total_parts),
        math.ceil(n_queries / tile_rows),
    )
    n_parts = F.ceil(F.col("query_rows") / tile_rows)
    rows_per_part = F.col("query_rows") / n_parts

    def get_task_id(part: Column) -> Column:
        return (
            (F.col("first_row") + (part + 0.5) * rows_per_part) * n_tasks / n_queries
        ).cast("int")

    query_hash, corpus_hash = (
        F.xxhash64(*df.drop("embedding").columns) for df in (queries, corpus)
    )
    assigned_queries = queries.join(plan, "cell").withColumn(
        "task", get_task_id(F.pmod(query_hash, n_parts))
    )
    sampled = corpus.join(plan, "cell").filter(
        F.pmod(corpus_hash, "corpus_rows") < _HOME_ROWS_PER_QUERY * rows_per_part
    )
    # Deduplicate task IDs, as parts may share a task. A duplicate row would count twice and underestimate the radius.
    sampled = sampled.withColumn(
        "task",
        F.explode(
            F.array_distinct(
                F.transform(F.sequence(F.lit(0), n_parts - 1), get_task_id)
            )
        ),
    )
    combined = assigned_queries.select(
        *queries.columns, F.lit(True).alias("is_query"), "task"
    ).unionByName(
        sampled.select(*corpus.columns, F.lit(False).alias("is_query"), "task"),
        allowMissingColumns=True,
    )
    return combined.repartitionById(n_tasks, "task")


def _with_search_radius(
    queries: DataFrame, corpus: DataFrame, find_reach: SearchRadiusFn, tile_rows: int
) -> DataFrame:
    """Partition `queries` by cell and add `reach`, the search radius `find_reach` computes in their home cell."""
    query_columns = queries.columns
    corpus_columns = corpus.drop("cell").columns

    def compute_radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.Table.from_batches(batches)
            cell_ids = rows["cell"].to_numpy()
            is_query = rows["is_query"].to_numpy()
            for cell_id in np.unique(cell_ids[is_query]):
                cell_queries = rows.select(query_columns).filter(
                    (cell_ids == cell_id) & is_query
                )
                cell_corpus = rows.select(corpus_columns).filter(
                    (cell_ids == cell_id) & ~is_query
                )
                yield from cell_queries.append_column(
                    "reach", pa.array(find_reach(cell_queries, cell_corpus))
                ).to_batches()

    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in queries.dtypes), "reach double"]
    )
    return _colocate_with_home_rows(queries, corpus, tile_rows).mapInArrow(
        compute_radii, schema
    )


def _block_type(df: DataFrame) -> str:
    fields = [f"{name}: {dtype}" for name, dtype in df.drop("embedding").dtypes]
    return f"array<struct<{', '.join(fields)}, embedding: binary>>"


def _to_block(rows: pa.Table) -> pa.ListArray:
    """Pack `rows` into one array. Vectors are serialized to bytes so Spark copies them in bulk, not per element."""
    if not len(rows):
        return pa.array(
            [[]],
            pa.list_(
                pa.struct(
                    [*rows.drop_columns("embedding").schema, ("embedding", pa.binary())]
                )
            ),
        )
    vectors = row_bytes(to_matrix(rows["embedding"])).cast(pa.binary())
    structs = (
        rows.drop_columns("embedding")
        .append_column("embedding", vectors)
        .combine_chunks()
        .to_struct_array()
    )
    return pa.ListArray.from_arrays([0, len(rows)], structs.chunk(0))


def _from_block(block: pa.ListScalar, vector_type: str) -> pa.Table:
    rows = pa.Table.from_struct_array(block.values)
    if not len(rows):
        return rows
    vectors = rows["embedding"].chunk(0)
    _, offsets, data = vectors.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [vectors.offset, vectors.offset + len(rows)]
    ].tolist()
    matrix = np.frombuffer(data[start:end], _VALUE_TYPES[vector_type]).reshape(
        len(rows), -1
    )
    return rows.drop_columns("embedding").append_column("embedding", to_vectors(matrix))


def _coalesce_tables(tables: Iterable[pa.Table], min_rows: int) -> Iterator[pa.Table]:
    """Concatenate consecutive `tables` into chunks of at least `min_rows` rows. The last chunk may be smaller."""
    buffer = []
    for table in filter(len, tables):
        buffer.append(table)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_tables(buffer)
            buffer = []
    if buffer:
        yield pa.concat_tables(buffer)


def _build_home_blocks(
    queries: DataFrame, corpus: DataFrame, home_cells: DataFrame, tile_rows: int
) -> DataFrame:
    """Pack each cell in `home_cells` into blocks of corpus rows (`entries`) and co-located queries (`guests`).

    Only cells with more than `tile_rows` corpus rows are split, so most queries are stored with their whole cell.
    """
    query_columns = queries.columns
    corpus_columns = corpus.drop("cell").columns

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.Table.from_batches(batches)
            cell_ids, part_ids, is_query = (
                rows[name].to_numpy() for name in ("cell", "part", "is_query")
            )
            for cell_id, part_id in np.unique(
                np.column_stack([cell_ids, part_ids]), axis=0
            ):
                in_block = (cell_ids == cell_id) & (part_ids == part_id)
                corpus_block = _to_block(
                    rows.select(corpus_columns).filter(in_block & ~is_query)
                )
                query_block = _to_block(
                    rows.select(query_columns).filter(in_block & is_query)
                )
                yield pa.record_batch(
                    {
                        "cell": pa.array([cell_id]),
                        "entries": corpus_block,
                        "guests": query_block,
                    }
                )

    def assign_parts(df: DataFrame, is_query: bool) -> DataFrame:
        part_id = F.pmod(
            F.xxhash64(*df.drop("embedding").columns),
            F.ceil(F.col("corpus_rows") / tile_rows),
        )
        joined = df.join(F.broadcast(home_cells), "cell")
        return joined.select(
            *df.columns, F.lit(is_query).alias("is_query"), part_id.alias("part")
        )

    combined = assign_parts(queries, True).unionByName(
        assign_parts(corpus, False), allowMissingColumns=True
    )
    combined = combined.repartitionByRange(
        _estimate_task_count(home_cells, "corpus_rows", tile_rows), "cell", "part"
    )
    schema = f"cell long, entries {_block_type(corpus.drop('cell'))}, guests {_block_type(queries)}"
    return checkpoint(combined.mapInArrow(pack_blocks, schema))


def _estimate_task_count(
    cell_sizes: DataFrame, count_column: str, tile_rows: int
) -> int:
    """Estimate one task per `tile_rows` rows in the sum of `count_column`, and at least one per core."""
    n_rows = cell_sizes.agg(F.sum(count_column)).first()[0] or 0
    return max(
        cell_sizes.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / tile_rows),
    )


def _build_probed_blocks(
    query_blocks: DataFrame, corpus: DataFrame, tile_rows: int
) -> DataFrame:
    """Pack the `corpus` cells probed by `query_blocks` into blocks of `entries`."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.Table.from_batches(batches)
            for cell_id in rows["cell"].unique():
                cell_corpus = rows.filter(pc.equal(rows["cell"], cell_id)).drop_columns(
                    "cell"
                )
                yield pa.record_batch(
                    {"cell": pa.array([cell_id]), "entries": _to_block(cell_corpus)}
                )

    probed_cells = F.broadcast(
        checkpoint(query_blocks.select(F.explode("cells").alias("cell")).distinct())
    )
    partitioned = _partition_by_cell(
        corpus.join(probed_cells, "cell", "semi"), tile_rows
    )
    return checkpoint(
        partitioned.mapInArrow(
            pack_blocks, f"cell long, entries {_block_type(corpus.drop('cell'))}"
        )
    )


def _block_nested_loop_join(
    streamed: DataFrame, buffered: DataFrame, partitions_per_task: int
) -> DataFrame:
    """Pair each corpus block (`entries`) with the queries that probe it (`visitors`).

    Either input may be the query side. Each task holds one partition of `buffered` and scans about
    `partitions_per_task` partitions of `streamed`, or fewer if cores would otherwise be idle.
    """
    n_cores = buffered.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(
        _TASKS_PER_CORE * n_cores / max(buffered.rdd.getNumPartitions(), 1)
    )
    streamed = streamed.coalesce(
        max(streamed.rdd.getNumPartitions() // partitions_per_task, min_partitions)
    )
    joined = streamed.join(
        buffered.hint("shuffle_replicate_nl"), F.array_contains("cells", F.col("cell"))
    )
    probing_queries = F.filter(
        "queries", lambda query: F.array_contains(query["cells"], F.col("cell"))
    )
    return joined.select(probing_queries.alias("visitors"), "entries")


def join_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    visits: Callable[[pa.Table], pa.ListArray],
    match: TileMatcher,
    tile_rows: int,
    find_reach: SearchRadiusFn | None = None,
    own_queries: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Match each query against the corpus cells that `visits` returns for it, without replicating it per cell.

    Each side is shuffled once, by its own `cell`, into blocks of up to about `tile_rows` rows, which are then
    paired by a block nested-loop join. However many cells a query probes, only the read volume grows with the
    product of the input sizes. Shuffle and storage sizes do not.

    Queries without a search radius (`reach`) get one from `find_reach`, using a block of their home cell. Corpus
    rows are replicated to the queries instead only in cells with more queries than corpus rows.

    With `find_reach`, corpus rows can also act as queries: `own_queries` converts a block's rows to additional
    queries, so their vectors are shuffled once for both roles.
    """
    query_type, corpus_type = (dict(df.dtypes)["embedding"] for df in (queries, corpus))
    query_columns = queries.columns

    def compute_home_radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for cell_id, corpus_block, query_block in zip(*batch.columns):
                cell_queries = _from_block(query_block, query_type)
                cell_corpus = _from_block(corpus_block, corpus_type)
                if own_queries:
                    cell_queries = (
                        own_queries(cell_corpus)
                        .append_column("cell", pa.repeat(cell_id, len(cell_corpus)))
                        .select(query_columns)
                    )
                if len(cell_queries):
                    yield cell_queries.append_column(
                        "reach", pa.array(find_reach(cell_queries, cell_corpus))
                    )

    def build_query_blocks(
        batches: Iterator[pa.RecordBatch | pa.Table],
    ) -> Iterator[pa.RecordBatch]:
        routed = (
            rows.append_column("cells", visits(rows)) for rows in map(pa.table, batches)
        )
        with_probes = (
            rows.filter(pc.list_value_length(rows["cells"]).to_numpy() > 0)
            for rows in routed
        )
        for rows in _coalesce_tables(with_probes, tile_rows):
            probed_cells = pc.list_flatten(rows["cells"]).unique().to_numpy()
            yield pa.record_batch(
                {"cells": to_vectors(probed_cells[None]), "queries": _to_block(rows)}
            )

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, corpus_block in zip(*batch.columns):
                yield from match(
                    [_from_block(query_block, query_type)],
                    _from_block(corpus_block, corpus_type),
                )

    routed_type = _block_type(
        queries.withColumns({"reach": F.lit(0.0), "cells": F.array("cell")})
    )
    schema = f"cells array<long>, queries {routed_type}"
    if find_reach is None:
        query_blocks = checkpoint(
            _partition_by_cell(queries, tile_rows).mapInArrow(
                build_query_blocks, schema
            )
        )
        joined = _block_nested_loop_join(
            _build_probed_blocks(query_blocks, corpus, tile_rows),
            query_blocks,
            _PARTS_PER_TASK,
        )
        return joined.mapInArrow(match_tiles, match.schema)
    home_cells = checkpoint(
        _count_rows_per_cell(corpus if own_queries else queries, corpus).filter(
            "query_rows <= corpus_rows"
        )
    )
    other_queries, other_corpus = (
        df.join(F.broadcast(home_cells), "cell", "anti").select(df.columns)
        for df in (queries, corpus)
    )
    if own_queries:
        # Each block already has one query per corpus row, so it has no capacity for external queries.
        queries, other_queries = queries.limit(0), queries
    home_blocks = _build_home_blocks(queries, corpus, home_cells, tile_rows)
    other_queries = _with_search_radius(
        other_queries, corpus, find_reach, tile_rows
    ).mapInArrow(build_query_blocks, schema)
    home_queries = home_blocks.coalesce(
        _estimate_task_count(home_cells, "query_rows", tile_rows)
    )
    home_queries = home_queries.mapInArrow(
        lambda batches: build_query_blocks(compute_home_radii(batches)), schema
    )
    query_blocks = checkpoint(home_queries.union(other_queries))
    joined = _block_nested_loop_join(
        _build_probed_blocks(query_blocks, other_corpus, tile_rows),
        query_blocks,
        _PARTS_PER_TASK,
    )
    # Stored queries can double a home block's read cost, so buffer it and stream twice as many partitions per task.
    joined = joined.union(
        _block_nested_loop_join(
            query_blocks, home_blocks.drop("guests"), 2 * _PARTS_PER_TASK
        )
    )
    return joined.mapInArrow(match_tiles, match.schema)
