"""Helpers for comparing results against DuckDB and building test data."""

import contextlib
import datetime
import io
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casebook.functions.arrow import to_vectors
from casebook.schemas import DIMENSION, STAGED_VECTORS, subset
from casebook.sources.tables import TABLES, table_path

NAN, INF = float("nan"), float("inf")


def at(minutes: float = 0, micros: int = 0) -> datetime.datetime:
    """Return the timestamp at the given offset from the start of 2025."""
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(
        minutes=minutes, microseconds=micros
    )


def vector(*prefix: float | None) -> list[float | None]:
    """Return `prefix` zero-padded to the standard vector dimension."""
    return [None if value is None else float(value) for value in prefix] + [0.0] * (
        DIMENSION - len(prefix)
    )


def make_payment(transaction_id: int | None, **overrides) -> tuple:
    """Build a synthetic transaction row from default values and column `overrides`."""
    defaults = dict(
        user_id=1,
        amount=10.0,
        category="food",
        txn_ts=at(),
        country="US",
        device_type="phone",
        is_fraud=0,
    )
    return transaction_id, *(defaults | overrides).values()


class SimulatedFailure(Exception):
    """Injected error that simulates an interrupted run."""


@contextlib.contextmanager
def stopping(owner: object, name: str, after: int = 0) -> Iterator[None]:
    """Patch `owner.name` to allow `after` calls and then fail, and assert that the block raises that failure."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedFailure("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, call_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def make_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a Spark DataFrame from `rows` with the given `schema`."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: Sequence[Sequence], schema: StructType) -> pa.Table:
    """Create an Arrow table from `rows` with the given Spark `schema`."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def write_parquet_rows(path: Path, rows: Sequence[Sequence], schema: StructType) -> str:
    """Write `rows` to a Parquet file at `path`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def to_parquet_bytes(data: pa.Table | Sequence[Sequence]) -> bytes:
    """Serialize an Arrow table, or (transaction_id, text, embedding) rows, as a Parquet batch file."""
    if not isinstance(data, pa.Table):
        data = make_arrow_table(
            data, subset(STAGED_VECTORS, "transaction_id", "text", "embedding")
        )
    buffer = io.BytesIO()
    pq.write_table(data, buffer)
    return buffer.getvalue()


def make_vector_dataframe(
    spark: SparkSession, matrix: np.ndarray, key: str = "transaction_id", **columns
) -> DataFrame:
    """Create a DataFrame with one embedding per row of `matrix`, using the row index as `key`."""
    table = pa.table(
        {
            key: np.arange(len(matrix)),
            **columns,
            "embedding": to_vectors(matrix.astype(np.float32)),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def get_valid_vectors(
    table: pa.Table, key: str = "transaction_id"
) -> dict[int, np.ndarray]:
    """Return the searchable vectors in `table` (finite and of the standard dimension), indexed by `key`."""
    embeddings = (
        np.array(embedding, float) for embedding in table["embedding"].to_pylist()
    )
    pairs = zip(table[key].to_pylist(), embeddings)
    return {
        row_id: embedding
        for row_id, embedding in pairs
        if len(embedding) == DIMENSION and np.isfinite(embedding).all()
    }


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances between all rows of `left` and `right` by brute force."""
    left, right = (matrix.astype(np.float32).astype(float) for matrix in (left, right))
    return np.array([np.square(right - row).cumsum(axis=1)[:, -1] for row in left])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.6g}"
    if isinstance(value, tuple):
        return str([_sort_key(item) for item in value])
    return repr(
        [entry for entry in enumerate(value) if entry[1]]
        if isinstance(value, list)
        else value
    )


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-14) or (
            math.isnan(left) and math.isnan(right)
        )
    both_sequences = isinstance(left, list | tuple) and isinstance(right, list | tuple)
    return (
        both_sequences and len(left) == len(right) and all(map(_is_close, left, right))
    )


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows of `result` as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs hold the same multiset of rows. NaN equals NaN, and floats use a small tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same columns, types and rows as DuckDB returns for `sql`."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, field.type.id, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


def area_under_curve(labelled_scores: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, with ties counting half."""
    labels, scores = map(np.array, zip(*labelled_scores))
    negative_scores = np.sort(scores[labels == 0])
    doubled_ranks = sum(
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    )
    return doubled_ranks.mean() / 2 / len(negative_scores)
