"""Helpers that repartition or broadcast a DataFrame depending on its size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.schemas import DIMENSION

BROADCAST_ROWS = 65_536
BROADCAST_BYTES = 112 * 2**20


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scanned or checkpointed `df` evenly across cores before an expensive operation.

    Inputs with more partitions than cores already have enough parallelism and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def spread_if_skewed(df: DataFrame) -> DataFrame:
    """Apply `spread` only if a partition exceeds twice the mean rows per core. Use when shuffling is expensive."""
    partition_sizes = df.groupBy(F.spark_partition_id()).count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    (is_skewed,) = partition_sizes.agg(
        F.max("count") > 2 * F.sum("count") / n_cores
    ).first()
    return spread(df) if is_skewed else df


def count_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> int | None:
    """Return the row count if `df` is small enough to broadcast, else None. Stops reading once past `max_rows`.

    Size is computed from the data rather than estimated: strings use their actual byte length, and
    arrays are counted as vectors of the standard dimension.
    """
    fixed_bytes = sum(
        4 * DIMENSION if dtype.startswith("array") else 8 for _, dtype in df.dtypes
    )
    string_bytes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_sizes = df.select(sum(string_bytes, F.lit(fixed_bytes).cast("long"))).take(
        max_rows + 1
    )
    return (
        len(row_sizes)
        if len(row_sizes) <= max_rows
        and sum(size for (size,) in row_sizes) <= max_bytes
        else None
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small; otherwise return it unchanged for a shuffle join."""
    return df if count_if_small(df) is None else F.broadcast(df)
