"""Mitigate data skew by salting hot keys that have too many rows for one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.session import checkpoint

_MAX_HOT_KEYS = 16_384
_ROWS_PER_SALT = 128


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    rows: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Return the most frequent values of `key`, each with its number of salt buckets (`salts`).

    The result is capped at 16,384 keys so it can be broadcast; any key cut off has under 1/16,384 of the rows.
    Pass precomputed `counts` (a `count` per key) to avoid a shuffle.
    """
    counts = (rows.groupBy(key).count() if counts is None else counts).filter(
        F.col("count") > _ROWS_PER_SALT
    )
    n_salts = F.least(
        F.ceil(F.col("count") / _ROWS_PER_SALT), F.lit(4 * get_shuffle_partitions(rows))
    )
    return checkpoint(
        counts.orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, n_salts.alias("salts"))
    )


def with_salt(rows: DataFrame, hot_keys: DataFrame, key: str, by: Column) -> DataFrame:
    """Add the bucket count `salts` (null unless the key is hot) and a `salt` hashed from `by` and the partition id."""
    salt = F.pmod(F.xxhash64(by, F.spark_partition_id()), F.coalesce("salts", F.lit(1)))
    return rows.join(F.broadcast(hot_keys), key, "left").withColumn("salt", salt)


def replicate_per_salt(table: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Replicate each row of `table` once per `salt` of its key, for joining to the output of `with_salt`."""
    exploded_salt = F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))
    return (
        table.join(F.broadcast(hot_keys), key, "left")
        .withColumn("salt", exploded_salt)
        .drop("salts")
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    by: Column,
    aggregate: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join possibly skewed `rows` to `table`, which has few rows per key, using salting. Reads `rows` twice.

    If given, `aggregate` first groups `table` by the join keys passed to it, sharing the join's shuffle.
    `counts` is forwarded to `find_hot_keys`.
    """
    hot_keys = find_hot_keys(rows, key, counts)
    join_keys = [key, "salt"]
    rows = with_salt(rows, hot_keys, key, by)
    table = replicate_per_salt(table, hot_keys, key)
    if aggregate:
        # The aggregation already buffers each partition of the table; a sort-merge join would buffer it again.
        rows = rows.hint("shuffle_hash")
        table = aggregate(table, join_keys)
    return rows.join(table, join_keys, "left").drop("salts", "salt")


def split_key_groups(
    rows: DataFrame, key: str, by: Column, rows_per_part: int
) -> DataFrame:
    """Hash each key's rows into `parts` buckets of up to roughly `rows_per_part` rows, adding each row's `part`.

    `by` must be distinct across the rows of a key. `rows` is read more than once.
    """
    counts = rows.groupBy(key).count().filter(F.col("count") > rows_per_part)
    hot_keys = checkpoint(
        counts.select(key, F.ceil(F.col("count") / rows_per_part).alias("parts"))
    )
    if hot_keys.count() <= _MAX_HOT_KEYS:
        rows = rows.join(F.broadcast(hot_keys), key, "left")
    else:
        rows = salted_lookup(rows, hot_keys, key, by)
    return rows.fillna({"parts": 1}).withColumn(
        "part", F.pmod(F.xxhash64(key, by), F.col("parts"))
    )
