"""Skew-resistant deduplication, aggregation and upserts by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.skew import salted_lookup, get_shuffle_partitions

_FEWEST_SALTS = 256
# Maximum number of block ids to broadcast (8 MiB).
_MOST_BLOCKS = 2**20


def _deduplicate_by_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    select_row: Callable,
    totals: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in frame.columns if name not in keys]
    deduplicated_df = frame.groupBy(*keys).agg(
        select_row(F.struct(*value_columns), F.struct(*order)).alias("_row"), *totals
    )
    columns = [name if name in keys else f"_row.{name}" for name in frame.columns]
    return deduplicated_df.select(*columns, *deduplicated_df.columns[len(keys) + 1 :])


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the last row per key by `order`, plus any `totals` aggregated over all rows of that key.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(frame, keys, order, F.max_by, totals)


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Like `last_per_key`, but return the first row per key by `order`."""
    return _deduplicate_by_key(frame, keys, order, F.min_by, totals)


def _with_salted_aggregate(
    frame: DataFrame,
    key: str,
    salt_by: str,
    name: str,
    partial_agg: Column,
    merge: Callable,
) -> DataFrame:
    """Add a group aggregate to each row without shuffling the whole group to one partition.

    Rows are partially aggregated by key and salt. The partial results are merged per key and joined back
    on key and salt, so a high salt count adds no overhead for small groups.
    """
    n_salts = max(_FEWEST_SALTS, get_shuffle_partitions(frame))
    salted_df = frame.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    partial_df = salted_df.groupBy(key, "_salt").agg(partial_agg.alias(name))
    merged_df = partial_df.withColumn(name, merge(name).over(Window.partitionBy(key)))
    return salted_df.join(merged_df, [key, "_salt"], "left").select(
        *frame.columns, name
    )


def with_group_minimum(frame: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add column `name` with the minimum `value` per `key`, or null where the key is null."""
    return _with_salted_aggregate(frame, key, value, name, F.min(value), F.min)


def with_group_size(frame: DataFrame, key: str, salt_by: str, name: str) -> DataFrame:
    """Add column `name` with the row count per `key`. `salt_by` should differ between the rows of a group."""
    return _with_salted_aggregate(frame, key, salt_by, name, F.count("*"), F.sum)


def split_by_change(
    target: DataFrame, changes: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `target`, without shuffling it, into rows in key blocks unaffected and affected by `changes`.

    Uses the narrowest blocks of the integer `key`, down to single keys, whose affected ids fit in a broadcast.
    """
    for bits in range(0, 64, 8):
        block = F.shiftright(F.zeroifnull(key).cast("long"), bits)
        affected_blocks = changes.select(block.alias("touched_block")).distinct()
        if affected_blocks.count() <= _MOST_BLOCKS:
            break
    affected_blocks = F.broadcast(affected_blocks)
    join_condition = block == F.col("touched_block")
    return target.join(affected_blocks, join_condition, "anti"), target.join(
        affected_blocks, join_condition, "semi"
    )


def upsert_rows(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert `changes`, which must be unique by `key`, replacing all matching rows in `target`.

    `outcome` marks each row as `updated`, `inserted` or `kept`. Only rows in affected key blocks are shuffled.
    """
    changed_keys = changes.select(key, F.lit(True).alias("changed"))
    unaffected_df, affected_df = split_by_change(target, changes, F.col(key))
    updated_keys = (
        affected_df.select(key)
        .distinct()
        .join(changed_keys, key, "semi")
        .withColumn("outcome", F.lit("updated"))
    )
    upserted_df = changes.join(updated_keys, key, "left").fillna(
        {"outcome": "inserted"}
    )
    unmatched_df = salted_lookup(
        affected_df, changed_keys, key, F.xxhash64(*target.columns)
    ).filter(F.isnull("changed"))
    unchanged_df = unaffected_df.unionByName(unmatched_df.drop("changed")).withColumn(
        "outcome", F.lit("kept")
    )
    return unchanged_df.unionByName(upserted_df).select(*target.columns, "outcome")
