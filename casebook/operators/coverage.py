"""Plan and audit encoding runs by finding which payments have vectors and which still need them.

Tables are compared with a union followed by an aggregation per id. This takes one shuffle for any number
of tables, and map-side partial aggregation handles skewed ids.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.ids import BUCKETS, RANGE_SIZE, id_bucket, id_range
from casebook.functions.vectors import is_searchable
from casebook.session import checkpoint

CHUNK_ROWS = 50_000
ID_LIMIT = 100_000_000


def _count_flags(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` and count the true values of each flag column per `transaction_id`."""
    union_df = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    )
    flag_columns = union_df.drop("transaction_id").columns
    return union_df.groupBy("transaction_id").agg(
        *(F.count_if(flag).alias(flag) for flag in flag_columns)
    )


def _flag_rows(df: DataFrame, name: str, **extra_flags) -> DataFrame:
    return df.select(
        "transaction_id",
        F.lit(True).alias(name),
        *(flag.alias(key) for key, flag in extra_flags.items()),
    )


def plan_batches(
    transactions: DataFrame,
    range_size: int = RANGE_SIZE,
    chunk_rows: int = CHUNK_ROWS,
    id_limit: int = ID_LIMIT,
) -> DataFrame:
    """Return the size of each non-empty id range and whether a sequential loop over ranges would reach it.

    `before_gap` is true from range 0 up to the first empty range, and `within_limit` from 0 up to `id_limit`.
    """
    batches = checkpoint(
        _count_flags(_flag_rows(transactions, "rows"))
        .groupBy(id_range(range_size).alias("batch_id"))
        .agg(
            F.sum("rows").alias("n_rows"),
            F.count("*").alias("n_ids"),
            F.min("transaction_id").alias("min_id"),
            F.max("transaction_id").alias("max_id"),
        )
    )
    batch_id = F.col("batch_id")
    existing_batch_ids = batches.select(batch_id).filter(batch_id >= 0)
    gap_candidates = existing_batch_ids.select(
        F.explode(F.array(F.lit(0), batch_id + 1)).alias("batch_id")
    )
    first_gap = (
        gap_candidates.subtract(existing_batch_ids).agg(F.min("batch_id")).scalar()
    )
    return batches.withColumns(
        {
            "n_chunks": F.ceil(F.col("n_rows") / chunk_rows),
            "before_gap": (batch_id >= 0) & (batch_id < first_gap),
            "within_limit": (batch_id >= 0) & (batch_id < id_limit / range_size),
        }
    )


def backlog(
    transactions: DataFrame, *vector_tables: DataFrame, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Return payments with no valid vector in any of `vector_tables`, with `reason` set to `missing` or `broken`."""
    vector_flags = [
        _flag_rows(table, "attempts", sound=is_searchable()) for table in vector_tables
    ]
    pending_df = _count_flags(_flag_rows(transactions, "n_rows"), *vector_flags).filter(
        (F.col("n_rows") > 0) & (F.col("sound") == 0)
    )
    reason = F.when(F.col("attempts") > 0, "broken").otherwise("missing")
    return pending_df.select(
        "transaction_id",
        id_range(range_size).alias("id_range"),
        reason.alias("reason"),
        "n_rows",
    )


def audit_buckets(
    transactions: DataFrame, vectors: DataFrame, n_buckets: int = BUCKETS
) -> DataFrame:
    """Reconcile bucketed `vectors` against `transactions`, counting missing and surplus rows per id bucket."""
    expected = F.col("expected")
    written = F.col("written")
    bucket_counts = (
        _count_flags(
            _flag_rows(transactions, "expected"), _flag_rows(vectors, "written")
        )
        .groupBy(id_bucket(n_buckets).alias("bucket"))
        .agg(
            F.sum(expected).alias("expected_rows"),
            F.sum(written).alias("written_rows"),
            F.sum(F.greatest(expected - written, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(written - expected, F.lit(0))).alias("surplus_rows"),
            F.count_if(expected == 0).alias("unknown_ids"),
        )
    )
    all_buckets = transactions.sparkSession.range(
        n_buckets, numPartitions=1
    ).selectExpr("CAST(id AS int) AS bucket")
    return all_buckets.join(bucket_counts, "bucket", "left").fillna(0)


def coverage_by_range(
    transactions: DataFrame, index: DataFrame, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Report payment and fraud coverage of `index` per id range, and count orphaned entries with no payment."""
    is_stored = F.col("stored") > 0
    is_indexed = F.col("indexed") > 0
    is_fraud = F.col("fraud") > 0
    return (
        _count_flags(
            _flag_rows(transactions, "stored", fraud=F.col("is_fraud") == 1),
            _flag_rows(index, "indexed"),
        )
        .groupBy(id_range(range_size).alias("id_range"))
        .agg(
            F.count_if(is_stored).alias("n_payments"),
            F.count_if(is_stored & is_indexed).alias("n_indexed"),
            F.count_if(is_fraud).alias("n_fraud"),
            F.count_if(is_fraud & is_indexed).alias("n_fraud_indexed"),
            F.count_if(~is_stored).alias("n_orphans"),
        )
        .withColumn("coverage", F.try_divide("n_indexed", "n_payments"))
    )
