"""Counts and distributions for the transaction table. Each operator aggregates before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.vectors import is_finite
from casebook.operators.labels import fraud_totals, is_labelled

# 2**14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The rank error of a quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5000


def first_rows(transactions: DataFrame, count: int = 100) -> DataFrame:
    """Return the `count` rows with the lowest IDs, breaking ties on all columns for a deterministic result."""
    sort_columns = dict.fromkeys(
        ["transaction_id", "category", "is_fraud", *transactions.columns]
    )
    return transactions.orderBy(*map(F.asc_nulls_last, sort_columns)).limit(count)


def counts_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` per `column_name` and `column_value` (cast to string) for each of `columns`."""
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted = string_df.unpivot([], list(columns), "column_name", "column_value")
    return unpivoted.groupBy("column_name", "column_value").agg(
        F.count("*").alias("n_rows")
    )


def value_counts(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return `n_rows`, any `extra_aggs`, and `row_share` for each value of `column`."""
    counts = df.groupBy(column).agg(F.count("*").alias("n_rows"), *extra_aggs)
    return counts.withColumn(
        "row_share", F.col("n_rows") / df.agg(F.count("*")).scalar()
    )


def segment_fraud_rates(
    transactions: DataFrame,
    columns: Sequence[str] = ("category", "country", "device_type"),
) -> DataFrame:
    """Compute fraud counts and rates over a cube of `columns`. `rolled_up` is the grouping ID bitmask."""
    sums = (F.sum(name).alias(name) for name in ("n_rows", "n_labelled", "n_fraud"))
    segment_totals = transactions.groupBy(*columns).agg(*fraud_totals())
    cube = segment_totals.cube(*columns).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sums
    )
    rate = F.try_divide("n_fraud", "n_labelled").alias("fraud_rate")
    return cube.select("rolled_up", *cube.drop("rolled_up").columns, rate)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row, null, exact distinct, most frequent value and blank/NaN counts for each column.

    A single scan computes value counts for all columns; a second aggregation summarises them.
    """
    columns = df.columns
    empty_checks = {
        "string": lambda name: F.trim(name) == "",
        "double": F.isnan,
        "float": F.isnan,
    }
    is_empty = [
        empty_checks[dtype](name) & F.col(name).isNotNull()
        for name, dtype in df.dtypes
        if dtype in empty_checks
    ]
    counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns)).alias(
            "column_name"
        ),
        F.count("*").alias("copies"),
    )
    non_null_count = F.when(
        F.array_contains(F.array(*(F.col(name).isNotNull() for name in columns)), True),
        F.col("copies"),
    )
    profile = counts.groupBy("column_name").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.when(non_null_count.isNull(), F.col("copies"))).alias("n_null"),
        F.count(non_null_count).alias("n_distinct"),
        F.max(non_null_count).alias("top_count"),
        F.sum(
            F.when(
                F.array_contains(F.array(F.lit(False), *is_empty), True),
                F.col("copies"),
            )
        ).alias("n_empty"),
    )
    column_names_df = df.sparkSession.tvf.explode(F.lit(columns)).toDF("column_name")
    return column_names_df.join(profile, "column_name", "left").fillna(0)


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate `p50`, `p90` and `p99` of finite amounts per category and label."""
    valid_transactions = transactions.filter(is_finite(F.col("amount")) & is_labelled())
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return valid_transactions.groupBy("category", "is_fraud").agg(
        F.count("*").alias("n_rows"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"]))
    )


def monthly_users(transactions: DataFrame) -> DataFrame:
    """Return monthly row counts and HyperLogLog estimates of distinct users and distinct defrauded users."""

    def estimate_distinct_count(user_ids: Column) -> Column:
        sketch = F.hll_sketch_agg(user_ids, _SKETCH_BITS)
        # Union the sketch with itself because an unmerged sketch's estimate depends on insertion order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return transactions.groupBy(
        F.trunc(F.col("txn_ts").cast("date"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        estimate_distinct_count(F.col("user_id")).alias("n_users"),
        estimate_distinct_count(F.when(F.col("is_fraud") == 1, F.col("user_id"))).alias(
            "n_fraud_users"
        ),
    )


def find_heavy_users(
    transactions: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return users with at least 1 / `share_denominator` of the rows with a non-null `user_id`. Counts are exact."""
    user_transactions = transactions.filter(F.col("user_id").isNotNull())
    counts = user_transactions.groupBy("user_id").agg(
        F.count("*").alias("estimated_rows")
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(
        F.col("estimated_rows") * share_denominator >= F.col("total_rows")
    )
