"""Profiling queries for the transaction table: class balance, segments, skew and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import profiling
from casebook.plans.inputs import read_transactions


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and share of rows per category."""
    return profiling.value_counts(read_transactions(spark, data_dir), "category")


def fraud_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance: row count, distinct id count and share of rows per fraud flag."""
    n_ids = F.count_distinct("transaction_id").alias("n_ids")
    return profiling.value_counts(read_transactions(spark, data_dir), "is_fraud", n_ids)


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by category, country and device, including all subtotals."""
    return profiling.segment_fraud_rates(read_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column for nulls, distinct values, skew and empty values."""
    return profiling.profile_columns(read_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of fraudulent and legitimate transaction amounts per category."""
    return profiling.amount_quantiles(read_transactions(spark, data_dir))


def approx_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of active users and of users affected by fraud."""
    return profiling.monthly_users(read_transactions(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with at least 0.1% of all transactions, who would dominate per-user rules."""
    return profiling.find_heavy_users(read_transactions(spark, data_dir))
