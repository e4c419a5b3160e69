"""Batch queries for the velocity rule: a user transacts in three or more countries within five minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import velocity
from casebook.plans.inputs import read_transactions


def country_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its user's trailing five-minute distinct country count and an alert flag."""
    transactions = read_transactions(spark, data_dir).select(
        "transaction_id", "user_id", "txn_ts", "country"
    )
    country_counts = velocity.with_country_count(transactions).drop("country")
    return country_counts.withColumn(
        "alert", F.col("n_countries") >= velocity.MIN_COUNTRIES
    )


def velocity_alert_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's alerts and format each session as a question for the classifier."""
    return velocity.sessionise_alerts(read_transactions(spark, data_dir))


def velocity_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate at each country count and the recall when that count is used as the threshold."""
    return velocity.evaluate_rule(read_transactions(spark, data_dir))
