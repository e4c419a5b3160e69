"""Model-based fraud scoring and classification."""

from pyspark.sql import DataFrame, SparkSession

from casebook.jobs import scoring as jobs
from casebook.plans.inputs import read_transactions
from casebook.session import new_work_dir
from casebook.sources.tables import read_table


def fraud_score_from_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's fraud probability with a model trained on the transaction fields."""
    return jobs.score_payments(
        read_transactions(spark, data_dir), new_work_dir(spark, "field_model")
    )


def fraud_score_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each indexed transaction's fraud probability with a model trained on the stored vectors."""
    index = read_table(spark, data_dir, "vector_index")
    return jobs.score_vectors(
        index, read_transactions(spark, data_dir), new_work_dir(spark, "vector_model")
    )


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the transaction described in each review request as fraud or legitimate, with a confidence score."""
    return jobs.classify_requests(
        read_table(spark, data_dir, "review_requests"),
        new_work_dir(spark, "text_model"),
    )
