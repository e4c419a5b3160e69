"""Seeded synthetic payments and vectors for load tests and demo runs."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.draws import uniform_int, uniform_choice, uniform
from casebook.schemas import DIMENSION

# Ranges and values that synthetic payments are sampled from.
USER_ID_RANGE = (1000, 9999)
AMOUNT_RANGE = (10, 10_000)
CATEGORIES = ("electronics", "travel", "food", "clothing", "jewelry", "crypto")
COUNTRIES = ("US", "UK", "JP", "ID", "DE", "SG", "NG")
DEVICES = ("mobile", "desktop", "tablet")
FRAUD_RATE = 0.005
PERIOD = datetime.timedelta(days=365)
PERIOD_END = datetime.date(2025, 1, 1)


def generate_payments(
    ids: DataFrame, seed: int = 42, end: datetime.date = PERIOD_END
) -> DataFrame:
    """Generate one payment per `transaction_id` in the year before `end`, deterministically from the seed and id."""

    def sample_uniform(column: str) -> Column:
        return uniform(seed, column, "transaction_id")

    cents = uniform_int(
        sample_uniform("amount"), 100 * AMOUNT_RANGE[0], 100 * AMOUNT_RANGE[1]
    )
    age = uniform_int(
        sample_uniform("txn_ts"), 1, int(PERIOD.total_seconds())
    ) * F.expr("INTERVAL 1 SECOND")
    return ids.select(
        "transaction_id",
        uniform_int(sample_uniform("user_id"), *USER_ID_RANGE)
        .cast("int")
        .alias("user_id"),
        (cents / 100).alias("amount"),
        uniform_choice(sample_uniform("category"), CATEGORIES).alias("category"),
        (F.lit(end.isoformat()).cast("timestamp_ntz") - age).alias("txn_ts"),
        uniform_choice(sample_uniform("country"), COUNTRIES).alias("country"),
        uniform_choice(sample_uniform("device_type"), DEVICES).alias("device_type"),
        (sample_uniform("is_fraud") < FRAUD_RATE).cast("int").alias("is_fraud"),
    )


def generate_vectors(
    ids: DataFrame, seed: int = 42, dimension: int = DIMENSION
) -> DataFrame:
    """Add an `embedding` of uniform float32 values in [0, 1) for each `transaction_id`."""

    def sample_component(position: Column) -> Column:
        steps = 2**24
        return (
            F.floor(uniform(seed, "embedding", "transaction_id", position) * steps)
            / steps
        ).cast("float")

    return ids.withColumn(
        "embedding",
        F.transform(F.sequence(F.lit(1), F.lit(dimension)), sample_component),
    )
