"""Column expressions for transaction ID ranges, buckets and the holdout split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANGE_SIZE = 200_000
BUCKETS = 10
HOLDOUT_MODULUS = 5


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide `value` by `divisor`. The result is exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def id_range(size: int = RANGE_SIZE) -> Column:
    """Return the range index of `transaction_id`, with `size` IDs per range; negative for negative IDs."""
    return floor_div(F.col("transaction_id"), size)


def in_id_range(low: int, high: int) -> Column:
    """Check whether `transaction_id` is in [`low`, `high`), in a form that allows predicate pushdown."""
    return (F.col("transaction_id") >= low) & (F.col("transaction_id") < high)


def id_bucket(n_buckets: int = BUCKETS) -> Column:
    """Return the bucket of `transaction_id`, from 0 to `n_buckets` - 1 even for negative IDs."""
    return F.pmod("transaction_id", F.lit(n_buckets)).cast("int")


def is_held_out(id_column: str) -> Column:
    """Check whether the row is in the 20% holdout set, which is used for evaluation and never for training."""
    return F.col(id_column) % HOLDOUT_MODULUS == 0
