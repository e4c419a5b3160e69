"""Completeness and late-arrival checks for payments."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.functions.times import interval
from casebook.schemas import TRANSACTIONS

# Sort key for messages about the same payment; the highest value is the latest.
DELIVERY_ORDER = ("received_ts", "delivery_id")
MAX_DELAY_MINUTES = 10


def is_complete() -> Column:
    """Check that all transaction columns are non-null. NaN and empty strings do not count as missing."""
    return functools.reduce(operator.and_, map(F.isnotnull, TRANSACTIONS.names))


def null_columns() -> Column:
    """Return the names of the transaction columns that are null, in schema order."""
    return F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in TRANSACTIONS.names))
    )


def is_late() -> Column:
    """Check whether a message arrived more than `MAX_DELAY_MINUTES` after its event time."""
    return F.col("received_ts") > F.col("txn_ts") + interval(MAX_DELAY_MINUTES)


def is_on_time() -> Column:
    """Check whether a message arrived at or after its event time and within the allowed delay. Never null."""
    return ((F.col("received_ts") >= F.col("txn_ts")) & ~is_late()).eqNullSafe(True)
