"""Deterministic random values derived from a seed and row key, independent of partitioning and retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform double in [0, 1). Draws for different seeds, salts or keys are independent."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}/{salt}"), *keys), 11) / float(
        2**53
    )


def uniform_int(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer from `low` to `high`, inclusive."""
    return F.floor(draw * (high - low + 1)) + low


def uniform_choice(draw: Column, values: Sequence[str]) -> Column:
    """Map a uniform draw to one of `values`."""
    return F.lit(list(values))[F.floor(draw * len(values)).cast("int")]
