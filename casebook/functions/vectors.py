"""Validation and conversion helpers for vectors stored as float arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.schemas import DIMENSION


def is_finite(value: Column) -> Column:
    """Check that `value` is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def all_finite(vector: Column | str = "embedding") -> Column:
    """Check that `vector` is non-null and contains no null, NaN or infinite elements.

    Higher-order functions are interpreted, so this uses array functions that support codegen.
    `array_contains` returns null for an array with nulls and no match, so the NaN check also catches nulls.
    """
    no_null_or_nan = F.array_contains(
        vector, F.lit(float("nan")).cast("float")
    ).eqNullSafe(False)
    has_finite_bounds = is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    return no_null_or_nan & F.coalesce(has_finite_bounds, F.lit(True))


def is_searchable(
    vector: Column | str = "embedding", dimension: int = DIMENSION
) -> Column:
    """Check that `vector` has exactly `dimension` elements, all finite. Never null."""
    return F.array_size(vector).eqNullSafe(dimension) & all_finite(vector)


def as_floats(vector: str = "embedding") -> Column:
    """Cast `vector` to 32-bit floats, the precision stored in indexes."""
    return F.col(vector).cast("array<float>")


def l2_norm(vector: Column | str = "embedding") -> Column:
    """Compute the L2 norm of `vector` in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def vector_digest(vector: str = "embedding") -> Column:
    """Return a 128-bit hash of `vector` for grouping identical vectors, at about 1% of the vector's size."""
    return F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low"))
    )


def columns_to_vector(dimension: int = DIMENSION) -> Column:
    """Assemble the columns `emb_0`, `emb_1`, ... into a vector."""
    return F.expr(f"array({', '.join(f'emb_{i}' for i in range(dimension))})")


def vector_to_columns(
    vector: str = "embedding", dimension: int = DIMENSION
) -> list[str]:
    """Return `selectExpr` expressions that expand `vector` into the columns `emb_0`, `emb_1` and so on."""
    return [f"{vector}[{i}] AS emb_{i}" for i in range(dimension)]
