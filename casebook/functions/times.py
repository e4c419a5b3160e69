"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.functions.ids import floor_div

MINUTE_MICROS = 60_000_000

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def interval(minutes: int) -> Column:
    """Return an interval of `minutes` that can be added to a timestamp."""
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def epoch_micros(time_column: str) -> Column:
    """Convert `time_column` to microseconds since the Unix epoch."""
    return F.expr(f"({time_column} - {_EPOCH}) div {_MICROSECOND}")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of `epoch_micros`."""
    return F.expr(_EPOCH) + micros * F.expr(_MICROSECOND)


def time_bucket(time_column: str, minutes: int) -> Column:
    """Return the index of the `minutes`-wide bucket containing `time_column`, counted from the Unix epoch."""
    return floor_div(epoch_micros(time_column), minutes * MINUTE_MICROS)


def time_bucket_start(time_column: str, minutes: int) -> Column:
    """Truncate `time_column` to the start of its time bucket."""
    return from_epoch_micros(
        time_bucket(time_column, minutes) * (minutes * MINUTE_MICROS)
    )
