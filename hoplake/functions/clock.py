"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end`` as an integer, so sums stay exact."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_seconds(micros: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return micros / MICROS_PER_SECOND


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def is_late_arrival() -> Column:
    """Return whether the row landed after its run date (UTC), missing that daily run."""
    return to_utc_date("landed_at") > F.col("run_date")
