"""Epoch arithmetic on longs: exact, correct for times before 1970, and independent of the session time zone.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickmill.schemas import DAY, INTERVALS


def floor_div(value: str, divisor: str | int) -> Column:
    """Divide an integer by a positive divisor, rounding towards negative infinity."""
    return F.expr(f"({value}) div {divisor} - bigint(({value}) % {divisor} < 0)")


def bucket_start(timestamp: str, seconds: str | int) -> Column:
    """Return the start of the epoch-aligned bucket that contains the timestamp."""
    return F.expr(f"{timestamp} - pmod({timestamp}, {seconds})")


def interval_seconds() -> Column:
    """Return the duration in seconds of the interval in the ``bar_interval`` column."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {seconds}" for name, seconds in INTERVALS.items()
    )
    return F.expr(f"CASE bar_interval {when_clauses} END")


def utc_date(timestamp: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(timestamp, DAY))
