"""Wall-clock time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a timestamp_ntz literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def year_month(column: str) -> Column:
    """Format a date or timestamp column as 'YYYY-MM'."""
    return F.expr(f"substring_index(CAST(CAST({column} AS date) AS string), '-', 2)")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns, rounded down to an integer."""
    return F.expr(f"CAST(floor(CAST({end} - {start} AS decimal(20,6))) AS bigint)")
