"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(column: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def month_label(column: str) -> Column:
    """Format a date as year and month, such as ``2025-03``."""
    return F.date_format(column, "yyyy-MM")


def time_bucket(column: str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a ``timestamp_ntz``."""
    return F.expr(
        f"CAST(`{column}` - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT) DIV {seconds}"
    )
