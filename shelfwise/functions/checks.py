"""Validation expressions that fail the job to prevent silent data loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def require_non_null_id(column: str) -> Column:
    """Return the deduplication key, raising on null. Rows with null keys would all be treated as duplicates."""
    return F.coalesce(
        column,
        F.raise_error(f"Every row needs its {column}, or repeats cannot be told apart"),
    )
