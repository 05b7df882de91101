"""Arithmetic on numbers and on vectors held as arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: str) -> Column:
    """The column's value, with NaN and both infinities turned into null."""
    return F.when(F.abs(column) < math.inf, F.col(column))


def dot_product(left: str, right: str, size: int) -> Column:
    """Dot product of two array columns, written out term by term so that it is compiled."""
    return F.expr(" + ".join(f"`{left}`[{i}] * `{right}`[{i}]" for i in range(size)))


def l2_norm(column: str) -> Column:
    """Euclidean length of an array column."""
    return F.sqrt(F.aggregate(column, F.lit(0.0), lambda total, x: total + x * x))


def is_finite_nonzero_vector(column: str) -> Column:
    """Whether an array holds only finite numbers, not all zero: what a cosine needs."""
    all_finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return all_finite & F.exists(column, lambda x: x != 0)


def mean_vector(column: str, weight: str, size: int) -> Column:
    """Aggregate: the weighted element-wise mean of an array column."""
    means = (
        f"sum(`{column}`[{i}] * `{weight}`) / sum(`{weight}`)" for i in range(size)
    )
    return F.expr(f"array({', '.join(means)})")


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Squared Euclidean distance between the named columns and a fixed point."""
    gaps = [
        F.col(column) - coordinate
        for column, coordinate in zip(columns, point, strict=True)
    ]
    return sum((gap * gap for gap in gaps), F.lit(0.0))


def rounded_sort_key(column: str, decimals: int) -> Column:
    """A sort key under which values that agree to ``decimals`` places tie.

    Sums of doubles differ in their last bits with the order of addition; ranking on this key
    keeps that noise from deciding between equal scores.
    """
    return F.rint(F.col(column) * 10.0**decimals)
