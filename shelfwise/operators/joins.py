"""Join helpers that handle skewed keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import hash_bucket
from shelfwise.session import set_defaults

_BYTES_PER_VALUE = 16
_SALT_RANGE = 2**30
_MAX_RANGES = 64


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a dimension table with one or a few rows per key.

    Spark broadcasts the dimension if its measured size is small. Otherwise adaptive query execution
    (AQE) splits skewed partitions, forced here even if that adds a downstream shuffle. AQE does this
    only when both sides come directly from a shuffle, which a dimension just aggregated on the join
    key would not. ``coalesce`` moves no data, but makes Spark discard that output partitioning.
    """
    set_defaults(
        facts.sparkSession, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    )
    return facts.join(dimension.coalesce(_SALT_RANGE), join_key, how)


def stream_static_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    broadcast_bytes: int = 128 * 2**20,
    n_salts: int = 32,
) -> DataFrame:
    """Inner join a stream to a static table, where adaptive query execution is unavailable.

    The table is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise it is replicated
    ``n_salts`` times and each fact row is salted to match one replica, spreading a hot key over that many tasks.
    """
    row_bytes = F.octet_length(
        F.concat_ws("", *dimension.columns)
    ) + _BYTES_PER_VALUE * len(dimension.columns)
    if (dimension.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return facts.join(F.broadcast(dimension), join_key)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted = facts.withColumn("_salt", hash_bucket(n_salts, *facts.columns))
    return salted.join(replicated.hint("merge"), [join_key, "_salt"]).drop("_salt")


def filter_new_records(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the ``incoming`` rows (one per key) whose key is not in ``existing``, which may be far larger.

    Only files that overlap the incoming key ranges are read, and only existing keys that
    also appear in ``incoming`` reach the anti-join.
    """
    incoming_keys = incoming.select(key)
    candidate_keys = existing.select(key).filter(
        overlaps_ranges(key, key, covering_ranges(incoming_keys, key))
    )
    return incoming.join(
        candidate_keys.join(incoming_keys, key, "left_semi"), key, "left_anti"
    )


def covering_ranges(rows: DataFrame, column: str) -> list[tuple]:
    """Return a few ``(min, max)`` ranges that cover all values of a column while skipping large gaps.

    Numbers and dates are bucketed by the order of magnitude of their distance from the maximum, so
    a few old values do not widen the range of the recent ones. String columns yield a single range.
    """
    value = F.col(column)
    dtype = dict(rows.dtypes)[column]
    numeric_value = (
        F.unix_date(value)
        if dtype == "date"
        else F.lit(0) if dtype == "string" else value
    )
    max_value = rows.agg(F.max(numeric_value.cast("double"))).first()[0]
    bucket = F.least(
        F.floor(F.log2(F.lit(max_value) - numeric_value + 1)), F.lit(_MAX_RANGES)
    )
    ranges = (
        rows.dropna(subset=[column]).groupBy(bucket).agg(F.min(value), F.max(value))
    )
    return [(lower, upper) for _, lower, upper in ranges.collect()]


def overlaps_ranges(start_col: str, end_col: str, ranges: list[tuple]) -> Column:
    """Build a predicate for whether ``[start_col, end_col]`` overlaps any range. Supports Parquet pushdown."""
    predicates = (
        (F.col(end_col) >= lower) & (F.col(start_col) <= upper)
        for lower, upper in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def cross_join_users(users: DataFrame, shared_list: DataFrame) -> DataFrame:
    """Cross join ``users`` with a short list, collected into a single array by a scalar subquery."""
    entries = shared_list.agg(F.collect_list(F.struct(*shared_list.columns))).scalar()
    return users.withColumn("_entries", entries).select(
        *users.columns, F.inline("_entries")
    )
