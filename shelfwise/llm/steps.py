"""Shared helpers for corpus operators: row keys, size-aware joins and temporary intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from shelfwise.sources.scratch import (
    materialize_with_metrics,
    materialize_result,
    temporary_steps,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["doc_id", "text_key"]

BROADCAST_BYTES_CONF = "spark.shelfwise.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_VALUE = 16

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text_key, text)``, where ``text_key`` distinguishes different texts with the same id."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text"
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return the rows of ``docs`` whose row key is (``left_semi``) or is not (``left_anti``) in ``keys``."""
    keys = materialize_for_join(keys.select(ROW_KEY).distinct())
    return docs.join(
        keys,
        docs["doc_id"].eqNullSafe(keys["doc_id"])
        & (F.xxhash64("text") == keys["text_key"]),
        how,
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, supporting any column names and types."""
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]
    return F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of a string's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint only if it is within the size limit.

    A table over the limit is shuffled. Because it is then read directly from a scan, adaptive query
    execution can split the skewed partitions on the other side.
    """
    return _broadcast_if_within_limit(
        *materialize_with_metrics(df, _estimate_total_bytes(df))
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Apply the size-based broadcast hint of ``materialize_for_join`` to an already materialized table."""
    return _broadcast_if_within_limit(
        materialized_df,
        materialized_df.agg(_estimate_total_bytes(materialized_df)).first()[0],
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a smaller side that grows with the corpus, avoiding a sort of the larger side."""
    return df.hint("shuffle_hash")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto every row. Unlike a window, this never moves a whole group into one task."""
    return df.join(materialize_for_join(df.groupBy(*keys).agg(*aggregates)), list(keys))


def run_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step computation, materialize its result and clean up the intermediate data."""
    with _shuffle_cleanup_enabled(spark):
        return materialize_result(spark, compute)


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up all tables materialized in this context, for computations that produce a model."""
    with _shuffle_cleanup_enabled(spark), temporary_steps(spark):
        yield


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files after each materialized step, since later steps never read them."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _broadcast_if_within_limit(
    materialized_df: DataFrame, size_bytes: int | None
) -> DataFrame:
    limit = int(
        materialized_df.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return (
        F.broadcast(materialized_df) if (size_bytes or 0) <= limit else materialized_df
    )


def _estimate_total_bytes(df: DataFrame) -> Column:
    return F.sum(sum(map(_estimate_field_bytes, df.schema), F.lit(0).cast("bigint")))


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the size of one value in a broadcast table, erring on the high side."""
    if isinstance(field.dataType, StringType | BinaryType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + _BYTES_PER_VALUE
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        n_fields = len(element_type) if isinstance(element_type, StructType) else 1
        return (
            F.coalesce(F.array_size(field.name), F.lit(0)).cast("bigint") * n_fields + 1
        ) * _BYTES_PER_VALUE
    return F.lit(_BYTES_PER_VALUE)
