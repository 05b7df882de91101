"""Explicit partitioning for stages where Spark's size-based partitioning performs poorly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData

_MIN_ROWS_PER_PARTITION = 15_000
# Shuffle metadata grows quadratically with the task count. Above this limit, a task processes several partition ids.
_MAX_TASKS = 32_768


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows by key for a stage that is compute-heavy relative to its input size.

    Adaptive query execution coalesces partitions by size, and would run such a stage in too few tasks.
    """
    spark = rows.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(n_partitions, *keys)


def choose_partition_count(n_rows: int, max_rows_per_partition: int) -> int:
    """Choose a partition count for training data, with at most about ``max_rows_per_partition`` rows in each.

    The count depends only on the data size, so a fit is reproducible on any cluster. Small datasets get
    only as many partitions as justify the task overhead; counts above eight round up to a multiple of eight.
    """
    min_partitions = max(math.ceil(n_rows / max_rows_per_partition), 1)
    return max(
        min_partitions,
        min(n_rows // _MIN_ROWS_PER_PARTITION, 8 * math.ceil(min_partitions / 8)),
    )


def repartition_by_id(
    rows: DataFrame, partition_id_col: str, n_partitions: int
) -> DataFrame:
    """Repartition to one task per partition id. Hash partitioning would distribute so few keys unevenly."""
    return rows.repartitionById(min(n_partitions, _MAX_TASKS), partition_id_col)


def group_by_partition_id(
    rows: DataFrame, partition_id_col: str, n_partitions: int
) -> GroupedData:
    """Group rows by partition id, with each group in its own task."""
    return repartition_by_id(rows, partition_id_col, n_partitions).groupBy(
        partition_id_col
    )
