"""Ranking, row numbering and ordered aggregation, without sorting a table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import join_with_commas
from shelfwise.operators.joins import join_dimension
from shelfwise.operators.partitioning import repartition_across_cores
from shelfwise.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum number of items per key to sort in a single task.
MAX_LIST_LENGTH = 50_000

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its local top ``k``."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "*"
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``k`` rows before the shuffle, so a skewed group shuffles at most
    ``k`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_position(
    rows: DataFrame, order: Order, within: str | None = None
) -> DataFrame:
    """Add a consecutive 0-based ``position`` in the given order, globally or ``within`` each key.

    Rows are range-partitioned, then sorted and numbered within each partition; only the partition
    sizes are collected. A hot key or a large run of ties can span several partitions.
    """
    sort_keys = [within, *order] if within else list(order)
    partitioned = rows.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "_origin"
    )
    numbered = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    numbered = materialize(numbered.drop("_origin"))

    partition_id = F.shiftright("_serial", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    position = partition_offset + F.col("_serial").bitwiseAND(2**_ROW_BITS - 1)
    indexed = numbered.withColumn("position", position).drop("_serial")
    if not within:
        return indexed
    key_offsets = indexed.groupBy(within).agg(F.min("position").alias("_first"))
    relative = join_dimension(indexed, key_offsets, within).withColumn(
        "position", F.col("position") - F.col("_first")
    )
    return relative.select(indexed.columns)


def collect_ordered_chunks(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    item_col: str,
    chunk_size: int,
    max_list_length: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Collect each key's items into ordered arrays of at most ``chunk_size``: ``(key, chunk_no, items)``.

    Items are sorted by the ``order`` columns, nulls last, then by item value.
    """
    chunks_per_segment = max(max_list_length // chunk_size, 1)
    lists, segments = _collect_ordered_lists(
        rows, key, order, item_col, chunks_per_segment * chunk_size
    )
    if segments is not None:
        lists = lists.union(segments)
    chunks = F.expr(
        f"transform(sequence(1, size(items), {chunk_size}), start -> slice(items, start, {chunk_size}))"
    )
    exploded = lists.select(
        key, "stretch_no", F.posexplode(chunks).alias("place", "items")
    )
    return exploded.select(
        key,
        (F.col("stretch_no") * chunks_per_segment + F.col("place")).alias("chunk_no"),
        "items",
    )


def collect_ordered_text(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    item_col: str,
    max_list_length: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Collect each key's items into an ordered, comma-separated string: ``(key, n_items, text)``.

    A long list is sorted and formatted in segments across many tasks; the task that produces its
    output row only concatenates the formatted segments.
    """
    lists, segments = _collect_ordered_lists(
        rows, key, order, item_col, max_list_length
    )
    texts = lists.select(
        key,
        F.size("items").cast("bigint").alias("n_items"),
        join_with_commas("items").alias("text"),
    )
    if segments is None:
        return texts
    return texts.union(
        segments.groupBy(key).agg(
            F.sum(F.size("items")),
            concat_in_order("stretch_no", join_with_commas("items")),
        )
    )


def _collect_ordered_lists(
    rows: DataFrame, key: str, order: Sequence[str], item_col: str, max_list_length: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return complete lists of up to ``max_list_length`` items, and segments of any longer lists (else ``None``).

    Both have the schema ``(key, stretch_no, items)``. Only the longer lists require a distributed sort.
    """
    rows = rows.select(key, *order, item_col)
    nulls_last_keys = [
        expr for column in order for expr in (F.isnull(column), F.col(column))
    ]
    items = (
        F.sort_array(F.collect_list(F.struct(*nulls_last_keys, item_col)))
        .getField(item_col)
        .alias("items")
    )
    hot_keys = materialize(
        rows.groupBy(key).count().filter(F.col("count") > max_list_length).select(key)
    )
    segments = None
    if not hot_keys.isEmpty():
        indexed = with_position(
            join_dimension(rows, hot_keys, key, "left_semi"),
            [*map(F.asc_nulls_last, order), item_col],
            key,
        )
        segments = indexed.groupBy(
            key, F.expr(f"position DIV {max_list_length}").alias("stretch_no")
        ).agg(items)
        rows = join_dimension(rows, hot_keys, key, "left_anti")
    return (
        repartition_across_cores(rows, key)
        .groupBy(key)
        .agg(F.lit(0).cast("bigint").alias("stretch_no"), items),
        segments,
    )


def concat_in_order(order: str, text: Column, separator: str = ",") -> Column:
    """Return an aggregate expression that concatenates a small group's strings by ascending ``order``."""
    sorted_parts = F.sort_array(F.collect_list(F.struct(order, text.alias("piece"))))
    return F.array_join(sorted_parts.getField("piece"), separator)
