"""Top-k vector search by dot product or cosine similarity.

Queries are ``(query_id, vector)``, items are ``(item_id, vector)``, and every search returns
``(query_id, rank, item_id, score)``. The full cross join is never materialized. If the item count
is within the broadcast limit, items are broadcast and scored against each query partition.
Otherwise they are partitioned into cells, and each query is routed only to cells that can still
improve its top k. When no cells can be pruned, the search uses block matrix multiplication instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.functions.draws import hash_bucket, hash_uniform
from shelfwise.functions.numeric import rounded_sort_key, l2_norm
from shelfwise.operators.joins import join_dimension
from shelfwise.operators.ordering import top_k_per_group, with_position
from shelfwise.operators.partitioning import (
    repartition_across_cores,
    group_by_partition_id,
)
from shelfwise.operators.tasks.vectors import (
    ItemPage,
    as_matrix,
    with_nearest_cells,
    with_reachable_cells,
)
from shelfwise.session import run_concurrently
from shelfwise.sources.scratch import materialize, create_shuffle_cleanup_session, share

_DOT_DECIMALS = 12
# Searching more queries together improves reuse of item blocks.
_BATCHES_AT_ONCE = 8
# Maximum number of tiles (query block x item block) on disk at a time, per core.
_TILES_PER_CORE = 4


@dataclass(frozen=True)
class SearchLimits:
    """Broadcast and partitioning limits. These do not affect the result of an exact search."""

    broadcast_items: int = 131_072
    items_per_cell: int = 4096
    max_cells: int = 32_768
    rows_per_tile: int = 16_384
    cell_dimensions: int = 8


def top_by_dot_product(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the exact top ``k`` items by dot product, omitting the ``(query_id, item_id)`` pairs in ``exclude``.

    A dot product is bounded by the product of the norms, so items are paginated by descending norm.
    Every query searches the first page, and only queries whose k-th score can still improve search
    further pages. Exclusions for those pages are collected only for these queries, and only their
    results are re-ranked.
    """
    return _search_pages(queries, *_paginate_by_norm(items, limits), k, exclude, limits)


def _paginate_by_norm(items: DataFrame, limits: SearchLimits) -> tuple[DataFrame, bool]:
    """Return the items with their page number (by descending norm) as ``cell``, and whether they fit on one page."""
    if items.count() <= limits.broadcast_items:
        return items.withColumn("cell", F.lit(0)), True
    ranked = with_position(
        items.withColumn("length", l2_norm("vector")), [F.desc("length"), "item_id"]
    )
    return (
        ranked.withColumn(
            "cell", F.expr(f"CAST(position DIV {limits.broadcast_items} AS INT)")
        ),
        False,
    )


def _search_pages(
    queries: DataFrame,
    pages: DataFrame,
    is_single_page: bool,
    k: int,
    exclude: DataFrame | None,
    limits: SearchLimits,
) -> DataFrame:
    first_page = pages.where("cell = 0")
    no_exclusions = F.array().cast(f"array<{dict(pages.dtypes)['item_id']}>")
    excluded_ids = F.collect_set("item_id").alias("skip")

    page_queries = repartition_across_cores(queries, "query_id")
    if exclude is None:
        page_queries = page_queries.withColumn("skip", no_exclusions)
    else:
        first_page_exclusions = exclude.join(
            F.broadcast(first_page.select("item_id")), "item_id", "left_semi"
        )
        page_queries = page_queries.join(
            repartition_across_cores(first_page_exclusions, "query_id")
            .groupBy("query_id")
            .agg(excluded_ids),
            "query_id",
            "left",
        )
    initial_matches = materialize(
        _search_broadcast(page_queries, first_page, k, _DOT_DECIMALS, cosine=False)
    )
    if is_single_page:
        return initial_matches

    max_norms = (
        pages.where("cell > 0").groupBy("cell").agg(F.max("length").alias("length"))
    )
    candidate_pages = F.filter(
        "pages",
        lambda page: F.isnull("floor")
        | (page["length"] * F.col("length") > F.col("floor")),
    )
    routes = materialize(
        _with_score_threshold(queries, initial_matches, k)
        .withColumn("length", l2_norm("vector"))
        .withColumn(
            "pages", max_norms.agg(F.collect_list(F.struct("cell", "length"))).scalar()
        )
        .select(
            "query_id",
            "vector",
            "floor",
            candidate_pages.getField("cell").alias("cells"),
        )
        .where(F.size("cells") > 0)
    )
    if routes.isEmpty():
        return initial_matches

    page_queries = _explode_cells(routes)
    pending_ids = routes.select("query_id")
    if exclude is None:
        page_queries = page_queries.withColumn("skip", no_exclusions)
    else:
        page_exclusions = join_dimension(
            join_dimension(exclude, pending_ids, "query_id", "left_semi"),
            pages.select("item_id", "cell"),
            "item_id",
        )
        page_queries = page_queries.join(
            materialize(page_exclusions.groupBy("query_id", "cell").agg(excluded_ids)),
            ["query_id", "cell"],
            "left",
        )
    extra_matches = _search_cells(page_queries, pages, k, _DOT_DECIMALS, False, limits)
    final_matches, pending_matches = (
        initial_matches.join(pending_ids, "query_id", how)
        for how in ("left_anti", "left_semi")
    )
    return final_matches.unionByName(
        materialize(
            _top_k_per_query(
                pending_matches.unionByName(extra_matches), k, _DOT_DECIMALS
            )
        )
    )


def top_by_dot_product_approx(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    recall: float = 0.98,
    scouts: int = 512,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the approximate top ``k`` items by dot product, at a cost linear in queries plus items.

    Few items ever rank highly, so an exact top ``2 k`` search for a sample of about ``scouts``
    queries provides the candidate set for all queries. The sample grows if its leave-one-out
    recall at ``k`` is below ``recall``.
    """
    n_queries = queries.count()
    pages = _paginate_by_norm(items, limits)
    while scouts < n_queries:
        sampled_queries = queries.where(
            hash_uniform("scout", "query_id") < scouts / n_queries
        )
        matches_by_item = _search_pages(
            sampled_queries, *pages, 2 * k, None, limits
        ).groupBy("item_id")
        candidates = materialize(
            matches_by_item.agg(
                F.count("*").alias("finds"),
                F.count_if(F.col("rank") <= k).alias("tops"),
            )
        )
        n_recalled, n_total = candidates.agg(
            F.sum(F.when(F.col("finds") > 1, F.col("tops"))), F.sum("tops")
        ).first()
        if n_recalled and n_recalled >= recall * n_total:
            pages = _paginate_by_norm(
                materialize(items.join(candidates, "item_id", "left_semi")), limits
            )
            break
        scouts *= 4
    return _search_pages(queries, *pages, k, None, limits)


def top_by_cosine(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    decimals: int = 9,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the exact top ``k`` items by cosine similarity, excluding the item with the query's own id.

    Scores equal to ``decimals`` places are tied and ordered by ascending id. Vectors must be nonzero.
    For queries that are not items, pass an empty array in a ``skip`` column to disable self-exclusion.

    Above the broadcast limit, low-dimensional items are clustered around sampled axes. Each query
    searches its own cell first, then the few cells within the angle of its k-th neighbour. In high
    dimensions no cells would be pruned, so block matrix multiplication is used without routing. That
    has quadratic cost, and ``top_by_cosine_approx`` is far cheaper.
    """
    n_items, n_dimensions = items.agg(F.count("*"), F.max(F.size("vector"))).first()
    queries = _with_default_exclusions(repartition_across_cores(queries, "query_id"))
    if n_items <= limits.broadcast_items:
        return _search_broadcast(queries, items, k, decimals, cosine=True)
    if n_dimensions > limits.cell_dimensions:
        return _search_blocks(
            queries, items, n_items, k, decimals, limits.broadcast_items
        )

    items = materialize(_limit_duplicate_vectors(items, k + 1))
    axes = _sample_axes(
        items,
        items.count(),
        min(math.ceil(n_items / limits.items_per_cell), limits.max_cells),
    )
    cell_items, cell_queries = run_concurrently(
        items.sparkSession,
        lambda: _explode_cells(
            _route_to_nearest(repartition_across_cores(items, "item_id"), axes, 1)
        ),
        lambda: _explode_cells(_route_to_nearest(queries, axes, 1)),
    )
    initial_matches = materialize(
        _top_k_per_query(
            _search_cells(cell_queries, cell_items, k, decimals, True, limits),
            k,
            decimals,
        )
    )

    max_angles = dict(cell_items.groupBy("cell").agg(F.max("angle")).collect())
    radii = np.array([max_angles.get(cell, -np.inf) for cell in range(len(axes))])
    broadcast_cells = share(items.sparkSession, (axes, radii))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from with_reachable_cells(batch, *broadcast_cells.value, decimals)

    queries_with_threshold = _with_score_threshold(
        cell_queries.withColumnRenamed("cell", "home"), initial_matches, k
    )
    routes = queries_with_threshold.mapInArrow(
        route_batches, _extend_schema(queries_with_threshold, "cells array<int>")
    )
    extra_matches = _search_cells(
        _explode_cells(materialize(routes)), cell_items, k, decimals, True, limits
    )
    return _top_k_per_query(initial_matches.unionByName(extra_matches), k, decimals)


def top_by_cosine_approx(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    probes: int = 16,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the approximate top ``k`` items by cosine, searching the ``probes`` nearest of about sqrt(n) cells.

    Scores are exact cosine similarities. The rare query whose probed cells contain fewer than ``k``
    other items falls back to exact search, so it still gets a full result.
    """
    n_items = items.count()
    axes = _sample_axes(items, n_items, min(math.isqrt(n_items), limits.max_cells))
    if len(np.unique(axes, axis=0)) < len(axes):
        # A direction sampled twice has enough duplicates to heavily skew its cell.
        items = materialize(_limit_duplicate_vectors(items, k + 1))
        axes = _sample_axes(items, items.count(), len(axes))
    if len(axes) <= probes:
        return top_by_cosine(queries, items, k, _DOT_DECIMALS, limits)
    cell_items, cell_queries = run_concurrently(
        items.sparkSession,
        lambda: _explode_cells(
            _route_to_nearest(repartition_across_cores(items, "item_id"), axes, 1)
        ),
        lambda: _explode_cells(
            _route_to_nearest(
                repartition_across_cores(queries, "query_id"), axes, probes
            )
        ),
    )
    candidates = _search_cells(
        _with_default_exclusions(cell_queries),
        cell_items,
        k,
        _DOT_DECIMALS,
        True,
        limits,
    )
    matches = materialize(_top_k_per_query(candidates, k, _DOT_DECIMALS))
    complete_ids = matches.where(F.col("rank") == k).select("query_id")
    incomplete_queries = queries.join(complete_ids, "query_id", "left_anti")
    if incomplete_queries.isEmpty():
        return matches
    exact_matches = top_by_cosine(
        materialize(incomplete_queries), items, k, _DOT_DECIMALS, limits
    )
    return matches.join(complete_ids, "query_id", "left_semi").unionByName(
        exact_matches
    )


def _search_broadcast(
    queries: DataFrame, items: DataFrame, k: int, decimals: int, cosine: bool
) -> DataFrame:
    """Score queries against broadcast items. The caller must check that the item count is small enough."""
    broadcast_items = share(
        queries.sparkSession, items.select("item_id", "vector").toArrow()
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = ItemPage(broadcast_items.value, cosine)
        for batch_group in batched(batches, _BATCHES_AT_ONCE):
            yield from page.matches(pa.concat_batches(batch_group), k, decimals)

    return _select_task_input(queries).mapInArrow(
        search_batches, _search_result_schema(queries, items)
    )


def _search_cells(
    cell_queries: DataFrame,
    cell_items: DataFrame,
    k: int,
    decimals: int,
    cosine: bool,
    limits: SearchLimits,
) -> DataFrame:
    """Score queries against the items in their assigned cells, returning up to ``k`` rows per query and tile.

    To handle skew, large cells are split into tiles on both the query and item sides, so no task
    gets more than about ``rows_per_tile`` queries or items, regardless of cell size.
    """

    def count_partitions(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.ceil(F.count("*") / limits.rows_per_tile).alias(name)
        )

    # Safe to broadcast: there is one row per cell, and callers bound the number of cells.
    partition_counts = F.broadcast(
        count_partitions(cell_queries, "query_parts").join(
            count_partitions(cell_items, "item_parts"), "cell"
        )
    )

    def group_by_tile(rows: DataFrame, side: str, other_side: str):
        partition_id = F.pmod(F.xxhash64(f"{side}_id"), f"{side}_parts")
        other_partition_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)
        )
        replicated = rows.join(partition_counts, "cell").select(
            *(F.col(name).alias(name) for name in rows.columns),
            partition_id.alias(f"{side}_part"),
            other_partition_ids.alias(f"{other_side}_part"),
        )
        return replicated.groupBy("cell", "query_part", "item_part")

    query_tiles = group_by_tile(
        _select_task_input(cell_queries, "cell"), "query", "item"
    )
    item_tiles = group_by_tile(
        cell_items.select("cell", "item_id", "vector"), "item", "query"
    )
    return _search_tiles(
        query_tiles,
        item_tiles,
        _search_result_schema(cell_queries, cell_items),
        k,
        decimals,
        cosine,
    )


def _search_blocks(
    queries: DataFrame,
    items: DataFrame,
    n_items: int,
    k: int,
    decimals: int,
    block_size: int,
) -> DataFrame:
    """Return the top ``k`` by cosine, scoring all pairs of query and item blocks of about ``block_size`` rows.

    Each pair needs a copy of both blocks, so large searches process query blocks in batches and
    release each batch's shuffle files before starting the next.
    """
    spark = queries.sparkSession
    n_item_blocks = math.ceil(n_items / block_size)
    n_cores = spark.sparkContext.defaultParallelism
    n_query_blocks = max(
        math.ceil(queries.count() / block_size), n_cores // n_item_blocks, 1
    )
    inputs = _select_task_input(
        queries, hash_bucket(n_query_blocks, "query_id").alias("part")
    ), items.select("item_id", "vector")
    batches = list(
        batched(
            range(n_query_blocks), max(_TILES_PER_CORE * n_cores // n_item_blocks, 1)
        )
    )
    if len(batches) == 1:
        return _search_query_batch(*inputs, batches[0], n_item_blocks, k, decimals)
    cleanup_session = create_shuffle_cleanup_session(spark)
    inputs = [materialize(rows, cleanup_session) for rows in inputs]
    batch_matches = (
        materialize(
            _search_query_batch(*inputs, parts, n_item_blocks, k, decimals), spark
        )
        for parts in batches
    )
    return reduce(DataFrame.union, batch_matches)


def _search_query_batch(
    queries: DataFrame,
    items: DataFrame,
    parts: Sequence[int],
    n_item_blocks: int,
    k: int,
    decimals: int,
) -> DataFrame:
    """Return the top ``k`` of all items for the queries in the consecutive blocks listed in ``parts``."""
    queries = queries.where(F.col("part").between(parts[0], parts[-1]))
    first_query_tile = (F.col("part") - parts[0]) * n_item_blocks
    first_item_tile = hash_bucket(n_item_blocks, "item_id")
    n_tiles = len(parts) * n_item_blocks
    query_tile_ids = F.sequence(first_query_tile, first_query_tile + n_item_blocks - 1)
    item_tile_ids = F.sequence(
        first_item_tile, F.lit(n_tiles - 1), F.lit(n_item_blocks)
    )
    query_tiles = group_by_partition_id(
        _select_task_input(queries, F.explode(query_tile_ids).alias("tile")),
        "tile",
        n_tiles,
    )
    replicated_items = items.select(
        *(F.col(name).alias(name) for name in ("item_id", "vector")),
        F.explode(item_tile_ids).alias("tile"),
    )
    item_tiles = group_by_partition_id(replicated_items, "tile", n_tiles)
    matches = _search_tiles(
        query_tiles,
        item_tiles,
        _search_result_schema(queries, items),
        k,
        decimals,
        cosine=True,
    )
    return _top_k_per_query(matches, k, decimals)


def _search_tiles(
    query_tiles: GroupedData,
    item_tiles: GroupedData,
    schema: StructType,
    k: int,
    decimals: int,
    cosine: bool,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def search_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
        if not len(queries) or not len(items):
            return arrow_schema.empty_table()
        matches = ItemPage(items, cosine).matches(
            pa.concat_batches(queries.to_batches()), k, decimals
        )
        return pa.Table.from_batches(matches).cast(arrow_schema)

    return query_tiles.cogroup(item_tiles).applyInArrow(search_tile, schema)


def _sample_axes(items: DataFrame, n_items: int, count: int) -> np.ndarray:
    """Return the unit vectors of ``count`` sampled items. Dense regions get more axes, which balances cell sizes."""
    sample_key = hash_uniform("axis", "item_id")
    # Pre-filter so that each task does not emit its own top ``count`` rows.
    candidates = items.where(sample_key * n_items < 2 * count + 64)
    sampled = candidates.orderBy(sample_key, "item_id").limit(count)
    return as_matrix(sampled.toArrow().sort_by("item_id")["vector"], unit=True)


def _route_to_nearest(rows: DataFrame, axes: np.ndarray, n_cells: int) -> DataFrame:
    broadcast_axes = share(rows.sparkSession, axes)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from with_nearest_cells(batch, broadcast_axes.value, n_cells)

    return materialize(
        rows.mapInArrow(
            route_batches, _extend_schema(rows, "cells array<int>, angle double")
        )
    )


def _limit_duplicate_vectors(items: DataFrame, max_per_direction: int) -> DataFrame:
    """Keep the ``max_per_direction`` smallest ids per vector direction. The rest would always lose the tie-break."""
    with_max_abs = items.withColumn(
        "peak", F.array_max(F.transform("vector", lambda x: F.abs(x)))
    )
    normalized = with_max_abs.withColumn(
        "direction", F.transform("vector", lambda x: x / F.col("peak"))
    )
    return top_k_per_group(
        normalized, ["direction"], ["item_id"], max_per_direction
    ).select("item_id", "vector")


def _with_default_exclusions(queries: DataFrame) -> DataFrame:
    return (
        queries
        if "skip" in queries.columns
        else queries.withColumn("skip", F.array("query_id"))
    )


def _explode_cells(routes: DataFrame) -> DataFrame:
    return routes.withColumn("cell", F.explode("cells")).drop("cells")


def _with_score_threshold(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, the minimum score to enter a query's top ``k``; null if it has fewer than ``k`` matches."""
    thresholds = matches.where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    return queries.join(thresholds, "query_id", "left")


def _top_k_per_query(matches: DataFrame, k: int, decimals: int) -> DataFrame:
    return top_k_per_group(
        matches,
        ["query_id"],
        [rounded_sort_key("score", decimals).desc(), "item_id"],
        k,
    )


def _select_task_input(queries: DataFrame, *extra_columns: Column | str) -> DataFrame:
    threshold = (
        F.col("floor") if "floor" in queries.columns else F.lit(None).cast("double")
    )
    return queries.select(
        "query_id", "vector", "skip", threshold.alias("floor"), *extra_columns
    )


def _search_result_schema(queries: DataFrame, items: DataFrame) -> StructType:
    schema = (
        StructType()
        .add("query_id", queries.schema["query_id"].dataType)
        .add("rank", "integer")
    )
    return schema.add("item_id", items.schema["item_id"].dataType).add(
        "score", "double"
    )


def _extend_schema(rows: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(columns_ddl)])
