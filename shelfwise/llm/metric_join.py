"""Exact Jaccard similarity self-join using recursive Voronoi partitioning.

A region too large for one task is split around sampled pivots. Each member is assigned to its nearest pivot's
cell and replicated to any cell whose boundary is close; the cells become the next level's regions. A region
that fits in one task is split further within that task (Jacox and Samet, 2008; Silva and Reed, 2012).

The ``marks`` column deduplicates pairs: members that share a mark, such as two replicas, are compared elsewhere.
Every pair is therefore evaluated exactly once, and links can be counted without materializing them.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.steps import (
    broadcast_if_small,
    materialize_for_join,
    with_group_aggregates,
)
from shelfwise.llm.tasks import regions
from shelfwise.operators.ordering import top_k_per_group
from shelfwise.operators.partitioning import repartition_across_cores
from shelfwise.sources.scratch import materialize, materialize_with_metrics

_MEMBER_COLUMNS = ["region", "set_id", "copies", "marks", "n_shingles", "shingles"]

# Fixed overhead, in shingles, added to each member's load to bound the dimensions of a task's matrices.
_MEMBER_OVERHEAD = 512


def join_regions(members: DataFrame, threshold: Fraction, capacity: int) -> DataFrame:
    """Return ``(set_id, root, n_links)`` rows that together give the connectivity and link counts of each region.

    ``members`` has columns ``region, set_id, copies, marks, n_shingles, shingles``. Each task processes
    about ``capacity`` shingles at a time, or two sets if those are larger.
    """
    leaf_regions, clique_results = [], []
    while True:
        loads = members.groupBy("region").agg(
            F.sum(_member_load()).alias("region_load"), F.count("*").alias("n_members")
        )
        oversized = loads.filter(
            (F.col("region_load") > capacity) & (F.col("n_members") > 2)
        ).drop("n_members")
        oversized, n_oversized = materialize_with_metrics(oversized, F.count("*"))
        if not n_oversized:
            break
        oversized = broadcast_if_small(oversized)
        leaf_regions.append(members.join(oversized, "region", "left_anti"))
        assignments = _with_split_flag(
            materialize(
                _assign_to_pivots(
                    members.join(oversized, "region"), threshold, capacity
                )
            )
        )
        clique_links, unsplittable = _link_cliques(assignments.filter(~F.col("splits")))
        clique_results.append(clique_links)
        leaf_regions.append(_split_into_tiles(unsplittable, capacity // 2))
        members = materialize(_cells_to_regions(assignments.filter("splits")))
    partitioned = repartition_across_cores(
        reduce(
            DataFrame.union,
            (df.select(_MEMBER_COLUMNS) for df in [members, *leaf_regions]),
        ),
        "region",
    )
    links = partitioned.sortWithinPartitions("region").mapInArrow(
        partial(regions.join_regions, threshold=threshold),
        "set_id long, root long, n_links long",
    )
    return reduce(DataFrame.union, clique_results, links)


def _assign_to_pivots(
    members: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Assign each region's members to randomly sampled pivots by distance, in batches of bounded size."""
    n_parts = F.ceil(F.col("region_load") / capacity)
    pivots = top_k_per_group(
        members, ["region"], [F.xxhash64("region", "set_id")], regions.N_PIVOTS
    )
    pivots = pivots.select(
        "region",
        F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"),
        "rank",
        "shingles",
    )
    parts = members.withColumn("part", F.pmod(F.xxhash64("set_id"), n_parts))
    cogrouped = parts.groupBy("region", "part").cogroup(
        materialize(pivots).groupBy("region", "part")
    )
    return cogrouped.applyInArrow(
        lambda member_table, pivot_table: regions.assign_to_pivots(
            member_table, pivot_table, threshold
        ),
        f"{parts.schema.toNullable().toDDL()}, home long, cells array<long>, central boolean",
    )


def _with_split_flag(assignments: DataFrame) -> DataFrame:
    """Add a ``splits`` flag that is true if splitting the region substantially reduces its candidate pairs."""
    load_shares = assignments.select(
        "region",
        F.explode("cells").alias("cell"),
        (_member_load() / F.col("region_load")).alias("share"),
    )
    cell_costs = load_shares.groupBy("region", "cell").agg(
        (F.sum("share") ** 2).alias("pairs")
    )
    split_flags = cell_costs.groupBy("region").agg(
        (F.sum("pairs") <= regions.MAX_SPLIT_COST_RATIO).alias("splits")
    )
    return assignments.join(materialize_for_join(split_flags), "region")


def _cells_to_regions(assignments: DataFrame) -> DataFrame:
    """Convert each cell to a region, giving its replicated members a shared mark."""
    region_id = F.xxhash64("region", "cell")
    exploded = assignments.withColumn("cell", F.explode("cells"))
    return exploded.withColumns(
        {
            "marks": _append_mark_if(F.col("cell") != F.col("home"), region_id),
            "region": region_id,
        }
    ).select(_MEMBER_COLUMNS)


def _link_cliques(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the links among each cell's central members, and all members with those marked as processed.

    By the triangle inequality they form a clique, so a cluster of near-duplicates needs no pairwise comparisons.
    """
    in_clique = F.col("central") & (F.size("marks") == 0)
    aggregates = F.min("set_id").alias("root"), F.sum("copies").alias("all_copies")
    cliques = with_group_aggregates(
        assignments.filter(in_clique), ["region", "home"], *aggregates
    )
    links = cliques.select("set_id", "root", F.col("all_copies") - F.col("copies"))
    return links, assignments.withColumn(
        "marks", _append_mark_if(in_clique, F.xxhash64("region", "home"))
    )


def _split_into_tiles(members: DataFrame, band_load: int) -> DataFrame:
    """Split regions that pivots cannot separate into bands of about ``band_load``, with one region per band pair.

    Members with the region's most common mark get separate bands, which need not be compared with each other.
    """
    marks = members.select(
        "region", F.explode("marks").alias("mark"), _member_load().alias("load")
    )
    marks = marks.groupBy("region", "mark").agg(F.sum("load").alias("load"))
    top_marks = marks.groupBy("region").agg(
        F.max(F.struct("load", "mark")).alias("done")
    )
    is_done = F.coalesce(F.array_contains("marks", F.col("done.mark")), F.lit(False))
    done_load = F.coalesce("done.load", F.lit(0))
    set_hash = F.xxhash64("set_id")
    n_pending = F.ceil((F.col("region_load") - done_load) / band_load)
    n_done = F.ceil(done_load / band_load)
    n_paired_bands = F.when(is_done, n_pending).otherwise(n_pending + n_done)
    banded = members.join(materialize_for_join(top_marks), "region", "left").filter(
        n_pending > 0
    )
    banded = banded.withColumn(
        "band",
        F.when(is_done, n_pending + F.pmod(set_hash, n_done)).otherwise(
            F.pmod(set_hash, n_pending)
        ),
    )
    replicated = banded.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_bands - 1))
    )
    tile_id = F.xxhash64(
        "region", F.least("band", "other"), F.greatest("band", "other")
    )
    marks = _append_mark_if(
        F.col("band") != F.col("other"), F.xxhash64(tile_id, "band")
    )
    return replicated.withColumns({"marks": marks, "region": tile_id})


def _append_mark_if(condition: Column, mark: Column) -> Column:
    return F.when(condition, F.array_append("marks", mark)).otherwise(F.col("marks"))


def _member_load() -> Column:
    return F.col("n_shingles") + _MEMBER_OVERHEAD
