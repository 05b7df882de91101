"""Exact top-k inner product search on a bit-sliced index."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import hash_bucket
from shelfwise.llm.tasks import bit_slices
from shelfwise.operators.ordering import top_k_per_group
from shelfwise.operators.partitioning import group_by_partition_id
from shelfwise.sources.scratch import materialize

# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_NORM = 9e18


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialised table with one row per block of vectors and block ids in ``[0, n_blocks)``."""

    blocks: DataFrame
    n_blocks: int


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``(vec_id, embedding)`` to ``(vec_id, vector)``, mapping each component to ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is so large
    that scores could overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    scaled = F.transform("embedding", lambda x: scale * x.cast("double"))
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vectors = valid_embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )
    return materialize(vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def build_index(vectors: DataFrame, block_values: int = 2**18) -> BitSlicedIndex:
    """Index all quantised vectors, in blocks of about ``block_values`` components."""
    n_blocks = math.ceil(_count_values(vectors) / block_values)
    bucketed = vectors.select(
        hash_bucket(n_blocks, "vec_id").alias("block"), "vec_id", "vector"
    )
    blocks = group_by_partition_id(bucketed, "block", n_blocks).applyInArrow(
        lambda rows: bit_slices.index_block(rows),
        "block int, ids array<long>, least array<long>, slices binary",
    )
    return BitSlicedIndex(materialize(blocks), n_blocks)


def search(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int = 5,
    tile_blocks: int = 128,
    tile_values: int = 2**20,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` highest inner products of each quantised query.

    Self-matches are excluded by id. If fewer than ``k`` other vectors exist, all are returned. Ties are
    broken by ascending id. When dimensions differ, the shorter vector is zero-padded.

    Each task scores about ``tile_values`` query components against up to ``tile_blocks`` blocks and
    emits at most ``k`` rows per query, regardless of the number of duplicate vectors.
    """
    n_batches = math.ceil(_count_values(queries) / tile_values)
    cores_per_batch = queries.sparkSession.sparkContext.defaultParallelism // n_batches
    n_ranges = max(
        math.ceil(index.n_blocks / tile_blocks), min(index.n_blocks, cores_per_batch)
    )
    first_tile = hash_bucket(n_batches, "vec_id") * n_ranges
    tiled_queries = queries.select(
        "vec_id", "vector", _explode_tiles(first_tile, n_ranges, stride=1)
    )
    tiled_index = index.blocks.select(
        "*", _explode_tiles(F.col("block") % n_ranges, n_batches, stride=n_ranges)
    )
    n_tiles = n_batches * n_ranges
    candidates = group_by_partition_id(tiled_queries, "tile", n_tiles).cogroup(
        group_by_partition_id(tiled_index, "tile", n_tiles)
    )
    candidates = candidates.applyInArrow(
        lambda query_batch, blocks: bit_slices.search_tile(query_batch, blocks, k),
        "query_id long, vec_id long, score long",
    )
    ranked = top_k_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _explode_tiles(start: Column, count: int, stride: int) -> Column:
    return F.explode(
        F.sequence(start, start + (count - 1) * stride, F.lit(stride))
    ).alias("tile")


def _count_values(vectors: DataFrame) -> int:
    return vectors.agg(F.sum(F.greatest(F.size("vector"), F.lit(8)))).first()[0] or 1
