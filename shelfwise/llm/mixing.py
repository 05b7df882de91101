"""Weighted mixing of sources into shuffled shards, using only built-in Spark functions.

Each source's documents are concatenated in a seeded order, once per epoch, up to the document boundary
nearest the source's target. That stream is divided into blocks of words. A splitting tree allocates block
counts to shards, each shard takes its blocks from a permutation of the source's blocks, and each document
is assigned to the shard of the block containing its first word. Rows are then shuffled within each shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.draws import SEED
from shelfwise.llm.splitting_tree import split_quotas
from shelfwise.llm.steps import (
    WORD_PATTERN,
    hint_shuffle_hash,
    materialize_for_join,
    run_with_cleanup,
    row_hash,
)
from shelfwise.operators.ordering import with_position
from shelfwise.operators.partitioning import repartition_by_id
from shelfwise.sources.scratch import materialize, materialize_with_metrics

# Maximum rows per window partition when computing prefix sums.
_STRETCH = 4096
# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a mix. It contains no document text.

    ``rows`` has ``row_no, doc_id, row_key, size, source_size, target`` for every input row.
    ``placements`` has ``shard, position, epoch, n_words`` for each sampled copy of a ``row_no``.
    """

    rows: DataFrame
    placements: DataFrame
    n_shards: int

    def summary(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken)`` per input row; ``taken`` sums words over all epochs."""
        sampled_words = self.placements.groupBy("row_no").agg(
            F.sum("n_words").alias("taken")
        )
        rows = self.rows.join(sampled_words, "row_no", "left")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the table it was built from. Each shard is sorted and lies in a single partition.

        Adds ``shard``, ``position`` and ``epoch``, overwriting any existing columns with those names.
        """
        keyed_docs = docs.select(_row_key(docs), F.struct("*").alias("row"))
        duplicate_keys = materialize_for_join(
            self.rows.groupBy("row_key").count().filter("count > 1")
        )
        if not duplicate_keys.isEmpty():
            deduplicated = keyed_docs.join(
                duplicate_keys, "row_key", "left_semi"
            ).dropDuplicates(["row_key"])
            keyed_docs = keyed_docs.join(duplicate_keys, "row_key", "left_anti").union(
                materialize(deduplicated)
            )
        placements = hint_shuffle_hash(self.placements.join(self.rows, "row_no"))
        row = F.col("row")
        for name in ("shard", "position", "epoch"):
            row = row.withField(name, F.col(name))
        mixed = (
            keyed_docs.join(placements, "row_key")
            .select(row.alias("row"))
            .select("row.*")
        )
        return repartition_by_id(mixed, "shard", self.n_shards).sortWithinPartitions(
            "shard", "position"
        )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Build a weight expression for ``plan_mix`` that assigns ``weights`` to sources in round-robin order."""
    return F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_words: int = 2**22,
    min_shards: int = 8,
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix of ``docs (doc_id, text, source)`` with a budget of ``share`` times their total word count.

    ``weight`` is an expression over ``source``, ``source_size`` (in words) and ``rank`` (zero-based, in
    code point order, nulls last). The budget is allocated by weight, with each source capped at
    ``max_epochs`` epochs; any shortfall is redistributed to the other sources. Null and negative
    weights are treated as 0.

    Documents are sampled whole, and copy counts within a source differ by at most one. The copy that crosses
    the target is included unless omitting it is closer, so a source misses its target by at most half of that
    document, and contributes nothing if its target is under half of its first document. Null and wordless
    texts have size 0 and are skipped. Null is a valid source and a valid id, and duplicate rows are
    treated as separate documents. The plan is deterministic given the rows and the seed.
    """
    if max_epochs < 1 or share < 0:
        raise ValueError(
            "A mix needs at least one epoch, and a share that is not negative"
        )
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    doc_sizes = docs.select(
        "doc_id", _row_key(docs), "source", word_count.cast("bigint").alias("size")
    )
    doc_sizes, n_rows, n_words = materialize_with_metrics(
        doc_sizes, F.count("*"), F.sum("size")
    )
    quotas = run_with_cleanup(
        spark,
        lambda: _compute_quotas(
            doc_sizes, weight, share * (n_words or 0), max_epochs, block_words
        ),
    )

    def compute_row_offsets() -> DataFrame:
        sort_keys = ["source", F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "row_key"]
        rows = _with_offsets(
            with_position(doc_sizes.withColumn("source", _source_key()), sort_keys),
            ["source"],
            n_rows,
        )
        return rows.withColumnRenamed("position", "row_no").join(
            materialize_for_join(quotas.drop("start", "count")), "source"
        )

    rows = run_with_cleanup(spark, compute_row_offsets)
    n_blocks = quotas.agg(F.sum("count")).first()[0] or 0
    n_shards = max(math.ceil(n_blocks * block_words / shard_words), min_shards)
    blocks = _assign_blocks_to_shards(
        split_quotas(quotas, n_blocks, n_shards, seed), quotas, seed
    )
    sharded = _replicate_per_epoch(rows, max_epochs, block_words).join(
        blocks, ["source", "block"]
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "row_no", "epoch"), "row_no", "epoch"
    )
    position = (F.row_number().over(shuffle_window) - 1).alias("position")
    placements = materialize(
        sharded.select("row_no", "shard", position, "epoch", "n_words")
    )
    return MixPlan(rows.drop("source", "offset"), placements, n_shards)


def _compute_quotas(
    doc_sizes: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target`` word count and the ``start`` and ``count`` of its blocks."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_position(sources, [F.asc_nulls_last("source")]).withColumn(
        "rank", F.col("position")
    )
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = (max_epochs * F.col("source_size")).cast("double")
    targets = weighted.withColumn(
        "target",
        F.least(F.col("weight") * _solve_water_filling(weighted, cap, budget), cap),
    )
    quota = F.floor(F.col("target") + 0.5)
    block_counts = targets.withColumns(
        {"source": _source_key(), "size": F.ceil(quota / block_words)}
    )
    block_ranges = _with_offsets(block_counts, [], sources.count()).withColumnsRenamed(
        {"offset": "start", "size": "count"}
    )
    return block_ranges.select("source", "source_size", "target", "start", "count")


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the words per unit of weight at which the capped sources meet the budget or are all exhausted."""
    level, weight = 0.0, F.col("weight")
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _with_offsets(
    rows: DataFrame, group_cols: list[str], n_positions: int
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each group, ordered by position.

    Sums are computed within fixed-size chunks of rows, then recursively over the chunk totals.
    """
    rows = rows.withColumn("stretch", F.expr(f"position DIV {_STRETCH}"))
    offset = F.sum("size").over(
        Window.partitionBy(*group_cols, "stretch").orderBy("position")
    ) - F.col("size")
    if n_positions <= _STRETCH:
        return rows.withColumn("offset", offset).drop("stretch")
    chunk_totals = rows.groupBy(*group_cols, F.col("stretch").alias("position")).agg(
        F.sum("size").alias("size")
    )
    chunk_offsets = _with_offsets(
        chunk_totals, group_cols, math.ceil(n_positions / _STRETCH)
    )
    chunk_offsets = materialize_for_join(
        chunk_offsets.select(
            *group_cols,
            F.col("position").alias("stretch"),
            F.col("offset").alias("base"),
        )
    )
    return (
        rows.join(chunk_offsets, [*group_cols, "stretch"])
        .withColumn("offset", F.col("base") + offset)
        .drop("stretch", "base")
    )


def _assign_blocks_to_shards(
    allocations: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return ``(source, block, shard)`` rows by applying a per-source affine permutation to each shard's indices."""
    allocations = allocations.join(
        materialize_for_join(quotas.select("source", F.col("count").alias("n_blocks"))),
        "source",
    )
    indices = allocations.withColumn(
        "draw", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    )
    block = F.pmod(
        F.col("draw").cast("decimal(16, 0)") * _PRIME
        + F.xxhash64(F.lit(seed), "source"),
        "n_blocks",
    )
    return indices.select("source", block.cast("bigint").alias("block"), "shard")


def _replicate_per_epoch(
    rows: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Replicate each row once per epoch in which at least half of its words fall within its source's target."""
    epochs = rows.filter("size > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    copies = epochs.withColumn(
        "start", F.col("epoch") * F.col("source_size") + F.col("offset")
    )
    sampled = copies.filter("start + size / 2 <= target").withColumnRenamed(
        "size", "n_words"
    )
    return sampled.select(
        "row_no",
        "epoch",
        "n_words",
        "source",
        F.expr(f"start DIV {block_words}").alias("block"),
    )


def _source_key() -> Column:
    """Encode ``source`` as a null-safe join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _row_key(docs: DataFrame) -> Column:
    """Build a key from the id and a full-row hash, to distinguish different rows with the same id."""
    return F.concat_ws(":", "doc_id", F.hex(row_hash(docs))).alias("row_key")
