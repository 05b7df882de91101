"""Allocate each source's blocks to shards with the distribution of a uniform shuffle, without shuffling them.

All blocks form one population, ordered by source. The first half of the shards samples its blocks
without replacement, giving multivariate hypergeometric counts per source, and the second half gets
the remainder. This recurses down to single shards (Sanders et al., 2018). Only counts are sampled,
each seeded by a hash of its tree node, so rows compute their allocations independently and consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import hash_uniform
from shelfwise.llm.expressions import fields, evaluate_once
from shelfwise.operators.partitioning import repartition_across_cores

# The row count doubles at each tree level, so repartition after this many levels.
_LEVELS_PER_STAGE = 4


def split_quotas(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split each source's quota across shards, returning ``(source, shard, first, count)``.

    A shard receives ``count`` of the source's draws, starting at index ``first``.
    ``quotas`` lists each ``source`` with the ``start`` and ``count`` of its blocks among all ``n_blocks``.
    Per-source counts are preserved exactly, and shard sizes differ by at most one block.
    """
    root_values = {"first": 0, "low": 0, "high": n_shards}
    nodes = quotas.filter("count > 0").withColumns(
        {name: F.lit(value).cast("bigint") for name, value in root_values.items()}
    )
    low, high, start, count, first = map(
        F.col, ("low", "high", "start", "count", "first")
    )
    mid = F.shiftright(low + high, 1)

    def block_offset(shard: Column) -> Column:
        return F.call_function("div", shard * n_blocks, F.lit(n_shards))

    population = block_offset(high) - block_offset(low)
    n_draws = block_offset(mid) - block_offset(low)
    node_seed = F.xxhash64(F.lit(seed), low, high)
    cumulative_draws = F.transform(
        F.array(start, start + count),
        lambda pos: count_draws_before(
            pos, population, n_draws, node_seed, n_blocks.bit_length()
        ),
    )
    left_start = F.col("drawn")[0]
    left_count = F.col("drawn")[1] - F.col("drawn")[0]
    left = fields(start=left_start, count=left_count, first=first, low=low, high=mid)
    right = fields(
        start=start - left_start,
        count=count - left_count,
        first=first + left_count,
        low=mid,
        high=high,
    )
    for level in range((n_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes = repartition_across_cores(nodes, "source", "low")
        nodes = (
            nodes.withColumn("drawn", cumulative_draws)
            .select("source", F.inline(F.array(left, right)))
            .filter("count > 0")
        )
    return nodes.select("source", low.cast("int").alias("shard"), "first", "count")


def count_draws_before(
    position: Column, population: Column, n_draws: Column, seed: Column, depth: int
) -> Column:
    """Count the indices below ``position`` in a sample of ``n_draws`` out of ``population`` indices.

    The range is bisected up to ``depth`` times to reach the position. Each split is seeded by its
    bounds, so the results for all positions are consistent with a single sample.
    """

    def bisect(node: Column, _: Column) -> Column:
        low, high, n_inside, n_before = (
            node[name] for name in ("low", "high", "inside", "before")
        )
        mid = F.shiftright(low + high, 1)

        def select_child(n_left: Column) -> Column:
            left = fields(low=low, high=mid, inside=n_left, before=n_before)
            right = fields(
                low=mid, high=high, inside=n_inside - n_left, before=n_before + n_left
            )
            return F.when(position < mid, left).otherwise(right)

        n_left = hypergeometric(
            high - low, mid - low, n_inside, F.xxhash64(seed, low, high)
        )
        return F.when(
            (low < position) & (position < high), evaluate_once(n_left, select_child)
        ).otherwise(node)

    root = fields(low=F.lit(0), high=population, inside=n_draws, before=F.lit(0))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(depth)),
        root.cast("struct<low long, high long, inside long, before long>"),
        bisect,
        lambda node: node["before"]
        + F.when(position >= node["high"], node["inside"]).otherwise(0),
    )


def hypergeometric(
    population: Column, n_successes: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample from a hypergeometric distribution where ``n_successes`` is about half of ``population``.

    Uses single-pass weighted reservoir sampling over the possible counts. The tails are truncated;
    by Hoeffding's bound, their combined probability is below 1e-13.
    """
    mean = n_draws * (n_successes / population)
    max_deviation = 4 * F.sqrt(F.least(n_draws, population - n_draws))
    min_count = F.greatest(
        F.lit(0), n_draws + n_successes - population, F.floor(mean - max_deviation)
    )
    max_count = F.least(n_draws, n_successes, F.ceil(mean + max_deviation))

    def update_reservoir(state: Column, count: Column) -> Column:
        weight = state["weight"]
        total = state["total"] + state["weight"]
        pmf_ratio = (
            (n_successes - count)
            / (count + 1)
            * (n_draws - count)
            / (population - n_successes - n_draws + count + 1)
        )
        choice = F.when(
            hash_uniform("urn", seed, count) * total < weight, count
        ).otherwise(state["choice"])
        return fields(weight=weight * pmf_ratio, total=total, choice=choice)

    initial_state = F.struct(F.lit(1), F.lit(0), min_count).cast(
        "struct<weight double, total double, choice long>"
    )
    return F.aggregate(
        F.sequence(min_count, max_count),
        initial_state,
        update_reservoir,
        lambda state: state["choice"],
    )
