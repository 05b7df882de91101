"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Unrelated documents all have a pairwise distance close to 1, so the triangle inequality cannot
prune them. First-level pivots therefore come from prefix filtering instead of random sampling: two
matching sets always share one of their rarest shingles. Each such shingle assigns its sets to the region
of one of them, the pivot. ``metric_join`` then finds all matching pairs within each region.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.metric_join import join_regions
from shelfwise.llm.steps import (
    ROW_KEY,
    hint_shuffle_hash,
    select_keyed_texts,
    run_with_cleanup,
    row_hash,
    filter_by_row_keys,
    with_group_aggregates,
)
from shelfwise.llm.tasks import shingles
from shelfwise.sources.scratch import materialize


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, capacity: int = 2**20
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs (doc_id, text)``.

    Each document becomes a set of ``width``-word shingles, ASCII-lowercased and hashed to 64 bits;
    a shorter document yields a single shingle. Two rows match if their Jaccard similarity is at least
    ``threshold``, compared using integer arithmetic. ``component_id`` is the lowest id in the connected
    component, and ``n_links`` counts direct matches, including identical texts and duplicate rows.

    Rows with a null id, null text or no words never match and form singleton components.
    ``capacity`` is the number of shingles a task compares at a time; it only affects performance.
    """
    clusters = _compute_clusters(docs, width, threshold, capacity)
    return clusters.select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, capacity: int = 2**20
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each cluster defined by ``cluster_near_duplicates``.

    Ties on id are broken by a content hash, so the result is deterministic across runs.
    """
    matched = _compute_clusters(docs, width, threshold, capacity).filter("n_links > 0")
    key_counts = matched.groupBy(
        *ROW_KEY, (F.struct(*ROW_KEY) == F.col("leader")).alias("leads")
    ).count()
    unique_docs = filter_by_row_keys(
        docs, key_counts.filter("NOT leads OR count > 1"), "left_anti"
    )
    duplicate_leaders = key_counts.filter("leads AND count > 1")
    if duplicate_leaders.isEmpty():
        return unique_docs
    duplicate_groups = filter_by_row_keys(docs, duplicate_leaders, "left_semi").groupBy(
        "doc_id", F.xxhash64("text")
    )
    return unique_docs.union(
        duplicate_groups.agg(
            F.min_by(F.struct("*"), row_hash(docs)).alias("row")
        ).select("row.*")
    )


def _compute_clusters(
    docs: DataFrame, width: int, threshold: float, capacity: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = select_keyed_texts(docs)
    threshold_ratio = Fraction(threshold).limit_denominator()

    def build_clusters() -> DataFrame:
        summarize = partial(
            shingles.with_summaries, width=width, threshold=threshold_ratio
        )
        summaries = materialize(
            texts.mapInArrow(
                summarize, f"doc_id long, text_key long, {shingles.SUMMARY_SCHEMA}"
            )
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        sets = materialize(_deduplicate_sets(summaries.filter(is_eligible)))
        links = materialize(
            join_regions(
                _build_region_members(texts, sets, width), threshold_ratio, capacity
            )
        )
        clustered = summaries.filter(is_eligible).join(
            hint_shuffle_hash(_cluster_sets(sets, links)), "set_key"
        )
        singletons = summaries.filter(~is_eligible).withColumns(
            {"leader": F.struct(*ROW_KEY), "n_links": F.lit(0)}
        )
        return clustered.unionByName(singletons).select(
            *ROW_KEY, "n_shingles", "leader", "n_links"
        )

    return run_with_cleanup(docs.sparkSession, build_clusters)


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Deduplicate identical shingle sets, giving each a ``set_id``, a copy count and its lowest row key."""
    set_attributes = (
        F.first(name).alias(name) for name in ("n_shingles", "sample", "must_share")
    )
    min_row_key = F.min(F.struct(*ROW_KEY)).alias("first")
    n_copies = F.count("*").alias("copies")
    sets = summaries.groupBy("set_key").agg(min_row_key, n_copies, *set_attributes)
    return sets.select(
        F.monotonically_increasing_id().alias("set_id"), "*", "first.*"
    ).drop("first")


def _assign_regions(sets: DataFrame) -> DataFrame:
    """Return ``(set_id, regions)`` for the candidate sets that pass prefix filtering.

    Samples that share ``must_share`` shingles still share one after each drops its ``must_share - 1``
    most frequent shingles. Most sets have no shared shingles left and are pruned.
    """
    postings = sets.select("set_id", "must_share", F.explode("sample").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared = postings.join(
        hint_shuffle_hash(materialize(frequencies)), "shingle"
    ).groupBy("set_id", "must_share")
    shared = shared.agg(
        F.collect_list(F.struct("frequency", "shingle")).alias("shared")
    )
    prefix_length = F.size("shared") - F.col("must_share").cast("int") + 1
    prefix = F.slice(
        F.sort_array("shared")["shingle"], 1, F.greatest(prefix_length, F.lit(0))
    )
    prefix_postings = materialize(
        shared.select("set_id", F.explode(prefix).alias("shingle"))
    )
    pivots = with_group_aggregates(
        prefix_postings,
        ["shingle"],
        F.min("set_id").alias("pivot"),
        F.count("*").alias("n_voters"),
    )
    return (
        pivots.filter("n_voters > 1")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_set("pivot")).alias("regions"))
    )


def _build_region_members(texts: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Emit one row per set and region, tagged with earlier regions so pairs match only in their first shared one."""
    candidates = materialize(
        sets.select("set_id", "copies", "n_shingles", *ROW_KEY).join(
            _assign_regions(sets), "set_id"
        )
    )
    candidate_docs = texts.join(hint_shuffle_hash(candidates), ROW_KEY).dropDuplicates(
        ["set_id"]
    )
    candidate_docs = candidate_docs.select(
        "set_id", "copies", "n_shingles", "regions", "text"
    ).mapInArrow(
        partial(shingles.with_sets, width=width),
        "set_id long, copies long, n_shingles long, regions array<long>, shingles binary",
    )
    members = materialize(candidate_docs).select(
        "*", F.posexplode("regions").alias("n_earlier", "region")
    )
    return members.withColumn("marks", F.slice("regions", 1, F.col("n_earlier"))).drop(
        "regions", "n_earlier"
    )


def _cluster_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(set_key, leader, n_links)``, where ``leader`` is the lowest row key in the set's component."""
    roots = connected_components(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    sets = sets.join(degrees.join(roots, "set_id", "left"), "set_id", "left")
    sets = materialize(sets.withColumn("root", F.coalesce("root", "set_id")))
    clustered = with_group_aggregates(
        sets, ["root"], F.min(F.struct(*ROW_KEY)).alias("leader")
    )
    return clustered.select(
        "set_key",
        "leader",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
