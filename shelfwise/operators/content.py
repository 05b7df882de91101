"""Content-based recommendations from each user's anchor (highest-rated) product."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import is_finite_nonzero_vector
from shelfwise.operators.catalog import (
    ATTRIBUTES,
    filter_complete_products,
    of_known_products,
    with_attributes,
)
from shelfwise.operators.indexing import attribute_index
from shelfwise.operators.interactions import filter_signed_in
from shelfwise.operators.joins import join_dimension
from shelfwise.operators.ordering import top_k_per_group
from shelfwise.operators.sequences import product_clicks
from shelfwise.operators.vector_search import SearchLimits, top_by_cosine
from shelfwise.sources.scratch import materialize

# Score bonuses for a candidate that matches the anchor's brand or category.
BRAND_BONUS = 1.0
CATEGORY_BONUS = 0.5

# Placeholder brand and category for cold-start users.
UNKNOWN = "Unknown"

# Three-dimensional vectors are small, and a task can prune nearly all of them without scoring them.
ATTRIBUTE_SEARCH_LIMITS = SearchLimits(
    broadcast_items=524_288, items_per_cell=32_768, rows_per_tile=131_072
)


def top_rated_product() -> Column:
    """Return an aggregate expression for the highest-rated product; unrated ones rank last, ties go to the lower id."""
    sort_key = F.coalesce(-F.col("rating"), F.lit(math.inf))
    return F.min(F.struct(sort_key, "product_id")).getField("product_id")


def user_anchors(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each user's anchor (highest-rated) product as ``(user_id, anchor_id, anchor_<attribute>...)``."""
    return _as_anchors(
        filter_signed_in(interactions)
        .groupBy("user_id")
        .agg(top_rated_product().alias("product_id")),
        catalog,
    )


def _as_anchors(top_rated: DataFrame, catalog: DataFrame) -> DataFrame:
    enriched = with_attributes(
        top_rated.select("user_id", "product_id"),
        catalog,
        "product_name",
        "brand",
        "category",
    )
    return enriched.toDF(
        "user_id", "anchor_id", "anchor_name", "anchor_brand", "anchor_category"
    )


def anchor_products(
    interactions: DataFrame, catalog: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Return anchors for all users with interactions, and a default anchor for the remaining ``visitors``.

    Cold-start users get the smallest reviewed product id, with an unknown brand and category.
    """
    by_user = filter_signed_in(interactions).groupBy("user_id")
    top_rated = materialize(
        by_user.agg(
            top_rated_product().alias("product_id"), F.min("product_id").alias("least")
        )
    )
    anchors = _as_anchors(top_rated, catalog).withColumn("is_cold", F.lit(False))
    all_users = anchors.join(
        filter_signed_in(visitors).select("user_id").distinct(), "user_id", "full"
    )
    min_reviewed_id = top_rated.agg(F.min("least").alias("product_id"))
    default_anchor = (
        catalog.join(min_reviewed_id, "product_id")
        .select(F.struct("product_id", "product_name"))
        .scalar()
    )

    def fill_cold_start(column: str, fallback: Column) -> Column:
        return F.when(F.isnull("is_cold"), fallback).otherwise(F.col(column))

    return all_users.withColumn("default", default_anchor).select(
        "user_id",
        fill_cold_start("anchor_id", F.col("default.product_id")).alias("product_id"),
        fill_cold_start("anchor_name", F.col("default.product_name")).alias(
            "product_name"
        ),
        fill_cold_start("anchor_brand", F.lit(UNKNOWN)).alias("brand"),
        fill_cold_start("anchor_category", F.lit(UNKNOWN)).alias("category"),
        fill_cold_start("is_cold", F.lit(True)).alias("is_cold"),
    )


def same_category_recs(anchors: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Recommend ``k`` other products from each user's anchor category, in ascending id order."""
    return _same_attribute_recs(anchors, catalog, "category", k)


def same_brand_recs(anchors: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Recommend ``k`` other products from each user's anchor brand, in ascending id order."""
    return _same_attribute_recs(anchors, catalog, "brand", k)


def _same_attribute_recs(
    anchors: DataFrame, catalog: DataFrame, attribute: str, k: int
) -> DataFrame:
    """Join each user to one small candidate array, since only a group's first ``k + 1`` products can be recommended."""
    other_attributes = [name for name in ATTRIBUTES if name != attribute]
    candidates = top_k_per_group(
        catalog.filter(F.col(attribute).isNotNull()), [attribute], ["product_id"], k + 1
    )
    candidate_lists = candidates.groupBy(
        F.col(attribute).alias(f"anchor_{attribute}")
    ).agg(
        F.sort_array(F.collect_list(F.struct("product_id", *other_attributes))).alias(
            "shelf"
        )
    )
    other_products = F.slice(
        F.filter("shelf", lambda product: product["product_id"] != F.col("anchor_id")),
        1,
        k,
    )
    recs = join_dimension(anchors, candidate_lists, f"anchor_{attribute}").select(
        "user_id", "anchor_id", F.posexplode(other_products).alias("place", "entry")
    )
    return recs.select(
        "user_id", (F.col("place") + 1).alias("rank"), "anchor_id", "entry.*"
    )


def cosine_similar_products(
    catalog: DataFrame,
    targets: DataFrame | None = None,
    k: int = 5,
    limits: SearchLimits = ATTRIBUTE_SEARCH_LIMITS,
) -> DataFrame:
    """Find the ``k`` nearest products by cosine similarity of (category index, brand index, price).

    Queries the product ids in ``targets``, or all products by default. Incomplete products and zero
    vectors are excluded. The features are not scaled, so price dominates and most similarities are
    close to 1; ranking therefore uses ``cosine`` rather than the rounded ``similarity``.
    """
    indexed = attribute_index(
        materialize(filter_complete_products(catalog).drop("product_name"))
    )
    vector = F.array("cat_idx", "brand_idx", "price").alias("vector")
    items = materialize(
        indexed.select(F.col("product_id").alias("item_id"), vector).filter(
            is_finite_nonzero_vector("vector")
        )
    )
    queries = items.toDF("query_id", "vector")
    if targets is not None:
        queries = queries.join(
            targets.select(F.col("product_id").alias("query_id")).distinct(),
            "query_id",
            "semi",
        )
    neighbors = top_by_cosine(queries, items, k, decimals=14, limits=limits)
    return neighbors.toDF("product_id", "rank", "similar_id", "cosine").withColumn(
        "similarity", F.round("cosine", 4)
    )


def anchor_targets(anchors: DataFrame) -> DataFrame:
    """Return the distinct anchor ids as ``product_id``, so a shared anchor is searched only once."""
    return anchors.select(F.col("anchor_id").alias("product_id")).distinct()


def neighbor_recs(anchors: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Recommend the ``neighbors`` of each user's anchor, given as ``(product_id, rank, similar_id, similarity)``."""
    anchor_neighbors = neighbors.withColumnRenamed(
        "product_id", "anchor_id"
    ).withColumnRenamed("similar_id", "product_id")
    recs = join_dimension(
        anchors.select("user_id", "anchor_id"), anchor_neighbors, "anchor_id"
    )
    return recs.select("user_id", "rank", "anchor_id", "product_id", "similarity")


def hybrid_recs(
    candidates: DataFrame,
    anchors: DataFrame,
    catalog: DataFrame,
    score_col: str = "als_score",
    k: int = 5,
) -> DataFrame:
    """Re-rank scored candidates, adding bonuses for matching the brand and category of the user's anchor."""

    def compute_bonus(attribute: str, amount: float) -> Column:
        return F.when(
            F.col(attribute) == F.col(f"anchor_{attribute}"), amount
        ).otherwise(0.0)

    enriched = with_attributes(
        candidates.select("user_id", "product_id", score_col),
        catalog,
        "brand",
        "category",
    )
    scored = enriched.join(anchors, "user_id").withColumn(
        "hybrid_score",
        F.col(score_col)
        + compute_bonus("brand", BRAND_BONUS)
        + compute_bonus("category", CATEGORY_BONUS),
    )
    ranked = top_k_per_group(
        scored, ["user_id"], [F.desc("hybrid_score"), "product_id"], k
    )
    return ranked.select(
        "user_id", "rank", "anchor_id", "product_id", score_col, "hybrid_score"
    )


def click_candidates(
    events: DataFrame, catalog: DataFrame, n: int = 10, clicks_per_point: int = 4
) -> DataFrame:
    """Return each user's ``n`` most clicked catalog products as candidates. Requires no trained model."""
    click_counts = product_clicks(events).groupBy("user_id", "product_id").count()
    top_clicked = top_k_per_group(
        of_known_products(click_counts, catalog),
        ["user_id"],
        [F.desc("count"), "product_id"],
        n,
    )
    return top_clicked.select(
        "user_id",
        "rank",
        "product_id",
        (F.col("count") / clicks_per_point).alias("base_score"),
    )


def click_based_recs(
    events: DataFrame, anchors: DataFrame, catalog: DataFrame, k: int = 5
) -> DataFrame:
    """Recommend each user's most clicked products, re-ranked with the hybrid bonuses. Requires no trained model."""
    return hybrid_recs(
        click_candidates(events, catalog), anchors, catalog, "base_score", k
    )
