"""Streaming jobs over reviews. ``catalog`` is static and should be a materialized table.

Running aggregates are kept in Spark's state store, keyed by product, user, or month and category;
each micro-batch contains only the updated rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_start
from shelfwise.functions.numeric import finite_or_null
from shelfwise.operators.activity import join_catalog_prices, aggregate_review_totals
from shelfwise.operators.content import top_rated_product
from shelfwise.operators.interactions import filter_signed_in
from shelfwise.operators.joins import stream_static_join
from shelfwise.operators.ordering import top_k
from shelfwise.operators.segments import FIGURES, purchase_totals, with_recency
from shelfwise.plans.deliveries import add_reviews, interaction_history
from shelfwise.sources.warehouse import BatchId, Warehouse
from shelfwise.streaming.runner import StreamJob


def enrich_interactions_job(
    reviews: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Append deduplicated reviews, enriched with product attributes, to ``interaction_history``.

    Reviews are deduplicated against the target table, so streaming state does not grow with their number.
    """
    history = interaction_history(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        add_reviews(batch_df, catalog, history, batch_id)

    return StreamJob("enrich_interactions", reviews, warehouse, process_batch)


def product_stats_job(
    reviews: DataFrame, catalog: DataFrame, warehouse: Warehouse, k: int = 5
) -> StreamJob:
    """Upsert into ``live_product_stats`` and maintain the ``k`` most reviewed products in ``live_trending``."""
    stats = warehouse.table("live_product_stats")
    trending = warehouse.table("live_trending")

    def process_batch(totals: DataFrame, batch_id: BatchId) -> None:
        updated_stats = stats.upsert(
            join_catalog_prices(totals, catalog), ["product_id"], batch_id
        )
        # Counts only increase, so the new top k must come from the previous top k or the updated products.
        candidates = updated_stats.select("product_id", "total_reviews")
        if trending.exists():
            combined = candidates.unionByName(trending.read().drop("rank"))
            candidates = combined.groupBy("product_id").agg(
                F.max("total_reviews").alias("total_reviews")
            )
        trending.replace(
            top_k(candidates, [F.desc("total_reviews"), "product_id"], k), batch_id
        )

    return StreamJob(
        "product_stats", aggregate_review_totals(reviews), warehouse, process_batch
    )


def live_product_stats(warehouse: Warehouse) -> DataFrame:
    """Return the current product statistics, with a ``trending_rank`` for the most reviewed products."""
    stats = warehouse.read("live_product_stats")
    ranks = warehouse.read("live_trending").select(
        "product_id", F.col("rank").alias("trending_rank")
    )
    return stats.join(ranks, "product_id", "left")


def dashboard_counts_job(
    reviews: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Upsert monthly category counts into ``live_dashboard_counts``. Late reviews update their event-time month."""
    table = warehouse.table("live_dashboard_counts")
    keys = ["review_month", "category"]
    interactions = stream_static_join(
        reviews, catalog.select("product_id", "category"), "product_id"
    )
    by_month = interactions.withColumn(
        "review_month", month_start("interaction_date")
    ).groupBy(keys)
    counts = by_month.agg(F.count("*").alias("n_interactions"))
    return StreamJob(
        "dashboard_counts",
        counts,
        warehouse,
        lambda df, batch_id: table.upsert(df, keys, batch_id),
    )


def user_profiles_job(
    reviews: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Upsert each user's last activity date, frequency, spend and top-rated product into ``live_user_profiles``."""
    table = warehouse.table("live_user_profiles")
    keys = ["user_id"]
    interactions = stream_static_join(
        filter_signed_in(reviews), catalog.select("product_id", "price"), "product_id"
    )
    by_user = interactions.withColumn("rating", finite_or_null("rating")).groupBy(
        "user_id"
    )
    totals = by_user.agg(*purchase_totals(), top_rated_product().alias("anchor_id"))
    return StreamJob(
        "user_profiles",
        totals,
        warehouse,
        lambda df, batch_id: table.upsert(df, keys, batch_id),
    )


def live_user_profiles(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the current profiles. Recency is computed at read time, as it changes daily even for inactive users."""
    return with_recency(warehouse.read("live_user_profiles"), as_of).select(
        "user_id", *FIGURES, "anchor_id"
    )
