"""Interaction counts by product, category and month.

All counts derive from one pre-aggregated table, so the reviews are scanned once and a hot product
is reduced to one row per month before the catalog join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_label, month_start
from shelfwise.functions.numeric import finite_or_null
from shelfwise.operators.catalog import with_attributes


def aggregate_product_months(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return interaction count, rating count and rating sum per catalog product and month, with category and price."""
    counts = reviews.groupBy(
        "product_id", month_start("interaction_date").alias("review_month")
    ).agg(
        F.count("*").alias("n_interactions"),
        F.count(finite_or_null("rating")).alias("n_ratings"),
        F.sum(finite_or_null("rating")).alias("rating_sum"),
    )
    return with_attributes(counts, catalog, "category", "price")


def aggregate_review_totals(reviews: DataFrame) -> DataFrame:
    """Return the average rating and review count per product id, including unknown ids. Supports streaming input."""
    return reviews.groupBy("product_id").agg(
        F.avg(finite_or_null("rating")).alias("avg_rating"),
        F.count("*").alias("total_reviews"),
    )


def join_catalog_prices(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalog prices to the review totals, dropping products that are not in the catalog."""
    return totals.join(catalog, "product_id").select(
        "product_id", "avg_rating", "price", "total_reviews"
    )


def product_stats(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``avg_rating``, ``price`` and ``total_reviews`` for each reviewed catalog product."""
    return join_catalog_prices(aggregate_review_totals(reviews), catalog)


def product_stats_from_months(product_months: DataFrame) -> DataFrame:
    """Compute the same metrics as ``product_stats`` from the monthly aggregates instead of the reviews."""
    return product_months.groupBy("product_id").agg(
        F.try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("avg_rating"),
        F.max("price").alias("price"),
        F.sum("n_interactions").alias("total_reviews"),
    )


def interaction_count(product_months: DataFrame) -> DataFrame:
    """Return the total interaction count as a single row."""
    return product_months.agg(
        F.coalesce(F.sum("n_interactions"), F.lit(0)).alias("n_interactions")
    )


def category_share(product_months: DataFrame) -> DataFrame:
    """Return the interaction count and share of the total per category. Null counts as its own category."""
    return _compute_shares(product_months, F.col("category"))


def monthly_interactions(product_months: DataFrame) -> DataFrame:
    """Return the interaction count and share of the total per calendar month. Undated rows have a null ``month``."""
    return _compute_shares(product_months, month_label("review_month").alias("month"))


def dashboard_panels(
    total: DataFrame, categories: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Union the total, category and monthly counts into ``(panel, label, n_interactions, share)``."""
    total_share = F.when(F.col("n_interactions") > 0, 1.0)
    return (
        total.select(F.lit("total"), F.lit("all"), "n_interactions", total_share)
        .union(
            categories.select(F.lit("category"), "category", "n_interactions", "share")
        )
        .union(monthly.select(F.lit("month"), "month", "n_interactions", "share"))
        .toDF("panel", "label", "n_interactions", "share")
    )


def _compute_shares(product_months: DataFrame, group_col: Column) -> DataFrame:
    counts = product_months.groupBy(group_col).agg(
        F.sum("n_interactions").alias("n_interactions")
    )
    return counts.withColumn(
        "share", F.col("n_interactions") / interaction_count(counts).scalar()
    )
