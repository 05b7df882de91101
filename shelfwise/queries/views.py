"""Derived tables shared by most reports, defined both as DataFrames and in SQL."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.activity import product_stats
from shelfwise.operators.catalog import of_known_products, product_catalog
from shelfwise.operators.content import user_anchors
from shelfwise.operators.interactions import (
    enrich_interactions,
    filter_rated,
    user_interactions,
)
from shelfwise.plans.load import CleanData, RawInputs
from shelfwise.sources.scratch import materialize
from shelfwise.sources.shop import Shop

# Default reference date for recency calculations in reports.
AS_OF = date(2025, 12, 31)


class ShopViews(Shop):
    """A shop's raw tables and the lazy views derived from them."""

    @classmethod
    def with_stored_catalog(cls, spark: SparkSession, folder: str) -> ShopViews:
        """Create views with a materialized catalog, for reports that join it repeatedly."""
        shop = cls(spark, folder)
        shop.catalog = materialize(shop.catalog)
        return shop

    @cached_property
    def catalog(self) -> DataFrame:
        """The deduplicated catalog, with one row per product."""
        return product_catalog(self.products)

    @cached_property
    def known_reviews(self) -> DataFrame:
        """Raw reviews filtered to products in the catalog."""
        return of_known_products(self.reviews, self.catalog)

    @cached_property
    def interactions(self) -> DataFrame:
        """Reviews of catalog products, enriched with product attributes."""
        return enrich_interactions(self.reviews, self.catalog)

    @cached_property
    def user_interactions(self) -> DataFrame:
        """Reviews of catalog products with a non-null user ID, without product attributes."""
        return user_interactions(self.reviews, self.catalog)

    @cached_property
    def model_interactions(self) -> DataFrame:
        """User interactions for the rating model, validated on first access without shuffling them."""
        return user_interactions(self.reviews, self.catalog, ids_first=True)

    @cached_property
    def ratings(self) -> DataFrame:
        """User interactions with a finite rating."""
        return filter_rated(self.model_interactions).select(
            "review_id", "user_id", "product_id", "rating"
        )

    @cached_property
    def anchors(self) -> DataFrame:
        """Each user's highest-rated product."""
        return user_anchors(self.user_interactions, self.catalog)

    @cached_property
    def product_stats(self) -> DataFrame:
        """Mean rating, price and review count of each reviewed product."""
        return product_stats(self.reviews, self.catalog)

    def clean_data(self) -> CleanData:
        """Compute the input tables for the training and recommendation jobs."""
        return CleanData.derived_from(
            RawInputs(self.products, self.reviews, self.events_if_any)
        )


VIEWS_SQL = f"""
WITH catalog AS (
    SELECT * FROM (SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM products)
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name NULLS FIRST, category NULLS FIRST, brand NULLS FIRST, price NULLS FIRST) = 1
), interactions AS (
    SELECT * REPLACE (CASE WHEN isfinite(rating) THEN rating END AS rating)
    FROM reviews JOIN catalog USING (product_id)
), user_interactions AS (
    SELECT * FROM interactions WHERE user_id IS NOT NULL
), ratings AS (
    SELECT * FROM user_interactions WHERE rating IS NOT NULL
), anchors AS (
    SELECT user_id, product_id AS anchor_id, product_name AS anchor_name, brand AS anchor_brand,
           category AS anchor_category
    FROM user_interactions
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC NULLS LAST, product_id) = 1
), product_stats AS (
    SELECT product_id, avg(rating) AS avg_rating, max(price) AS price, count(*) AS total_reviews
    FROM interactions GROUP BY product_id
), rfm AS (
    SELECT user_id, (DATE '{AS_OF}' - max(interaction_date))::DOUBLE AS recency,
           count(*)::DOUBLE AS frequency, sum(price) AS monetary
    FROM user_interactions GROUP BY user_id
)"""
