"""Reports on the catalog and product popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog, popularity
from shelfwise.operators.catalog_history import catalog_history, join_version_as_of
from shelfwise.queries.views import VIEWS_SQL, ShopViews
from shelfwise.sources.warehouse import Warehouse


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product export deduplicated to one row per product."""
    return ShopViews(spark, data_dir).catalog


PRODUCT_CATALOG_SQL = (
    f"{VIEWS_SQL} SELECT product_id, product_name, category, brand, price FROM catalog"
)


def complete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog products with a non-null category, brand and price."""
    return catalog.filter_complete_products(ShopViews(spark, data_dir).catalog)


COMPLETE_PRODUCTS_SQL = f"""{PRODUCT_CATALOG_SQL}
WHERE category IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL"""


def cheapest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lowest-priced products."""
    return popularity.cheapest_products(ShopViews(spark, data_dir).catalog)


CHEAPEST_PRODUCTS_SQL = f"""{VIEWS_SQL}
SELECT row_number() OVER (ORDER BY price NULLS LAST, product_id)::INTEGER AS rank,
       product_id, product_name, category, brand, price
FROM catalog QUALIFY rank <= 3"""


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed products of all time."""
    shop = ShopViews(spark, data_dir)
    return popularity.trending_products(shop.reviews, shop.catalog)


TRENDING_PRODUCTS_SQL = f"""{VIEWS_SQL}
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INTEGER AS rank,
       product_id, product_name, category, brand, price, count(*) AS n_reviews
FROM interactions GROUP BY product_id, product_name, category, brand, price QUALIFY rank <= 5"""


def monthly_category_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed products per category and month."""
    shop = ShopViews(spark, data_dir)
    return popularity.monthly_category_trending(shop.reviews, shop.catalog)


MONTHLY_CATEGORY_TRENDING_SQL = f"""{VIEWS_SQL}, counts AS (
    SELECT date_trunc('month', interaction_date)::DATE AS review_month, category, product_id, count(*) AS n_reviews
    FROM interactions WHERE interaction_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT review_month, category,
       row_number() OVER (PARTITION BY review_month, category ORDER BY n_reviews DESC, product_id)::INTEGER AS rank,
       product_id, n_reviews, n_reviews / sum(n_reviews) OVER (PARTITION BY review_month, category) AS share
FROM counts QUALIFY rank <= 5"""


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating, price and review count of each reviewed product."""
    return ShopViews(spark, data_dir).product_stats


PRODUCT_STATS_SQL = f"{VIEWS_SQL} SELECT * FROM product_stats"


def catalog_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog history and join each review to the category, brand and price as of its date."""
    shop = ShopViews(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "catalog_history")
    history = warehouse.publish(
        "catalog_history", catalog_history(shop.catalog, shop.product_updates)
    )
    as_of_date = F.coalesce(
        "interaction_date", F.col("received_at").cast("date")
    ).alias("as_of_date")
    reviews = shop.reviews.dropna(subset=["product_id"]).select(
        "review_id", "user_id", "product_id", as_of_date
    )
    return join_version_as_of(reviews, history, "as_of_date").drop("product_name")


CATALOG_POINT_IN_TIME_SQL = f"""{VIEWS_SQL}, dated AS (
    SELECT row_number() OVER () AS row_no, review_id, user_id, product_id,
           coalesce(interaction_date, received_at::DATE) AS as_of_date
    FROM reviews WHERE product_id IS NOT NULL
)
SELECT review_id, user_id, r.product_id, as_of_date,
       CASE WHEN withdrawn THEN 'withdrawn' WHEN update_id IS NOT NULL THEN 'updated'
            WHEN c.product_id IS NOT NULL THEN 'original' ELSE 'unknown' END AS status,
       update_id,
       CASE status WHEN 'updated' THEN u.category WHEN 'original' THEN c.category END AS category,
       CASE status WHEN 'updated' THEN u.brand WHEN 'original' THEN c.brand END AS brand,
       CASE status WHEN 'updated' THEN if(isfinite(u.price), u.price, NULL) WHEN 'original' THEN c.price END AS price
FROM dated r
LEFT JOIN catalog c ON c.product_id = r.product_id
LEFT JOIN product_updates u ON u.product_id = r.product_id AND changed_at::DATE <= as_of_date
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY changed_at DESC, update_id DESC) = 1"""
