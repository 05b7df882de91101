"""Reports on model inputs: indexes, the rating matrix and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import indexing, interactions
from shelfwise.queries.views import VIEWS_SQL, ShopViews
from shelfwise.session import run_concurrently
from shelfwise.sources.warehouse import Warehouse

_INDEXES_SQL = f"""{VIEWS_SQL}, user_index AS (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id::VARCHAR) - 1 AS user_idx,
           count(*) AS n_interactions
    FROM user_interactions GROUP BY user_id
), product_index AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, product_id::VARCHAR) - 1 AS product_idx, product_id
    FROM user_interactions GROUP BY product_id
)"""


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mapping from user ids to dense indexes, most active user first."""
    user_index = indexing.user_index(ShopViews(spark, data_dir).user_interactions)
    return Warehouse.scratch(spark, "user_index").publish("user_index", user_index)


FREQUENCY_INDEX_SQL = f"{_INDEXES_SQL} SELECT * FROM user_index"


def item_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table from dense product indexes to product ids."""
    shop = ShopViews(spark, data_dir)
    return indexing.item_index_map(shop.reviews, shop.catalog)


ITEM_INDEX_MAP_SQL = f"{_INDEXES_SQL} SELECT * FROM product_index"


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings as entries of the sparse user-by-product matrix."""
    shop = ShopViews(spark, data_dir)
    interactions_df = shop.user_interactions
    users, products = run_concurrently(
        spark,
        lambda: indexing.user_index(interactions_df),
        lambda: indexing.item_index_map(shop.reviews, shop.catalog),
    )
    return indexing.rating_matrix(interactions_df, users, products)


RATING_MATRIX_SQL = f"""{_INDEXES_SQL}
SELECT user_idx, product_idx, rating
FROM ratings JOIN user_index USING (user_id) JOIN product_index USING (product_id)"""


def attribute_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each product's category and brand as frequency-ordered indexes, reserving one for unseen values."""
    return indexing.attribute_index(ShopViews(spark, data_dir).catalog).select(
        "product_id", "cat_idx", "brand_idx"
    )


ATTRIBUTE_INDEX_SQL = f"""{VIEWS_SQL}, complete AS (
    SELECT * FROM catalog WHERE category IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL
), categories AS (
    SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS idx FROM complete GROUP BY category
), brands AS (
    SELECT brand, row_number() OVER (ORDER BY count(*) DESC, brand) - 1 AS idx FROM complete GROUP BY brand
)
SELECT product_id, coalesce(categories.idx, (SELECT count(*) FROM categories)) AS cat_idx,
       coalesce(brands.idx, (SELECT count(*) FROM brands)) AS brand_idx
FROM catalog LEFT JOIN categories USING (category) LEFT JOIN brands USING (brand)"""


def item_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each product's ratings."""
    shop = ShopViews(spark, data_dir)
    return indexing.item_norms(interactions.filter_rated(shop.reviews)).join(
        shop.catalog.select("product_id"), "product_id"
    )


ITEM_NORMS_SQL = f"""{VIEWS_SQL}
SELECT product_id, count(*) AS n_ratings, sqrt(sum(rating * rating)) AS norm FROM ratings GROUP BY product_id"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings deterministically into about 80% training and 20% test data."""
    return interactions.train_test_split(ShopViews(spark, data_dir).ratings)
