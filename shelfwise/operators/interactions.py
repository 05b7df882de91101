"""Preparation of interactions (reviews of catalog products) as model input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import SEED, hash_uniform
from shelfwise.functions.numeric import finite_or_null
from shelfwise.operators.catalog import (
    of_known_products,
    with_attributes,
    without_unknown_products,
)
from shelfwise.sources.schemas import REVIEWS


def enrich_interactions(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the reviews of catalog products, enriched with product attributes. Duplicates are preserved."""
    return with_attributes(
        reviews.select(*REVIEWS.columns).withColumn("rating", finite_or_null("rating")),
        catalog,
    )


def user_interactions(
    reviews: DataFrame, catalog: DataFrame, ids_first: bool = False
) -> DataFrame:
    """Return the reviews that have a user and a catalog product, with or without a rating.

    With ``ids_first``, product ids are validated eagerly, which avoids a shuffle in each downstream query.
    """
    filter_known = without_unknown_products if ids_first else of_known_products
    return filter_known(filter_signed_in(reviews), catalog).withColumn(
        "rating", finite_or_null("rating")
    )


def filter_signed_in(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id``, which excludes guests and closed accounts."""
    return rows.filter(F.col("user_id").isNotNull())


def filter_rated(interactions: DataFrame) -> DataFrame:
    """Return the interactions with a user and a finite rating, as required to train a rating model."""
    return filter_signed_in(interactions).filter(finite_or_null("rating").isNotNull())


def distinct_users(interactions: DataFrame) -> DataFrame:
    """Return the users with at least one interaction, who are eligible for personalised recommendations."""
    return filter_signed_in(interactions).select("user_id").distinct()


def backfill_dates(
    interactions: DataFrame, as_of: date, lookback_days: int = 365, seed: int = SEED
) -> DataFrame:
    """Impute missing dates within the ``lookback_days`` days up to ``as_of``, using a hash of user and product.

    The original date is kept in ``given_date`` and ``backfilled`` flags the imputed dates, so
    they are not mistaken for observed ones.
    """
    days_back = F.floor(
        hash_uniform("backfill", "user_id", "product_id", seed=seed) * lookback_days
    ).cast("int")
    return interactions.withColumnRenamed("interaction_date", "given_date").select(
        "*",
        F.coalesce("given_date", F.date_sub(F.lit(as_of), days_back)).alias(
            "interaction_date"
        ),
        F.isnull("given_date").alias("backfilled"),
    )


def train_test_split(
    ratings: DataFrame,
    train_fraction: float = 0.8,
    seed: int = SEED,
    purpose: str = "holdout",
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``), assigned by hashing each user-product pair.

    Duplicates of a pair go to the same split to prevent data leakage. Pass a different
    ``purpose`` to subdivide an existing split.
    """
    is_train = (
        hash_uniform(purpose, "user_id", "product_id", seed=seed) < train_fraction
    )
    return ratings.withColumn("split", F.when(is_train, "train").otherwise("test"))
