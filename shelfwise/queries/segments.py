"""Customer segmentation reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import popularity, segments
from shelfwise.plans.train import rescore_segments, train_segments
from shelfwise.queries.views import AS_OF, VIEWS_SQL, ShopViews
from shelfwise.sources.scratch import materialize, create_small_df
from shelfwise.sources.warehouse import Warehouse

MID_YEAR = date(2025, 6, 30)


def rfm(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each user."""
    return segments.rfm(ShopViews(spark, data_dir).interactions, as_of)


RFM_SQL = f"{VIEWS_SQL} SELECT * FROM rfm"


def standardize_rfm(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return RFM z-scores for users with no missing RFM features."""
    rfm_df = materialize(rfm(spark, data_dir, as_of))
    return segments.standardize_rfm(rfm_df).select("user_id", *segments.Z_SCORES)


_Z_SCORES_SQL = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0) AS {name}_z"
    for name in segments.FIGURES
)
_POINTS_SQL = f"""{VIEWS_SQL}, points AS (
    SELECT user_id, frequency, {_Z_SCORES_SQL} FROM rfm WHERE recency IS NOT NULL AND monetary IS NOT NULL
)"""

STANDARDIZE_RFM_SQL = f"{_POINTS_SQL} SELECT * EXCLUDE (frequency) FROM points"


def silhouette(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the silhouette score of fixed frequency tiers as a baseline for the learned segments."""
    scaled_df = segments.standardize_rfm(materialize(rfm(spark, data_dir, as_of)))
    score = segments.score_clustering(segments.frequency_tiers(scaled_df))
    row = (score.n_users, score.n_clusters, score.silhouette)
    return create_small_df(
        spark, [row], "n_users bigint, n_clusters int, silhouette double"
    )


SILHOUETTE_SQL = f"""{_POINTS_SQL}, tiered AS (
    SELECT *, CASE WHEN frequency < 8 THEN 0 WHEN frequency < 25 THEN 1 ELSE 2 END AS tier FROM points
), to_tier AS (
    SELECT p.user_id, p.tier = q.tier AS is_own,
           avg((p.recency_z - q.recency_z) ^ 2 + (p.frequency_z - q.frequency_z) ^ 2
               + (p.monetary_z - q.monetary_z) ^ 2) AS distance
    FROM tiered p JOIN tiered q ON p.user_id != q.user_id GROUP BY p.user_id, p.tier, q.tier
), sides AS (
    SELECT min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b FROM to_tier GROUP BY user_id
)
SELECT count(*) AS n_users, count(DISTINCT tier)::INTEGER AS n_clusters,
       CASE WHEN count(DISTINCT tier) > 1
            THEN (SELECT avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FROM sides) END AS silhouette
FROM tiered"""


def customer_segmentation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each user's RFM features, cluster and segment label, and save the profiles and the model."""
    return train_segments(
        ShopViews(spark, data_dir).interactions,
        Warehouse.scratch(spark, "segments"),
        as_of,
    )


def segment_labels(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Label each cluster based on its mean spend."""
    rfm_df = materialize(rfm(spark, data_dir, as_of))
    return segments.segment_labels(segments.fit_segments(rfm_df).assign(rfm_df))


def user_profiles(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Build a profile with segment and RFM features for each user who has sent the assistant a prompt."""
    rfm_df = materialize(rfm(spark, data_dir, as_of))
    return segments.user_profiles(
        segments.fit_segments(rfm_df).assign(rfm_df), ShopViews(spark, data_dir).prompts
    )


def rfm_clusters(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the size, mean RFM features and dispersion of each of the three k-means user clusters."""
    rfm_df = materialize(segments.complete_figures(rfm(spark, data_dir, as_of)))
    model = segments.fit_segments(rfm_df)
    return segments.describe_clusters(model.scaling.apply(model.assign(rfm_df))).drop(
        "centre"
    )


def segment_count_sweep(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cost and silhouette score for k = 2 to 6 to evaluate the choice of three segments."""
    return segments.segment_count_sweep(materialize(rfm(spark, data_dir, as_of)))


def segment_rescoring(
    spark: SparkSession, data_dir: str, trained_on: date = MID_YEAR, as_of: date = AS_OF
) -> DataFrame:
    """Report segment migration: train and save a model at ``trained_on``, then rescore users at ``as_of``."""
    interactions = ShopViews(spark, data_dir).interactions
    warehouse = Warehouse.scratch(spark, "segments")
    train_segments(
        interactions.filter(F.col("interaction_date") <= F.lit(trained_on)),
        warehouse,
        trained_on,
    )
    return rescore_segments(interactions, warehouse, as_of)


def segment_top_products(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the five most reviewed products in each stored segment."""
    shop = ShopViews(spark, data_dir)
    profiles = train_segments(
        shop.interactions, Warehouse.scratch(spark, "segments"), as_of
    )
    return popularity.segment_top_products(shop.reviews, shop.catalog, profiles)
