"""Reports on interactions and per-user interaction histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import funnel, interactions, popularity, sequences, visits
from shelfwise.queries.views import AS_OF, VIEWS_SQL, ShopViews


def enrich_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of catalog products, enriched with product attributes."""
    return ShopViews(spark, data_dir).interactions


ENRICH_INTERACTIONS_SQL = f"""{VIEWS_SQL}
SELECT review_id, user_id, product_id, rating, interaction_date, product_name, category, brand, price
FROM interactions"""


def backfill_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Impute and flag missing interaction dates, using deterministic dates in the year up to ``as_of``."""
    reviews = ShopViews(spark, data_dir).known_reviews
    return interactions.backfill_dates(
        reviews.select("review_id", "user_id", "product_id", "interaction_date"), as_of
    )


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users with at least one interaction."""
    return interactions.distinct_users(ShopViews(spark, data_dir).user_interactions)


DISTINCT_USERS_SQL = f"{VIEWS_SQL} SELECT DISTINCT user_id FROM user_interactions"


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by interaction count."""
    return popularity.top_users(ShopViews(spark, data_dir).user_interactions)


TOP_USERS_SQL = f"""{VIEWS_SQL}
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS rank, user_id, count(*) AS n_interactions
FROM user_interactions GROUP BY user_id QUALIFY rank <= 100"""


def click_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's clicked products in chronological order."""
    return sequences.click_sequences(ShopViews(spark, data_dir).events)


CLICK_SEQUENCES_SQL = """
SELECT user_id, count(*) AS n_clicks,
       string_agg(product_id::VARCHAR, ',' ORDER BY ts NULLS LAST, event_id, product_id) AS click_sequence
FROM shop_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id"""


def review_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reviewed products in chronological order."""
    return sequences.review_sequences(ShopViews(spark, data_dir).user_interactions)


REVIEW_SEQUENCES_SQL = f"""{VIEWS_SQL}
SELECT user_id, count(*) AS n_reviews,
       string_agg(product_id::VARCHAR, ',' ORDER BY interaction_date NULLS LAST, review_id) AS review_sequence
FROM user_interactions GROUP BY user_id"""


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products in each user's full history."""
    return sequences.user_baskets(ShopViews(spark, data_dir).user_interactions)


USER_BASKETS_SQL = f"""{VIEWS_SQL}
SELECT user_id, count(*) AS n_products, string_agg(product_id::VARCHAR, ',' ORDER BY product_id) AS basket
FROM (SELECT DISTINCT user_id, product_id FROM user_interactions) GROUP BY user_id"""


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks, starting a new session after more than 30 minutes of inactivity."""
    return visits.click_sessions(ShopViews(spark, data_dir).events)


CLICK_SESSIONS_SQL = """
WITH first_arrivals AS (
    SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), marked AS (
    SELECT *,
           coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) + INTERVAL 30 MINUTE, true) AS opens
    FROM first_arrivals WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS visit FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_clicks,
       string_agg(product_id::VARCHAR, ',' ORDER BY ts, event_id) AS click_sequence
FROM numbered GROUP BY user_id, visit"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users reaching each funnel stage (view, cart, purchase) for every viewed product."""
    return funnel.purchase_funnel(ShopViews(spark, data_dir).events)


PURCHASE_FUNNEL_SQL = """
WITH first_arrivals AS (
    SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), paths AS (
    SELECT product_id, string_agg(event_type, ' ' ORDER BY ts, event_id) AS path FROM first_arrivals
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL
      AND event_type IN ('view', 'cart', 'purchase')
    GROUP BY user_id, product_id
)
SELECT product_id, count(*) AS n_viewed, count(*) FILTER (path LIKE '%view%cart%') AS n_carted,
       count(*) FILTER (path LIKE '%view%cart%purchase%') AS n_purchased,
       n_carted / n_viewed AS cart_rate, n_purchased / nullif(n_carted, 0) AS purchase_rate
FROM paths WHERE path LIKE '%view%' GROUP BY product_id"""
