"""Per-product conversion funnel from view to cart to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import join_dimension
from shelfwise.operators.sequences import CLICK_ORDER
from shelfwise.operators.visits import first_arrivals, assign_click_slots

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the users who viewed, then carted, then purchased each viewed product, with both conversion rates.

    Events are deduplicated, keeping the first received. A user converts if a cart event falls between
    their first view and last purchase, so aggregations suffice and no per-user sort is needed.
    """
    steps = assign_click_slots(first_arrivals(events)).select(
        *_USER_PRODUCT_KEY, "event_type", F.struct(*CLICK_ORDER).alias("at")
    )
    event_type = F.col("event_type")
    event_order = F.col("at")
    first_view = F.min(F.when(event_type == "view", event_order))
    last_purchase = F.max(F.when(event_type == "purchase", event_order))
    bounds = (
        steps.filter(event_type.isin("view", "purchase"))
        .groupBy(_USER_PRODUCT_KEY)
        .agg(first_view.alias("view"), last_purchase.alias("sale"))
    )
    viewers = bounds.filter(F.col("view").isNotNull())
    cart_events = join_dimension(
        steps.filter(event_type == "cart"), viewers, _USER_PRODUCT_KEY
    ).filter(event_order > F.col("view"))
    cart_users = cart_events.groupBy(_USER_PRODUCT_KEY).agg(
        (F.count_if(event_order < F.col("sale")) > 0).alias("bought")
    )
    counts = viewers.join(cart_users, _USER_PRODUCT_KEY, "left").groupBy("product_id")
    counts = counts.agg(F.count("*"), F.count("bought"), F.count_if("bought"))
    return counts.toDF("product_id", "n_viewed", "n_carted", "n_purchased").withColumns(
        {
            "cart_rate": F.col("n_carted") / F.col("n_viewed"),
            "purchase_rate": F.try_divide("n_purchased", "n_carted"),
        }
    )
