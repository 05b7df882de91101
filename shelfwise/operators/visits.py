"""Sessionization: group each user's clicks into sessions separated by an inactivity gap.

Time is bucketed into slots the length of the session gap, so all of a user's clicks in one slot
belong to the same session. Sessions are then computed over slots. Even a crawler has at most 48
slots a day, so no single task has to sort all of a user's clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.checks import require_non_null_id
from shelfwise.functions.dates import time_bucket
from shelfwise.functions.text import join_with_commas
from shelfwise.operators.ordering import concat_in_order
from shelfwise.operators.sequences import product_clicks

SESSION_GAP_SECONDS = 30 * 60
SLOTS_PER_DAY = 24 * 3600 // SESSION_GAP_SECONDS


def first_arrivals(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``, keeping the row with the earliest ``received_at``."""
    other_columns = [
        column for column in events.columns if column not in ("event_id", "received_at")
    ]
    by_id = events.groupBy(require_non_null_id("event_id").alias("event_id"))
    earliest = by_id.agg(F.min(F.struct("received_at", *other_columns)).alias("row"))
    return earliest.select("event_id", "row.*").select(events.columns)


def get_time_slot(column: str) -> Column:
    """Return the time slot index for a timestamp column."""
    return time_bucket(column, SESSION_GAP_SECONDS)


def assign_click_slots(events: DataFrame) -> DataFrame:
    """Filter events to product clicks with a timestamp and add their time ``slot``."""
    return (
        product_clicks(events)
        .filter(F.col("ts").isNotNull())
        .withColumn("slot", get_time_slot("ts"))
    )


def aggregate_click_spans(clicks: DataFrame) -> DataFrame:
    """Return the first and last click time per user and slot as ``(user_id, first_ts, last_ts)``."""
    by_slot = clicks.groupBy("user_id", "slot")
    return by_slot.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).drop("slot")


def with_session_start(spans: DataFrame) -> DataFrame:
    """Add ``session_start``, the start time of the session each span belongs to. Spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("first_ts") <= previous_end + F.expr(
        f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    )
    with_boundaries = spans.withColumn(
        "_opening", F.when(is_same_session, None).otherwise(F.col("first_ts"))
    )
    return with_boundaries.withColumn(
        "session_start", F.max("_opening").over(user_window)
    ).drop("_opening")


def aggregate_sessions(spans: DataFrame, clicks: DataFrame) -> DataFrame:
    """Merge spans into sessions by ``session_start`` and add each session's click count and click sequence."""
    session_bounds = spans.groupBy("user_id", "session_start").agg(
        F.max("last_ts").alias("session_end")
    )
    slots = F.sequence(get_time_slot("session_start"), get_time_slot("session_end"))
    ordered_products = F.sort_array(
        F.collect_list(F.struct("ts", "event_id", "product_id"))
    ).getField("product_id")
    session_clicks = clicks.join(
        session_bounds.withColumn("slot", F.explode(slots)), ["user_id", "slot"]
    )
    slot_sequences = session_clicks.groupBy(*session_bounds.columns, "slot").agg(
        ordered_products.alias("items")
    )
    return slot_sequences.groupBy(session_bounds.columns).agg(
        F.sum(F.size("items")).alias("n_clicks"),
        concat_in_order("slot", join_with_commas("items")).alias("click_sequence"),
    )


def click_sessions(events: DataFrame) -> DataFrame:
    """Deduplicate and sessionize a full click log, returning one row per session with its products in order."""
    clicks = assign_click_slots(first_arrivals(events))
    return aggregate_sessions(with_session_start(aggregate_click_spans(clicks)), clicks)
