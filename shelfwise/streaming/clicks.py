"""Streaming jobs for the click log. Input files are expected in arrival order.

A late-arriving click can change any past day or session, so history is kept in tables rather than
in the state store, and each micro-batch reads only the data it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.checks import require_non_null_id
from shelfwise.operators import visits
from shelfwise.operators.catalog import of_known_products
from shelfwise.operators.joins import (
    covering_ranges,
    filter_new_records,
    overlaps_ranges,
)
from shelfwise.operators.ordering import top_k_per_group
from shelfwise.sources.scratch import materialize
from shelfwise.sources.warehouse import BatchId, Table, Warehouse
from shelfwise.streaming.runner import StreamJob


def click_sessions_job(events: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the job that maintains ``click_sessions``. A late click may extend a session or merge two.

    Clicks are partitioned by day, and each batch reads only the partitions of the affected sessions.
    Sessions store their start and end time slots as integers to enable Parquet data skipping.
    """
    seen_ids = warehouse.table("session_event_ids")
    sessions = warehouse.table("click_sessions")
    click_log = warehouse.table("session_clicks", partition_by=["day"])
    key_cols = ["user_id", "session_start"]
    day = F.expr(f"slot DIV {visits.SLOTS_PER_DAY}")
    bounds = {
        "start_slot": visits.get_time_slot("session_start"),
        "end_slot": visits.get_time_slot("session_end"),
    }

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        clicks = visits.assign_click_slots(
            _deduplicate_events(batch_df, seen_ids, batch_id)
        ).drop("received_at")
        clicks = materialize(clicks.withColumn("day", day))
        click_log.append(clicks.hint("rebalance", "day"), batch_id)
        spans = visits.aggregate_click_spans(clicks).withColumn("is_new", F.lit(True))
        if sessions.exists():
            ranges = [
                (min_slot - 1, max_slot + 1)
                for min_slot, max_slot in covering_ranges(clicks, "slot")
            ]
            stored = sessions.read(
                matching=clicks.select("user_id").distinct(),
                where=overlaps_ranges(*bounds, ranges),
            )
            spans = spans.union(stored.select(*key_cols, "session_end", F.lit(False)))
        has_updates = F.max("is_new").over(Window.partitionBy(key_cols))
        affected = materialize(
            visits.with_session_start(spans)
            .withColumn("has_news", has_updates)
            .filter("has_news")
        )

        covered_slot = F.explode(
            F.sequence(
                visits.get_time_slot("first_ts"), visits.get_time_slot("last_ts")
            )
        )
        slots = affected.select("user_id", covered_slot.alias("slot"))
        updated = visits.aggregate_sessions(
            affected,
            click_log.read(matching=slots, where=_build_date_filter(slots, day, "day")),
        )
        superseded = affected.filter(
            ~F.col("is_new") & (F.col("first_ts") != F.col("session_start"))
        )
        superseded = superseded.select("user_id", "first_ts", "last_ts").toDF(
            *key_cols, "session_end"
        )
        start_day = F.floor(bounds["start_slot"] / visits.SLOTS_PER_DAY)
        sessions.upsert(
            updated.withColumns(bounds),
            key_cols,
            batch_id,
            delete=superseded,
            part=start_day,
        )

    return StreamJob(
        "click_sessions", events.drop("event_type"), warehouse, process_batch
    )


def live_click_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including those still open."""
    return warehouse.read("click_sessions").drop("start_slot", "end_slot")


def trending_clicks_job(
    events: DataFrame, catalog: DataFrame, warehouse: Warehouse, k: int = 5
) -> StreamJob:
    """Build the job that maintains each day's top ``k`` catalog products by clicks in ``daily_trending``."""
    seen_ids, counts, trending = map(
        warehouse.table, ("trending_event_ids", "daily_clicks", "daily_trending")
    )
    key_cols = ["click_date", "product_id"]
    dated_events = events.select(
        "event_id",
        "received_at",
        F.col("ts").cast("date").alias("click_date"),
        "product_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        clicks = _deduplicate_events(batch_df, seen_ids, batch_id).dropna(
            subset=key_cols
        )
        batch_counts = materialize(
            clicks.groupBy(key_cols).agg(F.count("*").alias("n_clicks"))
        )
        totals = of_known_products(batch_counts, catalog)
        if counts.exists():
            date_filter = _build_date_filter(
                batch_counts, F.col("click_date"), "click_date"
            )
            combined = totals.unionByName(
                counts.read(matching=batch_counts.select(key_cols), where=date_filter)
            )
            totals = combined.groupBy(key_cols).agg(F.sum("n_clicks").alias("n_clicks"))
        # Counts only increase, so a day's new top k must come from its previous top k or its updated products.
        candidates = counts.upsert(
            totals, key_cols, batch_id, part=F.unix_date("click_date")
        )
        if trending.exists():
            prev_top_k = trending.read(
                matching=candidates.select("click_date").distinct()
            ).drop("rank")
            candidates = (
                candidates.unionByName(prev_top_k)
                .groupBy(key_cols)
                .agg(F.max("n_clicks").alias("n_clicks"))
            )
        top_k = top_k_per_group(
            candidates, ["click_date"], [F.desc("n_clicks"), "product_id"], k
        )
        trending.upsert(
            top_k.select("click_date", "rank", "product_id", "n_clicks"),
            ["click_date", "rank"],
            batch_id,
        )

    return StreamJob("trending_clicks", dated_events, warehouse, process_batch)


def _deduplicate_events(
    batch_df: DataFrame, seen_ids: Table, batch_id: BatchId
) -> DataFrame:
    """Deduplicate events by ID across batches, keeping the first received, and append new IDs to ``seen_ids``."""
    ids = batch_df.select(require_non_null_id("event_id").alias("event_id")).distinct()
    if seen_ids.exists():
        ids = filter_new_records(ids, seen_ids.read(), "event_id")
    return visits.first_arrivals(batch_df).join(
        seen_ids.append(ids, batch_id), "event_id", "left_semi"
    )


def _build_date_filter(df: DataFrame, day_expr: Column, column: str) -> Column:
    """Build a predicate that matches ``column`` against the distinct days in ``df``.

    The number of days is small enough to collect, and using literals enables predicate pushdown.
    """
    return F.col(column).isin(
        [day for (day,) in df.select(day_expr).distinct().collect()]
    )
