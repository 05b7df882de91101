"""Tests that streaming jobs match their batch equivalents, even after a failure during a micro-batch."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import visits
from shelfwise.operators.catalog import of_known_products
from shelfwise.operators.ordering import top_k_per_group
from shelfwise.operators.rating_model import AlsSettings
from shelfwise.queries.histories import CLICK_SESSIONS_SQL
from shelfwise.queries.views import ShopViews
from shelfwise.sources.schemas import EVENT_LOG, PROMPTS, REVIEW_LOG
from shelfwise.sources.scratch import materialize
from shelfwise.streaming import clicks, model_refresh, prompts, reviews
from shelfwise.streaming.runner import read_feed_stream
from tests import shops
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def shop(spark, awkward_shop):
    return ShopViews(spark, awkward_shop)


@pytest.fixture(scope="module")
def catalog(shop):
    return materialize(shop.catalog)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new file in the landing directory and returns that directory's stream."""
    landing_dir = tmp_path / "inbox"

    def write_and_stream(feed, rows):
        shops.write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", feed, rows
        )
        return read_feed_stream(spark, str(landing_dir), feed, max_files=1)

    return write_and_stream


@pytest.fixture
def replay(deliver, crash_before_commit):
    """Return a helper that replays a feed through a job in three batches, failing the second's commit to ``table``."""

    def replay_feed(feed, build_job, table):
        rows = sorted(shops.make_edge_case_tables()[feed.name], key=lambda row: row[-1])
        batch_size = len(rows) // 3
        build_job(deliver(feed, rows[:batch_size])).catch_up()
        with crash_before_commit(table):
            build_job(deliver(feed, rows[batch_size : 2 * batch_size])).catch_up()
        build_job(deliver(feed, rows[2 * batch_size :])).catch_up()

    return replay_feed


def test_enriched_interactions(replay, deliver, shop, catalog, warehouse):
    def build_job(stream):
        return reviews.enrich_interactions_job(stream, catalog, warehouse)

    replay(REVIEW_LOG, build_job, "interaction_history")
    build_job(
        deliver(REVIEW_LOG, shops.make_edge_case_tables()["reviews"][::5])
    ).catch_up()
    assert_rows_equal(
        warehouse.read("interaction_history").drop("review_month"),
        shop.interactions.distinct(),
    )


def test_dashboard_counts(replay, shop, catalog, warehouse):
    replay(
        REVIEW_LOG,
        lambda stream: reviews.dashboard_counts_job(stream, catalog, warehouse),
        "live_dashboard_counts",
    )
    expected = shop.interactions.groupBy(
        F.trunc("interaction_date", "month"), "category"
    ).count()
    assert_rows_equal(warehouse.read("live_dashboard_counts"), expected)


def test_trending_clicks(replay, shop, catalog, warehouse):
    replay(
        EVENT_LOG,
        lambda stream: clicks.trending_clicks_job(stream, catalog, warehouse),
        "daily_trending",
    )
    valid_events = of_known_products(
        visits.first_arrivals(shop.events).dropna(subset=["ts"]), catalog
    )
    counts = valid_events.groupBy(
        F.col("ts").cast("date").alias("day"), "product_id"
    ).count()
    expected = top_k_per_group(counts, ["day"], [F.desc("count"), "product_id"], 5)
    assert_rows_equal(
        warehouse.read("daily_trending"),
        expected.select("day", "rank", "product_id", "count"),
    )


def test_click_sessions(replay, awkward_shop, warehouse):
    replay(
        EVENT_LOG,
        lambda stream: clicks.click_sessions_job(stream, warehouse),
        "click_sessions",
    )
    assert_matches_sql(
        clicks.live_click_sessions(warehouse), CLICK_SESSIONS_SQL, awkward_shop
    )


def test_click_arriving_one_year_late_merges_two_sessions(deliver, warehouse):
    start_ts = datetime(1969, 12, 31, 23, 30)
    session_gap = timedelta(minutes=30)
    after_timeout = start_ts + 3 * session_gap + timedelta(microseconds=1)
    event_times = {1: start_ts, 3: start_ts + 2 * session_gap, 4: after_timeout}
    on_time_events = [(n, 7, n, "view", ts, ts) for n, ts in event_times.items()]
    clicks.click_sessions_job(deliver(EVENT_LOG, on_time_events), warehouse).catch_up()
    assert clicks.live_click_sessions(warehouse).count() == 3

    late_event = (
        2,
        7,
        2,
        "view",
        start_ts + session_gap,
        start_ts + timedelta(days=365),
    )
    clicks.click_sessions_job(deliver(EVENT_LOG, [late_event]), warehouse).catch_up()
    merged = (7, start_ts, event_times[3], 3, "1,2,3")
    separate = (7, after_timeout, after_timeout, 1, "4")
    assert_rows_equal(clicks.live_click_sessions(warehouse), [merged, separate])


def test_late_click_does_not_trigger_scan_of_intervening_days(deliver, warehouse):
    def make_click(event_id, day, minute=0):
        ts = datetime(2025, 1, 1, 12, minute) + timedelta(days=day)
        return event_id, 7, event_id, "view", ts, ts

    clicks.click_sessions_job(
        deliver(EVENT_LOG, [make_click(n, 73 * n) for n in range(6)]), warehouse
    ).catch_up()
    _, *intervening_files, _ = sorted(
        Path(warehouse.folder, "session_clicks").rglob("*.parquet")
    )
    assert len(intervening_files) == 4
    for file in intervening_files:
        # Deliberately corrupt the file so that the job fails if it is read.
        file.write_bytes(b"unreadable")
    clicks.click_sessions_job(
        deliver(EVENT_LOG, [make_click(10, 0, 5), make_click(11, 365, 5)]), warehouse
    ).catch_up()
    sequences = clicks.live_click_sessions(warehouse).select("click_sequence")
    assert_rows_equal(sequences, [("0,10",), ("1",), ("2",), ("3",), ("4",), ("5,11",)])


def test_model_refreshes_on_new_ratings_and_serves_previous_version_on_failure(
    deliver, catalog, warehouse, crash_before_commit
):
    def ingest_ratings(users):
        pairs = [(user, product) for user in users for product in range(1, 7)]
        day, ts = date(2025, 1, 1), datetime(2025, 1, 1)
        rows = [
            (10 * user + item, user, item, 1.0 + (user + item) % 5, day, None, ts)
            for user, item in pairs
        ]
        stream = deliver(REVIEW_LOG, rows)
        model_refresh.model_refresh_job(
            stream, catalog, warehouse, AlsSettings(2, 0.1, 2)
        ).catch_up()

    def count_recs_by_version():
        return warehouse.read("live_recommendations").groupBy("model_version").count()

    ingest_ratings(range(20))
    ingest_ratings(range(20))
    assert_rows_equal(count_recs_by_version(), [(1, 100)])
    ingest_ratings(range(21))
    assert_rows_equal(count_recs_by_version(), [(2, 105)])
    with crash_before_commit("live_recommendations"):
        ingest_ratings(range(21, 30))
    assert_rows_equal(count_recs_by_version(), [(2, 105)])
    ingest_ratings([])
    assert_rows_equal(count_recs_by_version(), [(3, 150)])
    assert_rows_equal(
        warehouse.runs.read().select("status", "params.n_ratings"),
        [
            ("finished", "120"),
            ("finished", "126"),
            ("failed", "180"),
            ("finished", "180"),
        ],
    )
