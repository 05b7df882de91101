"""Incremental loads match a full load despite duplicate batches, out-of-order arrival and crashes."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.visits import click_sessions
from shelfwise.plans import deliveries
from shelfwise.queries.views import ShopViews
from shelfwise.sources.schemas import PRODUCT_UPDATES, PRODUCTS
from shelfwise.sources.scratch import materialize, create_small_df
from shelfwise.sources.warehouse import BatchId
from tests.comparing import assert_rows_equal


def test_merge_keeps_latest_update_regardless_of_batch_order(
    spark, awkward_shop, warehouse, crash_before_commit
):
    shop = ShopViews(spark, awkward_shop)
    expected = {row.product_id: (*row, None) for row in shop.catalog.collect()}
    for update in sorted(
        shop.product_updates.collect(), key=lambda row: (row.changed_at, row.update_id)
    ):
        price = (
            update.price
            if update.price is not None and math.isfinite(update.price)
            else None
        )
        expected[update.product_id] = (
            None if update.withdrawn else (*update[1:5], price, update.changed_at)
        )
    first_batch, second_batch, third_batch = (
        shop.product_updates.filter(f"update_id % 3 = {n}") for n in range(3)
    )

    deliveries.initialize_catalog(shop.products, warehouse)
    deliveries.merge_catalog_updates(first_batch, warehouse)
    before_crash = deliveries.read_current_catalog(warehouse).collect()
    with crash_before_commit("catalog_state"):
        deliveries.merge_catalog_updates(second_batch, warehouse)
    assert_rows_equal(deliveries.read_current_catalog(warehouse), before_crash)
    deliveries.initialize_catalog(shop.products, warehouse)
    for updates in (third_batch, second_batch, third_batch):
        deliveries.merge_catalog_updates(updates, warehouse)

    assert_rows_equal(
        deliveries.read_current_catalog(warehouse), filter(None, expected.values())
    )


def test_updates_accumulate_until_a_new_snapshot_is_loaded(spark, warehouse):
    def publish_snapshot(*product_ids):
        rows = [(product_id, None, None, None, 1.0) for product_id in product_ids]
        warehouse.publish(
            "product_catalog", create_small_df(spark, rows, PRODUCTS.schema())
        )

    def apply_price_increase(product_id):
        ts = datetime(2025, 1, 1)
        update = create_small_df(
            spark,
            [(1, product_id, None, None, None, 2.0, False, ts, ts)],
            PRODUCT_UPDATES.schema(),
        )
        return deliveries.update_published_catalog(update, warehouse).select(
            "product_id", "price"
        )

    publish_snapshot(1, 2)
    apply_price_increase(1)
    assert_rows_equal(apply_price_increase(2), [(1, 2.0), (2, 2.0)])
    publish_snapshot(1, 3, 4)
    assert_rows_equal(apply_price_increase(3), [(1, 1.0), (3, 2.0), (4, 1.0)])


def test_deduplicates_reviews_across_overlapping_and_replayed_batches(
    spark, awkward_shop, warehouse, crash_before_commit
):
    shop = ShopViews(spark, awkward_shop)
    catalog = materialize(shop.catalog)
    history = deliveries.interaction_history(warehouse)
    monday = shop.reviews.filter("review_id < 400")
    tuesday = shop.reviews.filter("review_id > 300 OR review_id % 9 = 0")

    deliveries.add_reviews(monday, catalog, history, BatchId("monday"))
    with crash_before_commit("interaction_history"):
        deliveries.add_reviews(tuesday, catalog, history, BatchId("tuesday"))
    assert history.has(BatchId("monday")) and not history.has(BatchId("tuesday"))
    for batch_name, reviews in (
        ("monday", monday),
        ("tuesday", tuesday),
        ("monday under a new name", monday),
    ):
        deliveries.add_reviews(
            reviews,
            catalog,
            deliveries.interaction_history(warehouse),
            BatchId(batch_name),
        )

    assert_rows_equal(history.read().drop("review_month"), shop.interactions.distinct())
    assert (
        history.read()
        .filter("NOT review_month <=> trunc(interaction_date, 'month')")
        .isEmpty()
    )


def test_null_ids_fail_the_job_instead_of_being_deduplicated(
    spark, awkward_shop, warehouse
):
    def inject_null_keys(df, key_col):
        return df.withColumn(key_col, F.when(F.col(key_col) > 100, F.col(key_col)))

    shop = ShopViews(spark, awkward_shop)
    history = deliveries.interaction_history(warehouse)
    with pytest.raises(Exception, match="Every row needs its review_id"):
        deliveries.add_reviews(
            inject_null_keys(shop.reviews, "review_id"),
            shop.catalog,
            history,
            BatchId("monday"),
        )
    assert not history.exists()
    with pytest.raises(Exception, match="Every row needs its event_id"):
        click_sessions(inject_null_keys(shop.events, "event_id")).collect()
