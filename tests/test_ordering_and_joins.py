"""Tests that join and ordering operators stay correct and well partitioned under data skew."""

import random
from itertools import batched

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.catalog import (
    of_known_products,
    product_catalog,
    with_attributes,
)
from shelfwise.operators.joins import (
    covering_ranges,
    filter_new_records,
    stream_static_join,
)
from shelfwise.operators.ordering import (
    collect_ordered_chunks,
    collect_ordered_text,
    top_k_per_group,
    with_position,
)
from shelfwise.queries.views import ShopViews
from shelfwise.sources.scratch import create_small_df
from tests.comparing import assert_rows_equal

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
}


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def hot_reviews(spark):
    product_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(0, 90_000, numPartitions=12).select(
        product_id.alias("product_id"), F.rand(1).alias("rating")
    )


@pytest.mark.parametrize("join", [with_attributes, of_known_products])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, settings, hot_reviews, join
):
    products = spark.range(5000).selectExpr(
        "id product_id", "'' product_name", "'' category", "'' brand", "1d price"
    )
    with settings(MANY_PARTITIONS_SETTINGS):
        totals = (
            join(hot_reviews, product_catalog(products))
            .groupBy("product_id")
            .agg(F.count("*"), F.sum("rating"))
        )
        assert "skew=true" in executed_plan(totals)
        assert sum(row[1] for row in totals.collect()) == 90_000


def test_join_key_filter_is_pushed_down_to_both_scans(spark, settings, small_shop):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            ShopViews(spark, small_shop).interactions.filter("product_id = 5")
        )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) >= 2 and all("EqualTo(product_id,5)" in scan for scan in scans)


def test_top_k_applies_group_limit_before_shuffle(hot_reviews):
    plan = executed_plan(top_k_per_group(hot_reviews, ["product_id"], ["rating"], 3))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_salted_stream_join_matches_broadcast_join(spark, hot_reviews):
    prices = spark.range(4000).selectExpr("id product_id", "id * 2 price")
    salted, broadcast = (
        stream_static_join(
            hot_reviews, prices, "product_id", broadcast_bytes=limit
        ).agg(F.count("*"), F.sum("price"))
        for limit in (10_000, 1_000_000)
    )
    assert "Broadcast" not in executed_plan(salted)
    assert "Broadcast" in executed_plan(broadcast)
    assert_rows_equal(salted, broadcast)


def test_positions_are_contiguous_across_partitions_and_ties(spark, settings):
    values = [7] * 400 + random.Random(1).choices(range(100), k=600)
    df = create_small_df(
        spark, [(value,) for value in values], "value int"
    ).repartition(6)
    with settings(MANY_PARTITIONS_SETTINGS):
        indexed = with_position(df, [F.desc("value")])
    assert_rows_equal(
        indexed.select("position", "value"), enumerate(sorted(values, reverse=True))
    )
    assert (
        indexed.filter("value = 7").select(F.input_file_name()).distinct().count() > 1
    )


@pytest.mark.parametrize("longest_list", [7, 100, 1000])
def test_long_lists_are_chunked_in_order_with_nulls_last(spark, settings, longest_list):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabcd"), rng.choice([*range(30), None]), rng.randrange(50))
        for _ in range(300)
    ]
    rows += [("exactly one chunk", n, n) for n in range(50)] + [("single", None, 1)]
    groups = {}
    for key, _, item in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2])
    ):
        groups.setdefault(key, []).append(item)
    df = create_small_df(spark, rows, "key string, at int, item int").repartition(5)
    with settings(MANY_PARTITIONS_SETTINGS):
        chunks = collect_ordered_chunks(
            df, "key", ["at"], "item", 50, longest_list
        ).collect()
        texts = collect_ordered_text(df, "key", ["at"], "item", longest_list).collect()
    assert_rows_equal(
        chunks,
        [
            (key, n, list(chunk))
            for key in groups
            for n, chunk in enumerate(batched(groups[key], 50))
        ],
    )
    assert_rows_equal(
        texts,
        [(key, len(items), ",".join(map(str, items))) for key, items in groups.items()],
    )


def test_filter_new_records_excludes_existing_keys(spark):
    existing = spark.range(0, 100, 2)
    assert_rows_equal(
        filter_new_records(spark.range(96, 102), existing, "id"),
        [(97,), (99,), (100,), (101,)],
    )
    assert filter_new_records(spark.range(0), existing, "id").isEmpty()


def test_outlier_key_does_not_widen_scan_ranges(spark):
    keys = [3, *range(1_000_000, 1_000_500)]
    ranges = covering_ranges(
        create_small_df(spark, [(key,) for key in [*keys, None]], "id long"), "id"
    )
    assert (
        sorted(key for lower, upper in ranges for key in range(lower, upper + 1))
        == keys
    )
