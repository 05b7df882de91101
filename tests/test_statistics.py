"""Tests for sampling, approximate counts and edge cases in chart statistics."""

import math
from collections import Counter
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from shelfwise.queries import dashboard, histories, inputs
from shelfwise.queries.views import VIEWS_SQL, ShopViews
from shelfwise.sources.scratch import create_small_df
from tests.comparing import assert_rows_equal, run_sql


def make_product_stats_df(spark, values):
    rows = [(n, value, value, 1) for n, value in enumerate(values)]
    return create_small_df(
        spark,
        rows,
        "product_id bigint, avg_rating double, price double, total_reviews bigint",
    )


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_price_diagnostics_match_standard_library(spark, request, shop):
    folder = request.getfixturevalue(shop)
    prices = run_sql(
        f"{VIEWS_SQL} SELECT price FROM product_stats WHERE price IS NOT NULL ORDER BY price",
        folder,
    )[1]
    sample = [
        (n, price)
        for n, (price,) in enumerate(prices[:: max(len(prices) // 1000, 1)][:1000], 1)
    ]
    size = len(sample)
    fitted = NormalDist.from_samples(price for _, price in sample)
    expected = [
        (n, price, NormalDist().inv_cdf((n - 0.5) / size), n / size, fitted.cdf(price))
        for n, price in sample
    ]
    assert_rows_equal(dashboard.price_diagnostics(spark, folder), expected)


def test_audience_estimates_are_within_five_percent(spark, medium_shop, empty_shop):
    _, exact = run_sql(
        """SELECT coalesce(period, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT product_id)
        FROM (SELECT *, coalesce(strftime(ts, '%Y-%m'), 'undated') AS period FROM shop_events)
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ROLLUP (period)""",
        medium_shop,
    )
    estimated = inputs.audience_counts_approx(spark, medium_shop).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)
    assert_rows_equal(
        inputs.audience_counts_approx(spark, empty_shop), [("all", 0, 0, 0)]
    )


def test_backfilled_dates_are_flagged_deterministic_and_uniformly_distributed(
    spark, medium_shop
):
    filled = histories.backfill_dates(spark, medium_shop)
    original = ShopViews(spark, medium_shop).known_reviews.select(
        "review_id", "interaction_date"
    )
    assert_rows_equal(filled.select("review_id", "given_date"), original)
    assert filled.filter(
        "backfilled != (given_date IS NULL) OR given_date != interaction_date"
    ).isEmpty()
    imputed = (
        filled.filter("backfilled")
        .select("user_id", "product_id", "interaction_date")
        .distinct()
        .collect()
    )
    assert len(imputed) == len({row[:2] for row in imputed})
    assert all(
        date(2025, 1, 1) <= row.interaction_date <= date(2025, 12, 31)
        for row in imputed
    )
    quarter_counts = Counter((row.interaction_date.month - 1) // 3 for row in imputed)
    assert all(
        abs(quarter_counts[quarter] - len(imputed) / 4) < 2 * math.sqrt(len(imputed))
        for quarter in range(4)
    )


def test_qq_points_include_max_price(spark, medium_shop):
    prices = sorted(
        row.price
        for row in ShopViews(spark, medium_shop)
        .product_stats.dropna(subset=["price"])
        .collect()
    )
    points = sorted(dashboard.qq_points(spark, medium_shop).collect())
    assert len(prices) > 1000 and points[-1].price == prices[-1]
    assert [point.price for point in points] == [
        prices[n * (len(prices) - 1) // 999] for n in range(1000)
    ]
    quantiles = [NormalDist().inv_cdf((n + 0.5) / 1000) for n in range(1000)]
    assert [point.normal_quantile for point in points] == pytest.approx(
        quantiles, abs=1e-6
    )
