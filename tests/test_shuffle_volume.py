"""Tests that the rating model pipeline avoids unnecessary shuffles of large tables."""

from unittest.mock import Mock

import numpy as np
import pytest

from shelfwise.operators import catalog, rating_model, vector_search
from shelfwise.operators.fold_in import fold_in_users
from shelfwise.operators.interactions import train_test_split
from shelfwise.operators.rating_model import AlsSettings, RatingModel, fit_rating_model
from shelfwise.queries.views import ShopViews
from shelfwise.sources import scratch
from shelfwise.sources.scratch import materialize, create_small_df
from tests.comparing import assert_rows_equal
from tests.test_vector_search import make_vector_df, reference_top_k

# Broadcast only materialized tables of up to a few dozen rows.
LOW_BROADCAST_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST_SETTINGS = {
    **LOW_BROADCAST_THRESHOLD_SETTINGS,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SMALL_BROADCAST_LIMITS = vector_search.SearchLimits(broadcast_items=40)


@pytest.fixture(scope="module")
def search(spark):
    """Return queries, items and all scores. Only the first three queries need more than the 40 highest-norm items."""
    rng = np.random.default_rng(4)
    queries = rng.uniform(0.5, 1, (2000, 2))
    items = rng.uniform(0.5, 1, (4000, 2))
    queries[:3] *= -1
    items[:40] *= 10
    dfs = (
        materialize(make_vector_df(spark, matrix, prefix))
        for matrix, prefix in ((queries, "query"), (items, "item"))
    )
    return *dfs, queries @ items.T


@pytest.fixture(scope="module")
def lists_and_catalog(spark):
    """Return top-10 recommendations for 5,000 users, spanning 20 products, and a 4,000-product catalog."""
    rec_columns = (
        "id DIV 10 AS user_id",
        "int(id % 10 + 1) AS rank",
        "id % 20 AS product_id",
        "rand(1) AS als_score",
    )
    attributes = (
        "md5(string(id)) AS product_name",
        "'c' AS category",
        "'b' AS brand",
        "rand(2) AS price",
    )
    products = spark.range(4000).selectExpr("id AS product_id", *attributes)
    return materialize(spark.range(50_000).selectExpr(*rec_columns)), materialize(
        products
    )


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ten ratings for each of 2,000 users, across 200 products."""
    columns = (
        "id % 2000 AS user_id",
        "pmod(xxhash64(id), 200) AS product_id",
        "ceil(5 * rand(3)) * 1D AS rating",
    )
    return materialize(spark.range(20_000, numPartitions=4).selectExpr(*columns))


@pytest.fixture
def as_if_many(monkeypatch):
    """Force the large-table encoding path regardless of the number of ratings."""
    monkeypatch.setattr(rating_model, "_FEW_RATINGS", 0, raising=False)


@pytest.fixture
def stored_columns(monkeypatch):
    """Return a list that captures the column names of every materialized intermediate result."""
    column_names = []
    original_write = scratch._written

    def spy_write(spark, folder, df):
        column_names.extend(df.columns)
        return original_write(spark, folder, df)

    monkeypatch.setattr(scratch, "_written", spy_write)
    return column_names


def test_catalog_filter_does_not_shuffle_reviews(
    spark, medium_shop, settings, shuffle_sizes
):
    shop = ShopViews(spark, medium_shop)
    with settings(NO_BROADCAST_SETTINGS), shuffle_sizes() as sizes:
        rows = shop.model_interactions.collect()
    assert_rows_equal(rows, shop.user_interactions.collect())
    assert sum(sizes) < 3 * len(rows)


@pytest.mark.parametrize("most_ids", [0, 1000])
def test_catalog_filter_handles_edge_cases_regardless_of_broadcast_limit(
    spark, awkward_shop, monkeypatch, most_ids
):
    monkeypatch.setattr(catalog, "_MOST_BROADCAST_IDS", most_ids)
    shop = ShopViews(spark, awkward_shop)
    assert_rows_equal(shop.model_interactions, shop.user_interactions)


def test_exclusions_for_unscanned_pages_are_not_shuffled(
    spark, search, settings, shuffle_sizes
):
    queries, items, scores = search
    is_seen = np.random.default_rng(5).random(scores.shape) < 0.03
    is_seen[np.arange(len(scores)), scores.argmax(axis=1)] = True
    seen = materialize(
        create_small_df(
            spark, np.argwhere(is_seen).tolist(), "query_id bigint, item_id bigint"
        )
    )
    with settings(LOW_BROADCAST_THRESHOLD_SETTINGS), shuffle_sizes() as sizes:
        actual = vector_search.top_by_dot_product(
            queries, items, 3, seen, SMALL_BROADCAST_LIMITS
        ).collect()
    assert_rows_equal(actual, reference_top_k(np.where(is_seen, -np.inf, scores), 3))
    assert sum(sizes) < 5 * is_seen.sum()


def test_attribute_join_does_not_shuffle_recommendations(
    lists_and_catalog, settings, shuffle_sizes
):
    recs, products = lists_and_catalog
    with settings(LOW_BROADCAST_THRESHOLD_SETTINGS), shuffle_sizes() as sizes:
        enriched = materialize(
            catalog.with_attributes(
                recs, catalog.select_recommended_products(recs, products)
            )
        )
    assert sum(sizes) < enriched.count() == recs.count()
    assert enriched.exceptAll(catalog.with_attributes(recs, products)).isEmpty()


def test_results_finalized_on_first_page_are_not_shuffled(
    search, settings, shuffle_sizes
):
    queries, items, scores = search
    with settings(LOW_BROADCAST_THRESHOLD_SETTINGS), shuffle_sizes() as sizes:
        actual = vector_search.top_by_dot_product(
            queries, items, 30, limits=SMALL_BROADCAST_LIMITS
        ).collect()
    assert_rows_equal(actual, reference_top_k(scores, 30))
    assert sum(sizes) < 12 * len(actual)


def test_fold_in_does_not_shuffle_per_rating_normal_equations(
    spark, settings, shuffle_sizes
):
    rng = np.random.default_rng(6)
    products = create_small_df(
        spark,
        enumerate(rng.random((500, 10)).tolist()),
        "product_id int, factors array<double>",
    )
    rows = [
        (i // 10, int(product_id), 3.0)
        for i, product_id in enumerate(rng.integers(500, size=10_000))
    ]
    ratings = create_small_df(spark, rows, "user_id int, product_id int, rating double")
    with settings(NO_BROADCAST_SETTINGS), shuffle_sizes() as sizes:
        users = fold_in_users(
            RatingModel(None, products, AlsSettings()), ratings
        ).collect()
    assert [user.n_ratings for user in users] == [10] * 1000
    assert sum(sizes) < 160 * len(rows)


def test_approximate_search_sorts_items_once_across_query_samples(search, monkeypatch):
    (queries, items, scores), sort_spy = search, Mock(wraps=vector_search.with_position)
    monkeypatch.setattr(vector_search, "with_position", sort_spy)
    # The recall target is unreachable, which forces a second query sample and then exact search for all queries.
    actual = vector_search.top_by_dot_product_approx(
        queries, items, 3, recall=2, scouts=200, limits=SMALL_BROADCAST_LIMITS
    )
    assert_rows_equal(actual, reference_top_k(scores, 3))
    assert sort_spy.call_count == 1


def test_ratings_are_not_shuffled_before_training(
    spark, medium_shop, settings, shuffle_sizes
):
    with settings(NO_BROADCAST_SETTINGS), shuffle_sizes() as sizes:
        rows = ShopViews(spark, medium_shop).ratings.collect()
    assert sum(sizes) < 3 * len(rows)


def test_large_table_is_shuffled_and_materialized_once(
    ratings, as_if_many, settings, shuffle_sizes, stored_columns
):
    with settings(NO_BROADCAST_SETTINGS):
        with shuffle_sizes() as baseline_sizes:
            ratings.repartition("user_id").collect()
        with shuffle_sizes() as sizes:
            indexed = rating_model._IndexedRatings(ratings).cells.toPandas()
    assert (len(indexed), indexed["user"].nunique(), indexed["item"].nunique()) == (
        20_000,
        2000,
        200,
    )
    assert sum(sizes) < 1.2 * sum(baseline_sizes)
    assert stored_columns.count("rating") == 1


@pytest.mark.parametrize(
    ("most_broadcast", "id_type"), [(0, "bigint"), (1000, "string")]
)
def test_encoding_paths_give_same_model_with_hash_collisions_and_nulls(
    ratings, monkeypatch, most_broadcast, id_type
):
    id_columns = (
        f"CAST(nullif({key}, 7) AS {id_type}) AS {key}"
        for key in ("user_id", "product_id")
    )
    ratings = ratings.selectExpr(*id_columns, "rating")
    baseline_model = fit_rating_model(ratings, AlsSettings(max_iter=2))
    for name, value in {
        "_FEW_RATINGS": 0,
        "_HASHED_SLOTS": 50,
        "_MOST_BROADCAST_SLOTS": most_broadcast,
    }.items():
        monkeypatch.setattr(rating_model, name, value)
    hashed_model = fit_rating_model(ratings, AlsSettings(max_iter=2))
    for factor_dfs in (
        (hashed_model.users, baseline_model.users),
        (hashed_model.products, baseline_model.products),
    ):
        actual, expected = (sorted(df.collect()) for df in factor_dfs)
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert np.allclose(
            [row.factors for row in actual],
            [row.factors for row in expected],
            atol=1e-4,
        )


def test_predict_keeps_shuffle_volume_low_for_popular_products(
    spark, ratings, settings, shuffle_sizes
):
    factors = f"array({', '.join(f'rand({seed})' for seed in range(0, 1000, 100))}) AS factors"
    users = materialize(spark.range(2000).selectExpr("id AS user_id", factors))
    products = materialize(spark.range(200).selectExpr("id AS product_id", factors))
    with settings(NO_BROADCAST_SETTINGS), shuffle_sizes() as sizes:
        rows = RatingModel(users, products, AlsSettings()).predict(ratings).collect()
    assert len(rows) == 20_000
    assert sum(sizes) < 60 * len(rows)


def test_saved_single_use_model_matches_materialized_model(ratings, warehouse):
    baseline, single_use = (
        fit_rating_model(ratings, AlsSettings(max_iter=1), single_use=flag)
        for flag in (False, True)
    )
    saved = single_use.save(warehouse.table("rating_model"))
    for actual, expected in (
        (saved.users, baseline.users),
        (saved.products, baseline.products),
    ):
        assert actual.dtypes == expected.dtypes
        assert sorted(actual.collect()) == sorted(expected.collect())


def test_holdout_predictions_do_not_materialize_factors(
    ratings, as_if_many, settings, stored_columns
):
    als_settings = AlsSettings(max_iter=2)
    splits = train_test_split(ratings)
    with settings(NO_BROADCAST_SETTINGS):
        actual = rating_model.als_predictions(ratings, als_settings).collect()
    assert stored_columns.count("rating") == 1 and "factors" not in stored_columns
    baseline = fit_rating_model(splits.where("split = 'train'"), als_settings)
    assert np.allclose(
        sorted(actual),
        sorted(
            baseline.predict(splits.where("split = 'test'").drop("split")).collect()
        ),
    )
