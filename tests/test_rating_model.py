"""Tests for ALS rating model training, tuning, test set isolation and resource usage."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import rating_model
from shelfwise.operators.interactions import filter_rated, train_test_split
from shelfwise.operators.rating_model import AlsSettings, RatingModel
from shelfwise.plans.train import train_rating_model, tune_ratings
from shelfwise.queries.views import ShopViews
from shelfwise.sources.scratch import materialize
from shelfwise.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def shop(spark, medium_shop):
    return ShopViews(spark, medium_shop)


@pytest.fixture(scope="module")
def ratings(shop):
    return materialize(shop.ratings)


@pytest.fixture(scope="module")
def model(spark, ratings, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("model")))
    train_rating_model(ratings, warehouse)
    return RatingModel.load(warehouse.table("rating_model"))


@pytest.fixture(scope="module")
def all_scores(model):
    """Return the full user-by-product matrix of predicted ratings as a pandas DataFrame."""
    user_factors, product_factors = (
        pd.DataFrame.from_dict(
            dict(factors.drop("n_ratings").collect()), orient="index"
        )
        for factors in (model.users, model.products)
    )
    return user_factors @ product_factors.T


def assert_top_k_scores(recs, scores, k):
    recs = recs.toPandas().sort_values(["user_id", "rank"])
    scores = scores.sort_index()
    assert (
        len(recs)
        == len(recs.drop_duplicates(["user_id", "product_id"]))
        == k * len(scores)
    )
    expected = scores.to_numpy()[
        scores.index.get_indexer(recs.user_id),
        scores.columns.get_indexer(recs.product_id),
    ]
    assert np.allclose(recs.als_score, expected)
    assert np.allclose(recs.als_score, -np.sort(-scores.to_numpy())[:, :k].ravel())


def test_saved_factors_are_non_negative_and_fit_ratings(model, ratings):
    for factors, key in ((model.users, "user_id"), (model.products, "product_id")):
        assert_rows_equal(
            factors.select(key, "n_ratings"), ratings.groupBy(key).count()
        )
        assert factors.where(
            "size(factors) != 10 OR array_min(factors) < 0 OR isnan(array_max(factors))"
        ).isEmpty()
    assert (
        rating_model.compute_rmse(model.predict(ratings))
        < 0.6 * ratings.agg(F.stddev("rating")).first()[0]
    )


def test_predictions_cover_scorable_test_ratings_and_beat_mean_baseline(ratings):
    predictions = rating_model.als_predictions(ratings)
    splits = train_test_split(ratings)
    training = splits.where("split = 'train'")
    scorable = (
        splits.where("split = 'test'")
        .join(training, "user_id", "semi")
        .join(training, "product_id", "semi")
    )
    assert_rows_equal(
        predictions.select(ratings.columns), scorable.select(ratings.columns)
    )
    assert (
        rating_model.compute_rmse(predictions)
        < 0.8 * predictions.agg(F.stddev("rating")).first()[0]
    )


def test_split_is_deterministic_and_grouped_by_user_product_pair(ratings):
    splits = train_test_split(ratings)
    assert_rows_equal(splits, train_test_split(ratings.repartition(7)))
    pairs = splits.select("user_id", "product_id", "split").distinct()
    n_pairs = pairs.count()
    assert n_pairs == ratings.select("user_id", "product_id").distinct().count()
    assert abs(pairs.where("split = 'test'").count() - 0.2 * n_pairs) < 2 * math.sqrt(
        n_pairs
    )


def test_tuning_avoids_test_set_leakage_and_logs_run(ratings, warehouse):
    grid = [AlsSettings(4, 3.0, 3), AlsSettings(4, 0.15, 5)]
    tuning = tune_ratings(ratings, warehouse, grid)
    assert (
        tuning.model.settings
        == RatingModel.load(warehouse.table("tuned_rating_model")).settings
        == grid[1]
    )
    assert_rows_equal(
        tuning.report().select("is_best", "test_rmse"),
        [(False, None), (True, tuning.test_rmse)],
    )
    (run,) = warehouse.runs.read().collect()
    assert (run.status, run.params["best_max_iter"], run.metrics["rmse"]) == (
        "finished",
        "5",
        tuning.test_rmse,
    )

    corrupted_rating = F.when(F.col("split") == "test", 1000.0).otherwise(
        F.col("rating")
    )
    retuned = rating_model.tune_rating_model(
        train_test_split(ratings).withColumn("rating", corrupted_rating), grid
    )
    assert retuned.validation_rmse == pytest.approx(tuning.validation_rmse, rel=1e-4)
    assert retuned.test_rmse > 900


def test_large_trials_clean_up_shuffles_during_training(
    ratings, shuffles_left, monkeypatch
):
    monkeypatch.setattr(rating_model, "_LOAD_PER_CHECKPOINT", 1, raising=False)
    matrix = rating_model._IndexedRatings(train_test_split(ratings))
    als_settings = AlsSettings(4, 0.15, 8)
    with shuffles_left() as remaining_shuffles:
        errors = matrix.validation_errors([als_settings], seed=42, parallelism=1)
    assert errors[als_settings] < 1
    # Each ALS iteration produces two shuffles.
    assert len(remaining_shuffles) <= als_settings.max_iter


def test_shuffles_do_not_accumulate_across_large_trials(
    ratings, shuffles_left, monkeypatch
):
    monkeypatch.setattr(rating_model, "_LOAD_PER_CHECKPOINT", 1)
    matrix = rating_model._IndexedRatings(train_test_split(ratings))
    grid = [AlsSettings(factor_rank, 0.15, 2) for factor_rank in range(2, 10)]
    with shuffles_left() as remaining_shuffles:
        errors = matrix.validation_errors(grid, seed=42, parallelism=1)
    assert all(errors.values())
    # Each trial leaves at least six shuffles, and the last three trials may not have been cleaned up yet.
    assert len(remaining_shuffles) <= 24


def test_als_uses_no_more_blocks_than_memory_requires(ratings, monkeypatch):
    matrix = rating_model._IndexedRatings(ratings)
    original_fit = rating_model.ALS.fit
    block_counts = []

    def spy_fit(als, df):
        block_counts.append(als.getNumUserBlocks())
        return original_fit(als, df)

    monkeypatch.setattr(rating_model.ALS, "fit", spy_fit)
    matrix.size = 40_000_000
    for factor_rank in (10, 50):
        matrix.model(AlsSettings(factor_rank, max_iter=1), seed=42)
    assert block_counts == [8, 16]
