"""Multi-step jobs clean up shuffle files from completed steps."""

import time

import pytest

from shelfwise.operators.interactions import filter_rated
from shelfwise.operators.rating_model import AlsSettings
from shelfwise.plans import recommend, train
from shelfwise.queries.views import AS_OF, ShopViews

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def data(spark, small_shop):
    return ShopViews(spark, small_shop).clean_data()


def test_training_cleans_up_rating_encoding_shuffles(
    data, warehouse, settings, shuffles_left, monkeypatch
):
    for job in ("train_basket_rules", "train_segments", "train_embeddings"):
        monkeypatch.setattr(train, job, lambda *args: None)
    with settings(NO_BROADCAST_SETTINGS), shuffles_left() as remaining_shuffles:
        metrics = train.train_all_models(
            data, warehouse, AS_OF, [AlsSettings(max_iter=1)]
        )
    # ALS retains five shuffles for each of its two fits, and the evaluation metrics add one more.
    assert len(remaining_shuffles) <= 11
    assert metrics.filter("name = 'rmse'").first().value > 0


def test_publishing_recommendations_cleans_up_intermediate_shuffles(
    data, warehouse, shuffles_left
):
    train.train_rating_model(
        filter_rated(data.interactions), warehouse, AlsSettings(max_iter=1)
    )
    with shuffles_left() as remaining_shuffles:
        recommendations = recommend.recommend_all_users(data, warehouse)
    assert len(remaining_shuffles) <= 3
    assert (
        recommendations.select("list_name").distinct().count() == 7
        and recommendations.sparkSession is warehouse.spark
    )
