"""Tests for RFM customer segmentation."""

import numpy as np
import pytest
from shelfwise.queries import segments as reports

RFM_SCHEMA = "user_id bigint, recency double, frequency double, monetary double"


@pytest.fixture(scope="module")
def profiles(spark, medium_shop):
    return reports.customer_segmentation(spark, medium_shop)


def assign_nearest_centroid(points, members, labels):
    """Return the label of each point's nearest centroid, standardizing by the mean and std of ``members``."""
    centroids = ((members - members.mean()) / members.std()).groupby(labels).mean()
    scaled = ((points - members.mean()) / members.std()).to_numpy()
    return centroids.index[
        ((scaled[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).argmin(axis=1)
    ]


def test_segment_count_sweep_flags_highest_silhouette(spark, medium_shop):
    sweep = reports.segment_count_sweep(spark, medium_shop).toPandas().set_index("k")
    assert list(sweep.index) == [2, 3, 4, 5, 6]
    assert list(sweep.index[sweep.is_best]) == [sweep.silhouette.idxmax()]
    assert sweep.silhouette.between(0.2, 1).all()
    assert 0 < sweep.cost[6] < sweep.cost[2] < 3 * sweep.n_users[2]
