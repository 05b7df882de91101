"""Tests that compare each vector search strategy with brute-force scoring."""

import numpy as np
import pytest

from shelfwise.operators import content, vector_search
from shelfwise.operators.vector_search import SearchLimits
from shelfwise.queries.features import ATTRIBUTE_INDEX_SQL
from shelfwise.queries.views import ShopViews
from shelfwise.sources.scratch import create_small_df
from tests.comparing import assert_rows_equal, run_sql

CELL_SEARCH_LIMITS = SearchLimits(
    broadcast_items=40, items_per_cell=30, rows_per_tile=100
)
both_layouts = pytest.mark.parametrize(
    "limits", [SearchLimits(), CELL_SEARCH_LIMITS], ids=["broadcast", "cells"]
)


def make_vector_df(spark, matrix, id_prefix):
    return create_small_df(
        spark,
        enumerate(matrix.tolist()),
        f"{id_prefix}_id bigint, vector array<double>",
    )


def normalize_rows(matrix):
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def reference_top_k(scores, k):
    top_indices = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :k]
    return [
        (query, position + 1, int(item), float(scores[query, item]))
        for query, items in enumerate(top_indices)
        for position, item in enumerate(items)
        if scores[query, item] > -np.inf
    ]


@both_layouts
@pytest.mark.parametrize("size", [3, 24])
def test_cosine_search_is_exact_with_duplicates_ties_and_extreme_norms(
    spark, limits, size
):
    rng = np.random.default_rng(size)
    matrix = rng.integers(-3, 4, (450, size)).astype(float)
    matrix[~matrix.any(axis=1)] = 1
    matrix[::3] = matrix[0] * rng.choice([1, 2, 4], (150, 1))
    matrix[1] *= 1e200
    matrix[2] *= 1e-200
    scores = normalize_rows(matrix) @ normalize_rows(matrix).T
    np.fill_diagonal(scores, -np.inf)
    queries = make_vector_df(spark, matrix, "query")
    items = make_vector_df(spark, matrix, "item")
    assert_rows_equal(
        vector_search.top_by_cosine(queries, items, 5, limits=limits),
        reference_top_k(scores, 5),
    )


def test_multi_block_search_is_exact_and_cleans_up_shuffle_files(spark, shuffles_left):
    matrix = np.random.default_rng(2).normal(
        size=(40 * (spark.sparkContext.defaultParallelism // 2 + 3), 12)
    )
    scores = normalize_rows(matrix) @ normalize_rows(matrix).T
    np.fill_diagonal(scores, -np.inf)
    queries = make_vector_df(spark, matrix, "query")
    items = make_vector_df(spark, matrix, "item")
    with shuffles_left() as remaining_shuffles:
        actual = vector_search.top_by_cosine(
            queries, items, 5, limits=CELL_SEARCH_LIMITS
        )
        assert_rows_equal(actual, reference_top_k(scores, 5))
    # Counting the queries and items takes three small shuffles.
    assert len(remaining_shuffles) <= 3


@pytest.mark.parametrize("search", ["cosine", "dot_product"])
def test_block_pruning_on_large_page_preserves_top_k_and_ties(spark, search):
    rng = np.random.default_rng(9)
    matrix = rng.integers(1, 25, (3000, 3)).astype(float)
    matrix[::3] = matrix[0]
    scores = matrix @ matrix.T
    if search == "cosine":
        scores = normalize_rows(matrix) @ normalize_rows(matrix).T
        np.fill_diagonal(scores, -np.inf)
    queries = make_vector_df(spark, matrix, "query")
    items = make_vector_df(spark, matrix, "item")
    assert_rows_equal(
        getattr(vector_search, f"top_by_{search}")(queries, items, 5),
        reference_top_k(scores, 5),
    )


@both_layouts
def test_dot_product_search_is_exact_with_any_number_of_exclusions(spark, limits):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(600, 6))
    items = rng.normal(size=(300, 6)) * rng.uniform(0.2, 1, (300, 1))
    queries[0], items[:2] = 0, 0
    scores = queries @ items.T
    excluded = rng.random(scores.shape) < 0.05
    excluded[1], excluded[2, 3:], excluded[3] = (
        True,
        True,
        scores[3] > np.quantile(scores[3], 0.1),
    )
    scores[excluded] = -np.inf
    exclusions = create_small_df(
        spark,
        [*np.argwhere(excluded).tolist(), (4, 9999), (4, None)],
        "query_id long, item_id long",
    )

    actual = vector_search.top_by_dot_product(
        make_vector_df(spark, queries, "query"),
        make_vector_df(spark, items, "item"),
        5,
        exclusions,
        limits,
    ).collect()

    expected = [
        (query, rank, score) for query, rank, _, score in reference_top_k(scores, 5)
    ]
    assert_rows_equal([(row.query_id, row.rank, row.score) for row in actual], expected)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.item_id]) for row in actual
    )
    assert len({(row.query_id, row.item_id) for row in actual}) == len(actual)


@pytest.mark.parametrize("lengths_vary", [True, False])
def test_approximate_dot_product_search_maintains_recall_with_varied_or_unit_norms(
    spark, lengths_vary
):
    rng = np.random.default_rng(2)
    queries = np.abs(rng.normal(size=(1500, 8)))
    items = np.abs(rng.normal(size=(3000, 8)))
    items = items if lengths_vary else normalize_rows(items)
    scores = queries @ items.T
    actual = vector_search.top_by_dot_product_approx(
        make_vector_df(spark, queries, "query"),
        make_vector_df(spark, items, "item"),
        10,
        scouts=100,
    ).toPandas()
    assert len(actual) == 15_000
    assert np.allclose(actual.score, scores[actual.query_id, actual.item_id])
    assert (
        np.mean(actual.score >= np.sort(scores, axis=1)[actual.query_id, -10] - 1e-9)
        > 0.95
    )


def test_approximate_cosine_search_handles_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(4).normal(size=(1500, 16))
    matrix[::3] = matrix[0]
    scores = normalize_rows(matrix) @ normalize_rows(matrix).T
    np.fill_diagonal(scores, -np.inf)
    queries = make_vector_df(spark, matrix, "query")
    items = make_vector_df(spark, matrix, "item")
    actual = vector_search.top_by_cosine_approx(queries, items, 5).toPandas()
    assert len(actual) == 7500 and np.allclose(
        actual.score[actual.query_id % 3 == 0], 1
    )
    assert actual.score.mean() > 0.98 * np.sort(scores)[:, -5:].mean()


def test_approximate_search_returns_k_results_when_probed_cells_have_too_few_items(
    spark,
):
    matrix = np.random.default_rng(3).normal(size=(90, 4))
    matrix[::3] = matrix[0]
    queries = make_vector_df(spark, matrix, "query")
    items = make_vector_df(spark, matrix, "item")
    actual = vector_search.top_by_cosine_approx(queries, items, 12, probes=1)
    assert_rows_equal(
        actual.select("query_id", "rank"),
        [(query, rank) for query in range(90) for rank in range(1, 13)],
    )


@pytest.mark.parametrize(
    "limits", [SearchLimits(), SearchLimits(8, 8)], ids=["broadcast", "cells"]
)
@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_cosine_similar_products_match_brute_force(spark, request, shop, limits):
    folder = request.getfixturevalue(shop)
    catalog = ShopViews(spark, folder).catalog
    prices = dict(
        catalog.dropna(subset=["category", "brand", "price"])
        .select("product_id", "price")
        .collect()
    )
    vectors = {
        key: (*codes, prices[key])
        for key, *codes in run_sql(ATTRIBUTE_INDEX_SQL, folder)[1]
        if key in prices
    }
    product_ids = [key for key, vector in vectors.items() if any(vector)]
    matrix = normalize_rows(np.array([vectors[key] for key in product_ids]))
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)

    actual = content.cosine_similar_products(catalog, limits=limits).collect()

    assert (
        len(actual)
        == len({(row.product_id, row.similar_id) for row in actual})
        == 5 * len(product_ids)
    )
    for row in actual:
        product_scores = scores[product_ids.index(row.product_id)]
        assert row.cosine == pytest.approx(
            product_scores[product_ids.index(row.similar_id)], abs=1e-13
        )
        assert row.cosine == pytest.approx(
            np.sort(product_scores)[-row.rank], abs=1e-13
        )
