"""Publish the shop page's recommendation lists for all users and answer assistant prompts."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import assistant, baskets, collaborative, content
from shelfwise.operators.catalog import select_recommended_products, with_attributes
from shelfwise.operators.embeddings import (
    click_context_recs,
    embedding_neighbors,
    named_neighbors,
)
from shelfwise.operators.fold_in import fold_in_users
from shelfwise.operators.interactions import filter_rated
from shelfwise.operators.joins import cross_join_users, join_dimension
from shelfwise.operators.popularity import trending_products
from shelfwise.operators.rating_model import RatingModel, fit_rating_model
from shelfwise.plans import train
from shelfwise.plans.load import CleanData
from shelfwise.plans.publishing import publishing
from shelfwise.session import run_concurrently
from shelfwise.sources.scratch import materialize
from shelfwise.sources.warehouse import Warehouse


@publishing
def recommend_all_users(
    data: CleanData, warehouse: Warehouse, approximate: bool = False
) -> DataFrame:
    """Overwrite the published recommendations: seven lists per user and the shared bought-together list.

    Models saved in the warehouse are reused; missing ones are trained and saved first. With
    ``approximate``, model-based lists use the cheaper approximate searches meant for very large catalogs.
    """
    data = data.releasing()
    _publish_recommendations(
        data, Warehouse(data.catalog.sparkSession, warehouse.folder), approximate
    )
    return warehouse.read("recommendations")


def _publish_recommendations(
    data: CleanData, warehouse: Warehouse, approximate: bool
) -> None:
    catalog = data.catalog
    anchors = materialize(content.user_anchors(data.interactions, catalog))

    def build_model_recs() -> list[DataFrame]:
        model_table = warehouse.table("rating_model")
        if not model_table.exists():
            train.train_rating_model(filter_rated(data.interactions), warehouse)
        search = (
            collaborative.als_candidates_approx
            if approximate
            else collaborative.als_candidates
        )
        candidates = warehouse.publish(
            "als_candidates", search(RatingModel.load(model_table))
        )
        hybrid_recs = warehouse.publish(
            "hybrid_recs", _build_hybrid_recs(candidates, anchors, catalog)
        )
        als_recs = collaborative.als_recs(candidates, catalog).join(anchors, "user_id")
        return [
            _entries("als", als_recs, "score"),
            _entries("hybrid", hybrid_recs, "hybrid_score"),
        ]

    def build_context_recs() -> list[DataFrame]:
        embeddings_table = warehouse.table("item_embeddings")
        vectors = (
            embeddings_table.read()
            if embeddings_table.exists()
            else train.train_embeddings(data.sentences, warehouse, catalog)
        )
        context_recs = click_context_recs(
            anchors, vectors, catalog, approximate=approximate
        )
        return [_entries("context", context_recs, "similarity")]

    def build_catalog_recs() -> list[DataFrame]:
        trending = trending_products(data.interactions, catalog).select(
            "rank", "product_id", "n_reviews"
        )
        similar_products = materialize(
            content.cosine_similar_products(catalog, content.anchor_targets(anchors))
        )
        return [
            _entries("trending", cross_join_users(anchors, trending), "n_reviews"),
            _entries("category", content.same_category_recs(anchors, catalog)),
            _entries("brand", content.same_brand_recs(anchors, catalog)),
            _entries(
                "cosine", content.neighbor_recs(anchors, similar_products), "similarity"
            ),
        ]

    *rec_groups, _ = run_concurrently(
        warehouse.spark,
        build_model_recs,
        build_context_recs,
        build_catalog_recs,
        lambda: _publish_bought_together(data, anchors, warehouse),
    )
    all_recs = reduce(DataFrame.union, (recs for group in rec_groups for recs in group))
    warehouse.publish("recommendations", with_attributes(all_recs, catalog))


def _publish_bought_together(
    data: CleanData, anchors: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite both the bought-together table and its fallback, so new rules never leave a stale fallback."""
    rules_table = warehouse.table("association_rules")
    rules = (
        rules_table.read()
        if rules_table.exists()
        else train.train_basket_rules(data.interactions, warehouse)
    )
    warehouse.publish("bought_together", baskets.bought_together(rules, data.catalog))
    warehouse.publish(
        "bought_together_fallback",
        baskets.bought_together_fallback(rules, anchors, data.catalog),
    )


def _entries(
    list_name: str, recs: DataFrame, score_column: str | None = None
) -> DataFrame:
    score = F.col(score_column) if score_column else F.lit(None)
    return recs.select(
        "user_id",
        F.lit(list_name).alias("list_name"),
        "rank",
        "anchor_id",
        "product_id",
        score.cast("double").alias("score"),
    )


@publishing
def serve_active_users(
    ratings: DataFrame, recent: DataFrame, warehouse: Warehouse, k: int = 5
) -> RatingModel:
    """Fold in users with ``recent`` ratings of the saved model's products, between training runs.

    Each user is refitted on all their ``ratings``. Their factors overwrite ``active_user_factors`` and their
    top ``k`` products overwrite ``active_user_recs``, so ``recent`` should hold all ratings since training.
    The saved model is not modified. Returns a model with its product factors and the refitted users.
    """
    model_table = warehouse.table("rating_model")
    model = RatingModel.load(model_table)
    active_users = (
        join_dimension(recent, model.products, "product_id", "left_semi")
        .select("user_id")
        .distinct()
    )
    factors = fold_in_users(
        model, join_dimension(ratings, active_users, "user_id", "left_semi")
    )
    refitted_model = replace(
        model,
        users=warehouse.table("active_user_factors").replace(
            factors, None, model_table.properties()
        ),
    )
    warehouse.publish(
        "active_user_recs", collaborative.als_candidates(refitted_model, k)
    )
    return refitted_model


@publishing
def publish_similar_products(
    vectors: DataFrame, catalog: DataFrame, warehouse: Warehouse, k: int = 5
) -> DataFrame:
    """Overwrite ``similar_products`` with each product's ``k`` nearest neighbours, filtered to catalog products."""
    neighbors = named_neighbors(
        embedding_neighbors(vectors, k=k), catalog, "brand", "category"
    )
    return warehouse.publish("similar_products", neighbors)


def fit_hybrid_recs(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit a rating model and return only the hybrid recommendations. The model is not saved."""
    model, anchors = run_concurrently(
        catalog.sparkSession,
        lambda: fit_rating_model(filter_rated(interactions)),
        lambda: materialize(content.user_anchors(interactions, catalog)),
    )
    return _build_hybrid_recs(collaborative.als_candidates(model), anchors, catalog)


def _build_hybrid_recs(
    candidates: DataFrame, anchors: DataFrame, catalog: DataFrame
) -> DataFrame:
    return content.hybrid_recs(
        candidates, anchors, select_recommended_products(candidates, catalog)
    )


def publish_offers(
    reviews: DataFrame,
    catalog: DataFrame,
    personal_recs: DataFrame,
    warehouse: Warehouse,
) -> assistant.Offers:
    """Precompute and publish the assistant's offers to avoid computing them for each prompt."""
    offers = assistant.prepare_offers(reviews, catalog, personal_recs)
    published = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish("shared_offers", offers.shared),
        lambda: warehouse.publish("personal_offers", offers.personal),
    )
    return assistant.Offers(*published)


def load_offers(warehouse: Warehouse) -> assistant.Offers:
    """Read the offers last written by ``publish_offers``."""
    return assistant.Offers(
        warehouse.read("shared_offers"), warehouse.read("personal_offers")
    )


def answer_prompts(
    prompts: DataFrame, offers: assistant.Offers, warehouse: Warehouse
) -> DataFrame:
    """Answer new prompts, append them with their replies to the history, and return the full history."""
    history = warehouse.table("assistant_history")
    if history.exists():
        prompts = prompts.join(history.read(), "prompt_id", "left_anti")
    history.append(assistant.reply_text(assistant.prompt_intents(prompts), offers))
    return history.read()
