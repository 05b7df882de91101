"""Train the four models, save them for the serving jobs and log each run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfwise.operators import baskets, segments
from shelfwise.operators.catalog import with_in_catalog
from shelfwise.operators.indexing import (
    item_index_map,
    item_norms,
    rating_matrix,
    user_index,
)
from shelfwise.operators.interactions import filter_rated
from shelfwise.operators.ordering import top_k_per_group
from shelfwise.operators.rating_model import (
    SEARCH_GRID,
    AlsSettings,
    RatingModel,
    TuningResult,
    fit_rating_model,
    tune_rating_model,
)
from shelfwise.operators.skip_gram import SkipGramSettings, item_embeddings
from shelfwise.plans.load import CleanData
from shelfwise.plans.publishing import publishing
from shelfwise.session import run_concurrently
from shelfwise.sources.scratch import materialize, create_small_df
from shelfwise.sources.warehouse import Warehouse

# Maps each model to its run name and the logged params and metrics shown on the scorecard.
SCORECARD = {
    "ratings": (
        "rating_tuning",
        ("best_rank", "best_reg_param", "best_max_iter", "rmse"),
    ),
    "baskets": ("basket_rules", ("min_support", "min_confidence", "average_lift")),
    "segments": ("segments", ("silhouette",)),
    "embeddings": ("embeddings", ("vocabulary_size",)),
}


@publishing
def write_rating_matrix(
    interactions: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish the user and product indexes, the encoded rating matrix and each product's rating norm."""
    users, products, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish("user_index", user_index(interactions)),
        lambda: warehouse.publish(
            "product_index", item_index_map(interactions, catalog)
        ),
        lambda: warehouse.publish("item_norms", item_norms(filter_rated(interactions))),
    )
    return warehouse.publish(
        "rating_matrix", rating_matrix(interactions, users, products)
    )


@publishing
def tune_ratings(
    ratings: DataFrame, warehouse: Warehouse, grid: Sequence[AlsSettings] = SEARCH_GRID
) -> TuningResult:
    """Grid-search the ALS hyperparameters, then save the evaluated model and the search results."""
    with warehouse.runs.record("rating_tuning", n_settings=len(grid)) as run:
        tuning = tune_rating_model(ratings, grid)
        best = tuning.model.settings
        run.params.update(
            best_rank=best.factor_rank,
            best_reg_param=best.reg_param,
            best_max_iter=best.max_iter,
        )
        run.metrics["rmse"] = tuning.test_rmse
        saved_model = tuning.model.save(
            warehouse.table("tuned_rating_model"), run_id=run.run_id
        )
        warehouse.publish("rating_tuning", tuning.report())
    return replace(tuning, model=saved_model)


@publishing
def train_rating_model(
    ratings: DataFrame, warehouse: Warehouse, settings: AlsSettings = AlsSettings()
) -> RatingModel:
    """Fit and save the serving model, training on all ratings so that it covers every user."""
    with warehouse.runs.record("rating_model", **asdict(settings)) as run:
        return fit_rating_model(ratings, settings).save(
            warehouse.table("rating_model"), run_id=run.run_id
        )


@publishing
def train_basket_rules(
    interactions: DataFrame,
    warehouse: Warehouse,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
) -> DataFrame:
    """Mine and publish frequent itemsets and association rules from full user histories; return the rules."""
    with warehouse.runs.record(
        "basket_rules", min_support=min_support, min_confidence=min_confidence
    ) as run:
        publish_itemsets = partial(warehouse.publish, "frequent_itemsets")
        itemsets = baskets.frequent_itemsets(
            baskets.basket_items(interactions), min_support, store=publish_itemsets
        )
        rules, observation = (
            baskets.association_rules(itemsets, min_confidence),
            Observation(),
        )
        rules = warehouse.publish(
            "association_rules", rules.observe(observation, *baskets.lift_figures())
        )
        run.metrics.update(observation.get)
    return rules


@publishing
def train_segments(
    interactions: DataFrame, warehouse: Warehouse, as_of: date, k: int = 3
) -> DataFrame:
    """Cluster users on RFM features, save the model, then publish and return the user profiles."""
    with warehouse.runs.record("segments", k=k, as_of=as_of) as run:
        # Fitting may reread shuffle output, so it must not run in a session that cleans up shuffle files.
        rfm_features = materialize(segments.rfm(interactions, as_of), warehouse.spark)
        model = segments.fit_segments(rfm_features, k)
        clustered = model.scaling.apply(
            model.assign(segments.complete_figures(rfm_features))
        )
        profiles, score, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish("user_profiles", model.assign(rfm_features)),
            lambda: segments.score_clustering(clustered),
            lambda: model.save(warehouse.table("segment_model")),
        )
        run.metrics.update(score._asdict())
    return profiles


def rescore_segments(
    interactions: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Assign users to the saved segments by current RFM features and join their training-time segment."""
    model = segments.SegmentModel.load(warehouse.table("segment_model"))
    current_segments = model.assign(
        segments.complete_figures(segments.rfm(interactions, as_of))
    )
    previous_segments = warehouse.read("user_profiles").select(
        "user_id", F.col("segment").alias("segment_before")
    )
    return current_segments.join(previous_segments, "user_id", "left").select(
        "user_id",
        *segments.FIGURES,
        "segment_before",
        F.col("segment").alias("segment_now"),
    )


@publishing
def train_embeddings(
    sentences: DataFrame,
    warehouse: Warehouse,
    catalog: DataFrame | None = None,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Train and publish product embeddings, adding an ``in_catalog`` flag if a catalog is given."""
    with warehouse.runs.record("embeddings", **asdict(settings)) as run:
        vectors = item_embeddings(sentences, settings)
        if catalog is not None:
            vectors = with_in_catalog(vectors, catalog).select(
                "product_id", "n_clicks", "in_catalog", "vector"
            )
        vectors = warehouse.publish("item_embeddings", vectors)
        run.metrics["vocabulary_size"] = vectors.count()
    return vectors


def train_all_models(
    data: CleanData,
    warehouse: Warehouse,
    as_of: date,
    grid: Sequence[AlsSettings] = SEARCH_GRID,
) -> DataFrame:
    """Train and save the four models concurrently, then publish and return their scorecard."""
    data = data.releasing()

    def tune_and_train_rating_model() -> None:
        ratings = filter_rated(data.interactions)
        train_rating_model(
            ratings, warehouse, tune_ratings(ratings, warehouse, grid).model.settings
        )

    run_concurrently(
        warehouse.spark,
        tune_and_train_rating_model,
        lambda: write_rating_matrix(data.interactions, data.catalog, warehouse),
        lambda: train_basket_rules(data.interactions, warehouse),
        lambda: train_segments(data.interactions, warehouse, as_of),
        lambda: train_embeddings(data.sentences, warehouse, data.catalog),
    )
    return warehouse.publish("model_scorecard", model_scorecard(warehouse))


def model_scorecard(warehouse: Warehouse) -> DataFrame:
    """Return ``(model, name, value)`` rows from each model's latest finished run. Unlogged values are null."""
    finished = warehouse.runs.read().filter("status = 'finished'")
    latest_runs = {
        run["name"]: run
        for run in top_k_per_group(
            finished, ["name"], [F.desc("ended_at")], 1
        ).collect()
    }
    rows = []
    for model, (run_name, field_names) in SCORECARD.items():
        logged = (
            {**latest_runs[run_name].params, **latest_runs[run_name].metrics}
            if run_name in latest_runs
            else {}
        )
        rows += [
            (model, name, None if logged.get(name) is None else float(logged[name]))
            for name in field_names
        ]
    return create_small_df(
        warehouse.spark, rows, "model string, name string, value double"
    )
