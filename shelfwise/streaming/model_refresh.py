"""Retrain the rating model as reviews accumulate, while keeping its recommendations available to readers."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.collaborative import als_candidates, als_recs
from shelfwise.operators.interactions import filter_rated
from shelfwise.operators.rating_model import (
    AlsSettings,
    RatingModel,
    fit_rating_model,
    compute_rmse,
)
from shelfwise.plans.deliveries import add_reviews
from shelfwise.session import run_concurrently
from shelfwise.sources.warehouse import BatchId, Warehouse
from shelfwise.streaming.runner import StreamJob


def model_refresh_job(
    reviews: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    settings: AlsSettings = AlsSettings(),
    k: int = 5,
) -> StreamJob:
    """Append deduplicated ratings and retrain after each batch with new ones, at most once per trigger.

    A refresh overwrites ``live_rating_model`` and then ``live_recommendations``; until then readers see
    the previous recommendations. The run log records the previous model's RMSE on the unseen batch,
    which tracks drift without a holdout set.
    """
    history = warehouse.table("training_ratings", partition_by=["review_month"])
    model_table = warehouse.table("live_rating_model")
    recs_table = warehouse.table("live_recommendations")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_ratings = add_reviews(batch_df, catalog, history, batch_id)
        n_ratings = history.read().count()
        recs_metadata = recs_table.properties()
        if recs_metadata and n_ratings == recs_metadata["n_ratings"]:
            return
        metadata = {
            "model_version": recs_metadata.get("model_version", 0) + 1,
            "n_ratings": n_ratings,
        }

        def evaluate_previous_model() -> float | None:
            is_serving = (
                recs_metadata
                and model_table.properties()["model_version"]
                == recs_metadata["model_version"]
            )
            return (
                compute_rmse(RatingModel.load(model_table).predict(new_ratings))
                if is_serving
                else None
            )

        with warehouse.runs.record(
            "model_refresh", **asdict(settings), **metadata
        ) as run:
            model, run.metrics["outgoing_rmse"] = run_concurrently(
                warehouse.spark,
                lambda: fit_rating_model(history.read(), settings, single_use=True),
                evaluate_previous_model,
            )
            recs = als_recs(
                als_candidates(model.save(model_table, **metadata), k), catalog, k
            )
            recs_table.replace(
                recs.withColumn("model_version", F.lit(metadata["model_version"])),
                batch_id,
                metadata,
            )

    return StreamJob("model_refresh", filter_rated(reviews), warehouse, process_batch)
