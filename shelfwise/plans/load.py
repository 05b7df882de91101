"""Load the shop's exports into the clean tables that all downstream jobs read."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.errors import InputError
from shelfwise.operators.catalog import product_catalog
from shelfwise.operators.interactions import backfill_dates, enrich_interactions
from shelfwise.operators.popularity import top_users
from shelfwise.operators.quality import input_quality_report
from shelfwise.operators.sequences import product_sentences, sequences_from_sentences
from shelfwise.plans.publishing import publishing
from shelfwise.session import run_concurrently
from shelfwise.sources import files
from shelfwise.sources.csv_files import csv_scan
from shelfwise.sources.schemas import EVENTS, PRODUCTS, PROMPTS, REVIEWS, Feed
from shelfwise.sources.scratch import materialize, releasing
from shelfwise.sources.shop import Shop
from shelfwise.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RawInputs:
    """The shop's three raw inputs. The click log is optional."""

    products: DataFrame
    reviews: DataFrame
    events: DataFrame | None = None


@dataclass(frozen=True)
class CleanData:
    """Cleaned input tables for the training and recommendation jobs."""

    catalog: DataFrame
    interactions: DataFrame
    sentences: DataFrame

    @classmethod
    def stored_in(
        cls, warehouse: Warehouse, interactions_table: str = "interactions"
    ) -> CleanData:
        """Read the tables written by ``write_clean_tables``, optionally using another job's interactions table."""
        return cls(
            *map(
                warehouse.read,
                ("product_catalog", interactions_table, "product_sentences"),
            )
        )

    @classmethod
    def derived_from(cls, raw: RawInputs) -> CleanData:
        """Build the clean tables from raw inputs for a one-off run, without publishing them."""

        def clean_reviews() -> tuple[DataFrame, DataFrame]:
            catalog = materialize(product_catalog(raw.products))
            return catalog, materialize(enrich_interactions(raw.reviews, catalog))

        def build_sentences() -> DataFrame:
            interactions = enrich_interactions(
                raw.reviews, product_catalog(raw.products)
            )
            return materialize(product_sentences(raw.events, interactions))

        clean_tables, sentences = run_concurrently(
            raw.products.sparkSession, clean_reviews, build_sentences
        )
        return cls(*clean_tables, sentences)

    def releasing(self) -> CleanData:
        """Return the same tables bound to a session that cleans up shuffle files after each step."""
        catalog = releasing(self.catalog)
        session = catalog.sparkSession
        return CleanData(
            catalog,
            releasing(self.interactions, session),
            releasing(self.sentences, session),
        )


def read_inputs(
    folder: str | None, warehouse: Warehouse, id_type: str = "bigint"
) -> RawInputs:
    """Read Parquet tables from ``folder``, falling back to CSV. Without a folder, read the ingested CSV batches."""
    if folder is None:
        events = warehouse.table("delivered_events")
        required = map(warehouse.read, ("delivered_products", "delivered_reviews"))
        return RawInputs(*required, events.read() if events.exists() else None)
    shop = Shop(warehouse.spark, folder)
    if shop.has(PRODUCTS.name):
        return RawInputs(shop.products, shop.reviews, shop.events_if_any)
    return read_exports(warehouse.spark, folder, id_type)


def read_prompts(spark: SparkSession, folder: str | None) -> DataFrame | None:
    """Read the prompts in ``folder`` from Parquet, or from CSV with string ids. Return None if there are none."""
    if folder is None:
        return None
    shop = Shop(spark, folder)
    path = _export_path(folder, PROMPTS)
    if shop.has(PROMPTS.name):
        return shop.prompts
    return (
        csv_scan(spark, path, PROMPTS, id_type="string")
        if files.exists(spark, path)
        else None
    )


def read_exports(
    spark: SparkSession,
    folder: str,
    id_type: str = "bigint",
    events_feed: Feed = EVENTS,
) -> RawInputs:
    """Parse ``products.csv``, ``reviews.csv`` and, if there is one, ``events.csv``, each exactly once.

    Each may be a file or a folder of files. All ids have ``id_type``; one that does not fit it fails
    the job. ``events`` may declare a click log that differs, as by having line breaks in its values.
    """
    feeds = (
        [PRODUCTS, REVIEWS, events_feed]
        if files.exists(spark, _export_path(folder, events_feed))
        else [PRODUCTS, REVIEWS]
    )
    scans = [
        csv_scan(spark, _export_path(folder, feed), feed, id_type) for feed in feeds
    ]
    return RawInputs(
        *run_concurrently(spark, *(partial(materialize, scan) for scan in scans))
    )


def _export_path(folder: str, feed: Feed) -> str:
    return posixpath.join(folder, f"{feed.name}.csv")


def validate_inputs(raw: RawInputs, warehouse: Warehouse) -> None:
    """Publish the data quality report, and fail before an unusable export can overwrite valid tables."""
    report = warehouse.publish(
        "input_quality", input_quality_report(raw.products, raw.reviews, raw.events)
    )
    review_counts = {
        row.check_name: row.n_rows
        for row in report.filter("table_name = 'reviews'").collect()
    }
    failure_counts = {
        "has a known product": review_counts["no_product"]
        + review_counts["unknown_product"],
        "has a user": review_counts["no_user"],
        "has a rating": review_counts["no_rating"],
    }
    for requirement, n_failed in failure_counts.items():
        if n_failed == review_counts["rows"]:
            raise InputError(
                f"None of the {review_counts['rows']} reviews {requirement}; see the input_quality table"
            )


@publishing
def write_clean_tables(
    raw: RawInputs, warehouse: Warehouse, backfill_to: date | None = None
) -> CleanData:
    """Overwrite the catalog, interactions, top users and user sequence tables.

    Sequences come from the reviews if there is no click log. For exports without dates, set
    ``backfill_to`` to give undated reviews a date in the preceding year, flagged as backfilled.
    """
    catalog = warehouse.publish("product_catalog", product_catalog(raw.products))
    interactions = enrich_interactions(raw.reviews, catalog)
    if backfill_to is not None:
        interactions = backfill_dates(interactions, backfill_to)
    interactions = warehouse.publish("interactions", interactions)

    def publish_sequences() -> DataFrame:
        sentences = warehouse.publish(
            "product_sentences", product_sentences(raw.events, interactions)
        )
        warehouse.publish("click_sequences", sequences_from_sentences(sentences))
        return sentences

    sentences, _ = run_concurrently(
        warehouse.spark,
        publish_sequences,
        lambda: warehouse.publish("top_users", top_users(interactions)),
    )
    return CleanData(catalog, interactions, sentences)


@publishing
def load_and_clean(
    folder: str | None,
    warehouse: Warehouse,
    backfill_to: date | None = None,
    id_type: str = "bigint",
) -> CleanData:
    """Read the inputs with ``read_inputs``, validate them and publish the clean tables."""
    raw = read_inputs(folder, warehouse, id_type)
    validate_inputs(raw, warehouse)
    return write_clean_tables(raw, warehouse, backfill_to)
