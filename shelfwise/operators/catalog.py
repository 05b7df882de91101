"""Product catalog deduplication, lookups and change processing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import finite_or_null
from shelfwise.operators.joins import join_dimension
from shelfwise.sources.scratch import materialize, materialize_with_metrics

ATTRIBUTES = ("product_name", "category", "brand", "price")

_MOST_BROADCAST_IDS = 1_000_000


def product_catalog(products: DataFrame) -> DataFrame:
    """Deduplicate the product export to one row per product id.

    Keeps the entire first row when ordered by name, category, brand and price (nulls first), so the
    result does not depend on input order. Non-finite prices become null.
    """
    cleaned = products.filter(F.col("product_id").isNotNull()).withColumn(
        "price", finite_or_null("price")
    )
    deduplicated = cleaned.groupBy("product_id").agg(
        F.min(F.struct(*ATTRIBUTES)).alias("row")
    )
    return deduplicated.select("product_id", "row.*")


def filter_complete_products(catalog: DataFrame) -> DataFrame:
    """Return products with a non-null category, brand and price."""
    return catalog.dropna(subset=["category", "brand", "price"])


def with_attributes(rows: DataFrame, catalog: DataFrame, *attributes: str) -> DataFrame:
    """Append catalog attributes (all four by default) to rows; unknown products are dropped."""
    attributes = attributes or ATTRIBUTES
    facts = rows.drop(*attributes)
    joined = join_dimension(
        facts, catalog.select("product_id", *attributes), "product_id"
    )
    return joined.select(*facts.columns, *attributes)


def select_recommended_products(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog rows referenced by the stored recommendations in ``recs``.

    Recommendations concentrate on a few products. Materializing this subset lets Spark see whether
    it is small enough to broadcast, which avoids shuffling the recommendations to add attributes.
    """
    recommended_ids = materialize(recs.select("product_id").distinct())
    return materialize(catalog.join(recommended_ids, "product_id", "left_semi"))


def of_known_products(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose product is in the catalog."""
    return join_dimension(
        rows, catalog.select("product_id"), "product_id", "left_semi"
    ).select(rows.columns)


def without_unknown_products(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the same rows as ``of_known_products``, optimised for a stored log far larger than the catalog.

    Only distinct ids are joined to the catalog. If few of them are unmatched, their rows are
    removed with a broadcast anti-join, so the log is not shuffled.
    """
    non_null_rows = rows.dropna(subset=["product_id"])
    unmatched = materialize(non_null_rows.select("product_id").distinct()).join(
        catalog, "product_id", "left_anti"
    )
    unknown_ids, n_unknown = materialize_with_metrics(unmatched, F.count("*"))
    if n_unknown > _MOST_BROADCAST_IDS:
        return of_known_products(rows, catalog)
    return non_null_rows.join(
        F.broadcast(unknown_ids), "product_id", "left_anti"
    ).select(rows.columns)


def with_in_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append an ``in_catalog`` flag indicating whether the row's product is in the catalog."""
    catalog_ids = catalog.select("product_id", F.lit(True).alias("in_catalog"))
    flagged = join_dimension(rows, catalog_ids, "product_id", "left").fillna(
        {"in_catalog": False}
    )
    return flagged.select(*rows.columns, "in_catalog")


def get_latest_changes(updates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each product's latest update by ``(changed_at, update_id)``, overall or ``per`` period."""
    cleaned = updates.withColumns(
        {
            "price": finite_or_null("price"),
            "withdrawn": F.col("withdrawn").eqNullSafe(True),
        }
    )
    latest = F.max(F.struct("changed_at", "update_id", "withdrawn", *ATTRIBUTES))
    changes = (
        cleaned.groupBy("product_id", *per)
        .agg(latest.alias("row"))
        .select("product_id", *per, "row.*")
    )
    return changes.select(
        "product_id", *per, *ATTRIBUTES, "changed_at", "update_id", "withdrawn"
    )


def filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the changes that are newer than the last change ``applied`` to the same product, if any."""
    version = F.struct("changed_at", "update_id")
    applied_versions = applied.filter(F.col("changed_at").isNotNull()).select(
        "product_id", version.alias("before")
    )
    joined = changes.join(applied_versions, "product_id", "left")
    return joined.filter(F.col("before").isNull() | (version > F.col("before"))).drop(
        "before"
    )
