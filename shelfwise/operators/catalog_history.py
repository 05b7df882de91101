"""Catalog history as a slowly changing dimension (SCD Type 2), with point-in-time lookups.

Reviews have daily granularity, so only the last change of each day is kept. A product therefore has
at most one version per day, and its history fits in one task however often it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.catalog import ATTRIBUTES, get_latest_changes
from shelfwise.operators.joins import join_dimension

_VERSION_COLUMNS = ("status", "update_id", *ATTRIBUTES)


def catalog_history(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each product's versions, valid over ``[valid_from, valid_to)``; a null bound is open-ended.

    ``status`` is ``original`` for the exported row, otherwise ``updated`` or ``withdrawn`` (which has null attributes).
    """
    changes = get_latest_changes(
        updates.withColumn("valid_from", F.col("changed_at").cast("date")),
        per=["valid_from"],
    )
    status = F.when(F.col("withdrawn"), "withdrawn").otherwise("updated")
    changes = changes.withColumns(
        {name: F.when(~F.col("withdrawn"), F.col(name)) for name in ATTRIBUTES}
    )
    versions = changes.withColumn("status", status).unionByName(
        catalog.withColumn("status", F.lit("original")), allowMissingColumns=True
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    return versions.select(
        "product_id", "valid_from", valid_to.alias("valid_to"), *_VERSION_COLUMNS
    )


def join_version_as_of(rows: DataFrame, history: DataFrame, date_col: str) -> DataFrame:
    """Join each row to its product's version as of ``date_col``; ``status`` is ``unknown`` if there is none.

    Versions are forward-filled over the distinct lookup dates, so each row matches at most one.
    """
    join_keys = ["product_id", date_col]
    versions = history.select(
        "product_id",
        F.col("valid_from").alias(date_col),
        F.struct(*_VERSION_COLUMNS).alias("version"),
    )
    timeline = versions.unionByName(
        rows.select(join_keys).distinct(), allowMissingColumns=True
    )
    window = Window.partitionBy("product_id").orderBy(date_col, F.isnull("version"))
    filled = timeline.withColumn(
        "held", F.last("version", ignorenulls=True).over(window)
    ).filter(F.isnull("version"))
    joined = join_dimension(rows, filled.drop("version"), join_keys, "left").select(
        *rows.columns, "held.*"
    )
    return joined.fillna({"status": "unknown"})
