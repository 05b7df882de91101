"""Incremental load jobs. Each can be safely restarted after an interruption at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.checks import require_non_null_id
from shelfwise.functions.dates import month_start
from shelfwise.operators.catalog import (
    ATTRIBUTES,
    get_latest_changes,
    filter_newer_changes,
    product_catalog,
)
from shelfwise.operators.csv_lines import parse_lines
from shelfwise.operators.interactions import enrich_interactions
from shelfwise.operators.joins import join_dimension, filter_new_records
from shelfwise.session import run_concurrently
from shelfwise.sources.schemas import Feed
from shelfwise.sources.scratch import materialize, temporary_steps
from shelfwise.sources.warehouse import BatchId, Table, Warehouse


def ingest_csv_lines(
    lines: DataFrame, feed: Feed, warehouse: Warehouse, id_type: str = "bigint"
) -> DataFrame:
    """Ingest the ``(file_name, line_no, line_text)`` rows of files that have not been loaded yet.

    Valid rows are appended to ``delivered_<feed>`` and malformed lines to ``quarantined_<feed>``.
    Files are first recorded in ``loaded_<feed>_files`` under a batch id, so a restart completes
    exactly that batch before looking for new files. Returns the parse result for every line
    processed by this call.
    """
    file_log = warehouse.table(f"loaded_{feed.name}_files")
    target = warehouse.table(f"delivered_{feed.name}")
    quarantine = warehouse.table(f"quarantined_{feed.name}")

    def load_batch(file_names: DataFrame, batch_id: BatchId) -> DataFrame:
        batch_lines = join_dimension(
            lines, file_log.append(file_names, batch_id), "file_name", "left_semi"
        ).select(lines.columns)
        parsed = materialize(parse_lines(batch_lines, feed, id_type))
        malformed = parsed.filter("status != 'ok'").select(
            "file_name", "line_no", "line_text", "status", "reason"
        )
        run_concurrently(
            warehouse.spark,
            lambda: target.append(
                parsed.filter("status = 'ok'").select(*feed.columns), batch_id
            ),
            lambda: quarantine.append(malformed, batch_id),
        )
        return parsed

    file_names = lines.select("file_name").distinct()
    batch_id = file_log.next_delivery(feed.name)
    if not batch_id.number:
        return load_batch(file_names, batch_id)
    previous_batch_id = BatchId(feed.name, batch_id.number - 1)
    is_complete = target.has(previous_batch_id) and quarantine.has(previous_batch_id)
    recovered_lines = (
        parse_lines(lines, feed, id_type).limit(0)
        if is_complete
        else load_batch(file_names, previous_batch_id)
    )
    new_file_names = file_names.join(file_log.read(), "file_name", "left_anti")
    return (
        recovered_lines
        if new_file_names.isEmpty()
        else recovered_lines.union(load_batch(new_file_names, batch_id))
    )


def initialize_catalog(
    products: DataFrame, warehouse: Warehouse, afresh: bool = False
) -> None:
    """Initialize ``catalog_state`` from a product export. An existing table is overwritten only if ``afresh``."""
    table = warehouse.table("catalog_state")
    if afresh or not table.exists():
        cdc_defaults = {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("bigint"),
            "withdrawn": F.lit(False),
        }
        table.replace(product_catalog(products).withColumns(cdc_defaults))


def merge_catalog_updates(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the changes in a batch that are newer than the stored row for their product.

    Withdrawn products are kept as tombstones so that a late-arriving older change cannot restore them.
    The merge is idempotent and independent of batch order.
    """
    table = warehouse.table("catalog_state")
    with temporary_steps(warehouse.spark):
        changes = materialize(get_latest_changes(updates))
        table.upsert(
            filter_newer_changes(
                changes, table.read(matching=changes.select("product_id"))
            ),
            ["product_id"],
        )


def read_current_catalog(warehouse: Warehouse) -> DataFrame:
    """Return the active products after all merged changes, with the time each was last changed."""
    state = warehouse.read("catalog_state")
    return state.filter(~F.col("withdrawn")).select(
        "product_id", *ATTRIBUTES, "changed_at"
    )


def update_published_catalog(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge changes into the catalog that all jobs read. A newly loaded export supersedes earlier changes."""
    published = warehouse.table("product_catalog")
    initialize_catalog(
        published.read(),
        warehouse,
        afresh=not published.properties().get("has_changes"),
    )
    merge_catalog_updates(updates, warehouse)
    return published.replace(
        read_current_catalog(warehouse).drop("changed_at"),
        properties={"has_changes": True},
    )


def interaction_history(warehouse: Warehouse) -> Table:
    """Return the append-only interactions table, with one row per review, partitioned by review month."""
    return warehouse.table("interaction_history", partition_by=["review_month"])


def add_reviews(
    reviews: DataFrame, catalog: DataFrame, history: Table, batch_id: BatchId
) -> DataFrame:
    """Append the reviews in a batch that are not stored yet, and return them.

    Existing rows are never rewritten: a late-arriving review adds a file to its month's partition.
    A batch that has already been loaded is skipped.
    """
    new_reviews = reviews.withColumn(
        "review_id", require_non_null_id("review_id")
    ).dropDuplicates(["review_id"])
    if history.exists() and not history.has(batch_id):
        new_reviews = filter_new_records(new_reviews, history.read(), "review_id")
    enriched = enrich_interactions(new_reviews, catalog).withColumn(
        "review_month", month_start("interaction_date")
    )
    return history.append(enriched.hint("rebalance", "review_month"), batch_id)
