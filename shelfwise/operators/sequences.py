"""Ordered product sequences per user: click and review histories, baskets and embedding sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import join_with_commas
from shelfwise.operators.interactions import filter_signed_in
from shelfwise.operators.ordering import (
    concat_in_order,
    collect_ordered_chunks,
    collect_ordered_text,
)

CLICK_ORDER = ("ts", "event_id")
REVIEW_ORDER = ("interaction_date", "review_id")

SENTENCE_LENGTH = 1000


def product_clicks(events: DataFrame) -> DataFrame:
    """Return events of any type that have both a signed-in user and a product."""
    return filter_signed_in(events).filter(F.col("product_id").isNotNull())


def click_sequences(events: DataFrame) -> DataFrame:
    """Return one row per user with their clicked products in chronological order, including duplicates."""
    sequences = collect_ordered_text(
        product_clicks(events), "user_id", CLICK_ORDER, "product_id"
    )
    return sequences.toDF("user_id", "n_clicks", "click_sequence")


def review_sequences(interactions: DataFrame) -> DataFrame:
    """Return one row per user with their reviewed products in chronological order, including duplicates."""
    sequences = collect_ordered_text(
        filter_signed_in(interactions), "user_id", REVIEW_ORDER, "product_id"
    )
    return sequences.toDF("user_id", "n_reviews", "review_sequence")


def user_baskets(interactions: DataFrame) -> DataFrame:
    """Return one row per user with the distinct products in their full history, sorted by ascending id."""
    user_products = (
        filter_signed_in(interactions).select("user_id", "product_id").distinct()
    )
    return collect_ordered_text(user_products, "user_id", (), "product_id").toDF(
        "user_id", "n_products", "basket"
    )


def product_sentences(
    events: DataFrame | None,
    interactions: DataFrame | None = None,
    max_length: int = SENTENCE_LENGTH,
) -> DataFrame:
    """Convert user histories to sentences for the embedding model: ``(user_id, chunk_no, items)``.

    Uses click events, falling back to reviews if there is no click log. Histories longer than ``max_length``
    are split into chunks to bound the row size; the training context still spans chunk boundaries.
    """
    if events is not None:
        return collect_ordered_chunks(
            product_clicks(events), "user_id", CLICK_ORDER, "product_id", max_length
        )
    if interactions is None:
        raise ValueError("Sentences need either events or interactions")
    return collect_ordered_chunks(
        filter_signed_in(interactions),
        "user_id",
        REVIEW_ORDER,
        "product_id",
        max_length,
    )


def sequences_from_sentences(sentences: DataFrame) -> DataFrame:
    """Build the same rows as ``click_sequences`` from stored sentences, to avoid sorting the click log again."""
    return sentences.groupBy("user_id").agg(
        F.sum(F.size("items")).alias("n_clicks"),
        concat_in_order("chunk_no", join_with_commas("items")).alias("click_sequence"),
    )
