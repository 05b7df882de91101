"""Reports from the shop assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import assistant
from shelfwise.operators.content import click_based_recs
from shelfwise.plans.recommend import answer_prompts, fit_hybrid_recs
from shelfwise.queries.catalog import (
    CHEAPEST_PRODUCTS_SQL,
    PRODUCT_CATALOG_SQL,
    TRENDING_PRODUCTS_SQL,
)
from shelfwise.queries.content import HYBRID_RERANK_SQL
from shelfwise.queries.views import ShopViews
from shelfwise.sources.warehouse import Warehouse

REPLY_COLUMNS = ("prompt_id", "user_id", "intent", "product_ids", "reply")


def _build_click_based_offers(shop: ShopViews) -> assistant.Offers:
    personal_recs = click_based_recs(shop.events, shop.anchors, shop.catalog)
    return assistant.prepare_offers(shop.reviews, shop.catalog, personal_recs)


def prompt_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each prompt's intent as cheap, trending or personal by keyword matching."""
    return assistant.prompt_intents(ShopViews(spark, data_dir).prompts).select(
        "prompt_id", "user_id", "intent"
    )


PROMPT_INTENTS_SQL = """
SELECT prompt_id, user_id,
       CASE WHEN regexp_matches(lower(prompt), 'rẻ|cheap') THEN 'cheap'
            WHEN regexp_matches(lower(prompt), 'hot|nhiều') THEN 'trending' ELSE 'personal' END AS intent
FROM prompts"""


def intent_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top three products for each prompt, using click-based personalized recommendations."""
    shop = ShopViews.with_stored_catalog(spark, data_dir)
    return assistant.intent_retrieval(
        assistant.prompt_intents(shop.prompts), _build_click_based_offers(shop)
    )


INTENT_RETRIEVAL_SQL = f"""
WITH intents AS ({PROMPT_INTENTS_SQL}), answers AS (
    SELECT prompt_id, rank, intent, product_id FROM intents JOIN ({CHEAPEST_PRODUCTS_SQL}) ON intent = 'cheap'
    UNION ALL
    SELECT prompt_id, rank, intent, product_id FROM intents JOIN ({TRENDING_PRODUCTS_SQL}) ON intent = 'trending'
    UNION ALL
    SELECT prompt_id, rank, intent, product_id FROM intents JOIN ({HYBRID_RERANK_SQL}) USING (user_id)
    WHERE intent = 'personal'
)
SELECT prompt_id, rank, intent, product_id, product_name, brand, price
FROM answers JOIN ({PRODUCT_CATALOG_SQL}) USING (product_id) WHERE rank <= 3"""


def reply_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reply to each prompt. Personalized recommendations are click-based, so no model is needed."""
    shop = ShopViews.with_stored_catalog(spark, data_dir)
    replies = assistant.reply_text(
        assistant.prompt_intents(shop.prompts), _build_click_based_offers(shop)
    )
    return replies.select(*REPLY_COLUMNS)


REPLY_TEXT_SQL = f"""
WITH worded AS (
    SELECT prompt_id, string_agg(product_id::VARCHAR, ',' ORDER BY rank) AS product_ids,
           string_agg('- ' || coalesce(product_name, 'Unnamed product') || ' (' || coalesce(brand, 'no brand') || '): '
                      || coalesce('$' || price::VARCHAR::DECIMAL(38, 2), 'price on request'),
                      chr(10) ORDER BY rank) AS entries
    FROM ({INTENT_RETRIEVAL_SQL}) GROUP BY prompt_id
)
SELECT prompt_id, user_id, intent, coalesce(product_ids, '') AS product_ids,
       concat_ws(chr(10), 'Hello! Here are our ' || intent || ' picks for you:',
                 coalesce(entries, 'We have nothing to suggest just yet.'),
                 'Is there anything you would like to know more about?') AS reply
FROM ({PROMPT_INTENTS_SQL}) LEFT JOIN worded USING (prompt_id)"""


def assistant_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each prompt, using the hybrid recommender for personalization, and store the history."""
    shop = ShopViews.with_stored_catalog(spark, data_dir)
    personal_recs = fit_hybrid_recs(shop.model_interactions, shop.catalog)
    offers = assistant.prepare_offers(shop.reviews, shop.catalog, personal_recs)
    return answer_prompts(
        shop.prompts, offers, Warehouse.scratch(spark, "assistant")
    ).select(*REPLY_COLUMNS)
