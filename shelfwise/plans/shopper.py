"""Single-shopper lookups in the published tables, for support and spot checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.assistant import prompt_intents, reply_text
from shelfwise.plans.recommend import load_offers
from shelfwise.sources.scratch import create_small_df
from shelfwise.sources.warehouse import Warehouse


def build_shopper_page(warehouse: Warehouse, user_id: str) -> dict[str, DataFrame]:
    """Return a shopper's profile, recommendations and bought-together list, keyed by section title."""

    def read_user_rows(table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        return df.filter(F.col("user_id") == _cast_user_id(df, user_id))

    bought_together = warehouse.read("bought_together")
    return {
        "Profile": read_user_rows("user_profiles"),
        "Recommendations": read_user_rows("recommendations")
        .drop("user_id")
        .orderBy("list_name", "rank"),
        "Bought together": (
            read_user_rows("bought_together_fallback")
            if bought_together.isEmpty()
            else bought_together
        ).orderBy("rank"),
    }


def generate_reply(
    warehouse: Warehouse, prompt: str, user_id: str | None = None
) -> str:
    """Return the assistant's reply to one prompt using the stored offers, without adding it to the history."""
    offers = load_offers(warehouse)
    prompt_df = create_small_df(warehouse.spark, [(prompt,)], "prompt string")
    user_prompt_df = prompt_df.withColumn(
        "user_id", _cast_user_id(offers.personal, user_id)
    )
    return reply_text(prompt_intents(user_prompt_df), offers).first()["reply"]


def _cast_user_id(df: DataFrame, user_id: str | None) -> Column:
    return F.lit(user_id).try_cast(df.schema["user_id"].dataType)
