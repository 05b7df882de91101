"""Streaming job that generates assistant replies to incoming prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.operators.assistant import Offers, prompt_intents, reply_text
from shelfwise.sources.warehouse import BatchId, Warehouse
from shelfwise.streaming.runner import StreamJob


def assistant_replies_job(
    prompts: DataFrame, offers: Offers, warehouse: Warehouse
) -> StreamJob:
    """Append each prompt exactly once to ``live_assistant_history``, with a reply from the stored ``offers``."""
    history = warehouse.table("live_assistant_history")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        history.append(reply_text(batch_df, offers), batch_id)

    return StreamJob(
        "assistant_replies", prompt_intents(prompts), warehouse, process_batch
    )
