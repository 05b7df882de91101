"""Benchmark decontamination: detect documents that contain exact or fuzzy matches of benchmark items."""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import SEED, hash_bucket
from shelfwise.llm.steps import (
    ROW_KEY,
    materialize_for_join,
    select_keyed_texts,
    filter_by_row_keys,
)
from shelfwise.llm.tasks import cgk
from shelfwise.sources.scratch import materialize


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    recall: float = 0.95,
    bytes_per_pass: int = 2**21,
    seed: int = SEED,
) -> DataFrame:
    """Return the best match per document and item as ``(doc_id, text_key, item_id, distance, start, end)``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. Texts are compared word by
    word, ignoring case, punctuation and whitespace. A passage matches if its word-level Levenshtein
    distance is at most ``max_edit_ratio`` times the item's word count. Spans are in code points.

    Every match is verified exactly. Exact matches are always found. CGK random walks are added
    until items at the maximum edit distance reach the target ``recall``; ``ValueError`` is raised if
    it is unreachable. The documents are not shuffled. Tasks receive an index covering about
    ``bytes_per_pass`` bytes of items, so a larger benchmark takes multiple passes.

    Texts that are null or have no words never match, on either side. Null ids are passed through.
    Duplicate items count once, while duplicate documents produce duplicate matches.
    """
    if not 0 <= max_edit_ratio < 1:
        raise ValueError("The share of edits must be at least 0 and below 1")
    utf8_text = F.make_valid_utf8("text").alias("text")
    texts = select_keyed_texts(docs).select(*ROW_KEY, utf8_text)
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), utf8_text)
        .filter(F.col("text") != "")
        .distinct()
    )
    n_passes = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / bytes_per_pass
    )

    def run_pass(pass_index: int) -> DataFrame:
        item_batch = items.filter(
            hash_bucket(n_passes, "item_id", "text") == pass_index
        ).toArrow()
        index = cgk.build_index(
            item_batch.sort_by("text"), max_edit_ratio, recall, seed
        )
        if (
            achieved_recall := min((band.recall for band in index.bands), default=1)
        ) < recall:
            raise ValueError(
                f"Random walks reach a recall of only {achieved_recall:.2f}; allow fewer edits or ask for less"
            )
        schema = "doc_id long, text_key long, item_id long, distance long, start long, end long"
        return materialize(
            texts.mapInArrow(partial(cgk.find_passages, index=index), schema)
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def flag_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, distance)`` per row; the last two describe its best match."""
    matches = passages.distinct().groupBy(F.struct(*ROW_KEY).alias("key"))
    matches = matches.agg(
        F.count("*").alias("n_items"),
        F.min(F.struct("distance", "item_id")).alias("closest"),
    )
    joined = (
        select_keyed_texts(docs)
        .select("doc_id", F.struct(*ROW_KEY).alias("key"))
        .join(materialize_for_join(matches), "key", "left")
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` that have a match in ``passages``, leaving the rest unchanged."""
    return filter_by_row_keys(docs, passages, "left_anti")
