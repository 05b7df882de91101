"""Remove passages that already occur in an earlier document, using a count-min sketch as a prefilter.

The first pass counts windows in per-partition count-min sketches, which are merged by shard, so
the sketch scales with the corpus and no process holds all of it. A sketch can only overestimate,
so there are no false negatives. The second pass groups only the candidate windows, exactly:
as whole spans (stretches) where the spans are identical, and as individual windows otherwise.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.steps import (
    ROW_KEY,
    hint_shuffle_hash,
    select_keyed_texts,
    run_with_cleanup,
    with_group_aggregates,
)
from shelfwise.llm.tasks import windows
from shelfwise.operators.partitioning import group_by_partition_id
from shelfwise.sources.scratch import materialize, materialize_with_metrics


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 50,
    cells_per_stretch: float = 6.0,
    shard_stretches: int = 2**18,
) -> DataFrame:
    """Deduplicate passages, returning ``(doc_id, text, n_words, n_removed)`` per row of ``docs (doc_id, text)``.

    A word and its trailing whitespace are removed if it is in a window of ``width`` consecutive words
    that also occurs in a document with a smaller id. Windows are computed on the original input and
    compared by 128-bit hashes. ``n_words`` is the word count before removal.

    Texts that are null, empty or shorter than ``width`` words are unchanged. Duplicates within a
    document are kept, and rows that share an id are not deduplicated against each other. Rows with
    a null id are excluded from matching. Task memory is proportional to the task's longest text.

    ``cells_per_stretch`` and ``shard_stretches`` size the sketch; they affect cost but not results.
    """
    texts = select_keyed_texts(docs)

    def find_duplicate_spans() -> DataFrame:
        candidates = materialize(
            find_candidate_duplicates(texts, width, cells_per_stretch, shard_stretches)
        )
        candidates = materialize(_with_min_doc_id(candidates).drop("high", "low"))
        is_duplicate = F.col("doc_id") > F.col("earliest")
        in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("contested")
        unresolved = with_group_aggregates(
            candidates.filter(~is_duplicate), ["anchor"], in_multiple_docs
        ).filter("contested")
        windows_df = texts.join(
            hint_shuffle_hash(materialize(_collect_spans_per_row(unresolved))), ROW_KEY
        )
        windows_df = materialize(
            windows_df.mapInArrow(
                partial(windows.single_windows, width=width), windows.SPAN_SCHEMA
            )
        )
        return _collect_spans_per_row(
            candidates.unionByName(
                _with_min_doc_id(windows_df).drop("high", "low")
            ).filter(is_duplicate)
        )

    texts_with_spans = texts.join(
        hint_shuffle_hash(run_with_cleanup(docs.sparkSession, find_duplicate_spans)),
        ROW_KEY,
        "left",
    )
    return texts_with_spans.mapInArrow(
        partial(windows.cut_out, width=width),
        "doc_id long, text string, n_words long, n_removed long",
    )


def find_candidate_duplicates(
    texts: DataFrame, width: int, cells_per_stretch: float, shard_stretches: int
) -> DataFrame:
    """Return the window spans that the merged sketch counts more than once, a superset of the true duplicates."""
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    spans = texts_with_id.mapInArrow(
        partial(windows.stretches, width=width), windows.SPAN_SCHEMA
    )
    spans, n_spans = materialize_with_metrics(spans, F.count("*"))
    n_shards = max(
        math.ceil(n_spans / shard_stretches),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_cells = math.ceil(cells_per_stretch * n_spans / n_shards) + 1
    sketches = spans.mapInArrow(
        partial(windows.partition_sketches, n_shards=n_shards, n_cells=n_cells),
        windows.SKETCH_SCHEMA,
    )
    return group_by_partition_id(sketches, "shard", n_shards).applyInArrow(
        lambda shard: windows.estimated_repeats(shard, n_cells), windows.SPAN_SCHEMA
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim the ends. Null becomes an empty string."""
    return F.coalesce(
        F.trim(F.regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")), F.lit("")
    )


def _with_min_doc_id(spans: DataFrame) -> DataFrame:
    return with_group_aggregates(
        spans, ["high", "low"], F.min("doc_id").alias("earliest")
    )


def _collect_spans_per_row(spans: DataFrame) -> DataFrame:
    distinct_spans = F.collect_set(F.struct("first", "n_windows"))
    return spans.groupBy(*ROW_KEY).agg(F.sort_array(distinct_spans).alias("stretches"))
