"""Exact membership of a known universe of keys in a list, from a few bits per listed key (Larisch et al., 2017).

The first Bloom filter holds the listed keys. The second holds the unlisted keys of the universe
that pass the first, the third the listed keys that pass the second, and so on until a filter makes
no mistake. The universe is only scanned; nothing but a filter's mistakes is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.steps import stored_steps
from shelfwise.llm.tasks import bloom, text
from shelfwise.sources.scratch import materialize_with_metrics

# Each level costs two jobs, so levels are made a little larger, and fewer, than space alone would suggest.
_FALSE_POSITIVE_RATE = 1 / 16


def build_cascade(
    listed: DataFrame, universe: DataFrame, universe_size: int
) -> list[bloom.BloomFilter]:
    """The filters that tell exactly which digests, in column ``key``, of ``universe`` are ``listed``.

    Keys may repeat. ``universe_size`` is an upper bound; the first filter is made so sharp that it
    errs on fewer keys than are listed. The cascade takes about
    ``1.44 * log2(universe_size / listed keys) + 13`` bits per listed key.
    """
    levels: list[bloom.BloomFilter] = []
    with stored_steps(listed.sparkSession):
        inside, n_inside = materialize_with_metrics(listed.distinct(), F.count("*"))
        outside, error_rate = universe, min(
            _FALSE_POSITIVE_RATE, n_inside / (2 * universe_size + 1)
        )
        while n_inside:
            levels.append(
                _build_filter(
                    bloom.Layout.sized(len(levels), n_inside, error_rate), inside
                )
            )
            mistakes = outside.filter(check_membership(levels[-1:], F.array("key"))[0])
            if len(levels) == 1:
                mistakes = mistakes.distinct().join(inside, "key", "left_anti")
            outside, error_rate = inside, _FALSE_POSITIVE_RATE
            inside, n_inside = materialize_with_metrics(mistakes, F.count("*"))
    return levels


def check_membership(cascade: Sequence[bloom.BloomFilter], digests: Column) -> Column:
    """For an array of digests from the cascade's universe, whether each is listed."""

    @F.arrow_udf("array<boolean>")
    def in_cascade(lists: pa.Array) -> pa.Array:
        return text.to_list_array(
            bloom.in_cascade(cascade, lists.flatten()), lists.value_lengths().to_numpy()
        )

    return in_cascade(digests)


def _build_filter(layout: bloom.Layout, keys: DataFrame) -> bloom.BloomFilter:
    bits = keys.mapInArrow(
        partial(bloom.set_bits, layout=layout), "word long, bit long"
    )
    merged = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(layout.n_words, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bloom.BloomFilter(layout, words.view(np.uint64))
