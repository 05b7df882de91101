"""Convert texts to sets of word shingles, stored as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.tasks import text

SUMMARY_SCHEMA = "n_shingles long, set_key binary, sample array<long>, must_share long"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct ``width``-word shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words is hashed as one whole sequence.
    """
    tokens = text.tokenize(pc.ascii_lower(texts))
    word_hashes = tokens.hashes()
    shingle_hashes = text.ngram_hashes(word_hashes, width)
    for start, stop in pairwise(tokens.bounds.tolist()):
        if stop - start < width:
            yield text.ngram_hashes(word_hashes[start:stop], stop - start, seed=1)
        else:
            sorted_hashes = np.sort(shingle_hashes[start : stop - width + 1])
            yield sorted_hashes[text.run_starts(sorted_hashes)]


def with_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``shingles``, its shingle set serialised as bytes."""
    for batch in text.chunk_batches(batches):
        sets = [shingles.tobytes() for shingles in shingle_sets(batch["text"], width)]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(sets, pa.binary())
        )


def with_summaries(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle set's size, digest and smallest hashes (``sample``) for prefix filtering.

    The prefix is longer than the number of shingles that a matching set can be missing, so the prefixes
    of two sets that meet ``threshold`` always have at least ``must_share`` shingles in common.
    """
    for batch in text.chunk_batches(batches):
        sets = list(shingle_sets(batch["text"], width))
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.minimum(sizes, sizes - min_overlaps + _sample_margin(sizes))
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        summary = {
            "n_shingles": pa.array(sizes),
            "set_key": pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            ),
            "sample": text.to_list_array(prefixes.view(np.int64), prefix_lengths),
            "must_share": pa.array(
                np.minimum(min_overlaps, _sample_margin(min_overlaps))
            ),
        }
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *summary.values()],
            [*passthrough.column_names, *summary],
        )


def _sample_margin(sizes: np.ndarray) -> np.ndarray:
    """Return the extra prefix length beyond the number of shingles that a matching set can be missing.

    Any positive, non-decreasing function keeps the filter exact.
    """
    return sizes // 10 + 16
