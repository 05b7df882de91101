"""Sliding word windows for substring deduplication: hashing, count-min sketching and removal.

A window's *anchor* is its minimizer: the smallest hash among its shorter n-grams. Identical windows have
the same anchor, and adjacent windows usually do too. A *span* (see ``stretches``) is a run of consecutive
windows with the same anchor. Counting spans instead of windows makes the sketch about 18 times smaller.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfwise.llm.tasks import text

SPAN_SCHEMA = "doc_id long, text_key long, first int, n_windows int, anchor long, high long, low long"
_PROBE_SCHEMA = f"{SPAN_SCHEMA}, sure boolean"
SKETCH_SCHEMA = f"shard int, cells array<int>, counts array<byte>, probes array<struct<{_PROBE_SCHEMA}>>"

_SKETCH_DEPTH = 3
_SPANS_PER_SKETCH = 2**19


def stretches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into spans. ``high`` and ``low`` form a 128-bit hash of the span's words."""
    anchor_width = max(width // 3, 1)
    for batch in text.chunk_batches(batches):
        tokens = text.tokenize(batch["text"])
        word_hashes, n_windows = tokens.hashes(), np.maximum(
            tokens.counts - width + 1, 0
        )
        anchors = text.ngram_hashes(word_hashes, anchor_width)
        for step in text.doubling_steps(width - anchor_width + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        row_indices, positions = text.parent_indices(n_windows), text.concat_ranges(
            tokens.bounds[:-1], n_windows
        )
        starts = text.run_starts(row_indices, anchors[positions])
        lengths = np.diff(starts, append=len(positions))
        offsets = text.concat_ranges(0, lengths).view(np.uint64)
        hash_halves = [
            np.add.reduceat(text.mix64(half[positions] + offsets), starts)
            for half in _window_hashes(word_hashes, width)
        ]
        yield _rows(
            batch,
            tokens,
            row_indices[starts],
            positions[starts],
            lengths,
            anchors[positions[starts]],
            *hash_halves,
        )


def single_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``stretches`` into single-window spans, with the anchor set to 0."""
    for batch in text.chunk_batches(batches):
        tokens = text.tokenize(batch["text"])
        row_indices, span_starts, lengths = _flatten_spans(batch, tokens)
        positions = text.concat_ranges(span_starts, lengths)
        hash_halves = [
            half[positions] for half in _window_hashes(tokens.hashes(), width)
        ]
        yield _rows(
            batch,
            tokens,
            np.repeat(row_indices, lengths),
            positions,
            np.ones_like(positions),
            np.zeros_like(positions),
            *hash_halves,
        )


def partition_sketches(
    batches: Iterable[pa.RecordBatch], n_shards: int, n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Build a count-min sketch of a partition's anchors, as one row of non-zero cells and probes per shard.

    Counts are capped at 2. A span whose anchor repeats within the partition is flagged ``sure`` and needs
    no lookup. Such spans are distributed round-robin, so a very common passage does not skew one shard.
    """
    for spans in _coalesce_batches(batches, _SPANS_PER_SKETCH):
        anchors, inverse, counts = np.unique(
            spans["anchor"].to_numpy(), return_inverse=True, return_counts=True
        )
        anchor_shards = (text.mix64(anchors.view(np.uint64)) % n_shards).view(np.int64)
        is_repeated = counts[inverse] > 1
        probe_shards = np.where(
            is_repeated,
            (np.arange(len(spans)) + anchor_shards[0]) % n_shards,
            anchor_shards[inverse],
        )
        shards = np.union1d(anchor_shards, probe_shards)
        anchor_order = np.argsort(anchor_shards)
        probe_order = np.argsort(probe_shards)
        n_entries = _SKETCH_DEPTH * np.bincount(
            np.searchsorted(shards, anchor_shards), minlength=len(shards)
        )
        probes = (
            spans.append_column("sure", pa.array(is_repeated))
            .take(probe_order)
            .to_struct_array()
        )
        sketch = {
            "shard": shards.astype(np.int32),
            "cells": text.to_list_array(
                _counter_indices(anchors[anchor_order], n_cells).ravel(), n_entries
            ),
            "counts": text.to_list_array(
                np.minimum(counts[anchor_order], 2)
                .astype(np.int8)
                .repeat(_SKETCH_DEPTH),
                n_entries,
            ),
            "probes": text.to_list_array(
                probes,
                np.bincount(
                    np.searchsorted(shards, probe_shards), minlength=len(shards)
                ),
            ),
        }
        yield pa.record_batch(sketch)


def estimated_repeats(shard: pa.Table, n_cells: int) -> pa.Table:
    """Merge one shard's partition sketches and keep the spans flagged ``sure`` or with an estimated count above 1."""
    merged = np.zeros(_SKETCH_DEPTH * n_cells, np.int32)
    np.add.at(
        merged,
        text.flatten_list_array(shard["cells"])[0],
        text.flatten_list_array(shard["counts"])[0].astype(np.int32),
    )
    probes = pa.Table.from_struct_array(shard["probes"].combine_chunks().flatten())
    estimates = merged[_counter_indices(probes["anchor"].to_numpy(), n_cells)].min(
        axis=1
    )
    return probes.filter(probes["sure"].to_numpy() | (estimates > 1)).drop_columns(
        "sure"
    )


def cut_out(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by each row's ``stretches``, along with their trailing whitespace."""
    for batch in text.chunk_batches(batches):
        tokens = text.tokenize(batch["text"])
        row_indices, span_starts, lengths = _flatten_spans(batch, tokens)
        max_ends = np.maximum.accumulate(span_starts + lengths + width - 1)
        is_new_range = span_starts >= np.append(-1, max_ends[:-1])
        texts = batch["text"].cast(pa.binary()).to_pylist()
        n_removed = np.zeros(len(batch), np.int64)
        retained_bounds: dict[int, list[int]] = {}
        for row, start, stop in zip(
            row_indices[is_new_range],
            span_starts[is_new_range],
            max_ends[np.roll(is_new_range, -1)],
        ):
            end_offset = (
                tokens.starts[stop]
                if stop < tokens.bounds[row + 1]
                else tokens.offsets[row + 1]
            )
            retained_bounds.setdefault(row, [tokens.offsets[row]]).extend(
                [tokens.starts[start], end_offset]
            )
            n_removed[row] += stop - start
        for row, bounds in retained_bounds.items():
            texts[row] = b"".join(
                tokens.data[a:b]
                for a, b in zip(bounds[::2], [*bounds[1::2], tokens.offsets[row + 1]])
            )
        columns = [
            batch["doc_id"],
            pa.array(texts, pa.binary()).view(pa.string()),
            tokens.counts,
            n_removed,
        ]
        yield pa.record_batch(columns, ["doc_id", "text", "n_words", "n_removed"])


def _window_hashes(word_hashes: np.ndarray, width: int) -> list[np.ndarray]:
    return [text.ngram_hashes(word_hashes, width, seed) for seed in (1, 2)]


def _counter_indices(anchors: np.ndarray, n_cells: int) -> np.ndarray:
    """Return each anchor's counter indices in the flattened sketch, one per sketch row."""
    sketch_rows = np.arange(_SKETCH_DEPTH, dtype=np.uint64)
    hashes = text.mix64(
        anchors.view(np.uint64)[:, None] + (sketch_rows + 1) * text.GOLDEN_GAMMA
    )
    return (hashes % n_cells + sketch_rows * n_cells).astype(np.int32)


def _flatten_spans(
    batch: pa.RecordBatch, tokens: text.Tokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start token and window count of each span in the ascending ``stretches`` lists."""
    row_indices = text.parent_indices(
        batch["stretches"].value_lengths().fill_null(0).to_numpy()
    )
    starts, lengths = (
        field.to_numpy().astype(np.int64)
        for field in batch["stretches"].flatten().flatten()
    )
    return row_indices, tokens.bounds[row_indices] + starts, lengths


def _rows(
    batch: pa.RecordBatch,
    tokens: text.Tokens,
    row_indices,
    positions,
    lengths,
    *hashes: np.ndarray,
) -> pa.RecordBatch:
    extent = [
        (positions - tokens.bounds[row_indices]).astype(np.int32),
        lengths.astype(np.int32),
    ]
    columns = [
        *batch.select(["doc_id", "text_key"]).take(row_indices).columns,
        *extent,
        *(h.view(np.int64) for h in hashes),
    ]
    return pa.record_batch(
        columns, [column.split()[0] for column in SPAN_SCHEMA.split(",")]
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)
