"""Hashed n-gram text features and sparse logistic regression."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.tasks import text

FEATURE_BITS = 22
N_FEATURES = 2**FEATURE_BITS

_MAX_SHAPE_LENGTH = 12
# 1 for a lowercase letter or any non-ASCII byte, 2 for an uppercase letter, 3 for a digit, otherwise 0.
_BYTE_SHAPES = np.array(
    [c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in map(chr, range(128))]
    + [1] * 128
)


class Features(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class SparseVector(NamedTuple):
    """Feature indices and their values, used to send weights to tasks."""

    columns: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        """Convert to a dense array of length ``N_FEATURES``."""
        values = np.zeros(N_FEATURES, np.float32)
        values[self.columns] = self.values
        return values


Featurizer = Callable[[pa.Array], Features]


def word_features(texts: pa.Array, orders: Sequence[int]) -> Features:
    """Extract word and word-shape n-gram features.

    Each value is the square root of the n-gram's relative frequency, so rows have unit L2 norm.
    Runs of punctuation count as words. A shape encodes a word's length, the case of its first and last
    characters and whether it repeats the previous word, which lets a model generalise to unseen words.
    """
    tokens = text.tokenize(texts, text.WORD_OR_SYMBOL)
    word_hashes = tokens.hashes()
    row_indices = text.parent_indices(tokens.counts)
    data = np.frombuffer(tokens.data, np.uint8)
    shapes = np.minimum(tokens.ends - tokens.starts, _MAX_SHAPE_LENGTH) << 5
    shapes |= (
        _BYTE_SHAPES[data[tokens.starts]] << 3
        | _BYTE_SHAPES[data[tokens.ends - 1]] << 1
    )
    shapes[text.run_starts(word_hashes, row_indices)] |= 1
    keys = [
        _entry_keys(text.ngram_hashes(sequence, order), row_indices, order)
        for sequence in (word_hashes, text.mix64(shapes.view(np.uint64)))
        for order in orders
    ]
    rows, columns, counts = _count_keys(keys)
    return Features(rows, columns, np.sqrt(counts / np.bincount(rows, counts)[rows]))


def character_features(
    texts: pa.Array, orders: Sequence[int], scales: SparseVector | None = None
) -> Features:
    """Extract character n-gram features from lowercased texts padded with a space on each side.

    Each distinct n-gram has the value ``log2(1 + count)``, so repeats outweigh a chance occurrence. Values
    are not normalised by text length, which would dilute a short passage in a long text. If ``scales`` is
    given, values are multiplied by it and features missing from it are dropped. Its columns must be sorted
    in ascending order.
    """
    padded = [
        f" {value} " if value else "" for value in pc.utf8_lower(texts).to_pylist()
    ]
    characters = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
    ).astype(np.uint64)
    row_indices = text.parent_indices(np.array([len(value) for value in padded]))
    feature_mask = None
    if scales is not None:
        feature_mask = np.zeros(N_FEATURES, bool)
        feature_mask[scales.columns] = True
    keys, hashes = [], characters * text.GOLDEN_GAMMA
    for order in range(1, max(orders) + 1):
        if order > 1:
            hashes = (hashes[:-1] ^ characters[order - 1 :]) * text.GOLDEN_GAMMA
        if order in orders:
            keys.append(_entry_keys(hashes, row_indices, order, feature_mask))
    rows, columns, counts = _count_keys(keys)
    values = np.log2(1 + counts, dtype=np.float32)
    if scales is not None:
        values = values * scales.values[np.searchsorted(scales.columns, columns)]
    return Features(rows, columns, values)


def _entry_keys(
    hashes: np.ndarray,
    row_indices: np.ndarray,
    order: int,
    feature_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Pack each n-gram's row and column into one key, skipping n-grams that cross a text boundary."""
    columns = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
    start_rows = row_indices[: len(columns)]
    is_valid = start_rows == row_indices[order - 1 :]
    if feature_mask is not None:
        is_valid &= feature_mask[columns]
    return start_rows[is_valid] << FEATURE_BITS | columns[is_valid]


def _count_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and count of each distinct key. Keys are downcast, as 32-bit sorts are much faster."""
    all_keys = np.concatenate(keys)
    all_keys = np.sort(
        all_keys.astype(np.min_scalar_type(all_keys.max(initial=N_FEATURES)))
    )
    starts = text.run_starts(all_keys)
    distinct_keys = all_keys[starts].astype(np.int64)
    return (
        distinct_keys >> FEATURE_BITS,
        distinct_keys & (N_FEATURES - 1),
        np.diff(starts, append=len(all_keys)),
    )


def feature_rows(
    batches: Iterable[pa.RecordBatch], featurize: Featurizer
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its sparse feature vector: ``columns`` and ``values``, each a packed 32-bit array."""
    for batch in text.chunk_batches(batches):
        rows, columns, values = featurize(batch["text"])
        row_splits = np.searchsorted(rows, np.arange(1, len(batch)))
        for name, flat in (
            ("columns", columns.astype(np.int32)),
            ("values", values.astype(np.float32)),
        ):
            batch = batch.append_column(
                name, pa.array([part.tobytes() for part in np.split(flat, row_splits)])
            )
        yield batch.drop_columns("text")


def class_counts(
    batches: Iterable[pa.RecordBatch], featurize: Featurizer
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency per label within one partition."""
    counts = np.zeros((N_FEATURES, 2), np.int32)
    for batch in text.chunk_batches(batches):
        rows, columns, _ = featurize(batch["text"])
        np.add.at(
            counts.ravel(), 2 * columns + batch["label"].to_numpy()[rows], np.int32(1)
        )
    seen = np.flatnonzero(counts[:, 0] + counts[:, 1])
    yield pa.record_batch(
        {"feature": seen, "negatives": counts[seen, 0], "positives": counts[seen, 1]}
    )


def fit_ftrl(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
    epochs: int,
    rate: float,
    l1: float,
    l2: float,
) -> tuple[SparseVector, float]:
    """Fit a logistic regression with FTRL-Proximal (McMahan et al., 2013) and return its weights and intercept.

    Each example is ``(columns, values, label)``. Every feature has its own decaying learning rate,
    and its weight stays 0 until the magnitude of its accumulated gradient exceeds ``l1``.
    """
    linear_accum, squared_accum = np.zeros((2, N_FEATURES + 1), np.float32)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -l1, l1) - z) / (sqrt_n / rate + l2)

    for _ in range(epochs):
        for columns, values, label in examples:
            columns = np.append(columns, N_FEATURES)
            values = np.append(values, 1.0)
            z, n = linear_accum[columns], squared_accum[columns]
            sqrt_n = np.sqrt(n)
            weights = compute_weights(z, sqrt_n)
            gradient = (
                0.5 + 0.5 * math.tanh((weights * values).sum() / 2) - label
            ) * values
            n += gradient * gradient
            linear_accum[columns], squared_accum[columns] = (
                z + gradient - (np.sqrt(n) - sqrt_n) / rate * weights,
                n,
            )
    active = np.append(np.flatnonzero(np.abs(linear_accum[:-1]) > l1), N_FEATURES)
    weights = compute_weights(linear_accum[active], np.sqrt(squared_accum[active]))
    return SparseVector(active[:-1], weights[:-1]), float(weights[-1])


def predict_probabilities(
    texts: pa.Array, featurize: Featurizer, weights: SparseVector, intercept: float
) -> pa.Array:
    """Return the positive-class probability of each text under the logistic regression model."""
    margins = np.full(len(texts), intercept)
    dense_weights = weights.dense()
    for chunk in text.chunk_slices(texts):
        rows, columns, values = featurize(texts[chunk])
        margins[chunk] += np.bincount(
            rows, dense_weights[columns] * values, minlength=chunk.stop - chunk.start
        )
    return pa.array(1 / (1 + np.exp(-np.maximum(margins, -700))))
