"""Per-partition matrix operations for vector search and vector averaging."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_ROWS = 512
_ITEMS_PER_BLOCK = 512
_ROUNDING_ERROR = 1e-15
# arccos amplifies the rounding error of a cosine near 1 to about 1e-8 radians.
_ANGLE_TOLERANCE = 1e-6


def as_matrix(vectors: pa.Array | pa.ChunkedArray, unit: bool) -> np.ndarray:
    """Convert a column of equal-length arrays to a float64 matrix, L2-normalising the rows if ``unit`` is set."""
    if not len(vectors):
        return np.empty((0, 1))
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    if not unit:
        return matrix
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class ItemPage:
    """A bounded set of items, split into blocks that a top-k search can prune using score upper bounds.

    For dot products, items are sorted by norm, since a score is at most the product of the norms. For
    cosine similarity, they are sorted by the highest-variance coordinate, since the distance between two
    unit vectors is at least their difference in any coordinate. Item indices follow ascending id order.
    """

    def __init__(self, items: pa.Table, cosine: bool) -> None:
        items = items.sort_by("item_id")
        matrix = as_matrix(items["vector"], cosine)
        self.cosine = cosine
        self.ids = items["item_id"].combine_chunks()
        self.coordinate = matrix.var(axis=0).argmax() if len(matrix) else 0
        keys = self._keys(matrix)
        self.numbers = np.argsort(keys, kind="stable")
        self.matrix, self.places = matrix[self.numbers], np.argsort(self.numbers)
        starts = np.arange(0, len(matrix), _ITEMS_PER_BLOCK)
        self.lows, self.highs = (
            ufunc.reduceat(keys[self.numbers], starts)
            for ufunc in (np.minimum, np.maximum)
        )
        self.least_numbers = np.minimum.reduceat(self.numbers, starts)

    def matches(
        self, queries: pa.RecordBatch, k: int, decimals: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` items for each query, excluding its ``skip`` ids and scores below its ``floor``."""
        queries = queries.take(
            np.argsort(self._keys(as_matrix(queries["vector"], self.cosine)))
        )
        skip_indices = np.asarray(
            pc.index_in(pc.list_flatten(queries["skip"]), self.ids).fill_null(-1)
        )
        skip_rows = np.asarray(pc.list_parent_indices(queries["skip"]))[
            skip_indices >= 0
        ]
        skip_positions = self.places[skip_indices[skip_indices >= 0]]
        for start in range(0, len(queries), _BATCH_ROWS):
            chunk = queries.slice(start, _BATCH_ROWS)
            skip_slice = slice(
                *np.searchsorted(skip_rows, [start, start + _BATCH_ROWS])
            )
            scores, items = self._best(
                as_matrix(chunk["vector"], self.cosine),
                np.asarray(chunk["floor"].fill_null(-np.inf)),
                (skip_rows[skip_slice] - start, skip_positions[skip_slice]),
                k,
                10.0**decimals,
            )
            rows, ranks = np.nonzero(items >= 0)
            yield pa.record_batch(
                {
                    "query_id": chunk["query_id"].take(rows),
                    "rank": (ranks + 1).astype(np.int32),
                    "item_id": self.ids.take(items[rows, ranks]),
                    "score": (
                        scores[rows, ranks].clip(-1, 1)
                        if self.cosine
                        else scores[rows, ranks]
                    ),
                }
            )

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors[:, self.coordinate]
            if self.cosine
            else -np.linalg.norm(vectors, axis=1)
        )

    def _ceilings(self, vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each block and query."""
        keys = self._keys(vectors)
        min_keys = self.lows[:, None]
        max_keys = self.highs[:, None]
        if not self.cosine:
            return keys * min_keys
        return 1 + _ROUNDING_ERROR - (keys - keys.clip(min_keys, max_keys)) ** 2 / 2

    def _best(
        self,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        skip: tuple[np.ndarray, np.ndarray],
        k: int,
        scale: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score blocks by descending mean upper bound, skipping queries whose top ``k`` a block cannot change."""
        scores = np.full((len(vectors), k), -np.inf)
        items = np.full((len(vectors), k), -1)
        skip_rows, (skip_blocks, skip_columns) = skip[0], np.divmod(
            skip[1], _ITEMS_PER_BLOCK
        )
        upper_bounds = self._ceilings(vectors)
        pending = np.argsort(-upper_bounds.mean(axis=1), kind="stable")
        tie_thresholds = win_thresholds = min_scores - 2 / scale
        while len(
            pending := pending[(upper_bounds[pending] > tie_thresholds).any(axis=1)]
        ):
            block_index, pending = pending[0], pending[1:]
            thresholds = np.where(
                self.least_numbers[block_index] < items[:, -1],
                tie_thresholds,
                win_thresholds,
            )
            is_active = upper_bounds[block_index] > thresholds
            active_rows = np.flatnonzero(is_active)
            start = block_index * _ITEMS_PER_BLOCK
            block_scores = (
                vectors[active_rows] @ self.matrix[start : start + _ITEMS_PER_BLOCK].T
            )
            skip_mask = is_active[skip_rows] & (skip_blocks == block_index)
            block_scores[
                np.searchsorted(active_rows, skip_rows[skip_mask]),
                skip_columns[skip_mask],
            ] = -np.inf
            is_candidate = block_scores > thresholds[active_rows, None]
            if np.count_nonzero(is_candidate) > 4 * k * len(active_rows):
                is_candidate &= (
                    block_scores
                    >= np.partition(block_scores, -k, axis=1)[:, [-k]] - 1 / scale
                )
            rows, cols = np.divmod(np.flatnonzero(is_candidate), block_scores.shape[1])
            _merge_top_k(
                scores,
                items,
                active_rows[rows],
                block_scores[rows, cols],
                self.numbers[start + cols],
                scale,
            )
            scaled_kth_scores = np.rint(scores[:, -1] * scale)
            tie_thresholds = np.maximum(
                tie_thresholds, (scaled_kth_scores - 0.51) / scale
            )
            win_thresholds = np.maximum(
                win_thresholds, (scaled_kth_scores + 0.49) / scale
            )
        return scores, items


def _merge_top_k(
    scores: np.ndarray,
    items: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_items: np.ndarray,
    scale: float,
) -> None:
    """Merge new candidates into each row's sorted top-k list in place. Ties go to the smaller item index."""
    k = scores.shape[1]
    affected_rows = np.unique(rows)
    all_rows = np.concatenate([np.repeat(affected_rows, k), rows])
    all_scores = np.concatenate([scores[affected_rows].ravel(), new_scores])
    all_items = np.concatenate([items[affected_rows].ravel(), new_items])
    order = np.lexsort((all_items, -np.rint(all_scores * scale), all_rows))
    top_k_indices = order[
        np.searchsorted(all_rows[order], affected_rows)[:, None] + np.arange(k)
    ]
    scores[affected_rows], items[affected_rows] = (
        all_scores[top_k_indices],
        all_items[top_k_indices],
    )


def with_nearest_cells(
    batch: pa.RecordBatch, centroids: np.ndarray, n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Add ``cells``, the indices of each vector's ``n_cells`` nearest centroids, and the ``angle`` to the nearest."""
    n_cells = min(n_cells, len(centroids))
    for start in range(0, len(batch), _BATCH_ROWS):
        chunk = batch.slice(start, _BATCH_ROWS)
        cosines = as_matrix(chunk["vector"], unit=True) @ centroids.T
        if n_cells == 1:
            nearest = cosines.argmax(axis=1)
        else:
            nearest = np.argpartition(cosines, -n_cells, axis=1)[:, -n_cells:].ravel()
        cells = _cell_lists(np.full(len(chunk), n_cells), nearest)
        yield chunk.append_column("cells", cells).append_column(
            "angle", pa.array(_angle(cosines.max(axis=1)))
        )


def with_reachable_cells(
    queries: pa.RecordBatch, centroids: np.ndarray, radii: np.ndarray, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Add ``cells``, the cells other than ``home`` that could contain an item scoring at least the query's ``floor``.

    By the triangle inequality, the angle to any item in a cell is at least the angle to its centroid minus its radius.
    """
    for start in range(0, len(queries), _BATCH_ROWS):
        chunk = queries.slice(start, _BATCH_ROWS)
        max_angles = (
            _angle(np.asarray(chunk["floor"].fill_null(-1.0)) - 2 / 10.0**decimals)
            + _ANGLE_TOLERANCE
        )
        reachable = (
            _angle(as_matrix(chunk["vector"], unit=True) @ centroids.T) - radii
            <= max_angles[:, None]
        )
        reachable[np.arange(len(chunk)), np.asarray(chunk["home"])] = False
        yield chunk.append_column(
            "cells", _cell_lists(reachable.sum(axis=1), np.nonzero(reachable)[1])
        )


def mean_item_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` and mean of the product vectors for each user's ``items``.

    Rows with a product ``vector`` must come first and are held in memory; user rows are then streamed in chunks.
    """
    id_chunks = []
    vector_chunks = []
    ids = None
    matrix = None
    for batch in batches:
        n_vectors = len(batch) - batch["vector"].null_count
        if n_vectors:
            id_chunks.append(np.array(batch["product_id"][:n_vectors]))
            vector_chunks.append(as_matrix(batch["vector"][:n_vectors], unit=False))
        if vector_chunks and n_vectors < len(batch):
            ids = pd.Index(np.concatenate(id_chunks))
            matrix = _stack_chunks(vector_chunks)
        if ids is None:
            continue
        for start in range(n_vectors, len(batch), _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS)
            items = pd.Index(np.asarray(pc.list_flatten(chunk["items"])))
            rows = np.asarray(pc.list_parent_indices(chunk["items"]))
            positions = ids.get_indexer_for(items)
            if not ids.is_unique:
                rows = rows.repeat(ids.value_counts().reindex(items, fill_value=1))
            user_rows, offsets, counts = np.unique(
                rows[positions >= 0], return_index=True, return_counts=True
            )
            means = (
                np.add.reduceat(matrix[positions[positions >= 0]], offsets)
                / counts[:, None]
            )
            vectors = pa.FixedSizeListArray.from_arrays(
                means.ravel(), matrix.shape[1]
            ).cast(pa.list_(pa.float64()))
            yield pa.record_batch(
                {
                    "user_id": chunk["user_id"].take(user_rows),
                    "count": counts,
                    "vector": vectors,
                }
            )


def _stack_chunks(chunks: list[np.ndarray]) -> np.ndarray:
    """Stack ``chunks`` into one matrix, emptying the list while copying to avoid holding the data twice."""
    end = sum(map(len, chunks))
    matrix = np.empty((end, chunks[0].shape[1]))
    while chunks:
        chunk = chunks.pop()
        matrix[end - len(chunk) : end], end = chunk, end - len(chunk)
    return matrix


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _cell_lists(sizes: np.ndarray, cells: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), cells.astype(np.int32))
