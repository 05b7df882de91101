"""Jaccard similarity join: pivot-based partitioning and local self-joins of regions that fit in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from shelfwise.llm.tasks import text

N_PIVOTS = 8
# A region is split only if its cells contain at most this fraction of its candidate pairs.
MAX_SPLIT_COST_RATIO = 0.8

_MAX_LEAF_SETS = 16
_ROUNDING_TOLERANCE = 1e-9
_MAX_DENSE_CELLS = 2**22
_BATCH_SIZE = 256


def voronoi_partition(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], radius: float
) -> tuple[np.ndarray, ...]:
    """Return each set's nearest pivot, its distance to that pivot, and a ``[set, pivot]`` cell membership mask.

    If a set is within ``radius`` of a set in another cell, then by the triangle inequality that
    cell's pivot is at most ``2 * radius`` further away than its own. Such boundary sets are replicated,
    but only to lower-numbered cells, since each pair only needs to be compared once.

    Pivots within ``2 * radius`` of each other cannot separate any sets. They are replaced with their
    majority-vote consensus set, which is closer to the centre of a near-duplicate cluster than any member.
    """
    clusters: list[list[np.ndarray]] = [[pivots[0]]]
    for pivot in pivots[1:]:
        cluster_distances = _pivot_distances(
            [cluster[0] for cluster in clusters], [pivot]
        )
        if cluster_distances.min() > 2 * radius:
            clusters.append([pivot])
        else:
            clusters[cluster_distances.argmin()].append(pivot)
    distances = _pivot_distances(
        sets, [_consensus_set(cluster) for cluster in clusters]
    )
    nearest_pivot = distances.argmin(axis=1)
    min_distance = distances.min(axis=1)
    in_window = distances <= min_distance[:, None] + 2 * radius + _ROUNDING_TOLERANCE
    return (
        nearest_pivot,
        min_distance,
        in_window & (np.arange(len(clusters)) <= nearest_pivot[:, None]),
    )


def assign_to_pivots(
    members: pa.Table, pivots: pa.Table, threshold: Fraction
) -> pa.Table:
    """Add ``home`` (nearest pivot), ``cells`` (assigned cells) and ``central`` (within half a radius of the pivot)."""
    radius = float(1 - threshold)
    nearest_pivot, min_distance, cells = voronoi_partition(
        _decode_shingle_sets(members),
        _decode_shingle_sets(pivots.sort_by("rank")),
        radius,
    )
    members = members.append_column("home", pa.array(nearest_pivot))
    members = members.append_column(
        "cells", text.to_list_array(np.nonzero(cells)[1], cells.sum(axis=1))
    )
    return members.append_column(
        "central", pa.array(min_distance <= radius / 2 - _ROUNDING_TOLERANCE)
    )


def join_regions(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Run a similarity self-join within each region. The input must be sorted by ``region``.

    Pairs with overlapping ``marks`` are skipped because another region handles them. Pairs are never
    materialised as rows. Instead, each linked member yields one row: its ``set_id``, the minimum id in its
    local connected component as ``root``, and the sum of its neighbours' ``copies`` as ``n_links``.
    """
    chunks = (
        batch.slice(start, _BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _BATCH_SIZE)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    results: list[np.ndarray] = []
    for _, region in groupby(rows, itemgetter("region")):
        members = sorted(region, key=itemgetter("set_id"))
        is_candidate = (
            _intersection_sizes(
                [np.array(member["marks"], np.int64) for member in members]
            )
            == 0
        )
        np.fill_diagonal(is_candidate, False)
        if not is_candidate.any():
            continue
        adjacency = is_candidate & _find_links(
            [np.frombuffer(member["shingles"], np.uint64) for member in members],
            threshold,
        )
        ids, copies = (
            np.array([member[name] for member in members])
            for name in ("set_id", "copies")
        )
        results.append(
            np.stack([ids, ids[_component_roots(adjacency)], adjacency @ copies])[
                :, adjacency.any(axis=1)
            ]
        )
        if len(results) == _BATCH_SIZE:
            yield _build_link_batch(results)
            results = []
    if results:
        yield _build_link_batch(results)


def _find_links(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix of sets whose Jaccard similarity is at least ``threshold``.

    Recurses into Voronoi cells while splitting saves enough comparisons, then computes exact overlaps.
    """
    if len(sets) > _MAX_LEAF_SETS:
        *_, cells = voronoi_partition(
            sets, sets[:: len(sets) // N_PIVOTS], float(1 - threshold)
        )
        if (cells.mean(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO:
            adjacency = np.zeros((len(sets), len(sets)), bool)
            # A consensus pivot is not itself a member, so its cell may be empty.
            for indices in filter(len, map(np.flatnonzero, cells.T)):
                adjacency[np.ix_(indices, indices)] = _find_links(
                    [sets[i] for i in indices], threshold
                )
            return adjacency
    scaled_sizes = threshold.numerator * np.array([len(shingles) for shingles in sets])
    scaled_overlaps = _intersection_sizes(sets) * np.int64(
        threshold.numerator + threshold.denominator
    )
    scaled_overlaps -= scaled_sizes
    return scaled_overlaps >= scaled_sizes[:, None]


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes. Only off-diagonal entries are meaningful.

    Rare elements are counted pair by pair, and common ones by matrix multiplication.
    """
    elements, n_sets = np.concatenate(sets), len(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_indices = text.parent_indices(np.array([len(members) for members in sets]))[
        order
    ]
    counts = np.diff(text.run_starts(elements), append=len(elements))
    is_common = counts > max(n_sets // 32, 1)
    overlaps = np.zeros((n_sets, n_sets), np.int32)

    n_remaining = np.repeat(
        np.where(is_common, 0, counts - 1), counts
    ) - text.concat_ranges(0, counts)
    entries = np.flatnonzero(n_remaining > 0)
    shift = 1
    while len(entries):
        np.add.at(
            overlaps.ravel(),
            set_indices[entries] * n_sets + set_indices[entries + shift],
            np.int32(1),
        )
        entries = entries[n_remaining[entries] > shift]
        shift = shift + 1
    overlaps = overlaps + overlaps.T

    rows = set_indices[np.repeat(is_common, counts)]
    columns = text.parent_indices(counts[is_common])
    step = _MAX_DENSE_CELLS // n_sets
    for start in range(0, is_common.sum(), step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        dense = np.zeros((n_sets, columns[chunk][-1] + 1 - start), np.float32)
        dense[rows[chunk], columns[chunk] - start] = 1
        overlaps += (dense @ dense.T).astype(np.int32)
    return overlaps


def _pivot_distances(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray]
) -> np.ndarray:
    elements = np.concatenate([pivots[0][:0], *sets])
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    distances = np.empty((len(sets), len(pivots)))
    for i, pivot in enumerate(pivots):
        in_pivot = pivot.take(np.searchsorted(pivot, elements), mode="clip") == elements
        overlaps = np.add.reduceat(in_pivot, np.cumsum(sizes) - sizes, dtype=np.int64)
        distances[:, i] = 1 - overlaps / (sizes + len(pivot) - overlaps)
    return distances


def _consensus_set(sets: Sequence[np.ndarray]) -> np.ndarray:
    elements, counts = np.unique(np.concatenate(sets), return_counts=True)
    return elements[counts >= min(len(sets) // 2 + 1, counts.max())]


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each member's connected component."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_roots = roots.copy()
        np.minimum.at(
            new_roots, roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if ((new_roots := new_roots[new_roots]) == roots).all():
            return roots
        roots = new_roots


def _decode_shingle_sets(members: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.uint64)
        for shingles in members["shingles"].to_pylist()
    ]


def _build_link_batch(results: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.concatenate(results, axis=1)), ["set_id", "root", "n_links"]
    )
