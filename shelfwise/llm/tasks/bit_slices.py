"""Arithmetic and top-k selection on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A column of unsigned integers is stored as slices: slice ``b`` is a bitmap of every row's bit ``b``,
packed into 64-bit words along the last axis. Each bitwise operation therefore processes 64 rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa

from shelfwise.llm.tasks import text

_GROUP_SIZE = 8
_QUERY_BATCH_SIZE = 32


def index_block(rows: pa.Table) -> pa.Table:
    """Index a block of vectors as one row: sorted ids, per-attribute minimums and bit-sliced offsets from them."""
    rows = rows.sort_by("vec_id")
    matrix = _to_padded_matrix(rows["vector"])
    minimums = matrix.min(axis=0)
    offsets = (matrix - minimums).T
    slices = np.stack(
        [
            _pack_bitmap(offsets >> bit & 1)
            for bit in range(max(int(offsets.max()).bit_length(), 1))
        ]
    )
    ids = rows["vec_id"].to_numpy()
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [ids],
            "least": [minimums],
            "slices": [slices.tobytes()],
        }
    )


def search_tile(queries: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    """Return ``(query_id, vec_id, score)`` for each query's top ``k`` rows in ``blocks``, excluding self-matches."""
    query_ids = queries["vec_id"].to_numpy()
    top_k = np.empty((3, 0), np.int64)
    for ids, minimums, slices in zip(blocks["ids"], blocks["least"], blocks["slices"]):
        ids = ids.values.to_numpy()
        minimums = minimums.values.to_numpy()
        tables = _subset_sums(
            np.frombuffer(slices.as_py(), np.uint64).reshape(
                -1, len(minimums), -(-len(ids) // 64)
            )
        )
        candidates = [top_k]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
            weights = _to_padded_matrix(
                queries["vector"][start : start + _QUERY_BATCH_SIZE], len(minimums)
            )
            totals, bias = _weighted_sums(tables, weights)
            query, row = _top_rows(totals, _pack_bitmap(ids != batch_ids[:, None]), k)
            scores = (_decode(totals, query, row) - np.uint64(bias % 2**64)).view(
                np.int64
            ) + weights[query] @ minimums
            candidates.append(np.stack([batch_ids[query], ids[row], scores]))
        top_k = _top_k_per_query(np.concatenate(candidates, axis=1), k)
    return pa.table(list(top_k), names=["query_id", "vec_id", "score"])


def add(wider: np.ndarray, other: np.ndarray, width: int) -> np.ndarray:
    """Add two bit-sliced columns with a ripple-carry adder. The sum must fit in ``width`` slices."""
    total = np.zeros(
        (width, *np.broadcast_shapes(wider.shape[1:], other.shape[1:])), np.uint64
    )
    carry = np.zeros_like(total[0])
    for bit, left in enumerate(wider):
        partial_sum = left ^ other[bit] if bit < len(other) else left
        np.bitwise_xor(partial_sum, carry, out=total[bit])
        carry &= partial_sum
        if bit < len(other):
            carry |= left & other[bit]
    total[len(wider) : len(wider) + 1] = carry
    return total


def _subset_sums(slices: np.ndarray) -> np.ndarray:
    """Precompute all subset sums for each group of eight attributes, indexed ``[slice, group, subset, word]``."""
    groups = slices.reshape(len(slices), -1, _GROUP_SIZE, slices.shape[-1])
    width = len(slices) + (_GROUP_SIZE - 1).bit_length()
    sums = np.zeros(
        (width, groups.shape[1], 2**_GROUP_SIZE, groups.shape[-1]), np.uint64
    )
    for attr in range(_GROUP_SIZE):
        sums[:, :, 2**attr : 2 ** (attr + 1)] = add(
            sums[:, :, : 2**attr], groups[:, :, attr, None], width
        )
    return sums


def _weighted_sums(tables: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Return every row's biased inner product with each query, indexed ``[slice, query, word]``, and the bias.

    Each bit of the two's complement weights selects a subset of attributes, whose sum is shifted by
    the bit position. The sign bit's sum has negative weight; adding its complement instead keeps all
    values unsigned and adds the same bias to every score.
    """
    n_bits = int(np.abs(weights).max()).bit_length() + 1
    subsets = np.packbits(
        weights >> np.arange(n_bits)[:, None, None] & 1, axis=-1, bitorder="little"
    )
    width = len(tables) + (tables.shape[1] - 1).bit_length()
    terms = (
        tables[:, group].take(subsets[:, :, group], axis=1)
        for group in range(tables.shape[1])
    )
    sums_by_bit = reduce(lambda acc, term: add(acc, term, width), terms)
    sums_by_bit[:, -1] = ~sums_by_bit[:, -1]
    totals = np.zeros((width + n_bits, *sums_by_bit.shape[2:]), np.uint64)
    for bit in range(n_bits):
        totals[bit : bit + width + 1] = add(
            totals[bit : bit + width], sums_by_bit[:, bit], width + 1
        )
    return totals, (2**width - 1) << (n_bits - 1)


def _top_rows(
    totals: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top ``k`` totals within its ``candidates`` bitmap.

    Scanning from the most significant slice, each row is selected, eliminated or still tied. Rows
    tied after the last slice have exactly the cutoff score and fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    for bits in totals[::-1]:
        greater = candidates & bits
        within_k = np.bitwise_count(selected | greater).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, selected | greater, selected)
        candidates = np.where(within_k, candidates ^ greater, greater)
    query, row = np.nonzero(
        np.unpackbits(
            np.hstack([selected, candidates]).view(np.uint8), axis=1, bitorder="little"
        ).view(bool)
    )
    in_top_k = text.concat_ranges(0, np.bincount(query)) < k
    return query[in_top_k], row[in_top_k] % (64 * candidates.shape[1])


def _decode(totals: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Decode the selected rows' bit-sliced totals to integers, modulo ``2**64``."""
    bits = totals[:64, query, row // 64] >> (row % 64).astype(np.uint64) & 1
    return (bits << np.arange(len(bits), dtype=np.uint64)[:, None]).sum(axis=0)


def _top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    query_ids, ids, scores = candidates
    candidates = candidates[:, np.lexsort((ids, -scores, query_ids))]
    return candidates[
        :, text.concat_ranges(0, np.unique_counts(candidates[0]).counts) < k
    ]


def _pack_bitmap(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits.astype(bool), ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded to whole attribute groups, or padded or truncated to ``width``."""
    values, lengths = text.flatten_list_array(vectors)
    width = width or max(-(-int(lengths.max()) // _GROUP_SIZE), 1) * _GROUP_SIZE
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values[
        text.concat_ranges(0, lengths) < width
    ]
    return matrix
