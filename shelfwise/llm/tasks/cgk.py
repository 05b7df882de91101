"""Find passages within a small word-level edit distance of the given items.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step
emits the current word, and a random bit for that step and word decides whether to advance. Walks over
similar sequences tend to resynchronize, so a small edit distance maps to a small Hamming distance. A key
hashes the words emitted at a few sampled steps, and windows that share a key with an item are verified exactly.
Long walks rarely stay aligned, so long items are indexed in parts; at least one part has no more than its
proportional share of the edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.tasks import text

_KEYS_PER_WALK = 8
_STEPS_PER_KEY = 3
_MOST_WALKS = 128
_MAX_PART_LENGTH = 56
_RECALL_TRIALS = 400
_WINDOW_BATCH_SIZE = 2048


class Band(NamedTuple):
    """Random walks and hash keys for item parts of similar length."""

    window: int  # maximum match length, in words
    min_pairs: int  # minimum number of a part's bigrams preserved in a match
    coins: np.ndarray  # shape: (step, walk)
    sampled: np.ndarray  # shape: (step, walk, key)
    keys: np.ndarray
    parts: np.ndarray
    key_table: np.ndarray
    recall: float


class Index(NamedTuple):
    """Search index of items as word hashes, with the maximum edit distance for each."""

    item_ids: list
    items: list[np.ndarray]
    limits: np.ndarray
    parts: np.ndarray  # each part's item index and word offset within that item
    pair_table: np.ndarray
    bands: list[Band]


def build_index(
    items: pa.Table, max_edit_ratio: float, target_recall: float, seed: int
) -> Index:
    """Index the parts of all items with at least one word, in bands whose lengths differ by at most 1.5x."""
    tokens = _tokenize_words(items["text"].combine_chunks())
    words = tokens.hashes()
    n_parts = -(-tokens.counts // _MAX_PART_LENGTH)
    item = text.parent_indices(n_parts)
    part_index = text.concat_ranges(0, n_parts)
    starts, ends = (
        tokens.bounds[item] + tokens.counts[item] * i // n_parts[item]
        for i in (part_index, part_index + 1)
    )
    band_ids = (np.log(ends - starts) // np.log(1.5)).astype(int)
    bands = []

    def get_max_edits(lengths: np.ndarray) -> np.ndarray:
        return (lengths * max_edit_ratio + 1e-9).astype(np.int64)

    for band_id in np.unique(band_ids):
        parts, rng = np.flatnonzero(band_ids == band_id), np.random.default_rng(
            [seed, band_id]
        )
        max_edits = get_max_edits(lengths := (ends - starts)[parts])
        coins, sampled, recall = _calibrate_walks(
            [words[starts[part] : ends[part]] for part in parts],
            max_edits,
            target_recall,
            rng,
        )
        keys, key_parts = _keys(words, starts[parts], ends[parts], coins, sampled)
        window = (lengths + max_edits).max()
        min_pairs = (lengths - 1 - 2 * max_edits).min()
        order = np.argsort(keys)
        bands.append(
            Band(
                window,
                min_pairs,
                coins,
                sampled,
                keys[order],
                parts[key_parts[order]],
                _table(keys),
                recall,
            )
        )
    sequences = np.split(words, tokens.bounds[1:-1])
    part_locations = np.stack([item, starts - tokens.bounds[item]], axis=1)
    pair_table = _table(text.ngram_hashes(words, 2))
    return Index(
        items["item_id"].to_pylist(),
        sequences,
        get_max_edits(tokens.counts),
        part_locations,
        pair_table,
        bands,
    )


def find_passages(
    batches: Iterable[pa.RecordBatch], index: Index
) -> Iterator[pa.RecordBatch]:
    """Yield the edit distance and code point span of the closest passage for each matching row and item."""
    for batch in text.chunk_batches(batches, 8 * text.CHUNK_BYTES):
        tokens = _tokenize_words(batch["text"])
        words, best_matches = tokens.hashes(), {}
        for row, item, bucket in _find_candidates(tokens, words, index):
            length = len(index.items[item])
            max_edits = index.limits[item]
            row_start = tokens.bounds[row]
            start = row_start + max(bucket * length - length // 2, 0)
            passage = words[
                start : min(start + 3 * length + max_edits, tokens.bounds[row + 1])
            ]
            if match := _find_closest_span(index.items[item], passage, max_edits):
                result = (
                    match[0],
                    tokens.starts[start + match[1]],
                    tokens.ends[start + match[2] - 1],
                )
                best_matches[row, item] = min(
                    result, best_matches.get((row, item), result)
                )
        if best_matches:
            columns = zip(
                *(
                    _build_match_record(tokens, row, index.item_ids[item], *best)
                    for (row, item), best in best_matches.items()
                )
            )
            result = batch.drop_columns("text").take([row for row, _ in best_matches])
            for name, values in zip(("item_id", "distance", "start", "end"), columns):
                result = result.append_column(name, pa.array(values, pa.int64()))
            yield result


def _find_candidates(
    tokens: text.Tokens, words: np.ndarray, index: Index
) -> set[tuple[int, int, int]]:
    """Return the row, item and start (in item lengths) wherever a window shares a key with an item part.

    An edit breaks at most two bigrams, so a window with too few of the items' bigrams cannot
    match and is pruned before embedding.
    """
    is_known_bigram = np.zeros(len(words) + 1, np.int32)
    is_known_bigram[1:-1] = _in_table(index.pair_table, text.ngram_hashes(words, 2))
    prefix_sums = np.cumsum(is_known_bigram, dtype=np.int32)
    row = text.parent_indices(tokens.counts)
    candidates = set()
    for band in index.bands:
        window_end_sums = np.pad(prefix_sums, (0, band.window), "edge")[
            band.window - 1 :
        ][: len(words)]
        starts = np.flatnonzero(window_end_sums - prefix_sums[:-1] >= band.min_pairs)
        starts = starts[
            prefix_sums[tokens.bounds[row[starts] + 1] - 1] - prefix_sums[starts]
            >= band.min_pairs
        ]
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            keys, window = _keys(
                words,
                batch_starts,
                tokens.bounds[row[batch_starts] + 1],
                band.coins,
                band.sampled,
                band.key_table,
            )
            low = np.searchsorted(band.keys, keys)
            high = np.searchsorted(band.keys, keys, "right")
            hits = np.unique(
                np.repeat(batch_starts[window], high - low) << 32
                | band.parts[text.concat_ranges(low, high - low)]
            )
            for start, (item, offset) in zip(
                (hits >> 32).tolist(), index.parts[hits & 0xFFFFFFFF].tolist()
            ):
                item_start = start - offset - tokens.bounds[row[start]]
                candidates.add(
                    (row[start], item, max(item_start, 0) // len(index.items[item]))
                )
    return candidates


def _embed(
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    coins: np.ndarray,
    sampled: np.ndarray,
):
    """Return window keys and a mask of those completed before the window's end, both ``[walk, key, window]``."""
    positions = np.tile(starts, (coins.shape[1], 1))
    salts = text.mix64(coins[0][:, None] + np.arange(_KEYS_PER_WALK, dtype=np.uint64))
    keys = np.repeat(salts[:, :, None], len(starts), axis=2)
    is_complete = np.zeros(keys.shape, bool)
    for coin, is_sampled in zip(coins, sampled):
        emitted = words.take(positions, mode="clip")
        walk, key = np.nonzero(is_sampled)
        keys[walk, key] = keys[walk, key] * text.GOLDEN_GAMMA + emitted[walk]
        is_complete[walk, key] = positions[walk] < ends
        positions += (emitted * coin[:, None] >> 63).view(np.int64)
    return keys, is_complete


def _keys(
    words, starts, ends, coins, sampled, table: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the complete keys, filtered by ``table`` if given, and each key's window index."""
    keys, is_complete = _embed(words, starts, ends, coins, sampled)
    indices = np.flatnonzero(
        is_complete if table is None else is_complete & _in_table(table, keys)
    )
    return keys.ravel()[indices], indices % len(starts)


def _calibrate_walks(
    items: list[np.ndarray],
    max_edits: np.ndarray,
    target_recall: float,
    rng: np.random.Generator,
):
    """Return the coins, sampled steps and measured recall of the fewest walks that reach ``target_recall``.

    Recall is measured on items with their maximum number of random edits applied. Each walk's first
    key is complete before the shortest item can end, so exact matches are always found.
    """
    spans = np.linspace(
        min(map(len, items)), 2 * max(map(len, items)) - 1, _KEYS_PER_WALK
    )
    fractions = (
        np.arange(_STEPS_PER_KEY)
        + rng.random((_MOST_WALKS, _KEYS_PER_WALK, _STEPS_PER_KEY))
    ) / _STEPS_PER_KEY
    steps = (fractions * spans[:, None]).astype(int)
    sampled = (steps == np.arange(steps.max() + 1)[:, None, None, None]).any(axis=3)
    coins = rng.integers(2**64, size=sampled.shape[:2], dtype=np.uint64) | 1

    trial_items = rng.integers(len(items), size=_RECALL_TRIALS)
    sequences = [
        *(items[i] for i in trial_items),
        *(_apply_random_edits(items[i], max_edits[i], rng) for i in trial_items),
    ]
    bounds = np.cumsum([0, *map(len, sequences)])
    words = np.concatenate(sequences)
    matched = np.zeros(_RECALL_TRIALS, bool)
    n_walks = 0
    while not n_walks or matched.mean() < target_recall and n_walks < _MOST_WALKS:
        new_walks = slice(n_walks, n_walks := n_walks + 2)
        keys, is_complete = _embed(
            words, bounds[:-1], bounds[1:], coins[:, new_walks], sampled[:, new_walks]
        )
        both_complete = np.logical_and(*np.split(is_complete, 2, axis=2))
        matched |= (np.equal(*np.split(keys, 2, axis=2)) & both_complete).any(
            axis=(0, 1)
        )
    return coins[:, :n_walks], sampled[:, :n_walks], float(matched.mean())


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of the item with ``n_edits`` random word deletions, substitutions or insertions."""
    repeats = np.ones(len(item), int)
    positions = rng.choice(len(item), n_edits, replace=False)
    repeats[positions] = rng.integers(3, size=n_edits)
    edited = np.repeat(item, repeats)
    changed = np.cumsum(repeats)[positions[repeats[positions] > 0]] - 1
    edited[changed] = rng.integers(2**64, size=len(changed), dtype=np.uint64)
    return edited


def _find_closest_span(
    item: np.ndarray, passage: np.ndarray, max_edits: int
) -> tuple[int, int, int] | None:
    """Return the edit distance, start and end of the span closest to the item, or None if over ``max_edits``.

    Each dynamic programming cell stores ``distance * edit_cost + start``, so the minimum also tracks its start.
    """
    if np.isin(item, passage).sum() < len(item) - max_edits:
        return None
    edit_cost = len(passage) + 1
    dp_row = np.arange(edit_cost)
    insertion_costs = dp_row * edit_cost
    for word in item:
        diagonal = dp_row[:-1] + edit_cost * (passage != word)
        dp_row += edit_cost
        np.minimum(dp_row[1:], diagonal, out=dp_row[1:])
        dp_row = np.minimum.accumulate(dp_row - insertion_costs) + insertion_costs
    distance, start = divmod(int(dp_row.min()), edit_cost)
    return (
        (distance, start, int(np.flatnonzero(dp_row == dp_row.min())[-1]))
        if distance <= max_edits
        else None
    )


def _build_match_record(
    tokens: text.Tokens, row: int, item_id: int, distance: int, *offsets: int
) -> tuple:
    return (
        item_id,
        distance,
        *(
            len(tokens.data[tokens.offsets[row] : offset].decode())
            for offset in offsets
        ),
    )


def _tokenize_words(texts: pa.Array) -> text.Tokens:
    """Tokenize texts into lowercase alphanumeric words, preserving code point offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return text.tokenize(normalized, text.ALPHANUMERIC)


def _table(hashes: np.ndarray) -> np.ndarray:
    """Build a membership table indexed by leading hash bits, with few false positives and no false negatives."""
    table = np.zeros(2 ** max((16 * len(hashes)).bit_length(), 20), bool)
    table[hashes >> 65 - len(table).bit_length()] = True
    return table


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[(hashes >> 65 - len(table).bit_length()).view(np.int64)]
