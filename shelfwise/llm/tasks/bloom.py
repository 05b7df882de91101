"""Bloom filters and Bloom filter cascades over 128-bit digests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwise.llm.tasks import text


class Layout(NamedTuple):
    """Mapping from keys to filter bits. False positives are independent across levels."""

    level: int
    n_words: int
    n_probes: int

    @classmethod
    def sized(cls, level: int, n_keys: int, error_rate: float) -> Layout:
        """Return the smallest layout for ``n_keys`` keys with a false positive rate of at most ``error_rate``."""
        n_probes = math.ceil(-math.log2(error_rate))
        return cls(level, math.ceil(n_keys * n_probes / math.log(2) / 64), n_probes)

    def locate(self, keys: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for the given probe."""
        hashes = text.mix64(
            text.mix64(keys[:, 0] + np.uint64(self.level << 8 | probe)) + keys[:, 1]
        )
        return ((hashes >> 6) % self.n_words).view(np.int64), np.uint64(1) << (
            hashes & 63
        )


class BloomFilter(NamedTuple):
    """A populated Bloom filter."""

    layout: Layout
    words: np.ndarray

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        candidates = np.arange(len(keys))
        for probe in range(self.layout.n_probes):
            word_index, bit_mask = self.layout.locate(keys[candidates], probe)
            candidates = candidates[self.words[word_index] & bit_mask != 0]
        return candidates


def set_bits(
    batches: Iterable[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Yield ``(word, bit)``, the word index and bit mask, for every bit set by the ``key`` column."""
    for batch in batches:
        keys = _split_digests(batch["key"])
        for probe in range(layout.n_probes):
            word_index, bit_mask = layout.locate(keys, probe)
            yield pa.record_batch({"word": word_index, "bit": bit_mask.view(np.int64)})


def in_cascade(levels: Sequence[BloomFilter], digests: pa.Array) -> np.ndarray:
    """Test cascade membership: a key is a member exactly when it passes an odd number of levels before rejection."""
    keys = _split_digests(digests)
    is_member = np.zeros(len(keys), bool)
    candidates = np.arange(len(keys))
    for level in levels:
        candidates = candidates[level.passing(keys[candidates])]
        is_member[candidates] ^= True
    return is_member


def _split_digests(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(text.text_bytes(digests)[0], "<u8").reshape(-1, 2)
