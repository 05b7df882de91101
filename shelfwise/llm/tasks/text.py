"""Vectorised tokenisation and hashing of text columns, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size to bound memory use and improve CPU cache locality.
CHUNK_BYTES = 2**19

# Byte class lookup tables. A token is a run of bytes of the same class; class 0 marks delimiters.
NON_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
WORD_OR_SYMBOL = bytes(
    non_blank + alnum for non_blank, alnum in zip(NON_BLANK, ALPHANUMERIC)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Token ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]`` and token ``bounds[t]``."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full token, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = (
            mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_tokens = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, n_extra_chunks)
        byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[token_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[token_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            token_indices,
            mix64(mix64(chunks) + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices covering about ``chunk_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_starts = run_starts((np.cumsum(lengths) - lengths) // chunk_bytes)
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column holds about ``chunk_bytes`` bytes."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def tokenize(texts: pa.Array, class_table: bytes = NON_BLANK) -> Tokens:
    """Tokenise all texts using a byte class lookup table."""
    data, offsets = text_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_runs]
    return Tokens(
        data,
        offsets,
        starts,
        boundaries[token_runs + 1],
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow windows from size 1 to ``width`` by repeatedly combining shifted copies."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def ngram_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every n-gram of ``width`` tokens. The caller must drop n-grams that cross a text boundary."""
    hashes = hashes + np.uint64(seed)
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
    return hashes


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of an Arrow list array. Nulls are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).fill_null(
        0
    ).to_numpy().astype(np.int64)
