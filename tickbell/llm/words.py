"""Words and word-window hashes of a batch of texts, as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays take some thirty times the text, so tasks handle this much of it at a time.
SLICE_BYTES = 2 << 20

# Odd multipliers with well-spread bits, from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """The words of several texts, end to end. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word."""
        distinct = (xxhash.xxh3_64_intdigest(word, seed) for word in self.vocabulary)
        return np.fromiter(distinct, np.uint64, len(self.vocabulary))[self.codes]

    def room(self) -> np.ndarray:
        """For every word, how many words its text has from there on, itself included."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into parts with about ``SLICE_BYTES`` of text in ``columns``."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        for first, last in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        ):
            yield batch.slice(first, last - first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, and the offsets at which they start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive ``offsets``, as Arrow binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A code for each stretch between ``offsets``, and the bytes that each code stands for."""
    encoded = binary_array(data, offsets).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy(zero_copy_only=False)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> Words:
    """Split texts without nulls at ASCII white space."""
    data, offsets = text_bytes(texts)
    inside = ~is_space(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    codes, vocabulary = dictionary_encode_segments(
        data[inside], sizes_to_offsets(ends - starts)
    )
    return Words(np.searchsorted(starts, offsets), starts, ends, codes, vocabulary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two consecutive ``bounds``."""
    return np.diff(sizes_to_offsets(values)[bounds])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    edge = np.ones(len(values) + 1, bool)
    edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edge)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the ordered pairs of two arrays of hashes."""
    mixed = left * _GOLDEN_RATIO_64 + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values that start at each place, built by doubling the window.

    The last ``width - 1`` places have no whole window and get meaningless values.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        covered += step
    return hashes
