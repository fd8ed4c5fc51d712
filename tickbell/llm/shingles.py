"""Executor-side helpers for word shingles, one-permutation MinHash bands and exact set overlap."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickbell.llm.words import (
    combine_hashes,
    sizes_to_offsets,
    run_bounds,
    split_words,
    window_hashes,
)

SIGNATURE_BITS = 8
N_BINS = 1 << SIGNATURE_BITS
BAND_ROWS = 4
N_BANDS = N_BINS // BAND_ROWS


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, ignoring ASCII case.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(sorted_hashes[run_bounds(sorted_hashes)[:-1]])
        else:
            fallback = (
                [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                if end > start
                else []
            )
            sets.append(np.array(fallback, np.uint64))
    return sets


def minhash_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute ``N_BINS`` minima per set; the fraction of equal bins estimates Jaccard similarity.

    A shingle's top bits select its bin. An empty bin copies the first non-empty bin in its own random
    probe order, which is the same for all sets (Shrivastava, "Optimal Densification for Fast and
    Accurate Minwise Hashing", 2017). An empty set gets an all-zero signature.
    """
    bins = np.arange(N_BINS, dtype=np.uint64)
    probe_rank = (
        combine_hashes(combine_hashes(bins[:, None], bins), bins) >> np.uint64(33)
    ).astype(np.int32)
    np.fill_diagonal(probe_rank, -1)
    signatures = np.zeros((len(sets), N_BINS), np.uint64)
    for signature, shingles in zip(signatures, sets):
        if len(shingles):
            bin_ids = (shingles >> np.uint64(64 - SIGNATURE_BITS)).astype(np.intp)
            min_indices = run_bounds(bin_ids)[:-1]
            signature[:] = shingles[min_indices][
                probe_rank[:, bin_ids[min_indices]].argmin(axis=1)
            ]
    return signatures


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Return each signature's LSH keys, hashing every band together with its index."""
    bands = window_hashes(signatures.ravel(), BAND_ROWS)[::BAND_ROWS].reshape(
        len(signatures), N_BANDS
    )
    return combine_hashes(bands, np.arange(N_BANDS, dtype=np.uint64)).view(np.int64)


def are_similar(n_shared, size, other_size, threshold_pct: int):
    """Return whether the Jaccard similarity of two sets is at least ``threshold_pct`` percent."""
    return 100 * n_shared >= threshold_pct * (size + other_size - n_shared)


def count_shared_shingles(
    probes: Sequence[np.ndarray], sets: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each probe's intersection size with each of ``sets``, using an inverted index."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    for probe in probes:
        starts = np.searchsorted(shingles, probe)
        counts = np.searchsorted(shingles, probe, "right") - starts
        postings = np.repeat(
            starts - sizes_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        yield np.bincount(set_ids[postings], minlength=len(sets))
