"""Word and n-gram hashing utilities. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of `width` symbols; empty if the input is shorter."""
    num_windows = max(len(symbols) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes += symbols[offset : offset + num_windows]
        hashes *= HASH_MULTIPLIER
    return hashes


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true within any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def group_start_indices(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return, for each position, the start index of its run of equal keys."""
    starts = np.arange(len(sorted_keys[0]))
    starts[1:] *= np.any([key[1:] != key[:-1] for key in sorted_keys], axis=0)
    return np.maximum.accumulate(starts)
