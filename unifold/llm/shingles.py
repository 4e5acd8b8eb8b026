"""Sets of word shingles and their b-bit MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from unifold.llm.scan import hashed_words, mixed, run_hashes

BANDS, ROWS, KEPT_BITS = 32, 6, 2
_HASHES = BANDS * ROWS
_FLIP = mixed(np.arange(_HASHES, dtype=np.uint64)).astype(np.uint32)
_FACTOR = mixed(np.arange(_HASHES, 2 * _HASHES, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct runs of ``words`` words of each text as sorted 64-bit hashes.

    The letters A-Z count as a-z. A shorter text is one shingle; one without words has none.
    """
    hashes, bounds = hashed_words(texts, fold_case=True)
    found = []
    for first, last in zip(bounds, bounds[1:]):
        own = hashes[first:last]
        found.append(np.unique(run_hashes(own, min(words, len(own)))) if len(own) else own)
    return found


def set_digests(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set: equal sets have equal digests."""
    digests = [(mixed(own).sum(dtype=np.uint64), mixed(own ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64)) for own in sets]
    both = np.array(digests, np.uint64).reshape(-1, 2)
    return both[:, 0].view(np.int64), both[:, 1].view(np.int64)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, the least value under each of the hash functions."""
    if not sets:
        return np.zeros((0, _HASHES), np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(own) for own in sets])[:-1]])
    found = np.empty((_HASHES, len(sets)), np.uint32)
    for k in range(_HASHES):
        found[k] = np.minimum.reduceat((values ^ _FLIP[k]) * _FACTOR[k], starts)
    return np.ascontiguousarray(found.T)


def band_hashes(least: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band of a signature."""
    grouped = least.reshape(-1, BANDS, ROWS).astype(np.uint64)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2]).copy()
    for k in range(ROWS):
        total = mixed(total ^ grouped[:, :, k])
    return total.view(np.int64)


def low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of every minimum, packed into 64-bit words, one plane per bit."""
    planes = [np.packbits(least >> np.uint32(k) & np.uint32(1) > 0, axis=1) for k in range(KEPT_BITS)]
    return np.concatenate(planes, axis=1).view(np.int64)
