"""Vectorised scanning of UTF-8 text columns inside Arrow batches.

A word is a run of characters other than the six ASCII white-space characters.
All of those are single bytes in UTF-8, so words can be found and hashed on the
raw bytes of a column, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C13


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = mixed(np.arange(256, dtype=np.uint64))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers = [np.ones(0, np.uint64), np.ones(0, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text column of each holds about ``most`` bytes.

    A row is never cut: a longer text makes a slice of its own.
    """
    for batch in batches:
        texts = batch.column(column)
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.asarray(_lengths(texts)))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(first, last - first)
            first = last
            pa.default_memory_pool().release_unused()


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(utf8(texts)[1])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's bounds in them; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    first, last = int(bounds[0]), int(bounds[-1])
    raw = np.frombuffer(data, np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
    return raw, bounds - first


def word_bounds(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; a word never spans two rows."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SPACE[raw]
    apart = np.zeros(len(raw) + 1, bool)
    apart[bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | apart[1:-1]
    ends[:-1] &= ~inside[1:] | apart[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hashed_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each row's bounds among the words.

    With ``fold_case`` the letters A-Z count as a-z.
    """
    raw, bounds = utf8(texts)
    starts, ends = word_bounds(raw, bounds)
    values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _BLOCK, side="right")))
        power, inverse = _power_tables(max(_BLOCK, int(ends[last - 1] - origin)))
        terms = values[raw[origin : ends[last - 1]]]
        terms *= power[: len(terms)]
        sums = np.cumsum(terms, dtype=np.uint64)
        at = starts[first:last] - origin
        hashes[first:last] = (sums[ends[first:last] - origin - 1] - sums[at] + terms[at]) * inverse[at]
        first = last
    return mixed(hashes), np.searchsorted(starts, bounds)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive items, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= np.uint64(_BASE)
        total += hashes[k : k + n]
    return mixed(total)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the items from each start up to the end beside it."""
    power, inverse = _power_tables(max(_BLOCK, len(hashes) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[: len(hashes)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])
