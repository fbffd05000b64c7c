"""Words of whole texts as 64-bit hashes, for many texts at once.

A word is a run of bytes without ASCII white space (space, tab to carriage return). The hash of a word is a
polynomial over its bytes, read off one running sum over the batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BATCH_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_POSITION_FACTOR = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """Word hashes of the texts ``rows`` of a column; text i holds words ``first[i]`` to ``first[i + 1]``."""

    rows: range
    hashes: np.ndarray
    first: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and the offset of every text in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8), offsets


def spans(offsets: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text is a range of its own."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high
        low = high


def hashed_words(column: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """The words of every text in ``column``; with ``fold_case``, A-Z count as a-z."""
    data, offsets = text_bytes(column)
    values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    for low, high in spans(offsets):
        part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        inside = np.concatenate([~_IS_SPACE[part], [False]])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[at[:-1]] = inside[at[:-1]]
        start = np.flatnonzero(begins)
        stops = ~inside
        stops[at] = True
        stop = np.flatnonzero(stops)
        stop = stop[np.searchsorted(stop, start, side="right")] if len(start) else start
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * _powers(_BASE, len(part)), dtype=np.uint64, out=sums[1:])
        hashes = (sums[stop] - sums[start]) * _powers(_BASE_INVERSE, len(part) + 1)[start]
        yield Words(range(low, high), mixed(hashes), np.searchsorted(start, at))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text with fewer words gives its whole sequence as one run, and a text without words gives none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    position = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    end = np.repeat(words.first[1:], runs)
    total = np.zeros(len(position), dtype=np.uint64)
    for k in range(size):
        at = position + k
        total += np.where(at < end, words.hashes[np.minimum(at, len(words.hashes) - 1)] * _POSITION_FACTOR[k], np.uint64(k)) if len(at) else total
    return mixed(total), first
