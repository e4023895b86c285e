"""Words and their hashes, computed for many texts at once.

Texts arrive as the bytes of an Arrow column.  A word is a run of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return.  All
functions work on whole arrays, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes, which bounds memory.
RUN_BYTES = 1 << 19

_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A fixed random number for each byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(1, _MASK, 256, np.uint64)
#: The same with A-Z counted as a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least ``n`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def bytes_of(column) -> tuple[np.ndarray, np.ndarray]:
    """Data and row offsets of a string or binary column; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.binary())
    if column.null_count:
        column = column.cast(pa.binary()).fill_null(b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size
            else np.zeros(0, np.uint8)), bounds


def runs(bounds: np.ndarray, most: int = RUN_BYTES, most_rows: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Cuts rows into runs of at most ``most`` bytes; a longer row stands alone."""
    at, rows = 0, len(bounds) - 1
    while at < rows:
        end = int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1
        end = min(max(end, at + 1), at + most_rows, rows)
        yield at, end
        at = end


def word_spans(data: np.ndarray, bounds: np.ndarray,
               part_of_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word of the rows that ``bounds`` delimits,
    and the index of each row's first word (with the total at the end).
    ``part_of_word`` tells for each byte value whether words hold it."""
    low, high = int(bounds[0]), int(bounds[-1])
    inside = part_of_word[data[low:high]]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1] - low
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first) + low
    ends = np.flatnonzero(last) + low + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each word, which depends on its bytes alone."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        end = max(int(np.searchsorted(ends, low + RUN_BYTES, "right")), at + 1)
        high = int(ends[end - 1])
        powers = _power_table(_BASE, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * powers[:high - low], out=sums[1:])
        s, e = starts[at:end] - low, ends[at:end] - low
        out[at:end] = (sums[e] - sums[s]) * _power_table(_INVERSE, high - low + 1)[s]
        at = end
    return mix(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each ``width`` consecutive entries of ``words``."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for k in range(1, width):
        total *= np.uint64(_BASE)
        total += words[k:k + count]
    return mix(total)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Whether a window of ``width`` words may start at each word without
    leaving its row; ``first`` as from :func:`word_spans`."""
    inside = np.ones(int(first[-1]), bool)
    for k in range(1, width):
        ends = first[1:] - k
        inside[ends[ends >= first[:-1]]] = False
    return inside
