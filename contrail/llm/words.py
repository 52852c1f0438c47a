"""Words of UTF-8 texts as 64-bit hashes, computed on whole Arrow columns.

Texts are handled as bytes: upper-case ASCII letters are lowered, and a word is a longest
run of member bytes.  Every step is a numpy operation over many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are taken in pieces of about so many bytes; a longer document is a piece of its own.
PIECE_BYTES = 1 << 20

#: Bytes that are hashed at once, however long a text or a word is.
WINDOW = 1 << 17

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words that white space separates.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_RNG = np.random.default_rng(20)
_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C13
_BACK = pow(_STEP, -1, 1 << 64)
_PLACES = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd step and of its inverse, modulo 2**64, for the places of one window."""
    out = []
    for base in (_STEP, _BACK):
        steps = np.full(WINDOW, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of documents: first row, row after the last, their bytes, and where each begins.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    # workers live on after a task; what Arrow holds for reuse would add up in them
    pa.default_memory_pool().release_unused()


def hashed(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts, and for each text the index of its first word (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    low = LOWER[data]
    inside = members[low]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    up, down = _powers()
    codes = np.where(members, _CODES, np.uint64(0))
    sums = np.zeros(len(starts), dtype=np.uint64)
    for a in range(0, len(low), WINDOW):
        window = codes[low[a : a + WINDOW]]
        window *= up[: len(window)]
        x, y = np.searchsorted(starts, (a, a + len(window)))
        heads = starts[x:y] - a
        far, back = np.uint64(pow(_STEP, a, 1 << 64)), np.uint64(pow(_BACK, a, 1 << 64))
        if x and (begun := window[: heads[0] if y > x else None]).size:
            # the rest of a word from an earlier window
            sums[x - 1 : x] += begun.sum(dtype=np.uint64, keepdims=True) * far * places[-1:]
        if y > x:
            places = down[heads] * back
            sums[x:y] = np.add.reduceat(window, heads) * far * places
    return mixed(sums), first


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as one; a text without words has none.
    """
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        runs[: len(words) - k] += words[k:] * _PLACES[k]
    runs = mixed(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mixed(np.array([(words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64)]))
        else:
            yield runs[:0]
