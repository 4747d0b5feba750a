"""Word shingles of Arrow text batches as 64-bit hashes, computed in whole-batch NumPy steps.

A word is a run of characters other than space and U+0009..U+000D, with A-Z
lower-cased.  A text's shingles are its runs of five words; a text with one to
four words has a single shingle, the whole text.  A NULL text and a text
without words have none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Bytes hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

#: Bytes that stand between words.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(between: Iterable[int]) -> np.ndarray:
    """A value for each byte: 0 for those between words, and the same for upper and lower case."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    values[list(between)] = 0
    return values


_VALUES = byte_values(SPACES)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a NULL text has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the index of each text's first word (with an end)."""
    first, last = int(offsets[0]), int(offsets[-1])
    if last == first:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    part = values[data[first:last]]
    inside = part != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1] - first
    edges = edges[edges < len(part)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets - first)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    up, down = _powers(len(part))
    sums = np.add.reduceat(part * up, starts)
    return mix(sums * down[starts]), bounds


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, end) of texts that are short enough to be hashed together."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, side="right")) - 1
        high = min(max(high, low + 1), n)
        yield low, high
        low = high


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text of the column its distinct shingle hashes, sorted."""
    data, offsets = text_buffers(column)
    for low, high in chunks(offsets):
        words, bounds = word_hashes(data, offsets[low : high + 1])
        grams = shingles_of(words)
        for i in range(high - low):
            a, b = int(bounds[i]), int(bounds[i + 1])
            if b - a >= WIDTH:
                yield np.unique(grams[a : b - WIDTH + 1])
            elif b > a:
                yield runs_of(words[a:b], b - a)
            else:
                yield words[:0]


def text_words(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text of the column the hashes of its words, in order."""
    data, offsets = text_buffers(column)
    for low, high in chunks(offsets):
        words, bounds = word_hashes(data, offsets[low : high + 1])
        for i in range(high - low):
            yield words[bounds[i] : bounds[i + 1]]


def runs_of(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words; that of a text with fewer than five words is its only shingle."""
    total = np.full(max(len(words) - n + 1, 0), n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_STEP) + words[k : k + len(total)]
    return mix(total)


def shingles_of(words: np.ndarray) -> np.ndarray:
    """The hash of the five words from each place on; text edges are the caller's concern."""
    n = max(len(words) - WIDTH + 1, 0)
    grams = np.zeros(n, np.uint64)
    for k in range(WIDTH):
        grams *= np.uint64(_STEP)
        grams += words[k : k + n]
    return mix(grams)
