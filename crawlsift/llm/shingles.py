"""Word shingles of whole texts as 64-bit hashes, computed for Arrow batches with numpy.

Words are runs of bytes other than space, tab, LF, VT, FF and CR; A-Z count as a-z.
These are ASCII, so UTF-8 texts are cut and folded byte by byte without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 19  # bytes worked on at once; a longer text makes a chunk of its own
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
EXACT = np.random.default_rng(20_240).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE = EXACT.copy()
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows, about half a megabyte each; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the chunk starts and ends; no word reaches over the end of its text."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each span of ``values`` (64-bit numbers); spans of equal values have equal hashes."""
    power, inverse = _powers(1 << max(19, len(values).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _BYTE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the chunk, and each text's first word as an index into them.

    ``letters`` holds a number for each byte; bytes that count as equal have the same one.
    """
    starts, ends = word_bounds(data, offsets)
    return span_hashes(letters[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For every text its distinct shingles of ``width`` words, as sorted hashes.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    for _, data, offsets in text_chunks(texts):
        words, at = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled += words[k : k + len(rolled)] * _PLACE[k]
        rolled = mix(rolled)
        for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
            n = end - start
            if n >= width:
                yield np.unique(rolled[start : end - width + 1])
            elif n:
                yield mix(np.sum(words[start:end] * _PLACE[:n], keepdims=True) + _PLACE[-n:][:1])
            else:
                yield np.empty(0, np.uint64)
