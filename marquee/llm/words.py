"""Vectorised word hashing for Arrow string batches.

Hashing words one at a time in Python costs far more than reading them.
These helpers work on the UTF-8 bytes of many texts at once: one running sum
of position-weighted byte codes gives the hash of any byte range as a
difference of two entries, so words, their prefixes and whole lines are
hashed by array arithmetic. Equal byte ranges always get equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time; a longer single text is handled alone.
CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: The same code for A-Z and a-z, so that hashes ignore ASCII case.
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[65:91] = _CODES[97:123]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for the bytes in the given inclusive ranges."""
    mask = np.zeros(256, dtype=bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))


class Chunk(NamedTuple):
    """Consecutive texts of a batch: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte range, and the text (within the chunk) each belongs to."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a batch of texts into runs of about ``limit`` bytes; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Chunk(first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def find_words(chunk: Chunk, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of non-separator bytes; a word never spans two texts."""
    inside = np.zeros(len(chunk.data) + 2, dtype=bool)
    inside[1:-1] = ~separators[chunk.data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = chunk.bounds[1:-1]
    touching = edges[inside[edges] & inside[edges + 1]]  # two texts meet without a separator
    starts[touching] = True
    ends[touching] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(start, end, np.searchsorted(chunk.bounds, start, "right") - 1)


class RangeHasher:
    """64-bit hashes of arbitrary byte ranges of one chunk."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        n = len(data)
        powers = np.full(n + 1, _BASE, np.uint64)
        powers[0] = 1
        weighted = (_FOLDED_CODES if fold_case else _CODES)[data] * np.cumprod(powers)[:n]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)])
        powers[1:] = _BASE_INVERSE
        self._inverse = np.cumprod(powers)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes (``len(words) - n + 1`` values)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words[i : i + count]
    return mix(out)
