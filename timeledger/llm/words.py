"""Hashes of words and word shingles of whole texts, computed on arrays of bytes.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Upper-case A-Z count as lower case. Equal words have equal
64-bit hashes in every process.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BLOCK = 1 << 20  # bytes handled at once; a longer word is taken whole
BASE = 0x9E3779B97F4A7C15
NEXT_SPACE = re.compile(rb"[\x20\x09-\x0D]")

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTER = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LETTER[ord("A"):ord("Z") + 1] = LETTER[ord("a"):ord("z") + 1]
STEP = np.random.default_rng(18).integers(1, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse, modulo 2^64."""
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return of(BASE), of(pow(BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """The text in pieces of about BLOCK bytes that end at white space, each with its place."""
    start = 0
    while start < len(data):
        found = NEXT_SPACE.search(data, start + BLOCK) if start + BLOCK < len(data) else None
        end = found.end() if found else len(data)
        yield start, data[start:end]
        start = end


def words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and hash of each word of a UTF-8 text."""
    found = []
    for place, block in blocks(data):
        letters = np.frombuffer(block, np.uint8)
        inside = np.zeros(len(letters) + 2, np.int8)
        inside[1:-1] = ~SPACE[letters]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        up, down = powers(1 << max(12, len(letters).bit_length()))
        total = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(LETTER[letters] * up[:len(letters)], out=total[1:])
        found.append((starts + place, ends + place, mix((total[ends] - total[starts]) * down[starts])))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in text order; fewer words form one run, no words none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ (runs >> np.uint64(32))) * STEP[k] + hashes[k:k + len(runs)]
    return mix(runs)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(words((text or "").encode("utf-8", "replace"))[2], size))
