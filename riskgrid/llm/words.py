"""Words of many texts at once, as flat numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Every function works on the UTF-8
bytes of a block of texts, so the cost per word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


@dataclass
class Words:
    """``start``, ``end``: byte range of each word in ``data``; ``first``: index of each
    text's first word, with the number of words at the end; ``hash``: 64 bits a word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _HALF)) * _ODD2
    h = (h ^ (h >> _HALF)) * _ODD2
    return h ^ (h >> _HALF)


def texts(column: pa.Array) -> Iterator[str | None]:
    """The values of an Arrow column one by one, so that a batch is never held twice."""
    return (value.as_py() for value in column)


def blocks(texts: Iterable[str | None], most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 (null: empty), ``most`` bytes or one text at a time."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(raw) > most:
            yield first, block
            first, size, block = i, 0, []
        block.append(raw)
        size += len(raw)
    if block:
        yield first, block


def split(block: list[bytes], fold_case: bool = True) -> Words:
    """The words of a block of texts and a hash of each; A-Z count as a-z if ``fold_case``."""
    data = np.frombuffer(b" " + b" ".join(block) + b" " * 9, dtype=np.uint8)
    blank = _IS_SPACE[data]
    if fold_case:
        data = _LOWER[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    ends = np.cumsum(np.fromiter((len(b) + 1 for b in block), np.int64, len(block)))
    first = np.concatenate(([0], np.searchsorted(start, ends, side="right")))
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    size = end - start
    h = (eights[start] & _KEEP[np.minimum(size, 8)]) * _ODD
    rest = np.flatnonzero(size > 8)
    at = 8
    while len(rest):
        left = size[rest] - at
        part = eights[start[rest] + at] & _KEEP[np.minimum(left, 8)]
        old = h[rest]
        h[rest] = ((old ^ (old >> _HALF)) + part) * _ODD
        rest = rest[left > 8]
        at += 8
    return Words(data, start, end, first, mix(h + size.astype(np.uint64)))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words inside a text, and the index of its first word."""
    total = len(words.hash) - n + 1
    if total <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = words.hash[:total].copy()
    for i in range(1, n):
        h = mix(h * _ODD + words.hash[i : i + total])
    inside = np.ones(total, dtype=bool)
    for i in range(1, n):
        cut = words.first[1:-1] - i
        inside[cut[(cut >= 0) & (cut < total)]] = False
    at = np.flatnonzero(inside)
    return h[at], at


def text_sums(words: Words, values: np.ndarray) -> np.ndarray:
    """The sum of ``values``, one a word, over each text."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[words.first[1:]] - sums[words.first[:-1]]
