"""Hashes of the words, lines and windows of many UTF-8 texts at once, with numpy.

A string's hash is the sum of its symbols' random 64-bit values times powers of an odd base, modulo 2**64. Running sums
give the hash of any part of a text, so each byte is touched a fixed number of times however long the text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SYMBOLS = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 64, 256, np.uint64)
FOLDED = SYMBOLS.copy()
FOLDED[ord("A"):ord("Z") + 1] = SYMBOLS[ord("a"):ord("z") + 1]
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15
GOLDEN = np.uint64(BASE)
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 up to base**(count - 1), kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(1 << max(16, (count - 1).bit_length()), base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all bits depending on all others, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def running(values: np.ndarray) -> np.ndarray:
    """Running sums for part_hashes, one longer than the values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(BASE, len(values)), out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the symbols from each start up to its end."""
    return mixed((sums[ends] - sums[starts]) * _powers_of(INVERSE, len(sums))[starts])


class Words:
    """The words of a run of texts (Arrow strings without nulls).

    starts, ends: byte positions of all words. first: number of each text's first word, one entry more than texts.
    """

    def __init__(self, texts: pa.LargeStringArray):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
        self.texts = offsets - offsets[0]
        inside = ~WHITE[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[self.texts[:-1][self.texts[:-1] < len(inside)]] = True
        begins &= inside
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | begins[1:]
        self.inside = inside
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.texts)
        self.counts = np.diff(self.first)

    def hashes(self, symbols: np.ndarray = SYMBOLS) -> np.ndarray:
        """Hash of each word; with FOLDED, A-Z count as a-z."""
        return part_hashes(running(symbols[self.data]), self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of `width` words within one text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    return starts, part_hashes(running(hashes), starts, starts + width)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs twice or more, and whether it stood earlier already."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    shared = again.copy()
    shared[order[:-1]] |= same
    return shared, again


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Whether each of `size` places lies in a run of `width` places from one of the starts."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0
