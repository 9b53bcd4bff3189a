"""Words, lines and hashes of many texts at once, as numpy arrays over an Arrow column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Texts are taken whole, some megabytes of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Hash constants: any odd base works whose neighbours are not multiples of 8; one random number stands for each byte value.
BASE = 0x9E3779B97F4A7C15 & ~7 | 5
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * MULTIPLIERS[0]
    x = (x ^ (x >> np.uint64(27))) * MULTIPLIERS[1]
    return x ^ (x >> np.uint64(31))


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of each ordered pair of names."""
    x = left * MULTIPLIERS[0]
    x += right
    x ^= x >> np.uint64(32)
    x *= MULTIPLIERS[1]
    x ^= x >> np.uint64(29)
    return x


def names_of(single: np.ndarray, width: int) -> np.ndarray:
    """Names of every ``width`` consecutive items, by prefix doubling: each round pairs the names at a larger offset."""
    names, length = single, 1
    while length < width:
        step = min(length, width - length)
        names, length = paired(names[:-step], names[step:]), length + step
    return names


class Powers:
    """Powers of a base modulo 2^64, kept from call to call."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 1 << 20), self.base, np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


POWERS, INVERSES = Powers(BASE), Powers(BASE_INVERSE)


class Texts:
    """A slice of texts: ``data`` holds their bytes, text k is ``data[bounds[k]:bounds[k + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def space(self) -> np.ndarray:
        return SPACES[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words."""
        word = ~self.space
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.bounds] = True
        start, end = word.copy(), word.copy()
        start[1:] &= self.space[:-1] | cut[1:-1]
        end[:-1] &= self.space[1:] | cut[1:-1]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Words of text k: numbers from word_bounds[k] to word_bounds[k + 1]."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * POWERS.upto(len(self.data)), out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges, alike for equal bytes wherever they stand."""
        inverse = INVERSES.upto(len(self.data) + 1)[starts]
        return mixed((self._sums[ends] - self._sums[starts]) * inverse + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per text the number of marked bytes."""
        sums = np.zeros(len(marked) + 1, np.int64)
        np.cumsum(marked, out=sums[1:])
        return np.diff(sums[self.bounds])


def text_slices(column: pa.Array, size: int = 1 << 21) -> Iterator[Texts]:
    """Cut a string column into slices of about ``size`` bytes, at least one text each; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        own = bounds[first:last + 1]
        yield Texts(data[own[0]:own[-1]], own - own[0], first)
        first = last


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Marks for positions 0 to total - 1 inside the windows of ``length`` that begin at the distinct ``starts``."""
    steps = np.zeros(total + 1, np.int32)
    steps[starts] = 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:-1]) > 0
