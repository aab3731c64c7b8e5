"""Small numpy routines that the corpus operators run inside their tasks."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per position of equally long integer columns. The order of the columns counts."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False) + _HASH_BASE)
    return hashes


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word between ASCII white space, with A-Z in lower case."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class SubstringHashes:
    """Polynomial hashes of any substrings of a sequence, each in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        powers, self._rescale = _cached_powers()
        if len(symbols) > len(powers):
            powers, self._rescale = _powers(len(symbols))
        np.cumsum(powers[: len(symbols)] * symbols, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._rescale[starts]

    def sliding(self, width: int) -> np.ndarray:
        """The hash of every substring of `width` symbols. Its high bits are the well mixed ones."""
        sums = self._sums[width:] - self._sums[:-width]
        return sums * self._rescale[: len(sums)]


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each position, and the factor that moves a substring there to the front."""
    weights, inverses = (
        np.cumprod(np.full(count, x, np.uint64))
        for x in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    return weights, inverses * np.uint64(_HASH_BASE)


@functools.cache
def _cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(5 << 18)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable `argsort` of non-negative integers, several times faster than numpy's own.

    Plain sorting is vectorised, so the keys' high bits are sorted with the position in the low
    bits. If that left any bits out, a merge sort finishes the nearly sorted result.
    """
    position_bits = len(keys).bit_length()
    left_out = max(0, int(keys.max(initial=0)).bit_length() + position_bits - 64)
    packed = keys.astype(np.uint64) >> left_out << position_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & ((1 << position_bits) - 1)).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if left_out else order


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal neighbours."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class GroupIndex:
    """The positions of an array, grouped by their non-negative integer keys in rising order."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = stable_argsort(keys)
        self.starts, self.sizes = find_runs(keys[self.order])
        self.first = self.order[self.starts]
        self.keys = keys[self.first]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        return zip(self.keys.tolist(), np.split(self.order, self.starts[1:]))

    def reduce(self, values: np.ndarray, how: np.ufunc = np.add) -> np.ndarray:
        """One value per group from one per position."""
        return how.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """One value per position from one per group."""
        spread = np.empty(len(self.order), values.dtype)
        spread[self.order] = np.repeat(values, self.sizes)
        return spread


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its size, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
