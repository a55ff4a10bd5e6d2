"""Vectorized 64-bit hashing utilities for NumPy arrays: rolling hashes and hash lookups."""

from functools import cache, cached_property

import numpy as np

# The base must be odd to be invertible modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15

# Number of powers of the base to cache. Enough for any chunk that does not contain a very long text.
_POWER_CACHE_SIZE = 2**19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class RollingHash:
    """Karp-Rabin rolling hash. Hashes any slice of a sequence in constant time after one preprocessing pass."""

    def __init__(self, values: np.ndarray):
        self._sums = np.empty(len(values) + 1, np.uint64)
        self._sums[0] = 0
        np.multiply(
            values.view(np.uint64),
            _get_powers(HASH_BASE, len(values)),
            out=self._sums[1:],
        )
        np.cumsum(self._sums, out=self._sums)
        self._shifts = _get_powers(pow(HASH_BASE, -1, 2**64), len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed hash for each slice. Equal slices have equal hashes regardless of position."""
        return mix64(
            (self._sums.take(ends) - self._sums.take(starts))
            * self._shifts.take(starts)
        ).view(np.int64)


class HashIndex:
    """Static index over distinct hashes. Bucketing by leading bits keeps each lookup to about one or two probes."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes.view(np.uint64))
        # Append a maximum-value sentinel so that every search terminates.
        self._places = np.append(order, -1).astype(np.int32)
        self._sorted = np.append(hashes.view(np.uint64)[order], np.uint64(2**64 - 1))
        self._bits = max(len(hashes).bit_length() + 1, 16)

    def __len__(self) -> int:
        return len(self._places) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the original array, or -1 if it is not found."""
        keys = hashes.view(np.uint64)
        positions = self._directory.take(self._leading(keys)).astype(np.int64)
        pending = np.flatnonzero(self._sorted.take(positions) < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._sorted[positions[pending]] < keys[pending]]
        return self._places.take(
            np.where(self._sorted.take(positions) == keys, positions, len(self))
        ).astype(np.int64)

    def _leading(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)).view(np.int64)

    @cached_property
    def _directory(self) -> np.ndarray:
        bucket_sizes = np.bincount(self._leading(self._sorted), minlength=2**self._bits)
        return (np.cumsum(bucket_sizes) - bucket_sizes).astype(np.int32)


def _get_powers(base: int, count: int) -> np.ndarray:
    return (
        _get_cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else np.cumprod(np.full(count, base, np.uint64))
    )


@cache
def _get_cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_POWER_CACHE_SIZE, base, np.uint64))
