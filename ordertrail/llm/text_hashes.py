"""Hashes of stretches of a text, for many stretches at once.

A text's bytes are coded as random numbers and summed up with growing powers
of an odd base, modulo 2**64. From two of these sums the hash of any stretch
follows, wherever it lies, so equal stretches have equal hashes.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20_231).integers(0, 1 << 64, 256, dtype=np.uint64)
_U = np.uint64

# Bytes of white space; all others belong to words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


class _Powers:
    """Powers of the base and of its inverse, extended when a longer text comes."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(max(n, 1 << 16), base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_powers = _Powers()


class StretchHashes:
    """The hash of any stretch ``data[start:end]`` of a text's bytes."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def of_length(self, n: int) -> np.ndarray:
        """The hashes of all stretches of ``n`` bytes."""
        return mix((self._sums[n:] - self._sums[: len(self._sums) - n]) * self._down[: len(self._sums) - n])


def word_hashes(data: np.ndarray, spaces: np.ndarray = SPACES) -> np.ndarray:
    """One hash for each run of bytes that are not ``spaces``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], spaces[data], [True]))))
    return StretchHashes(data).of(edges[::2], edges[1::2])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` words in a row; fewer words form one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = (total + words[k : len(words) - size + 1 + k]) * _U(_BASE)
    return mix(total)
