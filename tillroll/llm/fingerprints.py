"""64-bit fingerprints of the substrings of one text, and content-chosen anchors.

``Fingerprints`` hashes any substring of a byte string in constant time from running
sums, so that all windows of a text are hashed in a few numpy passes. ``anchor_runs``
picks in every window the k-gram with the smallest fingerprint. Equal windows pick the
same k-gram wherever they stand, so texts that share a window share an anchor.
"""

from __future__ import annotations

import numpy as np

# Sums are kept modulo this prime. Modulo a power of two, regular texts of two letters would collide.
_PRIME = np.uint64(2**61 - 1)
_BASE = 0x1E3779B97F4A7C15
_LETTERS = np.random.default_rng(20240607).integers(1, 2**31, 256, dtype=np.uint64)
_POSITION_BITS = 24
_LOW30, _LOW31 = np.uint64(2**30 - 1), np.uint64(2**31 - 1)
_30, _31, _61 = np.uint64(30), np.uint64(31), np.uint64(61)


def _reduced(x: np.ndarray) -> np.ndarray:
    x = (x & _PRIME) + (x >> _61)
    # Below zero, numbers without a sign are large.
    return np.minimum(x, x - _PRIME)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime, from halves of 31 bits."""
    a_high, a_low, b_high, b_low = a >> _31, a & _LOW31, b >> _31, b & _LOW31
    middle = a_high * b_low + a_low * b_high
    return _reduced(((a_high * b_high) << np.uint64(1)) + (middle >> _30) + ((middle & _LOW30) << _31) + a_low * b_low)


class _Powers:
    """Powers of the base and of its inverse modulo the prime, extended as texts need them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        prime = int(_PRIME)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, prime))):
            powers = getattr(cls, name)
            while len(powers) <= n:
                powers = np.concatenate([powers, _times(powers, np.uint64(pow(base, len(powers), prime)))])
            setattr(cls, name, powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Fingerprints:
    """Fingerprints of the substrings of one byte string."""

    def __init__(self, data: bytes):
        n = len(data)
        _Powers.reach(n)
        letters, powers = _LETTERS[np.frombuffer(data, np.uint8)], _Powers.down[:n]
        # Letters have 31 bits, so that their products with powers fit after one folding.
        upper = letters * (powers >> _31)
        letters = letters * (powers & _LOW31) + (upper >> _30) + ((upper & _LOW30) << _31)
        high, low = np.cumsum(letters >> _31), np.cumsum(letters & _LOW31)
        self._sums = np.zeros(n + 1, np.uint64)
        self._sums[1:] = _reduced((high >> _30) + ((high & _LOW30) << _31) + low)

    def of(self, starts, ends) -> np.ndarray:
        """Fingerprints of the substrings [starts, ends); arrays or slices of equal length."""
        offset = _Powers.up[:len(self._sums)][starts]
        return mix(_times(_reduced(self._sums[ends] + _PRIME - self._sums[starts]), offset))


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost minimum of the top 40 bits in every ``width`` consecutive values.

    Texts beyond 2^24 values are worked through in overlapping parts.
    """
    n = len(values)
    if n < width:
        return np.empty(0, np.int64)
    part = 1 << _POSITION_BITS
    if n > part:
        step = part - width + 1
        return np.concatenate([leftmost_minima(values[at:at + part], width) + at
                               for at in range(0, n - width + 1, step)])
    low = np.uint64(part - 1)
    keys = (values & ~low) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n - width + 1], ahead[width - 1:n]) & low).astype(np.int64)


def anchor_runs(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that pick the same k-gram: first window, end, position of the k-gram.

    ``grams`` holds the fingerprints of all k-grams, ``width`` the k-grams in a window.
    """
    picks = leftmost_minima(grams, width)
    if not len(picks):
        return picks, picks, picks
    starts = np.concatenate([[0], np.flatnonzero(np.diff(picks)) + 1])
    ends = np.append(starts[1:], len(picks))
    return starts, ends, picks[starts]
