"""Prefix polynomial hashes over sequences of 64-bit tokens, in numpy.

A sequence is an array of ``uint64`` tokens: one random odd number per byte
value, or one hash per word.  With ``P[i] = sum(token[j] * B**j for j < i)``
(modulo 2**64), the hash of the ``n`` tokens from ``i`` is
``(P[i + n] - P[i]) * B**-i``: equal stretches have equal hashes wherever they
stand, and any stretch costs two look-ups.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
#: Longer sequences are hashed in pieces.
PIECE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, 2 * PIECE + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), 2 * PIECE + 1)
_BYTE_TOKENS = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_tokens(data: np.ndarray) -> np.ndarray:
    """One token per byte."""
    return _BYTE_TOKENS[data]


def prefix_hashes(tokens: np.ndarray) -> np.ndarray:
    """``P``, one longer than ``tokens``; at most ``2 * PIECE`` tokens."""
    out = np.zeros(tokens.size + 1, dtype=np.uint64)
    np.cumsum(tokens * _POWERS[: tokens.size], out=out[1:])
    return out


def stretch_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``[start, end)``."""
    return (prefix[end] - prefix[start]) * _INVERSES[start]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of polynomial hashes over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token, first byte, end byte) of every run of bytes other than white space.

    Long texts are hashed in pieces that end between words; a word longer than
    a piece is hashed piece by piece.
    """
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space.astype(np.int8), prepend=1, append=1))
    start, end = edge[::2], edge[1::2]
    out = np.zeros(start.size, dtype=np.uint64)
    at = 0
    while at < start.size:
        base = start[at]
        upto = max(int(np.searchsorted(end, base + PIECE, side="right")), at + 1)
        if end[upto - 1] - base > PIECE:
            total = 0
            for low in range(int(base), int(end[at]), PIECE):
                p = prefix_hashes(byte_tokens(data[low: min(low + PIECE, int(end[at]))]))
                total = (total * 0x100000001B3 + int(p[-1]) + 1) % (1 << 64)
            out[at] = total
        else:
            p = prefix_hashes(byte_tokens(data[base: end[upto - 1]]))
            out[at:upto] = stretch_hash(p, start[at:upto] - base, end[at:upto] - base)
        at = upto
    return mixed(out), start, end


def sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, by doubling."""
    n = 1
    while n * 2 <= width:
        a = np.minimum(a[:-n], a[n:])
        n *= 2
    return np.minimum(a[: a.size - (width - n)], a[width - n:]) if n < width else a
