"""Word hashes and distinct word shingles of many texts at once, with whole-array operations."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
# Separators of words: space, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# A-Z in lower case; other bytes as they are.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


# A random 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


# Lengths of powers of two cancel out modulo 2**64 in some patterns, but not modulo this prime.
_PRIME = 2**31 - 1


def _modulo(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(_PRIME) * np.uint64(_PRIME)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, ...]:
    """Powers 0 to n of an odd base and of its inverse, modulo 2**64 and modulo the prime."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    for base in (_BASE % _PRIME, pow(_BASE, -1, _PRIME)):
        p = np.ones(1, np.uint64)
        while len(p) <= n:
            p = np.concatenate([p, _modulo(p * np.uint64(pow(base, len(p), _PRIME)))])
        out.append(p[: n + 1])
    return tuple(out)


class PrefixHashes(NamedTuple):
    """Running polynomial hashes of bytes under both moduli, and the inverse powers that move a span to place 0."""

    wide: np.ndarray
    wide_inverse: np.ndarray
    prime: np.ndarray
    prime_inverse: np.ndarray


def prefix_hashes(x: np.ndarray) -> PrefixHashes:
    """Running hashes of ``x``, from which ``span_hashes`` takes the hash of any span."""
    size = 1 << max(16, len(x).bit_length())
    power, inverse, prime_power, prime_inverse = _powers(size)
    wide, prime = np.zeros(len(x) + 1, np.uint64), np.zeros(len(x) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[x] * power[: len(x)], out=wide[1:])
    np.cumsum(_modulo((x + np.uint64(1)) * prime_power[: len(x)]), out=prime[1:])
    return PrefixHashes(wide, inverse, prime, prime_inverse)


def span_hashes(hashes: PrefixHashes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal bytes give equal hashes wherever they lie."""
    wide = (hashes.wide[end] - hashes.wide[start]) * hashes.wide_inverse[start]
    prime = _modulo(_modulo(hashes.prime[end] - hashes.prime[start]) * hashes.prime_inverse[start])
    return mix(wide + mix(prime) + (end - start).astype(np.uint64))


def word_shingles(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle hash) of every text's distinct shingles, sorted by both.

    A-Z are lower-cased. A text with fewer words than ``words`` has its whole
    sequence as one shingle; a text without words has none.
    """
    raw = [(t or "").encode() for t in texts]
    x = _LOWER[np.frombuffer(b" ".join(raw) + b" ", np.uint8)]
    space = _IS_SPACE[x]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    h = span_hashes(prefix_hashes(x), starts, ends)
    bounds = np.cumsum([len(r) + 1 for r in raw])
    text = np.searchsorted(bounds, starts, side="right")
    # Words left in the text from each word on; a shingle needs ``words`` of them, or to be the text's only one.
    last = np.searchsorted(text, text, side="right")
    first = np.searchsorted(text, text, side="left")
    left = last - np.arange(len(h))
    whole = left >= words
    short = (first == np.arange(len(h))) & ~whole
    out = np.zeros(len(h), np.uint64)
    for k in range(words):
        part = h[np.minimum(np.arange(len(h)) + k, len(h) - 1)]
        out = np.where(k < left, mix(out * np.uint64(3) + part), out)
    use = whole | short
    text, out = text[use], out[use]
    order = np.lexsort((out, text))
    text, out = text[order], out[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    return text[new], out[new]
