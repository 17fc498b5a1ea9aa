"""Words of UTF-8 texts as 64-bit hashes, found for a whole slice of texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BYTES = np.arange(256)
#: A to Z become a to z; every other byte stays, so letters outside ASCII keep their case.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words made of ASCII letters, ASCII digits and everything outside ASCII.
ALPHANUMERIC = (
    (_BYTES >= 0x80) | ((LOWER >= 0x61) & (LOWER <= 0x7A)) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
)
#: Bytes of words that end at ASCII white space only.
NOT_BLANK = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_cache: dict[int, np.ndarray] = {}


def _cached_powers(base: int, n: int) -> np.ndarray:
    if len(_cache.get(base, ())) < n:
        _cache[base] = _powers(base, max(n, 1 << 16))
    return _cache[base][:n]


@dataclass
class Words:
    """Words of consecutive texts: hash and byte range of each, and the first word of every text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = ALPHANUMERIC) -> Words:
    """Words are the longest runs of ``inside`` bytes; A to Z count as a to z."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    member = inside[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = member[:-1], member[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(member & ~before)
    ends = np.flatnonzero(member & ~after) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _cached_powers(_BASE, n), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _cached_powers(_INVERSE, n)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and each text's first shingle.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(words.offsets)
    n = len(words.hashes)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled[: n - k] = rolled[: n - k] * np.uint64(_BASE) + words.hashes[k:] if k < n else rolled[: n - k]
    kept = np.maximum(counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(kept)))
    index = np.arange(first[-1]) + np.repeat(words.offsets[:-1] - first[:-1], kept)
    out = rolled[index]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[i])
        for x in words.hashes[words.offsets[i] : words.offsets[i + 1]]:
            value = mix(np.array([value ^ x]))[0]
        out[first[i]] = value
    return mix(out), first
