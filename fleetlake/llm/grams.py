"""Character n-grams of texts as hashes, for a whole slice of texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

_FACTOR = np.uint32(0x9E3779B1)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def spaced_letters(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of lower-case texts, and each text's start (one more offset ends the last).

    Every run of other characters than letters becomes one blank; each text
    starts and ends with a blank. A text without letters is one blank.
    """
    lowered = [f" {(x or '').lower()} " for x in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in lowered], dtype=np.int64)))
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[offsets[:-1]] = True
    codes = np.where(letter, codes, np.uint32(32))[kept]
    return codes, np.concatenate(([0], np.cumsum(kept)))[offsets]


def gram_hashes(codes: np.ndarray, sizes: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, a 32-bit hash of that many characters from each place on; shorter ends are left out."""
    out = np.full(len(codes), 1, np.uint32)
    for k in range(min(max(sizes), len(codes))):
        out = (out[: len(codes) - k] ^ codes[k:]) * _FACTOR
        out ^= out >> np.uint32(15)
        if k + 1 in sizes:
            yield k + 1, out


def gram_ranges(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last n-gram that lies wholly inside each text."""
    return offsets[:-1], np.maximum(offsets[1:] - size + 1, offsets[:-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values, none below 0."""
    values = np.sort(values)
    return values[np.flatnonzero(np.diff(values, prepend=-1))]
