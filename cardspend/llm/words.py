"""Words and word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, with well-spread bits


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * FACTOR
    h = (h ^ (h >> np.uint64(29))) * FACTOR
    return h ^ (h >> np.uint64(32))


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


def word_hashes(text: str) -> np.ndarray:
    words = split_words(text)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of the ``n`` words from each position on; fewer words make one shingle, none make none."""
    n = min(n, len(words))
    count = len(words) - n + 1 if n else 0
    h = np.full(count, n, np.uint64)
    for i in range(n):
        h = h * FACTOR + words[i : i + count]
    return mix(h)
