"""Sets of hashed five-word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | bytes, words: int = WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of the text's windows of ``words`` words.

    A shorter text with any words has one window, an empty one has none.
    """
    found = (text if isinstance(text, bytes) else text.encode()).split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    size = min(words, len(found))
    windows = hashes[: len(found) - size + 1].copy()
    for shift in range(1, size):
        windows ^= windows >> np.uint64(29)
        windows *= FACTOR
        windows += hashes[shift : shift + len(windows)]
    windows ^= windows >> np.uint64(32)
    windows *= FACTOR
    return np.unique(windows)
