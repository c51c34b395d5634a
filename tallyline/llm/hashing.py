"""64-bit hashes of words and word windows, deterministic across machines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd integer nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[str] | Sequence[bytes]) -> np.ndarray:
    """Return one hash per word. Strings are encoded as UTF-8 before hashing."""
    encoded = map(str.encode, words) if words and isinstance(words[0], str) else words
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the word hashes at ``offsets`` into one hash per complete sliding window. Offsets must be ascending."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined ^= hashes[offset : offset + n_windows]
        combined *= _MULTIPLIER
    return combined ^ (combined >> np.uint64(32))
