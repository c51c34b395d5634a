"""SetSketch registers and their joint estimator.

See Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog" (2021). For each register, every element
is hashed to an exponential variate, and the register stores the log of the minimum, quantized to 16 bits. The sketch
of a union is the element-wise maximum, and two sets' registers collide with probability at least their Jaccard index.
"""

from __future__ import annotations

import numpy as np

from tallyline.llm.hashing import hash_words

NUM_REGISTERS = 192
REGISTER_DTYPE = np.dtype("<u2")

# The paper's base and rate for 16-bit registers, which cover sets of up to 10**18 elements.
BASE = 1.001
RATE = 20

_MULTIPLIERS = hash_words(
    [f"register {index}" for index in range(NUM_REGISTERS)]
).astype(np.uint32) | np.uint32(1)
_CHUNK_SIZE = 512


def build_sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the registers for a set of well-mixed 64-bit hashes. An empty set gives all zeros."""
    hashes32 = elements.astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(NUM_REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes32), _CHUNK_SIZE):
        np.minimum(
            min_hashes,
            (hashes32[start : start + _CHUNK_SIZE, None] * _MULTIPLIERS).min(axis=0),
            out=min_hashes,
        )
    # The uniform-to-exponential transform is increasing, so only the minimum needs converting.
    exponential = -np.log1p(min_hashes / -(2.0**32)) / RATE
    return (
        np.floor(1 - np.log(exponential) / np.log(BASE))
        .clip(0, 2**16 - 1)
        .astype(REGISTER_DTYPE)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``similarity`` is within ``miss_rate``, else 1."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (NUM_REGISTERS // width) <= miss_rate
        ),
        default=1,
    )


class JointLikelihood:
    """Likelihood of the Jaccard similarity between one set and each of several others, given registers and sizes."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        self._above = np.count_nonzero(registers > other_registers, axis=1)
        self._below = np.count_nonzero(registers < other_registers, axis=1)
        self._share = size / (size + other_sizes)
        self._ceiling = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)

    def at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the counts of larger, smaller and equal registers."""
        p_larger = _win_probability(self._share - (1 - self._share) * similarity)
        p_smaller = _win_probability(1 - self._share - self._share * similarity)
        p_equal = np.maximum(1 - p_larger - p_smaller, 1e-12)
        n_equal = NUM_REGISTERS - self._above - self._below
        return (
            self._above * np.log(p_larger)
            + self._below * np.log(p_smaller)
            + n_equal * np.log(p_equal)
        )

    def estimate(self, steps: int = 40) -> np.ndarray:
        """Return the maximum-likelihood similarity by grid search, from 0 to the maximum the set sizes allow."""
        grid = np.arange(steps + 1) / steps
        return (
            grid[self.at(grid[:, None] * self._ceiling).argmax(axis=0)] * self._ceiling
        )


def _win_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the larger register, given the fraction of the union unique to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (BASE - 1) / BASE
    ) / np.log(BASE)
