"""Near-duplicate matching criteria, and clustering of texts within a block of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyline.llm import set_sketch
from tallyline.llm.hashing import hash_words, hash_windows

# Up to this many sets, prefix filtering costs more than the comparisons it saves.
_SMALL_GROUP_THRESHOLD = 8


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words, with A-Z lower-cased; a shorter text is a single shingle.
    LSH banding and the sketch estimate each miss a pair at the threshold with probability at most ``miss_rate``,
    and more similar pairs far less often. Matches are verified on the full sets of 64-bit shingle hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    @cached_property
    def band_width(self) -> int:
        """Registers per band."""
        return set_sketch.band_width(self.percent / 100, self.miss_rate)

    @cached_property
    def bands(self) -> int:
        """Bands per sketch."""
        return set_sketch.NUM_REGISTERS // self.band_width

    def shingles(self, text: str) -> np.ndarray:
        """Return the text's distinct shingles as sorted hashes."""
        words = hash_words(text.encode().lower().split())
        hashes = np.sort(
            hash_windows(words, range(min(self.shingle_words, len(words)) or 1))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the similarity threshold."""
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return self._suffices(overlap, len(left) + len(right))

    def link(
        self,
        sets: Sequence[np.ndarray],
        groups: np.ndarray,
        is_query: np.ndarray,
        is_candidate: np.ndarray,
    ) -> np.ndarray:
        """Merge the group ids in ``groups`` wherever a query set matches a candidate set.

        A merged group takes the lower id. Sets already in the same group are never compared, so a block of near
        duplicates costs one comparison per set. Pairs ruled out by prefix filtering are also skipped.
        """
        registers = np.stack([set_sketch.build_sketch(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        overlap_bound = _make_overlap_bound_fn(sets, self.percent)
        groups = groups.copy()
        pending = is_candidate.copy()
        for query in sorted(np.flatnonzero(is_query), key=groups.__getitem__):
            pending[query] = False
            can_match = self._suffices(overlap_bound(query), sizes + sizes[query])
            for candidate in self._likely_partners(
                registers, sizes, query, pending & can_match & (groups != groups[query])
            ):
                low, high = sorted((groups[query], groups[candidate]))
                if low != high and self.holds(sets[query], sets[candidate]):
                    groups[groups == high] = low
        return groups

    def _suffices(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _likely_partners(
        self, registers: np.ndarray, sizes: np.ndarray, query: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return candidates that share a band with ``query`` and pass the likelihood-ratio test, most similar first."""
        candidates = np.flatnonzero(mask)
        is_equal = (registers[candidates] == registers[query])[
            :, : self.bands * self.band_width
        ]
        candidates = candidates[
            is_equal.reshape(-1, self.bands, self.band_width).all(axis=2).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        likelihood = set_sketch.JointLikelihood(
            registers[query], sizes[query], registers[candidates], sizes[candidates]
        )
        estimate = likelihood.estimate()
        log_ratio = likelihood.at(
            np.maximum(estimate, self.percent / 100)
        ) - likelihood.at(estimate)
        is_plausible = log_ratio >= np.log(self.miss_rate)
        return candidates[is_plausible][np.argsort(-estimate[is_plausible])]


def _make_overlap_bound_fn(
    sets: Sequence[np.ndarray], percent: int
) -> Callable[[int], np.ndarray]:
    """Build a function that bounds one set's overlap with each set. The bound may not hold for non-matching pairs.

    Uses prefix and positional filtering: with shingles sorted rarest first, the overlap of two sets is at most
    the number of shingles remaining from their first shared one onwards.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) <= _SMALL_GROUP_THRESHOLD:
        return lambda query: np.minimum(sizes, sizes[query])
    _, inverse, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    ranks = np.split(
        doc_freqs.argsort(kind="stable").argsort()[inverse], sizes.cumsum()[:-1]
    )
    prefixes = [
        np.sort(set_ranks)[: len(set_ranks) * (100 - percent) // 100 + 1]
        for set_ranks in ranks
    ]
    remaining = [size - np.arange(len(prefix)) for size, prefix in zip(sizes, prefixes)]
    shingle_ids = np.unique(np.concatenate(prefixes), return_inverse=True)[1]
    offsets = np.cumsum([0, *map(len, prefixes)])
    all_remaining = np.concatenate(remaining)

    def overlap_bound(query: int) -> np.ndarray:
        query_remaining = np.zeros(len(shingle_ids), np.int64)
        query_remaining[shingle_ids[offsets[query] : offsets[query + 1]]] = remaining[
            query
        ]
        return np.maximum.reduceat(
            np.minimum(query_remaining[shingle_ids], all_remaining), offsets[:-1]
        )

    return overlap_bound
