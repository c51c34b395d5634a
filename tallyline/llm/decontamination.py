"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words at selected positions of a window and ignores the rest.
Documents and benchmark items are joined on their seeds, and each hit is verified against the surrounding words.
The masks form a lossless family (Kucherov, Noé and Roytberg, 2005): for any placement of the allowed
substitutions, at least one mask avoids them all. A Bloom filter of the benchmark seeds discards nearly all
corpus seeds before the join.

Items generated from one template produce hot seeds, which have many distinct contexts. Instead of comparing
a hit with each context, a second join verifies it on signatures: hashes of every word combination that would
establish an overlap.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    inline,
    least,
    lit,
)
from pyspark.sql.types import StructType

from tallyline.llm.expressions import let
from tallyline.llm.hashing import hash_words, hash_windows
from tallyline.llm.selection import exclude_documents
from tallyline.llm.texts import SLICE_ROWS, Batches, map_batches, map_texts
from tallyline.operators.joins import lookup_join, shuffle_partitions
from tallyline.workspace import materialize

_WORD_PATTERN = re.compile(r"\w+")
_SEEDS_SCHEMA = (
    "n_words long, seeds array<struct<seed: long, position: long, context: array<int>>>"
)

# The Bloom filter uses four 64-bit words per seed, capped at 64 MiB. Each shift selects the seed bits that
# determine one bit position within a filter word.
MAX_FILTER_WORDS = 2**23
_FILTER_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class SeedFamily:
    """Spaced-seed masks and thresholds for overlap detection.

    An overlap is ``window`` aligned words, of which at most ``substitutions`` differ or fall outside the text.
    Items too short for that must match in full, and items with fewer than ``min_item_words`` words are ignored.
    A 1 in a mask marks a hashed word. Mask sets that could miss an overlap raise ``ValueError``.
    """

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if self.window > 32 or min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                "the window must not exceed 32 words, and the shortest item must hold a mask"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(hashed.isdisjoint(replaced) for hashed in placements):
                raise ValueError(
                    f"no mask avoids substitutions at positions {replaced}"
                )

    @cached_property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [position for position, flag in enumerate(mask) if flag == "1"]
            for mask in self.masks
        ]

    @cached_property
    def margin(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(offsets[-1] for offsets in self.offsets)

    @property
    def crowd(self) -> int:
        """The hot-seed threshold: above this many contexts, a signature join is cheaper than pairwise comparison."""
        return comb(self.window, self.substitutions)

    def seeds(
        self, text: str, selector: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> tuple[int, list[tuple]]:
        """Return the word count and a ``(seed, position, context)`` tuple for each selected seed.

        The context holds the hashes of the surrounding words, made odd to distinguish them from zero padding.
        """
        hashes, selected = hash_words(_WORD_PATTERN.findall(text.lower())), []
        for offsets in self.offsets:
            seeds = hash_windows(hashes, offsets).view(np.int64)
            positions = np.arange(len(seeds)) if selector is None else selector(seeds)
            selected += zip(seeds[positions].tolist(), positions.tolist())
        padded = (
            np.pad(hashes.astype(np.int32) | 1, (self.margin, self.window))
            if selected
            else None
        )
        return len(hashes), [
            (seed, pos, padded[pos : pos + self.margin + self.window])
            for seed, pos in selected
        ]

    def proofs(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's signature and word count for every position combination that can form an overlap."""
        sums = contexts.astype(np.uint64) @ self._choices
        lengths = (contexts != 0).astype(np.int8) @ (self._choices != 0)
        return (sums ^ (sums >> np.uint64(32))).view(np.int64), lengths

    @cached_property
    def _choices(self) -> np.ndarray:
        """The hash coefficient matrix, with one column per position combination.

        Omitted words get 0. Included words get a multiplier based on their distance from the first included word.
        """
        min_matches = self.window - self.substitutions
        width = self.margin + self.window
        patterns = [
            [0, *rest] for rest in combinations(range(1, self.window), min_matches - 1)
        ]
        patterns += [
            list(range(length)) for length in range(self.min_item_words, min_matches)
        ]
        multipliers = hash_words(
            [str(distance) for distance in range(width)]
        ) | np.uint64(1)
        return np.column_stack(
            [
                np.roll(multipliers * np.isin(np.arange(width), pattern), start)
                for pattern in patterns
                for start in range(width - pattern[-1])
            ]
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per overlapping ``doc_id`` and ``item_id`` pair, ignoring case and punctuation.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``matched_words`` counts the matching words in the
    best window, and ``first_seed`` and ``last_seed`` are the word positions of the first and last verified hits.
    Null and empty texts never match. Duplicate rows do not affect the result, and rows with the same id,
    including null, are aggregated together.
    """
    index = _build_seed_index(benchmark, family)
    hits = _verify_candidates(_find_candidate_seeds(docs, index, family), index, family)
    return hits.groupBy("doc_id", "item_id").agg(
        F.max("matched_words").alias("matched_words"),
        F.min("position").alias("first_seed"),
        F.max("position").alias("last_seed"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Flag each row's ``doc_id`` as ``contaminated`` or not, with the smallest overlapping item as ``first_item_id``.

    Results are consistent with ``find_benchmark_overlaps``, but this avoids enumerating every pair when many
    documents and items share a passage. Rows with a null id are not flagged.
    """
    overlaps = _find_first_overlaps(docs, benchmark, family).withColumn(
        "contaminated", lit(True)
    )
    flagged = lookup_join(docs.select("doc_id"), overlaps, ["doc_id"]).fillna(
        {"contaminated": False}
    )
    return flagged.select("doc_id", "contaminated", "first_item_id")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows flagged by ``flag_contamination``, preserving all columns."""
    return exclude_documents(docs, _find_first_overlaps(docs, benchmark, family))


def _build_seed_index(benchmark: DataFrame, family: SeedFamily) -> DataFrame:
    """Index items by ``seed``, with the ``expected`` context and the number of matching words ``needed``."""
    items = map_texts(benchmark.select("item_id", "text"), family.seeds, _SEEDS_SCHEMA)
    min_matches = least("n_words", lit(family.window - family.substitutions)).alias(
        "needed"
    )
    item_seeds = items.filter(col("n_words") >= family.min_item_words).select(
        "item_id", min_matches, inline("seeds")
    )
    return materialize(
        item_seeds.select(
            "seed", "item_id", "needed", col("context").alias("expected")
        ).distinct()
    )


def _find_candidate_seeds(
    docs: DataFrame, index: DataFrame, family: SeedFamily
) -> DataFrame:
    """Return the document seeds that pass the index's Bloom filter, with their ``position`` and ``context``."""
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))

    def extract_candidate_seeds(text: str) -> tuple:
        return family.seeds(text, lambda seeds: _probe_bloom_filter(bloom.value, seeds))

    doc_seeds = map_texts(
        docs.select("doc_id", "text"), extract_candidate_seeds, _SEEDS_SCHEMA
    )
    return materialize(doc_seeds.select("doc_id", inline("seeds")))


def _verify_candidates(
    candidates: DataFrame, index: DataFrame, family: SeedFamily
) -> DataFrame:
    hits = lookup_join(candidates, index, ["seed"], "inner").withColumn(
        "matched_words", _max_window_matches(family)
    )
    return hits.filter("matched_words >= needed")


def _find_first_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    """Return each overlapping ``doc_id`` with its ``first_item_id``, at a bounded cost per document seed."""
    index = _build_seed_index(benchmark, family)
    min_item_id = F.min("item_id").alias("item_id")
    passages = materialize(index.groupBy("seed", "needed", "expected").agg(min_item_id))
    candidates = _find_candidate_seeds(docs, passages, family)

    def get_first_item_per_doc(hits: DataFrame) -> DataFrame:
        return materialize(
            hits.groupBy("doc_id").agg(min_item_id).toDF("doc_id", "first_item_id")
        )

    seed_stats = passages.groupBy("seed").agg(
        count("*").alias("contexts"), F.min("item_id").alias("lowest")
    )
    hot_seeds = seed_stats.filter(col("contexts") > family.crowd).drop("contexts")
    if hot_seeds.isEmpty():
        return get_first_item_per_doc(_verify_candidates(candidates, passages, family))

    hot_seeds = materialize(hot_seeds)
    overlaps = get_first_item_per_doc(
        _verify_candidates(
            candidates,
            materialize(lookup_join(passages, hot_seeds, ["seed"], "anti")),
            family,
        )
    )
    hot_candidates = lookup_join(
        materialize(lookup_join(candidates, hot_seeds, ["seed"], "inner")),
        overlaps,
        ["doc_id"],
    )
    unresolved = hot_candidates.filter(
        "first_item_id IS NULL OR lowest < first_item_id"
    )
    signature_hits = _join_on_signatures(
        unresolved, lookup_join(passages, hot_seeds, ["seed"], "semi"), family
    )
    return get_first_item_per_doc(
        signature_hits.select("doc_id", "item_id").union(overlaps)
    )


def _join_on_signatures(
    candidates: DataFrame, passages: DataFrame, family: SeedFamily
) -> DataFrame:
    """Join candidates to passages on signatures, keeping the smallest item id per signature to avoid fan-out."""

    def select_by_length(
        batch: pa.RecordBatch, signatures: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return np.flatnonzero(lengths == batch["needed"].to_numpy()[:, None])

    contexts = passages.selectExpr("item_id", "expected AS context", "needed")
    item_signatures = _explode_signatures(
        contexts.repartition(shuffle_partitions(contexts), "item_id"),
        family,
        select_by_length,
    )
    index = materialize(
        item_signatures.groupBy("seed").agg(F.min("item_id").alias("item_id"))
    )
    bloom = candidates.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))

    def select_by_bloom_filter(
        batch: pa.RecordBatch, signatures: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return _probe_bloom_filter(bloom.value, signatures.ravel())

    doc_signatures = materialize(
        _explode_signatures(
            candidates.select("doc_id", "context"), family, select_by_bloom_filter
        )
    )
    return lookup_join(doc_signatures, index, ["seed"], "inner")


def _explode_signatures(
    df: DataFrame, family: SeedFamily, selector: Callable[..., np.ndarray]
) -> DataFrame:
    """Explode each ``context`` into signatures, returned as ``seed`` alongside the first input column.

    ``selector`` returns the flat indices of the signatures to keep.
    """
    id_field = df.schema[0]

    def explode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                chunk = batch.slice(start, SLICE_ROWS)
                signatures, lengths = family.proofs(
                    chunk["context"].flatten().to_numpy().reshape(chunk.num_rows, -1)
                )
                indices = selector(chunk, signatures, lengths)
                ids = chunk[id_field.name].take(indices // signatures.shape[1])
                yield pa.record_batch(
                    {id_field.name: ids, "seed": signatures.ravel()[indices]}
                )

    return map_batches(df, explode_batches, StructType([id_field]).add("seed", "long"))


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    bitset = np.zeros(
        min(1 << (4 * index.count()).bit_length(), MAX_FILTER_WORDS), np.int64
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    nonzero_words = (
        index.groupBy(col("seed").bitwiseAND(len(bitset) - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset


def _probe_bloom_filter(bitset: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds whose bits are all set in the Bloom filter."""
    filter_words = bitset[seeds & (len(bitset) - 1)]
    present = 1
    for shift in _FILTER_SHIFTS:
        present = present & (filter_words >> ((seeds >> shift) & 63))
    return np.flatnonzero(present)


def _max_window_matches(family: SeedFamily) -> Column:
    """Return the maximum number of matching words in any window of a hit, ignoring zero padding at text boundaries."""
    match_bits_sql = " | ".join(
        f"if(context[{pos}] = expected[{pos}] AND context[{pos}] != 0, {1 << pos}L, 0L)"
        for pos in range(family.margin + family.window)
    )
    window_masks = [
        ((1 << family.window) - 1) << start for start in range(family.margin + 1)
    ]
    return let(
        expr(match_bits_sql),
        lambda bits: array_max(
            array(*map(bit_count, map(bits.bitwiseAND, window_masks)))
        ),
    )
