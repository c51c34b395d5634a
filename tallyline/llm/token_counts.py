"""Exact token counts in a single map-side pass, using a two-tier lookup of each pre-token's token count.

The first tier is a compact hash table of frequent pre-tokens, broadcast to every executor. Misses are
encoded through the worker-local cache. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tallyline.llm.hashing import hash_words
from tallyline.llm.texts import (
    Batches,
    map_batches,
    slice_batches_by_bytes,
    iter_texts,
    text_or_empty,
)
from tallyline.llm.tokenizing import SLICE_BYTES, SharedTokenizer

# Each sampling task emits at most one table's worth of candidates, which bounds the data collected to the driver.
NUM_SAMPLING_TASKS = 8


class TokenCountTable:
    """Token counts keyed by 64-bit pre-token hash, using nine bytes per slot and at least four slots per entry.

    The table is direct-mapped, so a lookup is a single probe. On a slot collision, the first entry is kept.
    """

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        size = 1 << (4 * len(hashes) - 1).bit_length()
        self._hashes = np.zeros(size, np.uint64)
        self._lengths = np.zeros(size, np.uint8)
        slots, first_idx = np.unique(self._slots(hashes), return_index=True)
        self._hashes[slots] = hashes[first_idx]
        self._lengths[slots] = np.where(lengths[first_idx] < 256, lengths[first_idx], 0)

    def lengths(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 on a miss."""
        slots = self._slots(hashes)
        return self._lengths[slots] * (self._hashes[slots] == hashes)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._hashes) - 1)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    table_entries: int = 2**16,
    sample_documents: int = 5_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, without adding special tokens.

    The lookup table holds the ``table_entries`` most frequent pre-tokens in about ``sample_documents`` texts. Both
    affect performance only. Null and empty texts count as 0. Rows with a null or duplicate id are counted as usual.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)
    sample = docs.select("text").sample(
        fraction=min(sample_documents / max(docs.count(), 1), 1.0), seed=0
    )
    table = docs.sparkSession.sparkContext.broadcast(
        build_token_count_table(sample, tokenizer, table_entries)
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            pre_tokens, text_offsets = tokenizer.encoder.pre_tokens(
                list(iter_texts(batch))
            )
            lengths = table.value.lengths(_hashes(pre_tokens.dictionary)).astype(
                np.int64
            )
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = tokenizer.encoder.count(
                pre_tokens.dictionary.take(misses)
            )
            prefix_sums = np.concatenate([[0], lengths[pre_tokens.indices].cumsum()])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(prefix_sums[text_offsets]))
            )

    texts = docs.select(
        "doc_id", octet_length(text_or_empty()).cast("long").alias("n_bytes"), "text"
    )
    return map_batches(
        texts, count_partition_tokens, texts.drop("text").schema.add("n_tokens", "long")
    )


def build_token_count_table(
    sample: DataFrame, tokenizer: SharedTokenizer, entries: int
) -> TokenCountTable:
    """Build a lookup table of the most frequent pre-tokens in a bounded sample of texts."""

    def find_top_pre_tokens(batches: Batches) -> Batches:
        frequencies: Counter[str] = Counter()
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            pre_tokens, _ = tokenizer.encoder.pre_tokens(list(iter_texts(batch)))
            frequencies.update(
                dict(
                    zip(
                        pre_tokens.dictionary.to_pylist(),
                        np.bincount(pre_tokens.indices).tolist(),
                    )
                )
            )
        top_counts = dict(frequencies.most_common(entries))
        pre_tokens = pa.array(list(top_counts), pa.large_string())
        columns = (
            _hashes(pre_tokens).view(np.int64),
            tokenizer.encoder.count(pre_tokens),
            list(top_counts.values()),
        )
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in columns],
            names=["hash", "length", "seen"],
        )

    candidates = map_batches(
        sample.repartition(NUM_SAMPLING_TASKS),
        find_top_pre_tokens,
        "hash long, length long, seen long",
    )
    merged = (
        candidates.toArrow().group_by(["hash", "length"]).aggregate([("seen", "sum")])
    )
    top_entries = merged.sort_by([("seen_sum", "descending")]).slice(0, entries)
    return TokenCountTable(
        top_entries["hash"].to_numpy().view(np.uint64), top_entries["length"].to_numpy()
    )


def _hashes(pre_tokens: pa.Array) -> np.ndarray:
    return hash_words(
        pre_tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    )
