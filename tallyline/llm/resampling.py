"""Select documents that resemble a target distribution using importance resampling.

Follows Xie et al., "Data selection for language models via importance resampling" (2023). Two
bag-of-hashed-n-grams models are fitted: a target model on the target documents and a raw model on all documents.
A document's weight is its likelihood ratio, and Gumbel top-k draws a weighted sample without replacement.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    percentile_approx,
    when,
)

from tallyline.llm.hashing import hash_words, hash_windows
from tallyline.llm.selection import (
    sample_labelled_docs,
    deterministic_uniform,
    exclude_documents,
)
from tallyline.llm.texts import Batches, map_batches, map_texts, iter_texts
from tallyline.operators.running import running_totals
from tallyline.workspace import materialize

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")

# When a window of this length repeats within a text, its last token is replaced with a marker. The n-grams of
# repetitive text would otherwise be spread over all buckets and look like normal text.
REPEAT_WINDOW_TOKENS = 4
_REPEAT_MARKER_HASH = hash_words(["<echo>"])[0]


@dataclass(frozen=True)
class ResamplingOptions:
    """Options for model fitting and sampling.

    The target model is fitted on at most ``max_labelled`` labelled documents; the raw model uses all documents.
    Weights of texts with more than ``passage_ngrams`` n-grams are normalized to that length to avoid length
    bias. ``size`` is the sample size and defaults to the number of documents that resemble the target.
    """

    buckets: int = 2**14
    max_labelled: int = 200_000
    passage_ngrams: int = 256
    size: int | None = None
    seed: int = 0


@dataclass(frozen=True)
class NgramModels:
    """Per-bucket probabilities over all texts and per-bucket counts over the target texts."""

    raw: np.ndarray
    target_counts: np.ndarray
    target_total: int

    def log_ratios(self, ngrams: np.ndarray, is_target: bool = False) -> np.ndarray:
        """Return the target-to-raw log probability ratio for each of a text's n-gram buckets.

        The target model is smoothed towards the raw model, so buckets with little data are neutral. A target text
        is scored leave-one-out, or its own counts would make it outweigh equally good unlabelled texts.
        """
        counts = self.target_counts[ngrams]
        total = self.target_total
        smoothing = len(self.raw)
        if is_target:
            counts = counts - np.bincount(ngrams)[ngrams]
            total = total - len(ngrams)
        return np.log((counts / self.raw[ngrams] + smoothing) / (total + smoothing))


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, options: ResamplingOptions = ResamplingOptions()
) -> DataFrame:
    """Return each row's ``doc_id``, ``kept`` flag, ``log_weight`` and the ``gumbel_key`` used for sampling.

    ``labels`` has ``doc_id`` and ``quality``; documents labelled 1 are the target. Null or blank texts have a null
    weight and are never kept. If either label class is missing, the default size keeps all other texts. Rows with
    a null or duplicate id are scored normally. Duplicate rows tie, and all rows tied at the cutoff are kept.
    """
    # Safe to broadcast: the sample has at most max_labelled rows.
    sample = broadcast(
        sample_labelled_docs(docs, labels, "quality", options.max_labelled)
    )
    texts = docs.select("doc_id", "text").join(sample, "doc_id", "left")
    models = docs.sparkSession.sparkContext.broadcast(
        fit_ngram_models(texts.select("label", "text"), options.buckets)
    )

    def compute_log_weight(text: str, label: int | None) -> tuple[float | None]:
        log_ratios = models.value.log_ratios(
            ngram_buckets(text, options.buckets), is_target=label == 1
        )
        return (
            (
                log_ratios.mean() * min(len(log_ratios), options.passage_ngrams)
                if len(log_ratios)
                else None
            ),
        )

    with_draws = texts.withColumn(
        "draw", deterministic_uniform(lit(options.seed), "doc_id", "text")
    )
    weighted_docs = materialize(
        map_texts(with_draws, compute_log_weight, "log_weight double", given=["label"])
    )
    sample_size = (
        _count_target_like_docs(weighted_docs) if options.size is None else options.size
    )
    result = gumbel_top_k(weighted_docs, col("log_weight"), col("draw"), sample_size)
    return result.select("doc_id", "kept", "log_weight", "gumbel_key")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, options: ResamplingOptions = ResamplingOptions()
) -> DataFrame:
    """Drop every id that ``resample_by_quality`` rejects, preserving all columns. Rows with a null id are kept."""
    return exclude_documents(
        docs, resample_by_quality(docs, labels, options).filter("NOT kept")
    )


def ngram_buckets(text: str, n_buckets: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram of the text's lower-cased words and punctuation."""
    tokens = hash_words(_TOKEN_PATTERN.findall(text.lower()))
    windows = hash_windows(tokens, range(REPEAT_WINDOW_TOKENS))
    is_repeat = np.ones(len(windows), bool)
    is_repeat[np.unique(windows, return_index=True)[1]] = False
    tokens[REPEAT_WINDOW_TOKENS - 1 :][is_repeat] = _REPEAT_MARKER_HASH
    return (
        np.concatenate([tokens, hash_windows(tokens, range(2))]) % np.uint64(n_buckets)
    ).view(np.int64)


def fit_ngram_models(texts: DataFrame, n_buckets: int) -> NgramModels:
    """Count the n-grams of all texts and of those with ``label`` 1. Each task emits at most one row per bucket."""

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), iter_texts(batch)):
                np.add.at(counts[int(label == 1)], ngram_buckets(text, n_buckets), 1)
        bucket_ids = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "raw": counts.sum(axis=0)[bucket_ids],
                "target": counts[1, bucket_ids],
            }
        )

    totals = (
        map_batches(texts, count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    bucket_ids, *sums = (column.to_numpy() for column in totals.toArrow().columns)
    raw, target = (
        np.bincount(bucket_ids, weights, minlength=n_buckets) for weights in sums
    )
    return NgramModels((raw + 1) / (raw.sum() + n_buckets), target, int(target.sum()))


def gumbel_top_k(
    df: DataFrame, log_weight: Column, uniform_draw: Column, k: int
) -> DataFrame:
    """Add ``gumbel_key`` and flag the ``k`` largest keys as ``kept``: a weighted sample without replacement.

    ``uniform_draw`` is a per-row uniform random number. The cutoff key is found exactly by range-partitioned ranking.
    """
    with_keys = df.withColumn("gumbel_key", log_weight - log(-log(uniform_draw)))
    key_counts = with_keys.dropna(subset="gumbel_key").groupBy("gumbel_key").count()
    ranked = running_totals(key_counts, [], [desc("gumbel_key")], {"rows": "count"})
    cutoff_key = (
        ranked.filter(col("running_rows") - col("count") < k)
        .agg(F.min("gumbel_key"))
        .first()[0]
    )
    return with_keys.withColumn(
        "kept", (col("gumbel_key") >= lit(cutoff_key)).eqNullSafe(True)
    )


def _count_target_like_docs(weighted_docs: DataFrame) -> int:
    """Count the documents whose weights are at least comparable to those of the good examples.

    The threshold is a quarter of the way from the good examples' 5th percentile down to the bad examples'
    median, because dropping a good document costs more than keeping a bad one.
    """
    percentiles = (
        percentile_approx(when(col("label") == label, col("log_weight")), quantile)
        for label, quantile in ((1, 0.05), (0, 0.5))
    )
    good_p5, bad_median = weighted_docs.agg(*percentiles).first()
    threshold = (
        -math.inf
        if good_p5 is None or bad_median is None
        else good_p5 - max(good_p5 - bad_median, 0) / 4
    )
    return weighted_docs.filter(col("log_weight") >= threshold).count()
