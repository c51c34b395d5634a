"""Quality rules with thresholds calibrated to bound the false rejection rate.

Uses Learn then Test (Angelopoulos et al., 2021). The training split of the labelled documents yields a few
candidate threshold sets per stratum, from most lenient to strictest. Each set is then tested on the holdout
with an exact binomial bound. Each stratum uses fixed-sequence testing, stopping at the first failure, and a
Bonferroni correction across strata makes the guarantee hold for all of them simultaneously.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pandas_udf,
    posexplode,
    struct,
    to_json,
    try_divide,
    when,
    zip_with,
)

from tallyline.llm.hashing import hash_words, hash_windows
from tallyline.llm.selection import clean_labels, deterministic_uniform
from tallyline.llm.texts import map_texts
from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# Each rule's threshold is a step from 0 to NUM_THRESHOLD_STEPS, evenly spaced from its loosest value to its strictest.
NUM_THRESHOLD_STEPS = 40

# Bad documents a threshold must reject to offset one false rejection. Each cost yields one candidate threshold set.
FALSE_REJECTION_COSTS = (20, 5, 2)

_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ratio ``part / whole`` is past the threshold, in the direction of ``loosest``."""

    name: str
    part: str
    whole: str
    loosest: float
    strictest: float

    def first_rung(self) -> Column:
        """Return the loosest step that rejects the document, or ``NUM_THRESHOLD_STEPS + 1`` if none does."""
        position = (
            (try_divide(self.part, self.whole) - self.loosest)
            / (self.strictest - self.loosest)
            * NUM_THRESHOLD_STEPS
        )
        return greatest(
            least(floor(position) + 1, lit(NUM_THRESHOLD_STEPS + 1)), lit(0)
        )

    def breach(self, step: Column) -> Column:
        """Return the rule name and threshold value if the document is rejected at ``step``, otherwise null."""
        threshold = (
            self.loosest + (self.strictest - self.loosest) * step / NUM_THRESHOLD_STEPS
        )
        return when(
            self.first_rung() <= step,
            struct(lit(self.name).alias("rule"), threshold.alias("cutoff")),
        )


RULES = (
    Rule("short_words", "word_chars", "n_words", loosest=1.0, strictest=5.0),
    Rule("long_words", "word_chars", "n_words", loosest=26.0, strictest=6.0),
    Rule("symbols", "n_symbols", "n_words", loosest=1.0, strictest=0.0),
    Rule("capitals", "n_capitals", "word_chars", loosest=1.0, strictest=0.0),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", loosest=1.0, strictest=0.0),
    Rule("repeated_words", "n_repeat_words", "n_words", loosest=0.5, strictest=0.0),
)


@dataclass(frozen=True)
class FalseRejectionBound:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_share: float = 0.7


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    guarantee: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute document statistics and apply the fixed base rules and each stratum's calibrated thresholds.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Returns one row per row of ``docs`` with its
    statistics, ``base_failed`` (too short or mostly repetition), ``kept``, the ``broken_rules`` with their
    thresholds, and ``risk_bound``: an upper bound on the stratum's false rejection rate among good texts that
    pass the base rules.

    Null and empty texts have all-zero statistics and fail the base rules. Null is treated as its own stratum. A
    stratum with too few labels to validate any thresholds gets none, and a null bound. Texts are deduplicated for
    calibration, and rows with a null or duplicate id are evaluated normally. A ratio equal to its threshold passes.
    """
    stratum = to_json(struct(*strata)).alias("stratum")
    texts = docs.select(
        "doc_id", stratum, deterministic_uniform("text").alias("draw"), "text"
    )
    stats = materialize(
        map_texts(
            texts,
            _compute_text_stats,
            ", ".join(f"{name} long" for name in _STAT_COLUMNS),
        )
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    rejection_steps = array(*(rule.first_rung() for rule in rules))
    features = stats.withColumns({"base_failed": base_failed, "rungs": rejection_steps})

    labelled = lookup_join(
        features.filter("NOT base_failed"),
        clean_labels(labels, "quality"),
        ["doc_id"],
        "inner",
    )
    examples = materialize(
        labelled.select("stratum", "draw", "rungs", "label").distinct()
    )
    is_holdout = col("draw") < guarantee.holdout_share
    candidates = _propose_thresholds(examples.filter(~is_holdout), len(rules))
    thresholds = _validate_thresholds(
        examples.filter(is_holdout & (col("label") == 1)), candidates, guarantee
    )

    violations = [
        rule.breach(col("cutoffs")[index]) for index, rule in enumerate(rules)
    ]
    return lookup_join(features, thresholds, ["stratum"]).select(
        "doc_id",
        *_STAT_COLUMNS[:5],
        "base_failed",
        (~col("base_failed") & ~_is_rejected()).alias("kept"),
        *_STAT_COLUMNS[5:],
        "stratum",
        array_compact(array(*violations)).alias("broken_rules"),
        "risk_bound",
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound: the rate at which ``P(X <= failures)`` equals ``alpha``."""
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.concatenate(
        [[0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-9:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _compute_text_stats(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return (
        len(words),
        len(text) - count_chars(string.whitespace.encode()),
        count_chars(SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_chars(string.ascii_uppercase.encode()),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    ngrams = hash_windows(hash_words(words), range(REPEAT_WINDOW))
    _, inverse, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    return np.count_nonzero(np.convolve(counts[inverse] > 1, np.ones(REPEAT_WINDOW)))


def _is_rejected() -> Column:
    violations = zip_with("rungs", "cutoffs", lambda step, threshold: step <= threshold)
    return array_contains(violations, True).eqNullSafe(True)


def _propose_thresholds(examples: DataFrame, n_rules: int) -> DataFrame:
    """Return each rule's highest-gain step per stratum and false rejection cost, or null if no gain is positive.

    When several steps reject the same examples, the middle one is used to maximize the margin on both sides.
    """
    rule_steps = examples.select(
        "stratum", "label", posexplode("rungs").alias("rule", "rung")
    )
    grouped = rule_steps.filter(col("rung") <= NUM_THRESHOLD_STEPS).groupBy(
        "stratum", "rule", "rung"
    )
    step_window = Window.partitionBy("stratum", "rule").orderBy("rung")
    rejection_counts = grouped.agg(
        F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad")
    ).select(
        "stratum",
        "rule",
        floor(
            (
                col("rung")
                + lead("rung", default=NUM_THRESHOLD_STEPS + 1).over(step_window)
                - 1
            )
            / 2
        ).alias("rung"),
        *(F.sum(name).over(step_window).alias(name) for name in ("good", "bad")),
    )
    gain = expr("bad - price * good")
    candidates = rejection_counts.withColumn(
        "price", explode(lit(list(FALSE_REJECTION_COSTS)))
    ).filter(gain > 0)
    best_steps = (
        max_by("rung", when(col("rule") == rule, struct(gain, -col("rung"))))
        for rule in range(n_rules)
    )
    return materialize(
        candidates.groupBy("stratum", "price").agg(array(*best_steps).alias("cutoffs"))
    )


def _validate_thresholds(
    good_examples: DataFrame, candidates: DataFrame, guarantee: FalseRejectionBound
) -> DataFrame:
    """Return the strictest candidate per stratum for which it and all more lenient ones pass the holdout test."""
    alpha = (1 - guarantee.confidence) / max(
        candidates.select("stratum").distinct().count(), 1
    )

    @pandas_udf("double")
    def upper_bound(failures: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series(
            [
                binomial_upper_bound(*outcome, alpha)
                for outcome in zip(failures, trials)
            ],
            dtype=float,
        )

    grouped = lookup_join(good_examples, candidates, ["stratum"], "inner").groupBy(
        "stratum", "price", "cutoffs"
    )
    risk_bounds = grouped.agg(
        upper_bound(count_if(_is_rejected()), count("*")).alias("risk_bound")
    )
    running_max = F.max("risk_bound").over(
        Window.partitionBy("stratum").orderBy(desc("price"))
    )
    validated = risk_bounds.withColumn("worst", running_max).filter(
        col("worst") <= guarantee.false_rejection
    )
    strictest = (
        min_by(name, "price").alias(name) for name in ("cutoffs", "risk_bound")
    )
    return materialize(validated.groupBy("stratum").agg(*strictest))
