"""Detect secrets by pattern matching and randomness testing, using only built-in Spark functions.

Every long run of key characters that is not a plain word or number is tested for randomness. P-values are
uniform for real keys and near 0 for ordinary text, more so for longer strings. The cutoff is therefore
calibrated separately for each family (encoding and length bucket), using all of its strings in the corpus:

- The Benjamini-Hochberg procedure clears the strings that are significantly non-random.
- If more strings remain than the number of keys estimated from p-values above 0.5 (Storey, 2002), the excess
  is ordinary text, and the cutoff is raised until the estimated false discovery rate is acceptable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyline.llm import randomness
from tallyline.llm.expressions import let, regexp_match_spans
from tallyline.llm.texts import text_or_empty
from tallyline.workspace import materialize

# Known secret patterns: a credential assignment, a cloud access key, and a long hexadecimal string.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
MIN_ASSIGNED_LENGTH = 8
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_WORD_OR_NUMBER_PATTERN = "^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"

# Candidate cutoffs: 0, and the powers of sqrt(2) from 2**-24 to 0.5.
_CUTOFFS = [0.0, *(2 ** (-step / 2) for step in range(48, 1, -1))]


@dataclass(frozen=True)
class ErrorRates:
    """Tolerated fractions of ordinary text among strings flagged as random, and of keys among cleared strings."""

    false_discovery: float = 0.05
    false_clearance: float = 0.005


def find_secrets(
    docs: DataFrame, rates: ErrorRates = ErrorRates(), min_length: int = 16
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then in ``KINDS`` order. Spans of the same kind never overlap, but one secret may
    match several kinds. Random strings need at least ``min_length`` characters. Null and empty texts have no spans,
    and rows with a null or duplicate id are scanned normally. Strings are deduplicated before computing the
    cutoffs, and a string whose p-value equals its cutoff is not flagged as random.
    """
    text = col("text")
    pattern_spans = concat(
        *(_find_pattern_spans(text, kind) for kind in PATTERNS)
    ).alias("shaped")
    candidates = _score_candidate_strings(text, min_length).alias("tested")
    scanned = materialize(
        docs.select("doc_id", text_or_empty()).select(
            "doc_id", pattern_spans, candidates
        )
    )

    # Safe to collect: one cutoff per encoding and power-of-two length bucket, so a few hundred at most.
    distinct_candidates = (
        scanned.select(inline("tested"))
        .select("family", "identity", "p_value")
        .distinct()
    )
    entries = [
        lit(value)
        for row in compute_family_cutoffs(distinct_candidates, rates).collect()
        for value in row
    ]
    cutoffs = create_map(*entries).cast("map<string, double>")
    flagged = F.filter(
        "tested", lambda candidate: candidate["p_value"] > cutoffs[candidate["family"]]
    )
    spans = sort_array(
        concat(
            "shaped", transform(flagged, lambda match: _build_span(match, RANDOM_KIND))
        )
    )

    def resolve_kind_name(span: Column) -> Column:
        kind = get(lit(list(KINDS)), span["kind"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return scanned.select("doc_id", transform(spans, resolve_kind_name).alias("spans"))


def compute_family_cutoffs(candidates: DataFrame, rates: ErrorRates) -> DataFrame:
    """Return the ``cutoff`` per ``family`` above which a ``p_value`` flags a string as random."""
    counts_above = array(*(count_if(col("p_value") > cutoff) for cutoff in _CUTOFFS))
    counts = candidates.groupBy("family").agg(
        count("*").alias("strings"), counts_above.alias("above")
    )
    steps = counts.select(
        "family", "strings", posexplode("above").alias("step", "found")
    )

    cutoff = get(lit(_CUTOFFS), "step")
    n_flagged = col("found")
    # Half of all real keys have p > 0.5. Add two standard errors so that small families don't miss keys by chance.
    n_above_half = F.min("found").over(Window.partitionBy("family"))
    estimates = steps.withColumn("keys", 2 * (sqrt(n_above_half) + 1) ** 2)
    meets_clearance_rate = cutoff <= rates.false_clearance * (
        1 - n_flagged / col("strings")
    )
    meets_fdr = col("keys") * (1 - cutoff) >= (1 - rates.false_discovery) * n_flagged
    selected_cutoff = greatest(
        F.max(when(meets_clearance_rate, cutoff)), F.min(when(meets_fdr, cutoff))
    )
    return estimates.groupBy("family").agg(selected_cutoff.alias("cutoff"))


def _build_span(match: Column, kind: str) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(KINDS.index(kind)).alias("kind"),
        match["end"].alias("end"),
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], PATTERNS[kind], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    matches = regexp_match_spans(text, PATTERNS[kind])
    valid_matches = F.filter(matches, is_long_enough) if kind == "assign" else matches
    return transform(valid_matches, lambda match: _build_span(match, kind))


def _score_candidate_strings(text: Column, min_length: int) -> Column:
    def score_match(match: Column) -> Column:
        value = match["value"]

        def build_result(encoding: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                xxhash64(value).alias("identity"),
                concat_ws("/", encoding, length(F.bin(length(value)))).alias("family"),
                randomness.combine_p_values(
                    randomness.run_randomness_tests(value, encoding)
                ).alias("p_value"),
            )

        return let(randomness.infer_encoding(value), build_result)

    matches = regexp_match_spans(
        text, f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{min_length},}}"
    )
    return transform(
        F.filter(matches, lambda match: ~match["value"].rlike(_WORD_OR_NUMBER_PATTERN)),
        score_match,
    )
