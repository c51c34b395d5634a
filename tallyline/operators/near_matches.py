"""Fuzzy matching of mistyped codes within edit distance 1, using an equi-join instead of a cross join."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
    translate,
    trim,
    when,
)

from tallyline.operators.joins import shuffle_partitions
from tallyline.workspace import materialize

# Each known code is indexed by three kinds of variant: the full code (FULL_CODE); the code with the character
# at position n deleted (kind n); and the code with any one character deleted (ANY_POSITION).
FULL_CODE = -1
ANY_POSITION = 0

_BLOCKING_KEY = ["kind", "variant"]


def find_nearest_codes(
    codes: DataFrame, known_codes: DataFrame, code_col: str
) -> DataFrame:
    """Return ``distance``, ``candidate_count`` and ``suggestion`` for each code within one edit of a known code.

    Both inputs must have distinct values in ``code_col``. Surrounding spaces and ASCII letter case are
    ignored. Only candidates at the minimum distance are counted, and the first in sort order is suggested.

    Each candidate matches through exactly one variant, so known codes are pre-aggregated by variant before
    the join and each code joins to at most one row per variant.
    """
    # A code missing a character equals a known code's variant; one with an extra character has it as a variant.
    probes_df = _deletion_variants(
        codes,
        code_col,
        whole_under=[FULL_CODE, ANY_POSITION],
        shortened_under=FULL_CODE,
    )
    is_exact_match = (col("kind") == FULL_CODE) & (col("position") == 0)
    probes_df = materialize(
        probes_df.select(
            code_col,
            *_BLOCKING_KEY,
            when(is_exact_match, 0).otherwise(1).alias("distance"),
        )
    )
    index_df = (
        _deletion_variants(
            known_codes, code_col, whole_under=[FULL_CODE], shortened_under=ANY_POSITION
        )
        .join(probes_df, _BLOCKING_KEY, "semi")
        .groupBy(*_BLOCKING_KEY)
        .agg(count("*").alias("candidates"), F.min(code_col).alias("suggestion"))
    )
    return (
        probes_df.join(index_df, _BLOCKING_KEY)
        .groupBy(code_col, "distance")
        .agg(
            F.sum("candidates").alias("candidate_count"),
            F.min("suggestion").alias("suggestion"),
        )
        .groupBy(code_col)
        .agg(
            F.min(struct("distance", "candidate_count", "suggestion")).alias("closest")
        )
        .select(code_col, "closest.*")
    )


def _deletion_variants(
    codes: DataFrame, code_col: str, whole_under: list[int], shortened_under: int
) -> DataFrame:
    """Generate each code's normalised form (position 0) and its single-character deletion at each position."""
    position = col("position")
    # Deleting any character in a run of repeats gives the same variant, so emit its position-independent kind once.
    is_run_start = expr(
        "position = 1 OR substr(plain, position, 1) != substr(plain, position - 1, 1)"
    )
    kinds = (
        when(position == 0, lit(whole_under))
        .when(is_run_start, array(position, lit(shortened_under)))
        .otherwise(array(position))
    )
    return (
        # Repartition before exploding: Spark cannot anticipate the row growth when it coalesces small partitions.
        codes.repartition(shuffle_partitions(codes), code_col)
        .withColumn(
            "plain",
            translate(trim(code_col), string.ascii_lowercase, string.ascii_uppercase),
        )
        .withColumn("position", explode(sequence(lit(0), length("plain"))))
        .withColumn(
            "variant", expr("if(position = 0, plain, overlay(plain, '', position, 1))")
        )
        .withColumn("kind", explode(kinds))
    )
