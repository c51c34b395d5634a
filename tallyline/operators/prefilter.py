"""Prefilter rows, without shuffling them, against a lookup table that is too large to broadcast.

The table's keys are hashed into a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007): each key sets four bits in one of a fixed number of 64-bit words. The
filter is therefore safe to broadcast at any table size, and has no false negatives. The false positive rate
is about 3% at eight keys per word, and rises as the filter fills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnull, when

# Session config key for the filter size. The broadcast has at most one row of two numbers per word.
WORDS_OPTION = "spark.tallyline.prefilter.words"
DEFAULT_WORDS = 2**20


def mark_candidates(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every row whose key is in the lookup table and for a few false positives."""
    num_words = int(df.sparkSession.conf.get(WORDS_OPTION, str(DEFAULT_WORDS)))
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in on)})"
    word_index = expr(f"pmod({hash_sql}, {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in range(40, 64, 6)
        )
    )

    keys_df = lookup_df.select(
        *(col(key).try_cast(df.schema[key].dataType.simpleString()) for key in on)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    return joined_df.withColumn(
        flag_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def split_candidates(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in the lookup table and those whose key definitely is not."""
    flagged_df = mark_candidates(df, lookup_df, on, "_candidate")
    is_candidate = col("_candidate")
    return flagged_df.filter(is_candidate).drop("_candidate"), flagged_df.filter(
        ~is_candidate
    ).drop("_candidate")


def nullify_unmatched_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Set keys definitely absent from the lookup table to null, so that their rows aggregate into one group."""
    flagged_df = mark_candidates(df, lookup_df, [key], "_candidate")
    return flagged_df.withColumn(key, when(col("_candidate"), col(key))).drop(
        "_candidate"
    )


def join_with_salted_nulls(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join after ``nullify_unmatched_keys``, salting the many null keys by ``spread_by`` to avoid skew."""
    salted_df = df.withColumn(
        "_spread", when(isnull(key), F.hash(*spread_by)).otherwise(F.hash(key))
    )
    return salted_df.join(
        lookup_df.withColumn("_spread", F.hash(key)), [key, "_spread"], "left"
    ).drop("_spread")
