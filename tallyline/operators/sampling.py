"""Deterministic sampling that depends on row content and the seed, but not on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tallyline.operators.running import top_per_group


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    seed: int,
    copies: str | None = None,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group without replacement, adding ``draw_number`` and ``weight``.

    Keys must not be null. ``copies`` optionally names a column holding how many duplicates each row represents.

    Every row, including duplicates, gets an exponentially distributed arrival time from a hash of its content,
    and the earliest are selected. For n identical rows, only the first ``sample_size`` arrivals are generated:
    after k arrivals, the interval to the next is exponential with rate n - k.
    """
    data_cols = [name for name in df.columns if name != copies]
    counts_df = df.groupBy(*data_cols).agg(F.sum(copies or lit(1)).alias("_copies"))
    candidates_df = counts_df.withColumn(
        "_copy", explode(sequence(lit(0), least("_copies", lit(sample_size)) - 1))
    )

    row_hash = xxhash64(lit(seed), "_copy", *data_cols, *map(isnull, data_cols))
    uniform = (shiftrightunsigned(row_hash, 11) + 1) / float(2**53)
    interval = -log(uniform) / expr("_copies - _copy")
    arrivals_df = candidates_df.withColumn(
        "_finish", F.sum(interval).over(Window.partitionBy(*data_cols).orderBy("_copy"))
    )
    sampled_df = top_per_group(
        arrivals_df, keys, ["_finish", *data_cols], sample_size, "draw_number"
    )

    group_size = F.sum("_copies")
    weights_df = counts_df.groupBy(*keys).agg(
        (group_size / least(group_size, lit(sample_size))).alias("weight")
    )
    non_key_cols = (name for name in data_cols if name not in keys)
    return sampled_df.join(weights_df, list(keys)).select(
        *keys, "draw_number", "weight", *non_key_cols
    )
