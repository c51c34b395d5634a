"""Running totals, exact medians and top-N rows over groups of any size.

A standard window sorts each group in one task. Here the rows are range-partitioned evenly, each partition
is summed independently, and only two offset rows per partition are needed to propagate totals across them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyline.functions.measures import coalesce_zero, totals
from tallyline.workspace import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column | str],
) -> DataFrame:
    """For each named value, add its inclusive cumulative sum ``running_<name>`` and its total ``overall_<name>``.

    Both are computed per group, and null keys form a group. ``order_by`` must have no ties.
    """
    # Range boundaries are sampled, so materialize the partition assignment before reusing it.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    segments_df = materialize(
        partitioned_df.withColumn(
            "_piece", struct(*keys, spark_partition_id().alias("_range"))
        )
    )

    segment_window = Window.partitionBy("_piece").orderBy(*order_by)
    sum_exprs = {}
    for name, value in values.items():
        sum_exprs[f"running_{name}"] = coalesce_zero(f"running_{name}") + F.sum(
            value
        ).over(segment_window.rowsBetween(_FIRST, 0))
        sum_exprs[f"overall_{name}"] = coalesce(
            f"overall_{name}",
            F.sum(value).over(segment_window.rowsBetween(_FIRST, _LAST)),
        )
    offsets_df = broadcast(_partition_offsets(segments_df, keys, values))
    return (
        segments_df.join(offsets_df, "_piece", "left")
        .withColumns(sum_exprs)
        .drop("_piece")
    )


def _partition_offsets(
    segments_df: DataFrame, keys: Sequence[str], values: Mapping[str, Column | str]
) -> DataFrame:
    """Return each boundary segment's offset from preceding partitions, and its group's total.

    A segment is one group's rows within one partition. Only a partition's first and last group can span
    partitions, so the result has at most two rows per partition regardless of data size, and is safe
    both to broadcast and to sort in one task.
    """
    bounds_df = segments_df.groupBy("_piece._range").agg(
        array(F.min("_piece"), F.max("_piece")).alias("ends")
    )
    boundary_rows_df = segments_df.join(
        broadcast(bounds_df.select(explode("ends").alias("_piece"))), "_piece", "semi"
    )
    segment_totals_df = boundary_rows_df.groupBy("_piece").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in keys)).orderBy(
        "_piece._range"
    )
    return segment_totals_df.select(
        "_piece",
        *(
            F.sum(name)
            .over(group_window.rowsBetween(_FIRST, -1))
            .alias(f"running_{name}")
            for name in values
        ),
        *(
            F.sum(name)
            .over(group_window.rowsBetween(_FIRST, _LAST))
            .alias(f"overall_{name}")
            for name in values
        ),
    )


def totals_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Aggregate additive measures per group, plus the exact median of ``value_col`` under the same column name.

    Null values are ignored, and an even count gives the mean of the two middle values. Spark's built-in
    ``median`` would hold all of a group's values in the memory of one task.
    """
    counts_df = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("_copies"), *measures
    )
    measure_cols = counts_df.columns[len(keys) + 2 :]
    cumulative_df = running_totals(counts_df, keys, [value_col], {"copies": "_copies"})
    lower = F.min(when(expr("2 * running_copies >= overall_copies"), col(value_col)))
    upper = F.min(when(expr("2 * running_copies > overall_copies"), col(value_col)))
    return cumulative_df.groupBy(*keys).agg(
        *totals(*measure_cols), ((lower + upper) / 2).alias(value_col)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit below 1000 in every task before the shuffle, so large groups are safe.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= limit)
