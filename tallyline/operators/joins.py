"""Skew-aware joins between a large DataFrame and a lookup table.

A table that is known to be small is broadcast. Otherwise a salted shuffle join is used: the rows of each
hot key are distributed over several tasks, and that key's lookup rows are replicated to each of them.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyline.functions.measures import total
from tallyline.session import run_concurrently

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# Maximum uncompressed table size, as a multiple of the broadcast threshold.
MAX_COMPRESSION_RATIO = 16

# Hash table overhead per row, excluding the row's values.
ROW_OVERHEAD_BYTES = 48

# Plan nodes whose row order is deterministic across retries, in addition to file scans and broadcast joins.
_ORDER_PRESERVING_NODES = {"Range", "Project", "Filter", "Union"}

_log = logging.getLogger(__name__)
_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast.

    Its stored size must be within ``spark.sql.autoBroadcastJoinThreshold``. Repetitive text compresses very
    well, so the uncompressed size of a table that passes is also checked, and cached per DataFrame.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    if _estimate_stored_bytes(table) > threshold:
        return False
    if table not in _size_cache:
        _size_cache[table] = _measure_uncompressed_bytes(table)
    return _size_cache[table] <= MAX_COMPRESSION_RATIO * threshold


def check_broadcast_eligibility(*tables: DataFrame) -> list[bool]:
    """Run ``fits_broadcast`` on several tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(fits_broadcast, table) for table in tables)
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on shared key columns and an optional extra condition ``where``.

    The result matches a standard left, inner, semi or anti join: null keys never match, and duplicate
    lookup keys duplicate the row. In a left join, ``only`` selects the rows eligible to match; the rest
    skip the shuffle.

    Unless the table is broadcast, the join keys of ``rows`` are sampled first. Materialize ``rows``
    beforehand if it is expensive to compute.
    """
    conditions = [condition for condition in (only, where) if condition is not None]
    fanout_col, shared_salt_col = _salt_column_names(on)
    if shared_salt_col in table.columns:
        salted_df = (
            rows
            if shared_salt_col in rows.columns
            else _assign_salt(rows, col(fanout_col), shared_salt_col)
        )
        return _join(salted_df, table, [*on, shared_salt_col], how, conditions)
    if fits_broadcast(table):
        return _join(rows, broadcast(table), on, how, conditions)

    eligible_df = rows if only is None else rows.filter(only)
    fanout = _fanout(key_sample(eligible_df, on), on)
    salt_col = "_salt"
    joined_df = _join(
        _assign_salt(eligible_df, fanout, salt_col),
        _copy(table, fanout, salt_col),
        [*on, salt_col],
        how,
        conditions,
    ).drop(salt_col)
    if only is None:
        return joined_df
    return joined_df.unionByName(
        rows.filter(~coalesce(only, lit(False))), allowMissingColumns=True
    )


def salt_for_lookups(
    rows: DataFrame,
    on: Sequence[str],
    *tables: DataFrame,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, ...]:
    """Prepare several lookup joins on the same key so that they share one shuffle of ``rows``.

    Returns the rows and the tables, to be passed to ``lookup_join`` as usual. If two or more tables are too
    large to broadcast, the rows carry helper columns until the caller projects them away. One such table is
    enough if the caller supplies a precomputed ``sample`` of the join keys.
    """
    broadcastable = check_broadcast_eligibility(*tables)
    if broadcastable.count(False) < (2 if sample is None else 1):
        return rows, *tables
    fanout = _fanout(key_sample(rows, on) if sample is None else sample, on)
    fanout_col, salt_col = _salt_column_names(on)
    prepared_tables = (
        table if fits else _copy(table, fanout, salt_col)
        for table, fits in zip(tables, broadcastable)
    )
    return rows.withColumn(fanout_col, fanout), *prepared_tables


def key_sample(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Sample the join keys for hot key detection."""
    return rows.select(*on).sample(fraction=SAMPLE_FRACTION, seed=0)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_stored_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate, capped at the source file size because it multiplies the sides of a join."""
    plan = table._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    source_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return min(int(plan.stats().sizeInBytes()), source_bytes)


def _measure_uncompressed_bytes(table: DataFrame) -> int:
    # The stored size is small, so a single task can measure the table without a shuffle.
    return (
        table.coalesce(1)
        .agg(total(octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES))
        .first()[0]
    )


def _salt_column_names(on: Sequence[str]) -> tuple[str, str]:
    return "_fanout_" + "_".join(on), "_salt_" + "_".join(on)


def _fanout(sample: DataFrame, on: Sequence[str]) -> Column:
    """Return the number of salt buckets per key, so that no bucket exceeds a quarter of an average partition.

    Fewer than ``num_buckets`` keys can each exceed one bucket's worth of rows, which bounds the hot key list.
    """
    num_buckets = 4 * shuffle_partitions(sample)
    key_hash = xxhash64(*on)
    hashed_df = sample.select(key_hash.alias("key"))
    counts = dict(
        hashed_df.rollup("key").count().orderBy(desc("count")).take(num_buckets + 1)
    )
    sample_size = counts.pop(None, 0)

    keys_by_fanout = defaultdict(list)
    for key, count in counts.items():
        if count >= MIN_SAMPLED_ROWS and count * num_buckets > sample_size:
            # Few distinct fanouts keep the expression short, and odd ones avoid aligning with partition ID patterns.
            keys_by_fanout[
                2 ** math.ceil(math.log2(count * num_buckets / sample_size)) + 1
            ].append(key)
    _log.info(
        "Shuffling a lookup on %s, with %d frequent keys",
        ", ".join(on),
        sum(map(len, keys_by_fanout.values())),
    )
    fanout = lit(1)
    for num_salts, keys in keys_by_fanout.items():
        fanout = when(key_hash.isin(keys), num_salts).otherwise(fanout)
    return fanout


def _assign_salt(rows: DataFrame, fanout: Column, salt_col: str) -> DataFrame:
    """Add a salt based on row position, which separates even duplicate rows and must be stable across retries.

    Rows read directly from files are salted round-robin, so even a single unsplittable file is distributed.
    After a shuffle, row order can differ between attempts, so only the partition ID is used.
    """
    has_stable_order = _preserves_order(rows._jdf.queryExecution().optimizedPlan())
    position = (
        monotonically_increasing_id() if has_stable_order else spark_partition_id()
    )
    return rows.withColumn(salt_col, position % fanout)


def _preserves_order(plan) -> bool:
    if plan.nodeName() == "LogicalRelation":
        return plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    if plan.nodeName() == "Join":
        return "broadcast" in plan.hint().rightHint().toString() and _preserves_order(
            plan.left()
        )
    children = plan.children()
    return plan.nodeName() in _ORDER_PRESERVING_NODES and all(
        _preserves_order(children.apply(index)) for index in range(children.size())
    )


def _copy(table: DataFrame, fanout: Column, salt_col: str) -> DataFrame:
    # The merge hint stops Spark from auto-broadcasting, based on stored size, a table measured as too large.
    return table.withColumn(salt_col, explode(sequence(lit(0), fanout - 1))).hint(
        "merge"
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    conditions: Sequence[Column],
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in on}
    keys_match = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(
        table.withColumnsRenamed(aliases), [keys_match, *conditions], how
    ).drop(*aliases.values())
