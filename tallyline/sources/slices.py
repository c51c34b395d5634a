"""JDBC partition predicates for ``Database.slices``. Every row matches exactly one predicate."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise


def hash_partition_predicates(expr: str, num_partitions: int) -> list[str]:
    """Build modulo predicates on an integer expression in the database's SQL dialect, e.g. ``CRC32(order_code)``."""
    return [
        f"COALESCE(ABS(MOD({expr}, {num_partitions})), 0) = {remainder}"
        for remainder in range(num_partitions)
    ]


def range_partition_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build range predicates from ascending SQL literals, e.g. ``"'2024-02-10'"``. Each can use the column's index."""
    inner_ranges = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    )
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]
