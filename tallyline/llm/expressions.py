"""Column expression helpers composed from Spark's built-in functions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

SHUFFLE_ROUNDS = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at each reference inside an array function.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(
    values: Column, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the prefix sums of a non-empty array. ``add`` must be associative, with 0 as its identity.

    The stride doubles on each pass, so the number of passes is logarithmic in the array length.
    """

    def add_stride(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums, lambda value, i: add(value, coalesce(get(sums, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(F.size(array)))), array, add_stride
        )

    return let(values, scan)


def regexp_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``value``, ``start`` and exclusive ``end``.

    Offsets are in code points. The pattern must not match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"), (end - length(value)).alias("start"), end.alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        return when(F.size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size without a lookup table.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        return when(
            xxhash64(key, step, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )
