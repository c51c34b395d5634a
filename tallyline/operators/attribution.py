"""Attribute order lines to salespeople.

A line appears once per matching owner row, each time with its full amounts, or once if it has no owner. Detail
outputs attribute each line. Summaries produce the same totals with far fewer rows: duplicate owner rows scale
the amounts instead of fanning out the lines, and reports on a few low-cardinality columns pre-aggregate first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    try_element_at,
)

from tallyline.functions.lines import has_value, is_in
from tallyline.functions.measures import totals
from tallyline.operators.joins import lookup_join
from tallyline.operators.owners import OWNER_KEY, with_owner_key
from tallyline.vocabulary import EBAY, UNASSIGNED


def is_attributable(ebay_sites: Iterable[str]) -> Column:
    """Return whether a line can be attributed. Only lines from ebay sites without an owner column cannot."""
    return ~has_value("platform", EBAY) | is_in("site", ebay_sites)


def attribute_by_account(lines: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``account_owner``, looked up by platform and account. It is null for ebay lines."""
    owners = assignments.filter(~has_value("platform", EBAY)).withColumnRenamed(
        "salesperson", "account_owner"
    )
    return lookup_join(lines, owners, ["platform", "account"])


def attribute_by_site_sku(lines: DataFrame, site_owners: DataFrame) -> DataFrame:
    """Add ``listing_owner``, looked up by SKU and site for ebay lines. It is null on other platforms.

    The site is a join condition rather than a join key, so lines partitioned by SKU are not reshuffled.
    """
    owner = try_element_at("site_owners", "site")
    joined = lookup_join(
        lines,
        site_owners,
        ["sku"],
        where=isnotnull(owner),
        only=col("platform") == EBAY,
    )
    return joined.withColumn("listing_owner", owner).drop("site_owners")


def assign_owners(
    lines: DataFrame,
    assignments: DataFrame,
    site_owners: DataFrame,
    ebay_sites: Iterable[str],
) -> DataFrame:
    """Drop unattributable lines and add ``salesperson`` as spelled in the owner tables, or null if unmatched."""
    return (
        lines.filter(is_attributable(ebay_sites))
        .transform(attribute_by_account, assignments)
        .transform(attribute_by_site_sku, site_owners)
        .withColumn("salesperson", coalesce("listing_owner", "account_owner"))
        .drop("listing_owner", "account_owner")
    )


def normalise_salesperson(lines: DataFrame) -> DataFrame:
    """Lowercase ``salesperson`` so that case variants group together, and fill nulls with ``UNASSIGNED``."""
    return lines.withColumn(
        "salesperson", coalesce(lower("salesperson"), lit(UNASSIGNED))
    )


def sum_by_owner_key(
    lines: DataFrame, ebay_sites: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``line_count`` and summed amounts for attributable lines, grouped by owner key and ``by``.

    The row count per key is bounded by the cardinality of ``by``, regardless of how many lines the key has.
    """
    return reaggregate_sums(
        with_owner_key(lines.filter(is_attributable(ebay_sites))).withColumn(
            "line_count", lit(1)
        ),
        by,
    )


def reaggregate_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up the sums to the owner key and the ``by`` columns."""
    return sums.groupBy(*dict.fromkeys([*OWNER_KEY, *by])).agg(
        *totals(*_get_amount_columns(sums))
    )


def credit_sums(sums: DataFrame, owner_rows: DataFrame) -> DataFrame:
    """Attribute the output of ``sum_by_owner_key`` to the salespeople in ``owners.owner_rows``."""
    attributed = sums.join(
        deduplicate_with_counts(owner_rows, "copies"), OWNER_KEY, "left"
    )
    return scale_by_copies(attributed.fillna({"salesperson": UNASSIGNED, "copies": 1}))


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def scale_by_copies(df: DataFrame) -> DataFrame:
    """Multiply the amount columns by ``copies``, giving the same totals as duplicating the rows."""
    return df.withColumns(
        {name: expr(f"{name} * copies") for name in _get_amount_columns(df)}
    ).drop("copies")


def _get_amount_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in ("line_count", "revenue", "profit", "quantity", "stock_value")
        if name in df.columns
    ]
