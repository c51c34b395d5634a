"""The site report: the same measures broken down by site, UK/non-UK, FBA/non-FBA and warehouse group.

An order line is counted in every bucket it matches, so the report's rows do not add up to a total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyline import vocabulary as words
from tallyline.functions.lines import has_value, is_in, is_current, is_fba, is_refund
from tallyline.functions.measures import total, totals

# The only columns that determine an order line's buckets.
BUCKET_INPUTS = ("platform", "site", "warehouse")

SITE_SECTIONS = ("site", "uk")
WAREHOUSE_SECTIONS = ("fba", "warehouse")
ALL_SECTIONS = (*SITE_SECTIONS, *WAREHOUSE_SECTIONS)


def _buckets() -> list[tuple[str, Column | str, Column]]:
    """Return the section, published label and condition of every bucket, in report order."""
    site = col("site")
    warehouse = col("warehouse")
    is_uk_site = is_in(site, words.UK_SITES)
    is_amazon = has_value("platform", words.AMAZON)
    is_fba_line = is_fba()
    return [
        ("site", site, col("platform").isin(*words.PER_SITE_PLATFORMS)),
        ("uk", "`UK", is_uk_site),
        ("uk", "`非UK", ~is_uk_site),
        ("fba", "amazon非FBA", is_amazon & ~is_fba_line),
        ("fba", "amazonFBA", is_amazon & is_fba_line),
        ("warehouse", "中&温", warehouse.isin(*words.EAST_CHINA_WAREHOUSES)),
        ("warehouse", "FBA仓", is_fba_line),
        ("warehouse", "UK仓", warehouse.isin(*words.UK_WAREHOUSES)),
        ("warehouse", "US仓", warehouse.isin(*words.US_WAREHOUSES)),
        ("warehouse", "深圳仓", warehouse.isin(*words.SHENZHEN_WAREHOUSES)),
    ]


def with_buckets(df: DataFrame, sections: Sequence[str] = ALL_SECTIONS) -> DataFrame:
    """Explode each row into one row per matching bucket, adding ``section``, ``bucket`` and ``bucket_rank``."""
    bucket_structs = [
        struct(lit(section), when(condition, label), lit(rank))
        for rank, (section, label, condition) in enumerate(_buckets())
        if section in sections
    ]
    exploded_df = df.select(
        "*", inline(array(*bucket_structs)).alias("section", "bucket", "bucket_rank")
    )
    return exploded_df.dropna(subset="bucket")


def refund_amount() -> Column:
    """Return the cost of refunds as the sum of their signed profit."""
    return total("profit", is_refund()).alias("refund_amount")


def bucket_totals(
    lines: DataFrame,
    group_cols: Sequence[str] = (),
    *extra_measures: Column,
    sections: Sequence[str] = ALL_SECTIONS,
) -> DataFrame:
    """Sum profit, revenue, refunds and any additive ``extra_measures`` by bucket and ``group_cols``.

    Lines are pre-aggregated before buckets are assigned, so only aggregated rows are exploded.
    """
    keys = [*group_cols, *BUCKET_INPUTS]
    aggregated_df = lines.groupBy(*keys).agg(
        *extra_measures, *totals("profit", "revenue"), refund_amount()
    )
    measure_cols = aggregated_df.columns[len(keys) :]
    return (
        with_buckets(aggregated_df, sections)
        .groupBy(*group_cols, "section", "bucket", "bucket_rank")
        .agg(*totals(*measure_cols))
    )


def site_report(lines: DataFrame) -> DataFrame:
    """Build the report for every ``period`` in the attributed lines, numbering each period's rows in order."""
    row_number = F.row_number().over(
        Window.partitionBy("period").orderBy("bucket_rank", "bucket")
    )
    return bucket_totals(lines, ["period"]).select(
        "period",
        "section",
        "bucket",
        row_number.alias("row_order"),
        "profit",
        "revenue",
        "refund_amount",
    )


def row_order() -> list[Column | str]:
    """Return the sort keys of the published report: current month first, then prior month."""
    return [~is_current(), "row_order"]
