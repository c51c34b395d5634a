"""Aggregate order lines by stock class without shuffling individual lines, regardless of rule list size.

A Bloom filter for each rule list nullifies the join keys that cannot match it. The lines are then pre-aggregated,
which collapses the unmatched ones by owner key, and only the aggregates are joined to the rule lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from tallyline.functions.lines import has_value
from tallyline.operators import enrichment
from tallyline.operators.attribution import reaggregate_sums, sum_by_owner_key
from tallyline.operators.owners import OWNER_KEY
from tallyline.operators.prefilter import nullify_unmatched_keys, join_with_salted_nulls
from tallyline.vocabulary import AMAZON, AMAZON_SHEET, OTHER_PLATFORMS_SHEET, WISH


def sum_by_class(
    lines: DataFrame,
    ebay_sites: Iterable[str],
    by: Sequence[str],
    *,
    aged_stock: DataFrame,
    new_listings: DataFrame | None = None,
    clearance: DataFrame | None = None,
    on_miss: str = "keep",
) -> DataFrame:
    """Apply ``sum_by_owner_key`` grouped by ``stock_class`` and ``by``. Omitted rule lists are treated as empty."""
    is_amazon = has_value("platform", AMAZON)
    scope = (
        when(is_amazon, AMAZON_SHEET)
        .otherwise(OTHER_PLATFORMS_SHEET)
        .alias("list_scope")
    )
    stock_key = (
        when(is_amazon, enrichment.warehouse_stock_key())
        .otherwise(col("sku"))
        .alias("stock_key")
    )
    aged = (
        aged_stock.dropna()
        .select(struct("list_scope", "stock_key").alias("aged_key"))
        .distinct()
    )

    # Map each join key name to (key expression on the lines, lookup table with that key and the rule columns).
    lookups = {
        "aged_key": (
            struct(scope, stock_key),
            aged.selectExpr("*", "true AS aged", "true AS aged_in_warehouse"),
        )
    }
    if new_listings is not None:
        lookup = new_listings.selectExpr(
            "sku AS new_key", "true AS new_listing"
        ).distinct()
        lookups["new_key"] = when(has_value("platform", WISH), col("sku")), lookup
    if clearance is not None:
        start_times = clearance.groupBy(col("sku").alias("clearance_key")).agg(
            F.min("effective_at").alias("clearance_at")
        )
        lookups["clearance_key"] = col("sku"), start_times

    lines = enrichment.classify_warehouse(lines).withColumn("clearance_key", lit(None))
    for key_name, (key_expr, lookup) in lookups.items():
        lines = nullify_unmatched_keys(
            lines.withColumn(key_name, key_expr), lookup, key_name
        )
    masked_lines = lines.withColumn(
        "paid_at", when(isnotnull("clearance_key"), col("paid_at"))
    )
    sums = sum_by_owner_key(
        masked_lines, ebay_sites, [*by, "stock_class", "paid_at", *lookups]
    )

    sums = sums.withColumns({"new_listing": lit(False), "clearance_at": lit(None)})
    for key_name, (_, lookup) in lookups.items():
        sums = join_with_salted_nulls(
            sums.drop(*lookup.columns[1:]), lookup, key_name, spread_by=OWNER_KEY
        )
    return reaggregate_sums(
        enrichment.apply_stock_class_rules(sums, on_miss), ["stock_class", *by]
    )
