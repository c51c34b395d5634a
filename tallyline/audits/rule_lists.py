"""Audits of the manually maintained rule lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    when,
)

from tallyline import vocabulary as words
from tallyline.functions.lines import has_value
from tallyline.functions.measures import cast_decimals_to_double, totals
from tallyline.functions.parsing import is_blank
from tallyline.operators import enrichment
from tallyline.operators.catalogue import catalogue_skus
from tallyline.operators.joins import lookup_join
from tallyline.operators.rule_lists import active_batches
from tallyline.plans.ledger import CLASS_LISTS, OrderViews
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.workspace import materialize


def rule_list_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List rule entries that are blank, duplicated, missing from the catalogue, or on a sheet that no rule reads."""
    views = OrderViews(spark, source, settings)
    skus_df = catalogue_skus(views.table("products"))
    known_df = skus_df.select("sku", lit(False)).union(
        _find_valid_stock_keys(views, skus_df).select("stock_key", lit(True))
    )
    known_df = known_df.toDF("entry", "names_warehouse").withColumn("known", lit(True))

    has_warehouse_prefix = has_value("list_name", "aged_stock") & has_value(
        "sheet", words.AMAZON_SHEET
    )
    entries_df = _get_distinct_rule_entries(views).withColumn(
        "names_warehouse", has_warehouse_prefix
    )
    is_blank_entry = is_blank("entry")
    problems = array(
        when(is_blank_entry, "blank"),
        when(~is_blank_entry & (col("copies") > 1), "repeated"),
        when(~is_blank_entry & isnull("known"), "unknown"),
        when(~col("is_read"), "unread_sheet"),
    )
    return (
        entries_df.join(known_df, ["entry", "names_warehouse"], "left")
        .select(
            "list_name", "sheet", "entry", explode(problems).alias("problem"), "copies"
        )
        .dropna(subset="problem")
    )


def stock_class_overlaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate current-month lines where a matching stock class was overridden by a higher-priority rule.

    This shows how much clearance and new-listing business the stock class report assigns to another class.
    """
    views = OrderViews(spark, source, settings)
    lines_df = views.net(words.CURRENT)
    sku_rules = views.sku_rules(CLASS_LISTS)
    enrichment_inputs = enrichment.prepare_lookups(
        lines_df, views.warehouse_keys(), sku_rules
    )
    classified_df = enrichment.classify_stock(
        enrichment.with_all_rules(*enrichment_inputs)
    )
    rules = {
        words.CLEARANCE: enrichment.is_on_clearance(),
        words.NEW_LISTING: enrichment.is_new_listing(),
    }
    matched_classes = array(
        *(when(condition, stock_class) for stock_class, condition in rules.items())
    )
    return cast_decimals_to_double(
        classified_df.withColumn("overruled_class", explode(matched_classes))
        .filter("overruled_class != stock_class")
        .groupBy("platform", "stock_class", "overruled_class")
        .agg(count("*").alias("line_count"), *totals("revenue", "profit"))
    )


def _get_distinct_rule_entries(views: OrderViews) -> DataFrame:
    """Return the distinct entries of all rule lists, with row counts and whether any rule reads their sheet."""

    def normalize(
        name: str,
        df: DataFrame,
        sheet_col: Column | str,
        entry_col: str,
        is_read: Column,
    ) -> DataFrame:
        return df.select(lit(name), sheet_col, entry_col, is_read).toDF(
            "list_name", "sheet", "entry", "is_read"
        )

    items_df = lookup_join(
        views.table("clearance_items"),
        active_batches(views.table("clearance_batches")),
        ["batch"],
    )
    is_known_period = col("list_period").isin(
        words.THIS_MONTH_SHEET, words.LAST_MONTH_SHEET
    )
    is_known_scope = col("list_scope").isin(
        words.AMAZON_SHEET, words.OTHER_PLATFORMS_SHEET
    )
    rule_dfs = [
        normalize(
            "new_listings",
            views.table("new_listings"),
            lit(None).cast("string"),
            "sku",
            lit(True),
        ),
        normalize(
            "clearance_items", items_df, "batch", "sku", isnotnull("effective_at")
        ),
        normalize(
            "developed", views.table("developed"), "list_period", "sku", is_known_period
        ),
        normalize(
            "aged_stock",
            views.table("aged_stock"),
            "list_scope",
            "stock_key",
            is_known_scope,
        ),
    ]
    entries_df = reduce(DataFrame.union, rule_dfs)
    return entries_df.groupBy(*entries_df.columns).agg(count("*").alias("copies"))


def _find_valid_stock_keys(views: OrderViews, skus_df: DataFrame) -> DataFrame:
    """Return the Amazon stock keys that consist of a known warehouse followed by a known SKU.

    Each key is split at every position, which is much cheaper than a cross join of warehouses and SKUs.
    """
    warehouses_df = materialize(views.raw().select("warehouse").distinct())
    splits_df = views.warehouse_keys().withColumn(
        "cut", explode(sequence(lit(0), length("stock_key")))
    )
    parts_df = splits_df.withColumns(
        {
            "warehouse": expr("left(stock_key, cut)"),
            "sku": expr("substr(stock_key, cut + 1)"),
        }
    )
    return (
        lookup_join(parts_df, warehouses_df, ["warehouse"], "semi")
        .join(skus_df, "sku", "semi")
        .select("stock_key")
        .distinct()
    )
