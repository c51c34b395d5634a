"""Adjust and classify typed order lines. No step drops or duplicates lines.

Each ``tag_*`` step overrides the stock class set by earlier steps. The SKU-based steps and
``flag_developed`` read the columns added by ``with_sku_rules``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rand,
    when,
)

from tallyline import vocabulary as words
from tallyline.functions.lines import has_value, is_refund, is_resend
from tallyline.operators.joins import (
    SAMPLE_FRACTION,
    lookup_join,
    salt_for_lookups,
    check_broadcast_eligibility,
)
from tallyline.operators.prefilter import nullify_unmatched_keys
from tallyline.operators.rule_lists import RULE_COLUMNS
from tallyline.workspace import materialize


def zero_refund_revenue(lines: DataFrame) -> DataFrame:
    """Set revenue to zero for refunds, leaving their signed profit unchanged."""
    return _override_column(lines, "revenue", is_refund(), 0)


def zero_resend_cost(lines: DataFrame) -> DataFrame:
    """Set unit cost to zero for resends, so they do not count towards stock movement."""
    return _override_column(lines, "unit_cost", is_resend(), 0)


def stock_value(lines: DataFrame) -> DataFrame:
    """Add ``stock_value``, the purchase cost of the goods on each line."""
    return lines.withColumn("stock_value", expr("quantity * unit_cost"))


def adjust_amounts(lines: DataFrame) -> DataFrame:
    """Apply the refund and resend rules, then compute ``stock_value``."""
    return stock_value(zero_resend_cost(zero_refund_revenue(lines)))


def with_sku_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the columns from ``rule_lists.sku_rules``. They are null for SKUs not on any rule list."""
    return lookup_join(lines, rules, ["sku"])


def classify_warehouse(lines: DataFrame) -> DataFrame:
    """Set the base stock class to domestic or overseas. Unknown warehouses default to overseas."""
    is_domestic = col("warehouse").isin(*words.DOMESTIC_WAREHOUSES)
    return lines.withColumn(
        "stock_class", when(is_domestic, words.DOMESTIC).otherwise(words.OVERSEAS)
    )


def is_on_clearance() -> Column:
    """Return whether the line was paid at or after its SKU's clearance start."""
    return expr("clearance_at <= paid_at")


def is_new_listing() -> Column:
    """Return whether the SKU is a new listing and the line is on wish, the only platform with that class."""
    return has_value("platform", words.WISH) & col("new_listing")


def tag_clearance(lines: DataFrame, on_miss: str = "keep") -> DataFrame:
    """Tag clearance lines. Other lines keep their stock class, or get null if ``on_miss`` is ``"null"``."""
    if on_miss == "null":
        lines = lines.withColumn("stock_class", lit(None))
    return _override_column(lines, "stock_class", is_on_clearance(), words.CLEARANCE)


def tag_new_listing(lines: DataFrame) -> DataFrame:
    """Tag lines that match ``is_new_listing`` with the new-listing stock class."""
    return _override_column(lines, "stock_class", is_new_listing(), words.NEW_LISTING)


def tag_aged_by_sku(lines: DataFrame) -> DataFrame:
    """Tag non-amazon lines as aged stock if their SKU is on the aged-stock list."""
    return _override_column(
        lines,
        "stock_class",
        ~has_value("platform", words.AMAZON) & col("aged"),
        words.AGED,
    )


def warehouse_stock_key() -> Column:
    """Build the join key for amazon's aged-stock sheet: warehouse and SKU concatenated without a delimiter."""
    return concat("warehouse", "sku")


def with_warehouse_rules(lines: DataFrame, stock_keys: DataFrame) -> DataFrame:
    """Add ``aged_in_warehouse``: true for amazon lines whose stock key is in ``rule_lists.warehouse_rules``."""
    keyed = lines.withColumn("stock_key", warehouse_stock_key())
    return lookup_join(
        keyed, stock_keys, ["stock_key"], only=col("platform") == words.AMAZON
    ).drop("stock_key")


def prepare_lookups(
    lines: DataFrame, stock_keys: DataFrame, rules: DataFrame, *lookups: DataFrame
) -> tuple[DataFrame, ...]:
    """Prepare ``with_all_rules`` and additional SKU lookups so that together they shuffle the lines at most once.

    Returns the lines, the rules and the lookup tables. If amazon's aged-stock sheet is too large to broadcast,
    it is merged into the SKU rules. Its keys have no delimiter between warehouse and SKU, so one scan of the lines
    resolves them to (warehouse, SKU) pairs and also takes the sample used to detect skewed SKUs.
    """
    if check_broadcast_eligibility(stock_keys, rules, *lookups)[0]:
        return salt_for_lookups(
            with_warehouse_rules(lines, stock_keys), ["sku"], rules, *lookups
        )

    stock_key = when(has_value("platform", words.AMAZON), warehouse_stock_key()).alias(
        "stock_key"
    )
    keyed = lines.select(
        "sku", "warehouse", stock_key, (rand(0) < SAMPLE_FRACTION).alias("sampled")
    )
    prefiltered = materialize(
        nullify_unmatched_keys(keyed, stock_keys, "stock_key").filter(
            "sampled OR stock_key IS NOT NULL"
        )
    )
    aged_stock = (
        prefiltered.drop("sampled")
        .distinct()
        .join(stock_keys.hint("merge"), "stock_key", "semi")
    )
    aged_by_sku = aged_stock.groupBy("sku").agg(
        collect_list("warehouse").alias("aged_warehouses")
    )
    all_rules = materialize(rules.join(aged_by_sku, "sku", "full"))
    return salt_for_lookups(
        lines, ["sku"], all_rules, *lookups, sample=prefiltered.filter("sampled")
    )


def with_all_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the SKU rule columns and ``aged_in_warehouse``, given the lines and rules from ``prepare_lookups``."""
    joined = with_sku_rules(lines, rules)
    if "aged_warehouses" not in rules.columns:
        return joined
    is_aged = has_value("platform", words.AMAZON) & array_contains(
        "aged_warehouses", col("warehouse")
    )
    return joined.withColumn("aged_in_warehouse", is_aged).drop("aged_warehouses")


def tag_aged_by_warehouse(lines: DataFrame) -> DataFrame:
    """Tag amazon lines as aged stock if ``with_warehouse_rules`` matched their warehouse and SKU."""
    return _override_column(lines, "stock_class", col("aged_in_warehouse"), words.AGED)


def classify_stock(lines: DataFrame, on_miss: str = "keep") -> DataFrame:
    """Set ``stock_class`` from the warehouse and all rule lists."""
    return apply_stock_class_rules(classify_warehouse(lines), on_miss)


def apply_stock_class_rules(lines: DataFrame, on_miss: str = "keep") -> DataFrame:
    """Override the base stock class with the rule lists, from lowest to highest precedence."""
    return (
        lines.transform(tag_clearance, on_miss)
        .transform(tag_new_listing)
        .transform(tag_aged_by_sku)
        .transform(tag_aged_by_warehouse)
    )


def flag_developed(
    lines: DataFrame, listed: Column | str = "developed_current"
) -> DataFrame:
    """Add ``developed_flag`` from the ``listed`` condition, which defaults to the current month's list."""
    is_listed = coalesce(listed, lit(False))
    return lines.withColumn(
        "developed_flag",
        when(is_listed, words.DEVELOPED).otherwise(words.NOT_DEVELOPED),
    )


def flag_developed_prior(lines: DataFrame) -> DataFrame:
    """Add ``developed_flag`` from the prior month's list."""
    return flag_developed(lines, "developed_prior")


def enrich_orders(
    lines: DataFrame, rules: DataFrame, on_miss: str = "keep"
) -> DataFrame:
    """Adjust the lines from ``prepare_lookups`` and add ``stock_value``, ``stock_class`` and ``developed_flag``."""
    return (
        lines.transform(with_all_rules, rules)
        .transform(adjust_amounts)
        .transform(classify_stock, on_miss)
        .transform(flag_developed)
        .drop("aged_in_warehouse", *RULE_COLUMNS)
    )


def _override_column(
    lines: DataFrame, name: str, where: Column, value: object
) -> DataFrame:
    return lines.withColumn(name, when(where, value).otherwise(col(name)))
