"""Deduplicated keys from the manually maintained lists of new, clearance, developed and aged products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from tallyline.functions.lines import has_value
from tallyline.functions.parsing import parse_time
from tallyline.operators.joins import lookup_join
from tallyline.vocabulary import (
    AMAZON_SHEET,
    LAST_MONTH_SHEET,
    OTHER_PLATFORMS_SHEET,
    THIS_MONTH_SHEET,
)

RULE_FLAGS = ("new_listing", "developed_current", "developed_prior", "aged")
RULE_COLUMNS = (*RULE_FLAGS, "clearance_at")


def new_listing_skus(new_listings: DataFrame) -> DataFrame:
    """Return the distinct SKUs declared new at the start of the month."""
    return new_listings.select("sku").dropna().distinct()


def developed_skus(developed: DataFrame, sheet: str) -> DataFrame:
    """Return the distinct newly developed SKUs on one month's sheet."""
    return (
        developed.filter(has_value("list_period", sheet))
        .select("sku")
        .dropna()
        .distinct()
    )


def aged_stock_keys(aged_stock: DataFrame, sheet: str) -> DataFrame:
    """Return the distinct aged-stock keys on one sheet."""
    return (
        aged_stock.filter(has_value("list_scope", sheet))
        .select("stock_key")
        .dropna()
        .distinct()
    )


def warehouse_rules(aged_stock: DataFrame) -> DataFrame:
    """Return each ``stock_key`` on amazon's aged-stock sheet, flagged as ``aged_in_warehouse``."""
    return aged_stock_keys(aged_stock, AMAZON_SHEET).withColumn(
        "aged_in_warehouse", lit(True)
    )


def active_batches(batches: DataFrame) -> DataFrame:
    """Return the earliest start time of each clearance batch, dropping batches with no parseable start time."""
    parsed_df = batches.select(
        "batch", parse_time("effective_at").alias("effective_at")
    )
    return (
        parsed_df.groupBy("batch")
        .agg(F.min("effective_at").alias("effective_at"))
        .dropna()
    )


def clearance_entries(batches: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items in active batches, each with its batch's start time."""
    return lookup_join(
        items.dropna(subset="sku"), active_batches(batches), ["batch"], "inner"
    )


def clearance_skus(batches: DataFrame, items: DataFrame) -> DataFrame:
    """Return each clearance SKU's earliest start time, the corresponding batch, and its active batch count.

    Only the earliest start affects an order line, so lines can use an equi-join instead of a range join.
    """
    return (
        clearance_entries(batches, items)
        .distinct()
        .groupBy("sku")
        .agg(
            F.min(struct("effective_at", "batch")).alias("first"),
            count("*").alias("batch_count"),
        )
        .select("sku", "first.effective_at", "first.batch", "batch_count")
    )


def sku_rules(
    *,
    new_listings: DataFrame | None = None,
    clearance: DataFrame | None = None,
    developed: DataFrame | None = None,
    aged_stock: DataFrame | None = None,
) -> DataFrame:
    """Build one row of list membership flags per listed SKU, so that order lines need one join instead of four.

    ``clearance`` must have ``sku`` and ``effective_at``. An omitted list is treated as empty.
    """
    rule_dfs = []
    if new_listings is not None:
        rule_dfs.append(new_listings.select("sku", lit("new_listing").alias("rule")))
    if clearance is not None:
        rule_dfs.append(
            clearance.select("sku", lit("clearance").alias("rule"), "effective_at")
        )
    if developed is not None:
        is_current = has_value("list_period", THIS_MONTH_SHEET)
        is_prior = has_value("list_period", LAST_MONTH_SHEET)
        rule = when(is_current, "developed_current").when(is_prior, "developed_prior")
        rule_dfs.append(developed.select("sku", rule.alias("rule")))
    if aged_stock is not None:
        rule = when(has_value("list_scope", OTHER_PLATFORMS_SHEET), "aged")
        rule_dfs.append(
            aged_stock.select(col("stock_key").alias("sku"), rule.alias("rule"))
        )
    if not rule_dfs:
        raise ValueError("at least one rule list is needed")

    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rule_dfs
    )
    clearance_at = (
        lit(None).cast("timestamp_ntz") if clearance is None else F.min("effective_at")
    )
    flags = [bool_or(has_value("rule", flag)).alias(flag) for flag in RULE_FLAGS]
    return (
        combined_df.dropna(subset=["sku", "rule"])
        .groupBy("sku")
        .agg(*flags, clearance_at.alias("clearance_at"))
    )
