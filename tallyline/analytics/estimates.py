"""Approximate aggregations using sketches: bounded-size summaries that are built per task and cheap to merge."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tallyline.functions.dates import pay_date
from tallyline.functions.lines import is_non_empty, is_sale
from tallyline.functions.measures import safe_divide, totals
from tallyline.operators.site_report import BUCKET_INPUTS, with_buckets
from tallyline.plans.ledger import CLASS_LISTS, OrderViews
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.tables import replace_table
from tallyline.sources.inputs import Source
from tallyline.workspace import output_folder

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"margin_p05": 0.05, "margin_p50": 0.5, "margin_p95": 0.95}

# With n items tracked, a SKU's count error is less than ERROR_FACTOR / n of its platform's line count.
ERROR_FACTOR = 3
SPARK_MAX_ITEMS_TRACKED = 1_000_000

BUCKET_KEYS = ("period", "section", "bucket")


def approx_distinct_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct order and SKU counts per site-report bucket from daily HyperLogLog sketches.

    The sketches are persisted in the output folder, so ``distinct_estimates`` can merge any subset of days.
    """
    views = OrderViews(spark, source, settings)
    # Hash the inputs because HLL sketches ignore empty strings, and an empty string is a valid SKU.
    order_hash = when(is_non_empty("order_code"), xxhash64("platform", "order_code"))
    sku_hash = when(isnotnull("sku"), xxhash64("sku"))
    partial_sketches = (
        views.credit_for_summing(views.comparable())
        .groupBy("period", *BUCKET_INPUTS, pay_date().alias("pay_date"))
        .agg(
            *totals("line_count"),
            hll_sketch_agg(order_hash, HLL_LG_CONFIG_K).alias("orders"),
            hll_sketch_agg(sku_hash, HLL_LG_CONFIG_K).alias("skus"),
        )
    )
    daily = (
        with_buckets(partial_sketches)
        .groupBy(*BUCKET_KEYS, "pay_date")
        .agg(*_sketch_merge_aggs())
    )
    return distinct_estimates(
        replace_table(daily, f"{output_folder(spark, settings)}/daily_bucket_summaries")
    )


def distinct_estimates(
    sketches: DataFrame, group_cols: Sequence[str] = BUCKET_KEYS
) -> DataFrame:
    """Merge daily sketches and estimate distinct counts. An order or SKU seen on several days counts once."""
    estimates = {
        "order_estimate": hll_sketch_estimate("orders"),
        "sku_estimate": hll_sketch_estimate("skus"),
    }
    return (
        sketches.groupBy(*group_cols)
        .agg(*_sketch_merge_aggs())
        .withColumns(estimates)
        .drop("orders", "skus")
    )


def _sketch_merge_aggs() -> list[Column]:
    return [
        *totals("line_count"),
        *(hll_union_agg(name).alias(name) for name in ("orders", "skus")),
    ]


def approx_margin_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of this month's sale margins per platform and stock class."""
    margin = when(col("revenue") > 0, safe_divide("profit", "revenue"))
    quantiles = percentile_approx(margin, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        OrderViews(spark, source, settings)
        .enriched(CLASS_LISTS)
        .filter(is_sale())
        .groupBy("platform", "stock_class")
        .agg(
            count(margin).alias("line_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
        .filter("line_count > 0")
    )


def heavy_hitter_skus(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    min_share: float = 0.005,
) -> DataFrame:
    """Find SKUs that account for at least ``min_share`` of a platform's sale lines, using a top-k sketch.

    The sketch is sized to keep the error below 10% of ``min_share``, and the cutoff is lowered by the same
    amount to avoid false negatives.
    """
    if not 10 * ERROR_FACTOR / SPARK_MAX_ITEMS_TRACKED <= min_share <= 1:
        raise ValueError(
            f"min_share must be between {10 * ERROR_FACTOR / SPARK_MAX_ITEMS_TRACKED} and 1"
        )
    cutoff = 0.9 * min_share
    max_items_tracked = round(10 * ERROR_FACTOR / min_share)
    top_skus = call_function(
        "approx_top_k", "sku", lit(math.ceil(2 / cutoff)), lit(max_items_tracked)
    )
    return (
        OrderViews(spark, source, settings)
        .sales()
        .dropna(subset="sku")
        .groupBy("platform")
        .agg(top_skus.alias("leaders"), count("*").alias("platform_lines"))
        .select(
            "platform",
            inline("leaders").alias("sku", "line_estimate"),
            "platform_lines",
        )
        .filter(col("line_estimate") >= cutoff * col("platform_lines"))
    )
