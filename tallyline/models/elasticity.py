"""Price elasticity of demand per SKU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_intercept, regr_slope, when

from tallyline.functions.dates import pay_date
from tallyline.functions.measures import safe_divide
from tallyline.operators.running import totals_with_median
from tallyline.plans.ledger import OrderViews
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source

# A SKU is fitted only if its highest daily price exceeds its lowest by more than this fraction.
MIN_PRICE_RANGE = 0.01

# Differences this small are floating-point noise.
ZERO_TOLERANCE = 1e-9


def sku_price_elasticity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    min_days: int = 20,
) -> DataFrame:
    """Fit a log-log regression of each SKU's daily units on its daily median price, to size clearance discounts.

    The slope is the elasticity: at -2, a 1% price cut sells about 2% more units.
    """
    priced_sales = (
        OrderViews(spark, source, settings)
        .sales()
        .filter(
            "sku IS NOT NULL AND paid_at IS NOT NULL AND revenue > 0 AND quantity > 0"
        )
        .select(
            "sku",
            pay_date().alias("day"),
            "quantity",
            safe_divide("revenue", "quantity").alias("price"),
        )
    )
    daily = totals_with_median(
        priced_sales, ["sku", "day"], "price", F.sum("quantity").alias("units")
    )
    log_units = log("units")
    log_price = log("price")
    fits = daily.groupBy("sku").agg(
        count("*").alias("day_count"),
        _snap_to_zero(regr_slope(log_units, log_price)).alias("elasticity"),
        _snap_to_zero(regr_intercept(log_units, log_price)).alias("intercept"),
        (F.max("price") / F.min("price") - 1 > MIN_PRICE_RANGE + ZERO_TOLERANCE).alias(
            "price_varies"
        ),
    )
    return fits.filter(col("price_varies") & (col("day_count") >= min_days)).drop(
        "price_varies"
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
