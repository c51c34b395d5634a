"""Performance metrics for sites, store accounts and shipping lanes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    count,
    equal_null,
    expr,
    get,
    grouping,
    grouping_id,
    lag,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)

from tallyline.functions.dates import explode_date_range, pay_date
from tallyline.functions.lines import (
    is_current,
    is_sale,
    line_type_counts,
    global_order_key,
)
from tallyline.functions.measures import (
    cast_decimals_to_double,
    growth_rate,
    coalesce_zero,
    safe_divide,
    subtotal,
    totals,
)
from tallyline.operators.reports import compare_periods
from tallyline.operators.running import totals_with_median
from tallyline.operators.site_report import bucket_totals
from tallyline.plans.ledger import OrderViews
from tallyline.plans.reports import site_sums
from tallyline.schemas import STORE_KEY
from tallyline.settings import DEFAULTS, ONE_DAY, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT

HIERARCHY = ("platform", "site", "account")


def site_period_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the site report's current and prior periods, with revenue growth, margins and refund rates."""
    period_filters = {"current": is_current(), "prior": ~is_current()}
    revenue = {
        period: subtotal("revenue", condition)
        for period, condition in period_filters.items()
    }
    margins = {
        period: safe_divide(subtotal("profit", condition), revenue[period])
        for period, condition in period_filters.items()
    }
    refund_rates = {
        period: safe_divide(-subtotal("refund_amount", condition), revenue[period])
        for period, condition in period_filters.items()
    }
    return cast_decimals_to_double(
        bucket_totals(site_sums(OrderViews(spark, source, settings)), ["period"])
        .groupBy("section", "bucket")
        .agg(
            *(amount.alias(f"{period}_revenue") for period, amount in revenue.items()),
            growth_rate(revenue["current"], revenue["prior"]).alias("revenue_growth"),
            *(margin.alias(f"{period}_margin") for period, margin in margins.items()),
            *(
                rate.alias(f"{period}_refund_rate")
                for period, rate in refund_rates.items()
            ),
        )
    )


def account_period_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each row of the account report with the same account over the comparable period last month."""
    views = OrderViews(spark, source, settings)
    return cast_decimals_to_double(
        compare_periods(
            views.credit_sums(views.comparable(), ["period", "account"]), "account"
        )
    )


def store_hierarchy_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up this month's results at each depth: company (0), platform (1), site (2) and store account (3)."""
    views = OrderViews(spark, source, settings)
    orders = (
        views.credit_for_summing(views.net(CURRENT))
        .groupBy(*HIERARCHY, global_order_key().alias("order"))
        .agg(*totals("line_count", "revenue", "profit"))
    )
    rollup_totals = (
        _aggregate_by_store(orders)
        .rollup(*HIERARCHY)
        .agg(
            (len(HIERARCHY) - bit_count(grouping_id())).alias("depth"),
            when(grouping("account") == 0, F.sum("account_orders"))
            .when(grouping("site") == 0, F.sum("site_orders"))
            .otherwise(F.sum("platform_orders"))
            .alias("order_count"),
            *totals("line_count", "revenue", "profit"),
        )
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a company-level row.
    company_row = spark.range(0, 1, numPartitions=1).select(lit(0).alias("depth"))
    return cast_decimals_to_double(
        rollup_totals.unionByName(company_row, allowMissingColumns=True)
        .groupBy("depth", *HIERARCHY)
        .agg(*totals("line_count", "order_count", "revenue", "profit"))
        .withColumn("margin", safe_divide("profit", "revenue"))
    )


def _aggregate_by_store(orders: DataFrame) -> DataFrame:
    """Aggregate (store, order) rows by store, with order counts that are additive within a site or platform.

    An order that spans stores counts towards each site only at its first store on that site, and towards its platform
    only at its first store overall. A distinct count in a rollup would hold each order in memory once per depth.
    """
    order_window = Window.partitionBy("order").orderBy("site", "account")
    is_first = row_number().over(order_window) == 1
    is_first_on_site = is_first | ~equal_null("site", lag("site").over(order_window))
    return (
        orders.withColumns({"first": is_first, "first_on_site": is_first_on_site})
        .groupBy(*HIERARCHY)
        .agg(
            count("order").alias("account_orders"),
            count(when(col("first_on_site"), col("order"))).alias("site_orders"),
            count(when(col("first"), col("order"))).alias("platform_orders"),
            *totals("line_count", "revenue", "profit"),
        )
    )


def account_revenue_anomalies(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    days: int = 28,
    threshold: int = 5,
) -> DataFrame:
    """Detect outliers in each store's daily revenue this month, relative to a trailing window of ``days`` days.

    The score is the deviation from the rolling median in units of median absolute deviation (MAD), so one outlier
    does not mask the next. Days with no order lines count as zero revenue.
    """
    lookback_start = settings.month_start - days * ONE_DAY
    # Build one map per store, with at most one entry per day of the month and the lookback period.
    map_entry = when(
        col("pay_date").between(lookback_start, settings.last_day),
        struct("pay_date", "revenue"),
    )
    store_revenue = (
        OrderViews(spark, source, settings)
        .net()
        .dropna(subset="account")
        .groupBy(*STORE_KEY, pay_date().alias("pay_date"))
        .agg(*totals("revenue"))
        .groupBy(*STORE_KEY)
        .agg(map_from_entries(collect_list(map_entry)).alias("by_day"))
    )
    trailing_window = (
        Window.partitionBy(*STORE_KEY).orderBy("pay_date").rowsBetween(-days, -1)
    )
    abs_deviations = zip_with(
        "before",
        array_repeat("usual_revenue", days),
        lambda revenue, median: F.abs(revenue - median),
    )
    deviation = col("revenue") - col("usual_revenue")
    return cast_decimals_to_double(
        store_revenue.withColumn(
            "pay_date", explode_date_range(lookback_start, settings.last_day)
        )
        .select(
            *STORE_KEY,
            "pay_date",
            coalesce_zero(try_element_at("by_day", "pay_date")).alias("revenue"),
        )
        .withColumn("before", collect_list("revenue").over(trailing_window))
        .filter(col("pay_date") >= settings.month_start)
        .withColumn("usual_revenue", _median(col("before"), days))
        .withColumn("spread", _median(abs_deviations, days))
        .filter((col("spread") > 0) & (F.abs(deviation) > threshold * col("spread")))
        .withColumn("score", safe_divide(deviation, "spread"))
        .drop("before")
    )


def _median(values: Column, length: int) -> Column:
    """Return the exact median of a short decimal array, so that rounding cannot flag a score on the threshold."""
    sorted_values = sort_array(values)
    return (
        get(sorted_values, (length - 1) // 2) + get(sorted_values, length // 2)
    ) * expr("0.5")


def shipping_lane_margins(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the profitability of shipping from each warehouse to each country, over both months."""
    margin = when(is_sale() & (col("revenue") > 0), safe_divide("profit", "revenue"))
    lines = (
        OrderViews(spark, source, settings).net().withColumn("median_margin", margin)
    )
    measures = (*line_type_counts(), *totals("revenue", "profit"))
    return cast_decimals_to_double(
        totals_with_median(lines, ["warehouse", "country"], "median_margin", *measures)
    )
