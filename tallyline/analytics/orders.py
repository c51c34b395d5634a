"""Order-level analytics: refund matching, net profitability and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    size,
    when,
)

from tallyline.functions.dates import seconds_between
from tallyline.functions.lines import is_non_empty, is_refund, is_resend, is_sale
from tallyline.functions.measures import cast_decimals_to_double, safe_divide, total
from tallyline.operators.as_of import as_of_join
from tallyline.operators.baskets import (
    build_baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import ITEM_KEY
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT
from tallyline.workspace import materialize

SECONDS_PER_DAY = 86_400


def refund_sale_matching(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each of this month's refunds and resends to the latest preceding sale of its item, in either month.

    Timestamp ties are broken by highest revenue, then highest profit.
    """
    return cast_decimals_to_double(
        _match_reversals_to_sales(OrderViews(spark, source, settings))
    )


def refund_lag_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate this month's refund counts and amounts by platform and whole days since the sale.

    ``cumulative_share`` indicates how long after a sale its profit can be considered final.
    """
    matched = _match_reversals_to_sales(OrderViews(spark, source, settings)).filter(
        is_refund() & isnotnull("lag_seconds")
    )
    lag_totals = matched.groupBy(
        "platform", expr(f"lag_seconds div {SECONDS_PER_DAY}").alias("lag_days")
    ).agg(count("*").alias("refund_lines"), total("profit").alias("refund_amount"))
    platform_window = Window.partitionBy("platform")
    refund_count = F.sum("refund_lines")
    share = safe_divide(
        refund_count.over(platform_window.orderBy("lag_days")),
        refund_count.over(platform_window),
    )
    return cast_decimals_to_double(lag_totals.withColumn("cumulative_share", share))


def _match_reversals_to_sales(views: OrderViews) -> DataFrame:
    reversal_cols = ("order_type", *ITEM_KEY, "paid_at", "profit")
    reversals = materialize(
        views.typed(CURRENT).filter(~is_sale()).select(*reversal_cols)
    )
    sales = (
        views.sales()
        .filter(is_non_empty("order_code"))
        .select(*ITEM_KEY, "paid_at", "revenue", "profit")
    )
    matched_sale = col("match")
    return as_of_join(reversals, sales, ITEM_KEY, "paid_at").select(
        *reversal_cols,
        *(
            matched_sale[name].alias(f"sale_{name}")
            for name in ("paid_at", "revenue", "profit")
        ),
        seconds_between(matched_sale["paid_at"], col("paid_at")).alias("lag_seconds"),
    )


def order_profitability(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate both months' lines by order, with warehouse counts and profit before and after refunds and resends."""
    is_sale_line = is_sale()
    status = (
        when(~bool_or(is_sale_line), "no_sale")
        .when(bool_or(is_refund()), "refunded")
        .when(bool_or(is_resend()), "resent")
        .otherwise("clean")
    )
    return cast_decimals_to_double(
        OrderViews(spark, source, settings)
        .typed()
        .filter(is_non_empty("order_code"))
        .groupBy("platform", "order_code")
        .agg(
            F.min(when(is_sale_line, col("paid_at"))).alias("ordered_at"),
            count_distinct(when(is_sale_line, col("sku"))).alias("sku_count"),
            count_distinct(when(is_sale_line, col("warehouse"))).alias(
                "warehouse_count"
            ),
            total("revenue", is_sale_line).alias("revenue"),
            total("profit", is_sale_line).alias("sale_profit"),
            total("profit").alias("net_profit"),
            status.alias("status"),
        )
    )


def sku_copurchase_pairs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    min_orders: int = 3,
) -> DataFrame:
    """Find frequently co-purchased SKU pairs and their ``lift``, the ratio of observed to expected co-occurrence."""
    baskets = build_baskets(OrderViews(spark, source, settings).sales())
    lift = safe_divide("pair_orders", "orders_a") * safe_divide(
        lit(baskets.number()), "orders_b"
    )
    pairs = find_frequent_pairs(baskets, min_orders)
    return pairs.select(
        "sku_a", "sku_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift")
    )


def frequent_sku_bundles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    min_orders: int = 5,
    min_support: float = 0.001,
) -> DataFrame:
    """Find frequent SKU itemsets of any size as candidates for product bundles.

    Support is relative to orders with two or more SKUs. Every subset of a frequent itemset is also frequent,
    so the output doubles with each SKU in the largest itemset. Raise the thresholds if wholesale orders recur.
    """
    bundles = find_frequent_itemsets(
        build_baskets(OrderViews(spark, source, settings).sales()),
        min_orders,
        min_support,
    )
    return bundles.select(
        array_join("skus", "|").alias("bundle"),
        size("skus").alias("sku_count"),
        "order_count",
        "support",
    )
