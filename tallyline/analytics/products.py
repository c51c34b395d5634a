"""Product analytics: sales volume, stock movements, launches, cost history, sales gaps and SKU families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    negative,
    struct,
    when,
)

from tallyline import vocabulary as words
from tallyline.functions.dates import hours, pay_date
from tallyline.functions.lines import (
    has_value,
    is_non_empty,
    is_loss,
    is_sale,
    line_type_counts,
)
from tallyline.functions.measures import (
    cast_decimals_to_double,
    safe_divide,
    total,
    totals,
)
from tallyline.operators.catalogue import catalogue_skus, min_title_per_sku
from tallyline.operators.components import connected_components
from tallyline.operators.enrichment import adjust_amounts, warehouse_stock_key
from tallyline.operators.joins import lookup_join
from tallyline.operators.running import running_totals
from tallyline.plans.ledger import OrderViews
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.workspace import materialize

HOURS_PER_WEEK = 168

# ABC thresholds: a SKU qualifies if the cumulative revenue share of higher-ranked SKUs is below the percentage.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def sku_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each SKU's volume, profit, losses, refunds and resends over both months to find problem products."""
    views = OrderViews(spark, source, settings)
    sku_metrics = (
        views.net()
        .dropna(subset="sku")
        .groupBy("sku")
        .agg(
            *line_type_counts(),
            total("quantity", is_sale()).alias("units"),
            *totals("revenue", "profit"),
            total("profit", is_loss()).alias("loss_profit"),
        )
        .withColumn("refund_rate", safe_divide("refund_lines", "sale_lines"))
    )
    with_titles = sku_metrics.join(
        min_title_per_sku(views.table("products")), "sku", "left"
    )
    return cast_decimals_to_double(
        with_titles.select("sku", "product_title", *sku_metrics.columns[1:])
    )


def sku_abc_classes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank SKUs with positive revenue this month and assign ABC classes by cumulative revenue share."""
    lines = OrderViews(spark, source, settings).net(words.CURRENT).dropna(subset="sku")
    sku_revenue = lines.groupBy("sku").agg(*totals("revenue")).filter("revenue > 0")
    ranked = running_totals(
        sku_revenue,
        [],
        [desc("revenue"), "sku"],
        {"skus": lit(1), "revenue": "revenue"},
    )

    preceding_revenue_x100 = 100 * expr("running_revenue - revenue")
    total_revenue = col("overall_revenue")
    abc_class = when(
        preceding_revenue_x100 < CLASS_A_PERCENT * total_revenue, "A"
    ).when(preceding_revenue_x100 < CLASS_B_PERCENT * total_revenue, "B")
    return cast_decimals_to_double(
        ranked.select(
            "sku",
            "revenue",
            col("running_skus").alias("revenue_rank"),
            safe_divide("running_revenue", total_revenue).alias("cumulative_share"),
            abc_class.otherwise("C").alias("abc_class"),
        )
    )


def clearance_uplift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each clearance SKU's sales in the week before and the week after its clearance start."""
    views = OrderViews(spark, source, settings)
    clearance_starts = views.clearance().select("sku", "effective_at")
    since_start = expr("paid_at - effective_at")
    week = hours(HOURS_PER_WEEK)
    period_filters = {
        "before": (since_start >= -week) & (since_start < hours(0)),
        "after": (since_start >= hours(0)) & (since_start < week),
    }
    measures = [
        total(column, condition).alias(f"{name}_{period}")
        for name, column in (
            ("units", "quantity"),
            ("revenue", "revenue"),
            ("profit", "profit"),
        )
        for period, condition in period_filters.items()
    ]
    sku_totals = cast_decimals_to_double(
        lookup_join(views.sales(), clearance_starts, ["sku"], "inner")
        .groupBy("sku")
        .agg(*measures)
    )
    uplift = when(
        col("units_before") > 0, safe_divide("units_after", "units_before") - 1
    )
    return (
        clearance_starts.join(sku_totals, "sku", "left")
        .fillna(0)
        .withColumn("unit_uplift", uplift)
    )


def aged_stock_movement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise this month's stock movement for each aged-stock entry, including entries with no movement."""
    views = OrderViews(spark, source, settings)
    is_amazon = has_value("platform", words.AMAZON)
    in_scope = col("list_scope").isin(words.AMAZON_SHEET, words.OTHER_PLATFORMS_SHEET)
    aged_stock = views.table("aged_stock").filter(in_scope).dropna().distinct()
    movements = (
        adjust_amounts(views.typed(words.CURRENT))
        .groupBy(
            when(is_amazon, words.AMAZON_SHEET)
            .otherwise(words.OTHER_PLATFORMS_SHEET)
            .alias("list_scope"),
            when(is_amazon, warehouse_stock_key())
            .otherwise(col("sku"))
            .alias("stock_key"),
        )
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            *totals("stock_value", "revenue", "profit"),
            F.max("paid_at").alias("last_paid_at"),
        )
    )
    return aged_stock.join(
        cast_decimals_to_double(movements), ["list_scope", "stock_key"], "left"
    ).fillna(0)


def developed_sku_launches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the two weeks from each newly developed SKU's first sale, including SKUs with no sales.

    A SKU's lines can list different developers, so the most frequent one across its sales is reported.
    """
    views = OrderViews(spark, source, settings)
    listed_last_month = bool_or(has_value("list_period", words.LAST_MONTH_SHEET))
    cohorts = (
        views.table("developed")
        .filter(
            col("list_period").isin(words.THIS_MONTH_SHEET, words.LAST_MONTH_SHEET)
            & isnotnull("sku")
        )
        .groupBy("sku")
        .agg(
            when(listed_last_month, words.LAST_MONTH_SHEET)
            .otherwise(words.THIS_MONTH_SHEET)
            .alias("cohort")
        )
    )
    all_sales = views.sales().select(
        "sku", "platform", "developer", "paid_at", "quantity", "revenue", "profit"
    )
    sales = materialize(lookup_join(all_sales, cohorts, ["sku"], "semi"))
    sales = sales.filter(
        pay_date().between(settings.prior_month_start, settings.last_day)
    )

    top_developer = F.min(
        when(isnotnull("developer"), struct(negative("lines"), "developer"))
    )
    first_sales = (
        sales.groupBy("sku", "developer")
        .agg(count("*").alias("lines"), F.min("paid_at").alias("paid_at"))
        .groupBy("sku")
        .agg(
            top_developer["developer"].alias("developer"),
            F.min("paid_at").alias("first_sale_at"),
        )
    )
    launches = (
        lookup_join(sales.drop("developer"), first_sales, ["sku"], "inner")
        .filter(col("paid_at") < col("first_sale_at") + hours(2 * HOURS_PER_WEEK))
        .groupBy("sku", "developer", "first_sale_at")
        .agg(
            total("quantity").alias("launch_units"),
            total("revenue").alias("launch_revenue"),
            total("profit").alias("launch_profit"),
            count_distinct("platform").alias("launch_platforms"),
        )
    )
    return cohorts.join(cast_decimals_to_double(launches), "sku", "left").fillna(0)


def unit_cost_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history of each SKU's unit cost, using the latest sale of each day."""
    daily_costs = (
        OrderViews(spark, source, settings)
        .sales()
        .filter("sku IS NOT NULL AND paid_at IS NOT NULL AND unit_cost > 0")
        .groupBy("sku", pay_date().alias("valid_from"))
        .agg(
            F.max(struct("paid_at", "unit_cost"))
            .getField("unit_cost")
            .alias("unit_cost")
        )
    )
    sku_window = Window.partitionBy("sku").orderBy("valid_from")
    return cast_decimals_to_double(
        daily_costs.withColumn("previous_cost", lag("unit_cost").over(sku_window))
        .filter("unit_cost IS DISTINCT FROM previous_cost")
        .withColumn("valid_to", lead("valid_from").over(sku_window))
        .select("sku", "valid_from", "valid_to", "unit_cost", "previous_cost")
    )


def sku_sales_gaps(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    min_selling_days: int = 20,
    min_gap_days: int = 5,
) -> DataFrame:
    """Find likely stock-outs over both months: consecutive days on which a regularly selling SKU had no sales."""
    selling_days = (
        OrderViews(spark, source, settings)
        .sales()
        .select("sku", pay_date().alias("day"))
        .filter(
            isnotnull("sku")
            & col("day").between(settings.prior_month_start, settings.last_day)
        )
        .distinct()
    )
    sku_window = Window.partitionBy("sku")
    next_sale_date = lead("day").over(sku_window.orderBy("day"))
    gap_end = coalesce(date_sub(next_sale_date, 1), lit(settings.last_day))
    return selling_days.select(
        "sku",
        date_add("day", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, "day").alias("gap_days"),
        isnull(next_sale_date).alias("ongoing"),
        count("*").over(sku_window).alias("selling_days"),
    ).filter(
        (col("gap_days") >= min_gap_days) & (col("selling_days") >= min_selling_days)
    )


def listing_sku_families(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group catalogue SKUs into families by shared listings, so that variants can be analysed together.

    Links are transitive: each family is a connected component, identified by its minimum SKU.
    """
    views = OrderViews(spark, source, settings)
    listing_key = ["platform", "item_id"]
    listing_sku_totals = materialize(
        views.net().groupBy(*listing_key, "sku").agg(*totals("revenue", "profit"))
    )
    catalogue_totals = materialize(
        lookup_join(
            listing_sku_totals, catalogue_skus(views.table("products")), ["sku"], "semi"
        )
    )

    # Link each SKU to its listing's minimum SKU, which needs one edge per SKU instead of one per pair.
    listing_skus = catalogue_totals.filter(is_non_empty("item_id"))
    anchors = (
        listing_skus.groupBy(*listing_key)
        .agg(F.min("sku").alias("anchor"), count("*").alias("skus"))
        .filter("skus > 1")
    )
    components = connected_components(
        lookup_join(listing_skus, anchors, listing_key, "inner").select("sku", "anchor")
    )

    members = materialize(
        catalogue_totals.groupBy("sku")
        .agg(*totals("revenue", "profit"))
        .join(components.withColumnRenamed("node", "sku"), "sku", "left")
        .withColumn("component", coalesce("component", "sku"))
    )
    families = members.groupBy("component").agg(
        F.min("sku").alias("family_sku"),
        count("*").alias("family_size"),
        total("revenue").alias("family_revenue"),
        total("profit").alias("family_profit"),
    )
    return cast_decimals_to_double(
        lookup_join(
            members.select("sku", "component"), families, ["component"], "inner"
        ).drop("component")
    )
