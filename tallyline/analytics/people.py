"""Salesperson and developer performance metrics and their drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    isnull,
    negative,
    rank,
    when,
)

from tallyline.functions.dates import explode_date_range, pay_date
from tallyline.functions.lines import has_value, is_current, is_sale
from tallyline.functions.measures import (
    cast_decimals_to_double,
    safe_divide,
    subtotal,
    total,
    totals,
)
from tallyline.operators.attribution import credit_sums
from tallyline.operators.catalogue import min_title_per_sku
from tallyline.operators.owners import OWNER_KEY
from tallyline.operators.reports import compare_periods
from tallyline.operators.running import top_per_group
from tallyline.operators.sampling import sample_per_group
from tallyline.plans.ledger import OrderViews
from tallyline.plans.reports import build_developer_report
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT, EBAY, UNASSIGNED


def split_credit_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate by salesperson, splitting co-owned lines equally so the results reconcile with company totals."""
    views = OrderViews(spark, source, settings)
    owners = (
        views.owner_rows()
        .distinct()
        .withColumn("owners", F.count("*").over(Window.partitionBy(*OWNER_KEY)))
    )
    credited = credit_sums(views.owner_sums(views.net(CURRENT)), owners).fillna(
        1, "owners"
    )
    return credited.groupBy("salesperson").agg(
        F.sum(safe_divide("line_count", "owners")).alias("line_share"),
        F.sum(safe_divide("revenue", "owners")).alias("revenue"),
        F.sum(safe_divide("profit", "owners")).alias("profit"),
    )


def salesperson_period_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each salesperson's month-to-date results with the comparable period last month."""
    views = OrderViews(spark, source, settings)
    return cast_decimals_to_double(
        compare_periods(
            views.credit_sums(views.comparable(), ["period"]), "salesperson"
        )
    )


def developer_period_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each developer's month-to-date new-product results with last month's cohort at the same point."""
    return cast_decimals_to_double(
        compare_periods(
            build_developer_report(OrderViews(spark, source, settings)), "developer"
        )
    )


def salesperson_daily_progress(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each salesperson's daily and month-to-date results against last month, including days with no activity."""
    views = OrderViews(spark, source, settings)
    in_current = is_current()
    # Shift prior-month dates forward to align both periods by day of month.
    offset = settings.month_start - settings.prior_month_start
    aligned = views.comparable().withColumn(
        "pay_date", pay_date() + when(in_current, 0).otherwise(offset.days)
    )
    daily_totals = (
        views.credit_sums(aligned, ["period", "pay_date"])
        .groupBy("salesperson", "pay_date")
        .agg(
            total("revenue", in_current).alias("revenue"),
            total("profit", in_current).alias("profit"),
            total("revenue", ~in_current).alias("prior_revenue"),
        )
    )
    # Explode each daily total over the month's dates (at most 31), which also fills in days with no order lines.
    paid_date = col("pay_date")
    report_date = col("day")
    is_same_day = paid_date == report_date
    is_month_to_date = paid_date.between(settings.month_start, report_date)
    progress = (
        daily_totals.withColumn(
            "day", explode_date_range(settings.month_start, settings.last_day)
        )
        .groupBy("salesperson", "day")
        .agg(
            total("revenue", is_same_day).alias("revenue"),
            total("profit", is_same_day).alias("profit"),
            total("revenue", is_month_to_date).alias("revenue_to_date"),
            total("profit", is_month_to_date).alias("profit_to_date"),
            when(
                report_date < settings.prior_cutoff + offset,
                total("prior_revenue", is_month_to_date),
            ).alias("prior_revenue_to_date"),
        )
    )
    return cast_decimals_to_double(progress.withColumnRenamed("day", "pay_date"))


def salesperson_leaderboard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank salespeople by profit within each platform, with their revenue share and rank change since last month.

    Unassigned lines count towards the platform's revenue but are excluded from the ranking.
    """
    views = OrderViews(spark, source, settings)
    in_current = is_current()
    platform_period_window = Window.partitionBy("platform", "period")
    ranked = (
        views.credit_sums(views.comparable(), ["period"])
        .groupBy("platform", "period", "salesperson")
        .agg(*totals("profit", "revenue"))
        .withColumn(
            "revenue_share",
            safe_divide("revenue", F.sum("revenue").over(platform_period_window)),
        )
        .filter(~has_value("salesperson", UNASSIGNED))
        .withColumn(
            "profit_rank", rank().over(platform_period_window.orderBy(desc("profit")))
        )
    )
    metric_cols = ("profit", "revenue", "revenue_share", "profit_rank")
    leaderboard = ranked.groupBy("platform", "salesperson").agg(
        *(F.max(when(in_current, col(name))).alias(name) for name in metric_cols),
        F.max(when(~in_current, col("profit_rank"))).alias("prior_rank"),
    )
    return cast_decimals_to_double(
        leaderboard.dropna(subset="profit_rank").withColumn(
            "rank_gain", expr("prior_rank - profit_rank")
        )
    )


def top_skus_per_salesperson(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    count: int = 5,
) -> DataFrame:
    """Return each salesperson's top ``count`` SKUs by profit and by loss for this month."""
    views = OrderViews(spark, source, settings)
    sku_totals = (
        views.credit_sums(views.net(CURRENT).dropna(subset="sku"), ["sku"])
        .groupBy("salesperson", "sku")
        .agg(*totals("profit", "revenue"))
        .filter("profit != 0")
        .withColumn("side", when(col("profit") > 0, "best").otherwise("worst"))
    )
    top_skus = top_per_group(
        sku_totals, ["salesperson", "side"], [F.abs("profit").desc(), "sku"], count
    )
    with_titles = top_skus.join(min_title_per_sku(views.titles()), "sku", "left")
    return cast_decimals_to_double(
        with_titles.select(
            "salesperson", "side", "place", "sku", "product_title", "profit", "revenue"
        )
    )


def salesperson_portfolio(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the accounts and eBay listings assigned to each salesperson, and those with no sales this month."""
    views = OrderViews(spark, source, settings)
    assignments = (
        views.owner_rows()
        .distinct()
        .join(views.owner_sums(views.sales(CURRENT)), OWNER_KEY, "left")
    )
    is_listing = has_value("platform", EBAY)
    is_idle = isnull("line_count")
    return assignments.groupBy("salesperson").agg(
        count_if(~is_listing).alias("account_count"),
        count_if(~is_listing & is_idle).alias("idle_accounts"),
        count_if(is_listing).alias("listing_count"),
        count_if(is_listing & is_idle).alias("idle_listings"),
    )


def profit_bridge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each salesperson's month-over-month profit change into five additive effects.

    SKUs sold in both periods contribute a volume effect, at last month's profit per unit, and a margin
    effect. The rest are SKUs gained, SKUs lost, and all other lines: refunds, resends and incomplete sales.
    """
    views = OrderViews(spark, source, settings)
    in_current = is_current()
    is_complete = expr(
        "sku IS NOT NULL AND profit IS NOT NULL AND coalesce(quantity, 0) > 0"
    )
    lines = views.comparable().withColumn("countable", is_sale() & is_complete)
    is_valid_sale = col("countable")
    sku_totals = (
        views.credit_sums(lines, ["period", "sku", "countable"])
        .groupBy("salesperson", "sku")
        .agg(
            total("profit", ~in_current).alias("prior_profit"),
            total("profit", in_current).alias("current_profit"),
            subtotal("quantity", is_valid_sale & ~in_current).alias("old_units"),
            subtotal("quantity", is_valid_sale & in_current).alias("new_units"),
            total("profit", is_valid_sale & ~in_current).alias("old_profit"),
            total("profit", is_valid_sale & in_current).alias("new_profit"),
        )
    )
    bridge = sku_totals.groupBy("salesperson").agg(
        total("prior_profit").alias("prior_profit"),
        total(
            safe_divide(expr("(new_units - old_units) * old_profit"), "old_units")
        ).alias("volume_effect"),
        total(
            safe_divide(
                expr("new_profit * old_units - new_units * old_profit"), "old_units"
            )
        ).alias("margin_effect"),
        total("new_profit", isnull("old_units")).alias("gained_effect"),
        total(negative("old_profit"), isnull("new_units")).alias("lost_effect"),
        total(
            expr("(current_profit - new_profit) - (prior_profit - old_profit)")
        ).alias("other_effect"),
        total("current_profit").alias("current_profit"),
    )
    return cast_decimals_to_double(bridge)


def credit_audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of each salesperson's credited lines for manual review."""
    views = OrderViews(spark, source, settings)
    lines = views.credit_with_copies(views.net(CURRENT))
    audit_lines = lines.select(
        "salesperson",
        "platform",
        "order_code",
        "sku",
        "paid_at",
        "revenue",
        "profit",
        "copies",
    )
    return cast_decimals_to_double(
        sample_per_group(audit_lines, ["salesperson"], size, seed, copies="copies")
    )
