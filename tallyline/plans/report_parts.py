"""Individual measures and sections of the daily reports, computed for dashboards without writing files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyline.functions.measures import cast_decimals_to_double
from tallyline.operators import reports, site_report
from tallyline.operators.enrichment import adjust_amounts
from tallyline.plans.ledger import AGED_LIST, CLASS_LISTS, OrderViews
from tallyline.plans.reports import (
    build_account_report,
    build_developer_report,
    site_sums,
)
from tallyline.schemas import ATTRIBUTED_COLUMNS
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks import csv_files
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT


def totals_with_subtotals(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    by: str = "platform",
) -> DataFrame:
    """Aggregate current-month profit and revenue by one column, with refund and loss subtotals.

    ``by`` must be a column of the attributed lines. A ``revenue`` or ``profit`` key is returned as ``line_<by>``.
    """
    if by not in ATTRIBUTED_COLUMNS:
        raise ValueError(f"by must be one of {', '.join(ATTRIBUTED_COLUMNS)}")
    views = OrderViews(spark, source, settings)
    key_alias = f"line_{by}"
    if by == "stock_class":
        sums_df = views.class_sums(CLASS_LISTS)
    else:
        df = (
            views.enriched(["developed"])
            if by == "developed_flag"
            else adjust_amounts(views.typed(CURRENT))
        )
        # Group by a copy of the column, because the amounts themselves are summed and scaled by owner row count.
        group_exprs = {"below_zero": col("profit") < 0} | (
            {key_alias: col(by)} if by in df.columns else {}
        )
        sums_df = views.credit_sums(
            df.withColumns(group_exprs), ["order_type", *group_exprs]
        )
    group_by = [key_alias if key_alias in sums_df.columns else by]
    report_df = reports.totals_with_subtotals(
        sums_df, group_by, site_report.refund_amount(), reports.loss_profit()
    )
    return cast_decimals_to_double(
        report_df
        if by in report_df.columns
        else report_df.withColumnRenamed(key_alias, by)
    )


def salesperson_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-month profit and revenue per salesperson."""
    views = OrderViews(spark, source, settings)
    return cast_decimals_to_double(
        reports.salesperson_totals(views.credit_sums(views.net(CURRENT)))
    )


def aged_stock_value(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the purchase value of aged stock sold in the current month, per salesperson."""
    return _aggregate_by_salesperson(
        OrderViews(spark, source, settings).class_sums(AGED_LIST),
        reports.aged_stock_value(),
    )


def loss_profit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-month losses on negative-profit sales per salesperson."""
    views = OrderViews(spark, source, settings)
    df = views.typed(CURRENT).withColumn("below_zero", col("profit") < 0)
    return _aggregate_by_salesperson(
        views.credit_sums(df, ["order_type", "below_zero"]), reports.loss_profit()
    )


def regular_loss_profit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-month losses on negative-profit sales per salesperson, excluding aged stock."""
    return _aggregate_by_salesperson(
        OrderViews(spark, source, settings).class_sums(AGED_LIST),
        reports.regular_loss_profit(),
    )


def developer_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return new-product profit and revenue per developer for both periods."""
    return cast_decimals_to_double(
        build_developer_report(OrderViews(spark, source, settings))
    )


def account_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-month revenue and profit per store account."""
    return cast_decimals_to_double(
        build_account_report(OrderViews(spark, source, settings)).select(
            "account", "revenue", "profit"
        )
    )


def account_fba(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-month revenue and profit from FBA shipments per store account."""
    return cast_decimals_to_double(
        build_account_report(OrderViews(spark, source, settings)).select(
            "account", "fba_revenue", "fba_profit"
        )
    )


def refund_amount(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the refund amount per period and site report bucket."""
    return _section_totals(
        OrderViews(spark, source, settings), *site_report.ALL_SECTIONS
    ).drop("profit", "revenue")


def site_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return totals per site for both periods."""
    return _section_totals(OrderViews(spark, source, settings), "site")


def uk_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return UK and non-UK site totals for both periods."""
    return _section_totals(OrderViews(spark, source, settings), "uk")


def amazon_fba_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return Amazon FBA and non-FBA totals for both periods."""
    return _section_totals(OrderViews(spark, source, settings), "fba")


def warehouse_group_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return totals per warehouse group for both periods."""
    return _section_totals(OrderViews(spark, source, settings), "warehouse")


def site_section(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the site report sections grouped by sales site."""
    return _section_totals(
        OrderViews(spark, source, settings), *site_report.SITE_SECTIONS
    )


def warehouse_section(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the site report sections grouped by shipping warehouse."""
    return _section_totals(
        OrderViews(spark, source, settings), *site_report.WAREHOUSE_SECTIONS
    )


def site_report_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all site report totals for both periods."""
    return _section_totals(
        OrderViews(spark, source, settings), *site_report.ALL_SECTIONS
    )


def order_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the site report in its published sort order."""
    report_df = site_report.site_report(site_sums(OrderViews(spark, source, settings)))
    return cast_decimals_to_double(
        csv_files.sort_report(report_df, site_report.row_order())
    )


def _aggregate_by_salesperson(df: DataFrame, measure: Column) -> DataFrame:
    return cast_decimals_to_double(df.groupBy("salesperson").agg(measure))


def _section_totals(views: OrderViews, *sections: str) -> DataFrame:
    return cast_decimals_to_double(
        site_report.bucket_totals(site_sums(views), ["period"], sections=sections).drop(
            "bucket_rank"
        )
    )
