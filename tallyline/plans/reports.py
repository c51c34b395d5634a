"""Standalone daily report jobs. Each reads only the tables it needs and writes its report as CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from tallyline.functions.lines import has_value, is_current
from tallyline.functions.measures import cast_decimals_to_double
from tallyline.operators import reports
from tallyline.operators import site_report as sites
from tallyline.operators.attribution import credit_sums, reaggregate_sums
from tallyline.operators.prefilter import split_candidates
from tallyline.plans.ledger import AGED_LIST, CLASS_LISTS, OrderViews
from tallyline.plans.outputs import OutputWriter
from tallyline.session import run_concurrently
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT, LAST_MONTH_SHEET, PRIOR, THIS_MONTH_SHEET
from tallyline.workspace import materialize

DEVELOPER_FILES = {CURRENT: "developer_current", PRIOR: "developer_prior"}


def salesperson_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report current-month profit, revenue, aged stock sold and losses per salesperson."""
    report_df = reports.salesperson_scorecard(
        OrderViews(spark, source, settings).class_sums(AGED_LIST)
    )
    return cast_decimals_to_double(
        OutputWriter(spark, settings).report("salesperson_scorecard", report_df)
    )


def salesperson_by_class(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each salesperson's profit and revenue by stock class: domestic, overseas, clearance, new or aged."""
    report_df = reports.salesperson_by_class(
        OrderViews(spark, source, settings).class_sums(CLASS_LISTS)
    )
    return cast_decimals_to_double(
        OutputWriter(spark, settings).report("salesperson_by_class", report_df)
    )


def account_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report revenue and profit per store account, with FBA subtotals for both."""
    report_df = build_account_report(OrderViews(spark, source, settings))
    return cast_decimals_to_double(
        OutputWriter(spark, settings).report("account_report", report_df)
    )


def salesperson_prior(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report prior month-to-date profit and revenue per salesperson."""
    views = OrderViews(spark, source, settings)
    report_df = reports.salesperson_totals(views.credit_sums(views.prior_to_date()))
    return cast_decimals_to_double(
        OutputWriter(spark, settings).report("salesperson_prior", report_df)
    )


def developer_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report new-product totals per developer for both periods, using each period's own developed list."""
    writer = OutputWriter(spark, settings)
    report_df = materialize(build_developer_report(OrderViews(spark, source, settings)))

    def write_period(period: str) -> DataFrame:
        df = writer.report(
            DEVELOPER_FILES[period],
            report_df.filter(has_value("period", period)).drop("period"),
        )
        return df.select(lit(period).alias("period"), "*")

    current_df, prior_df = run_concurrently(
        spark, partial(write_period, CURRENT), partial(write_period, PRIOR)
    )
    return cast_decimals_to_double(current_df.union(prior_df))


def site_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report profit, revenue and refunds by site, UK/non-UK, FBA/non-FBA and warehouse group for both periods."""
    report_df = sites.site_report(site_sums(OrderViews(spark, source, settings)))
    return cast_decimals_to_double(
        OutputWriter(spark, settings).report("site_report", report_df)
    )


def build_account_report(views: OrderViews) -> DataFrame:
    """Build the account report DataFrame."""
    return reports.account_report(
        views.credit_sums(views.net(CURRENT), ["account", "warehouse"])
    )


def build_developer_report(views: OrderViews) -> DataFrame:
    """Build the developer report DataFrame for both periods."""
    developed_df = views.table("developed")
    join_keys = ["list_period", "sku"]
    sheet = when(is_current(), THIS_MONTH_SHEET).otherwise(LAST_MONTH_SHEET)
    # Prefilter with a Bloom filter of the developed list, then aggregate the few remaining lines before the semi join.
    candidates_df, _ = split_candidates(
        views.comparable().withColumn("list_period", sheet), developed_df, join_keys
    )
    sums_df = views.owner_sums(candidates_df, ["period", "developer", *join_keys]).join(
        developed_df, join_keys, "semi"
    )
    attributed_df = credit_sums(
        reaggregate_sums(sums_df, ["period", "developer"]), views.owner_rows()
    )
    return reports.totals_with_subtotals(attributed_df, ["period", "developer"])


def site_sums(views: OrderViews) -> DataFrame:
    """Return attributed amounts for both periods, aggregated to the grain the site report needs."""
    return views.credit_sums(
        views.comparable(), ["period", "order_type", *sites.BUCKET_INPUTS]
    )
