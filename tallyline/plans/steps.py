"""Jobs that run each lookup and transformation of the daily pipeline in isolation, for inspecting its output.

These jobs are read-only and use the same operators as the daily run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.lines import has_value
from tallyline.functions.measures import cast_decimals_to_double
from tallyline.operators import (
    attribution,
    catalogue,
    cleaning,
    enrichment,
    rule_lists,
    site_report,
)
from tallyline.plans import outputs
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import ORDER_TABLES
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import AMAZON_SHEET, CURRENT, EBAY, PRIOR, THIS_MONTH_SHEET


def scan_orders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    period: str = CURRENT,
) -> DataFrame:
    """Read one period's raw order rows for the reported platforms."""
    return OrderViews(spark, source, settings).reported_rows(ORDER_TABLES[period])


def account_assignments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the account owners in effect on the run date."""
    return OrderViews(spark, source, settings).account_assignments()


def site_assignments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the owners of each SKU on each eBay site."""
    return OrderViews(spark, source, settings).site_assignments()


def product_titles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the SKU and title of every catalogue row."""
    return OrderViews(spark, source, settings).titles()


def new_listing_skus(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the SKUs marked as new listings at the start of the month."""
    return rule_lists.new_listing_skus(
        OrderViews(spark, source, settings).table("new_listings")
    )


def developed_skus(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    sheet: str = THIS_MONTH_SHEET,
) -> DataFrame:
    """Return the newly developed SKUs from the given monthly sheet."""
    return rule_lists.developed_skus(
        OrderViews(spark, source, settings).table("developed"), sheet
    )


def aged_stock_keys(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    sheet: str = AMAZON_SHEET,
) -> DataFrame:
    """Return the aged-stock keys from the given sheet."""
    return rule_lists.aged_stock_keys(
        OrderViews(spark, source, settings).table("aged_stock"), sheet
    )


def bind_order_columns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both order tables with column names assigned by position."""
    return OrderViews(spark, source, settings).raw()


def select_platforms(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter both periods' raw rows to the reported platforms."""
    return cleaning.select_platforms(
        OrderViews(spark, source, settings).raw(), settings.platforms
    )


def exclude_skus(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter test SKUs out of both periods' raw rows."""
    return cleaning.exclude_skus(
        OrderViews(spark, source, settings).raw(), settings.excluded_skus
    )


def type_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cast the numeric and timestamp columns of all order rows, regardless of platform."""
    return cast_decimals_to_double(
        cleaning.cast_order_columns(
            OrderViews(spark, source, settings).raw(), settings.strict
        )
    )


def prior_period_cutoff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return prior-month typed lines up to the equivalent month-to-date cutoff."""
    return cast_decimals_to_double(
        cleaning.apply_prior_period_cutoff(
            OrderViews(spark, source, settings).typed(PRIOR), settings
        )
    )


def zero_refund_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both periods' lines with refund revenue set to zero."""
    return cast_decimals_to_double(OrderViews(spark, source, settings).net())


def zero_resend_cost(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-month lines with the unit cost of resends set to zero."""
    return cast_decimals_to_double(
        enrichment.zero_resend_cost(OrderViews(spark, source, settings).typed(CURRENT))
    )


def stock_value(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-month lines with their stock value at purchase cost, which is zero for resends."""
    df = enrichment.zero_resend_cost(OrderViews(spark, source, settings).typed(CURRENT))
    return cast_decimals_to_double(enrichment.stock_value(df))


def classify_warehouse(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify current-month lines as domestic or overseas, before any rule list overrides."""
    return cast_decimals_to_double(
        enrichment.classify_warehouse(
            OrderViews(spark, source, settings).typed(CURRENT)
        )
    )


def tag_clearance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify current-month lines, applying only the clearance rule."""
    views = OrderViews(spark, source, settings)
    return _format_output(
        enrichment.tag_clearance(
            _classify_lines(views, "clearance"), views.clearance_miss()
        )
    )


def tag_new_listing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify current-month lines, applying only the new-listing rule."""
    return _format_output(
        enrichment.tag_new_listing(
            _classify_lines(OrderViews(spark, source, settings), "new_listings")
        )
    )


def tag_aged_by_sku(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify current-month lines, applying only the aged-stock rule for non-Amazon platforms."""
    return _format_output(
        enrichment.tag_aged_by_sku(
            _classify_lines(OrderViews(spark, source, settings), "aged_stock")
        )
    )


def tag_aged_by_warehouse(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify current-month lines, applying only the Amazon aged-stock rule."""
    views = OrderViews(spark, source, settings)
    df = enrichment.with_warehouse_rules(views.typed(CURRENT), views.warehouse_keys())
    return _format_output(
        enrichment.tag_aged_by_warehouse(enrichment.classify_warehouse(df))
    )


def flag_developed(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag current-month lines for newly developed products."""
    views = OrderViews(spark, source, settings)
    df = enrichment.with_sku_rules(views.typed(CURRENT), views.sku_rules(["developed"]))
    return _format_output(enrichment.flag_developed(df))


def flag_developed_prior(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag prior-month lines for products on that month's developed list."""
    views = OrderViews(spark, source, settings)
    df = enrichment.with_sku_rules(views.typed(PRIOR), views.sku_rules(["developed"]))
    return _format_output(enrichment.flag_developed_prior(df))


def attribute_by_account(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join current-month non-eBay lines to their account owners."""
    views = OrderViews(spark, source, settings)
    non_ebay_df = views.typed(CURRENT).filter(~has_value("platform", EBAY))
    return cast_decimals_to_double(
        attribution.attribute_by_account(non_ebay_df, views.account_assignments())
    )


def attribute_by_site_sku(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join current-month lines from the reported eBay sites to their owners by site and SKU."""
    views = OrderViews(spark, source, settings)
    is_reported_site = has_value("platform", EBAY) & attribution.is_attributable(
        settings.site_owner_columns
    )
    return cast_decimals_to_double(
        attribution.attribute_by_site_sku(
            views.typed(CURRENT).filter(is_reported_site), views.site_owners()
        )
    )


def normalise_salesperson(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-month lines with salesperson names normalised for reporting."""
    views = OrderViews(spark, source, settings)
    return cast_decimals_to_double(views.credit(views.net(CURRENT)))


def attach_titles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join product titles to current-month lines, repeating a line for each matching catalogue row."""
    views = OrderViews(spark, source, settings)
    titles_df = views.titles()
    return cast_decimals_to_double(
        catalogue.attach_titles(views.typed(CURRENT), titles_df)
    )


def statement_columns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the rows that would be written to the statement table, without refreshing it."""
    return cast_decimals_to_double(
        outputs.statement_columns(OrderViews(spark, source, settings).statement())
    )


def site_buckets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode current-month attributed lines into one row per matching site or UK bucket."""
    return _assign_buckets(
        OrderViews(spark, source, settings), site_report.SITE_SECTIONS
    )


def warehouse_buckets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode current-month attributed lines into one row per matching FBA or warehouse bucket."""
    return _assign_buckets(
        OrderViews(spark, source, settings), site_report.WAREHOUSE_SECTIONS
    )


def _classify_lines(views: OrderViews, list_name: str) -> DataFrame:
    df = enrichment.with_sku_rules(views.typed(CURRENT), views.sku_rules([list_name]))
    return enrichment.classify_warehouse(df)


def _format_output(df: DataFrame) -> DataFrame:
    return cast_decimals_to_double(
        df.drop("aged_in_warehouse", *rule_lists.RULE_COLUMNS)
    )


def _assign_buckets(views: OrderViews, sections: tuple[str, ...]) -> DataFrame:
    return cast_decimals_to_double(
        site_report.with_buckets(views.credit(views.net(CURRENT)), sections).drop(
            "bucket_rank"
        )
    )
