"""Attribution audits: order lines that are dropped, unassigned, or counted more than once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    trim,
    when,
)

from tallyline.functions.lines import has_value, is_in, is_current, is_refund
from tallyline.functions.measures import (
    cast_decimals_to_double,
    coalesce_zero,
    total,
    totals,
)
from tallyline.functions.parsing import parse_time
from tallyline.operators.attribution import is_attributable
from tallyline.operators.catalogue import catalogue_skus
from tallyline.operators.cleaning import cast_order_columns
from tallyline.operators.enrichment import zero_refund_revenue
from tallyline.operators.joins import lookup_join
from tallyline.operators.owners import OWNER_KEY, reported_site
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import STORE_KEY
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT, EBAY

_CHANGE_COLUMN_NAMES = {
    "line_count": "line_change",
    "revenue": "revenue_change",
    "profit": "profit_change",
}


def statement_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the raw table's line count, revenue and profit with the statement, one rule at a time.

    The raw rows are aggregated once, and each aggregate is weighted by how often its rows appear at each stage.
    """
    totals_df = _totals_with_join_fanout(OrderViews(spark, source, settings))
    unit_weight = lit(1)
    platform_weight = when(is_in("platform", settings.platforms), unit_weight)
    sku_weight = when(~is_in("sku", settings.excluded_skus), platform_weight)
    site_weight = when(is_attributable(settings.site_owner_columns), sku_weight)
    owner_weight = site_weight * coalesce("account_rows", "listing_rows", unit_weight)
    gross_revenue = col("revenue")
    net_revenue = col("net_revenue")
    stages = {
        "raw": (unit_weight, gross_revenue),
        "platforms": (platform_weight, gross_revenue),
        "skus": (sku_weight, gross_revenue),
        "refunds": (sku_weight, net_revenue),
        "sites": (site_weight, net_revenue),
        "owners": (owner_weight, net_revenue),
        "titles": (owner_weight * coalesce("product_rows", unit_weight), net_revenue),
    }
    metrics_df = totals_df.agg(
        array(*(_stage_metrics(name, *stage) for name, stage in stages.items())).alias(
            "stages"
        )
    )

    curr_stage = col("this")
    prev_stage = get("stages", col("index") - 1)
    report_df = metrics_df.select(
        "stages", posexplode("stages").alias("index", "this")
    ).select(
        (col("index") + 1).alias("stage_number"),
        "this.*",
        *(
            (curr_stage[name] - prev_stage[name]).alias(change_col)
            for name, change_col in _CHANGE_COLUMN_NAMES.items()
        ),
    )
    return cast_decimals_to_double(report_df)


def _totals_with_join_fanout(views: OrderViews) -> DataFrame:
    """Aggregate the current month's raw amounts and add the number of matching owner and catalogue rows."""
    listing_key = ["platform", "site", "sku"]
    accounts_df = views.account_assignments().filter(~has_value("platform", EBAY))
    listings_df = views.site_assignments().withColumn("platform", lit(EBAY))
    lines_df = cast_order_columns(views.raw(CURRENT), views.settings.strict)
    return (
        lookup_join(
            lines_df,
            _count_rows_by_key(accounts_df, STORE_KEY, "account_rows"),
            STORE_KEY,
        )
        .groupBy(*listing_key, "account_rows")
        .agg(
            count("*").alias("line_count"),
            *totals("revenue", "profit"),
            total("revenue", ~is_refund()).alias("net_revenue"),
        )
        .join(
            _count_rows_by_key(listings_df, listing_key, "listing_rows"),
            listing_key,
            "left",
        )
        .join(
            _count_rows_by_key(views.table("products"), ["sku"], "product_rows"),
            "sku",
            "left",
        )
    )


def _count_rows_by_key(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def _stage_metrics(name: str, weight: Column, revenue: Column) -> Column:
    return struct(
        lit(name).alias("stage"),
        total(weight * col("line_count")).alias("line_count"),
        total(weight * revenue).alias("revenue"),
        total(weight * col("profit")).alias("profit"),
    )


def dropped_line_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate lines dropped from all reports by the ``platform``, ``sku`` or eBay ``site`` that excluded them.

    ``misspelled`` flags values that match a reported platform or site apart from case or surrounding spaces,
    meaning the revenue was lost to a typo rather than excluded on purpose. Prior-month lines without a parseable
    timestamp fail every cutoff and are listed under the reason ``paid_at`` with a null value.
    """

    def build_reason(col_name: str, reported_values: Iterable[str] = ()) -> Column:
        misspelled = is_in(lower(trim(col_name)), map(str.lower, reported_values))
        return struct(
            lit(col_name).alias("reason"),
            col(col_name).alias("value"),
            misspelled.alias("misspelled"),
        )

    drop_reason = (
        when(
            ~is_in("platform", settings.platforms),
            build_reason("platform", settings.platforms),
        )
        .when(is_in("sku", settings.excluded_skus), build_reason("sku"))
        .when(
            ~is_attributable(settings.site_owner_columns),
            build_reason("site", settings.site_owner_columns),
        )
        .when(
            ~is_current() & isnull(parse_time("paid_at")),
            build_reason("paid_at").withField("value", lit(None)),
        )
    )
    dropped_df = (
        OrderViews(spark, source, settings)
        .raw()
        .withColumn("cause", drop_reason)
        .dropna(subset="cause")
    )
    return cast_decimals_to_double(
        zero_refund_revenue(cast_order_columns(dropped_df, settings.strict))
        .groupBy("period", "cause.reason", "cause.value", "cause.misspelled")
        .agg(count("*").alias("line_count"), *totals("revenue", "profit"))
    )


def unassigned_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List accounts and eBay SKUs that have no owner, with the reason and the unassigned revenue.

    The reason is ``null_key`` if the account or SKU is null, ``no_row`` if it is missing from the owner
    table, and ``placeholder`` if it has a row there but no salesperson is assigned.
    """
    views = OrderViews(spark, source, settings)
    unassigned_df = views.owner_sums(views.net(CURRENT)).join(
        views.owner_rows(), OWNER_KEY, "anti"
    )

    snapshot_df = views.table("account_owners").filter(
        has_value("owner_month", settings.owner_month)
    )
    accounts_df = (
        snapshot_df.filter(~has_value("platform", EBAY))
        .select("platform", "account")
        .distinct()
    )
    listings_df = catalogue_skus(views.table("products")).select(lit(EBAY), "sku")
    known_keys_df = (
        accounts_df.union(listings_df)
        .toDF("platform", "owner_key")
        .withColumn("listed", lit(True))
    )

    reason = (
        when(isnull("owner_key"), "null_key")
        .when(col("listed"), "placeholder")
        .otherwise("no_row")
    )
    return cast_decimals_to_double(
        unassigned_df.join(known_keys_df, ["platform", "owner_key"], "left").select(
            "platform",
            reported_site(),
            "owner_key",
            reason.alias("reason"),
            "line_count",
            "revenue",
            "profit",
        )
    )


def owner_conflicts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accounts and eBay SKUs with multiple owner rows and measure how much they inflate current-month totals."""
    views = OrderViews(spark, source, settings)
    conflicts_df = (
        views.owner_rows()
        .groupBy(*OWNER_KEY)
        .agg(
            count("*").alias("owner_rows"),
            array_join(sort_array(collect_set("salesperson")), "|").alias(
                "salespeople"
            ),
        )
        .filter("owner_rows > 1")
    )
    extra_row_count = col("owner_rows") - 1
    return cast_decimals_to_double(
        conflicts_df.join(
            views.owner_sums(views.net(CURRENT)), OWNER_KEY, "left"
        ).select(
            "platform",
            reported_site(),
            "owner_key",
            "owner_rows",
            "salespeople",
            coalesce_zero("line_count").alias("line_count"),
            (coalesce_zero("revenue") * extra_row_count).alias("excess_revenue"),
            (coalesce_zero("profit") * extra_row_count).alias("excess_profit"),
        )
    )
