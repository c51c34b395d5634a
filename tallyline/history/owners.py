"""Store account ownership history, and point-in-time attribution of revenue and profit to owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    collect_set,
    count,
    explode_outer,
    expr,
    lead,
    lower,
    trunc,
    when,
)

from tallyline.functions.dates import pay_date
from tallyline.functions.lines import has_value
from tallyline.functions.measures import cast_decimals_to_double, totals
from tallyline.functions.parsing import parse_month
from tallyline.operators.joins import lookup_join
from tallyline.operators.owners import has_valid_account_owner
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import STORE_KEY
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.tables import replace_table
from tallyline.sources.inputs import Source
from tallyline.vocabulary import EBAY, UNASSIGNED
from tallyline.workspace import output_folder


def account_owner_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collapse the monthly owner snapshots into contiguous tenures per account and salesperson, and store them."""
    owners = _snapshots(OrderViews(spark, source, settings)).dropna(
        subset="salesperson"
    )
    # Gaps and islands: the month minus the row number is constant within a run of consecutive months.
    row_number = F.row_number().over(
        Window.partitionBy(*STORE_KEY, "salesperson").orderBy("month")
    )
    tenures = (
        owners.withColumn("tenure", add_months("month", -row_number))
        .groupBy(*STORE_KEY, "salesperson", "tenure")
        .agg(
            F.min("owner_month").alias("from_month"),
            F.max("owner_month").alias("to_month"),
            count("*").cast("int").alias("month_count"),
            bool_or(has_value("owner_month", settings.owner_month)).alias("is_current"),
        )
    )
    return replace_table(
        tenures.drop("tenure"),
        f"{output_folder(spark, settings)}/account_owner_history",
    )


def owner_at_payment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate non-eBay order lines by the account owner at payment time, rather than by the current owner.

    Uses the account's latest snapshot as of the payment month, even if that snapshot has no owner.
    """
    ledger = OrderViews(spark, source, settings)
    monthly = (
        ledger.net()
        .filter(~has_value("platform", EBAY))
        .groupBy("period", *STORE_KEY, trunc(pay_date(), "month").alias("pay_month"))
        .agg(count("*").alias("line_count"), *totals("revenue", "profit"))
    )
    intervals = (
        _snapshots(ledger)
        .groupBy(*STORE_KEY, "month")
        .agg(collect_set("salesperson").alias("owners"))
        .withColumn(
            "next_month",
            lead("month").over(Window.partitionBy(*STORE_KEY).orderBy("month")),
        )
    )
    as_of = expr(
        "month <= pay_month AND (next_month IS NULL OR pay_month < next_month)"
    )
    attributed = lookup_join(monthly, intervals, STORE_KEY, where=as_of).withColumn(
        "salesperson", explode_outer("owners")
    )
    by_salesperson = attributed.fillna(UNASSIGNED, "salesperson").groupBy(
        "period", "salesperson"
    )
    return cast_decimals_to_double(
        by_salesperson.agg(*totals("line_count", "revenue", "profit"))
    )


def _snapshots(ledger: OrderViews) -> DataFrame:
    """Return distinct owner rows with a valid month, with ``salesperson`` lower-cased, or null for a placeholder."""
    salesperson = when(has_valid_account_owner(), lower("salesperson"))
    owners = ledger.table("account_owners").withColumns(
        {"salesperson": salesperson, "month": parse_month("owner_month")}
    )
    return owners.dropna(subset=[*STORE_KEY, "month"]).distinct()
