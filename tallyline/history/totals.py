"""Daily totals per salesperson, updated incrementally from each delivery without rereading older orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, size, struct

from tallyline.functions.dates import pay_date
from tallyline.functions.measures import cast_decimals_to_double, totals
from tallyline.operators.cleaning import clean_orders
from tallyline.operators.enrichment import zero_refund_revenue
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import MONEY_SUM, ORDER_TABLES
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.incremental import IncrementalTable
from tallyline.sources.inputs import Source
from tallyline.sources.versions import (
    combined_version,
    file_state,
    file_modification_time,
)
from tallyline.vocabulary import CURRENT, PRIOR
from tallyline.workspace import output_folder

KEYS = ("pay_date", "platform", "salesperson")
AMOUNTS = ("line_count", "revenue", "profit")

# Each row also stores every delivery's contribution, so that it can be retracted if the delivery is corrected.
SCHEMA = f"""
    pay_date date, platform string, salesperson string, line_count bigint, revenue {MONEY_SUM}, profit {MONEY_SUM},
    shares array<struct<delivery: string, line_count: bigint, revenue: {MONEY_SUM}, profit: {MONEY_SUM}>>
"""


def daily_totals_merge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge last month's and this month's orders into the stored daily totals, and return the totals.

    Each monthly table is one delivery. If a file-based table has only gained files since the last run, just the new
    files are read and added. If it has changed in any other way, or is not file-based, it is read in full and replaces
    that month's contribution. Lines are attributed to the owners in effect for the run that reads them.
    """
    ledger = OrderViews(spark, source, settings)
    root = f"{output_folder(spark, settings)}/daily_totals"
    for period in (PRIOR, CURRENT):
        _ingest_period(root, period, ledger)
    return cast_decimals_to_double(read_daily_totals(spark, root))


def read_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return the totals at ``root``, each with the number of ``deliveries`` that contributed to it."""
    return (
        IncrementalTable(spark, root, SCHEMA)
        .read()
        .select(*KEYS, *AMOUNTS, size("shares").alias("deliveries"))
    )


def merge_into_daily_totals(
    root: str,
    delivery: str,
    version: str,
    lines: DataFrame,
    ledger: OrderViews,
    extend: bool = False,
) -> None:
    """Attribute net lines to the ledger's owners and merge them into the totals at ``root``.

    Late-arriving lines update the totals for their payment date. Merging the same ``version`` of a delivery again is
    a no-op. A different version replaces the delivery's contribution or, with ``extend``, adds to it.
    """
    merge_fn = partial(_merge_contributions, withdrawn=None if extend else delivery)
    sums = daily_sums(lines, ledger).withColumn("delivery", lit(delivery))
    IncrementalTable(ledger.spark, root, SCHEMA).merge(
        delivery, sums, merge_fn, version
    )


def daily_sums(lines: DataFrame, ledger: OrderViews) -> DataFrame:
    """Sum attributed line count, revenue and profit by day, platform and salesperson, excluding undated net lines."""
    attributed = ledger.credit_sums(
        lines.withColumn("pay_date", pay_date()), ["pay_date"]
    )
    return attributed.groupBy(*KEYS).agg(*totals(*AMOUNTS)).dropna(subset="pay_date")


def _ingest_period(root: str, period: str, ledger: OrderViews) -> None:
    month = ledger.month_of(period)
    table = ORDER_TABLES[period]
    if not ledger.reads_files(table):
        merge_into_daily_totals(
            root, month, ledger.version(table), ledger.net(period), ledger
        )
        return

    def compute_version(df: DataFrame) -> str:
        digest, latest_mtime = file_state(df)
        return f"{combined_version(digest, ledger.settings.selection)}@{latest_mtime}"

    orders = ledger.table(table)
    stored_version = (
        IncrementalTable(ledger.spark, root, SCHEMA).deliveries().get(month, "")
    )
    is_ingested = file_modification_time() <= int(
        stored_version.partition("@")[2] or -1
    )
    is_append_only = (
        bool(stored_version)
        and compute_version(orders.filter(is_ingested)) == stored_version
    )
    lines = zero_refund_revenue(
        clean_orders(
            orders.filter(~is_ingested) if is_append_only else orders, ledger.settings
        )
    )
    merge_into_daily_totals(
        root, month, compute_version(orders), lines, ledger, extend=is_append_only
    )


def _merge_contributions(
    stored: DataFrame, sums: DataFrame, withdrawn: str | None
) -> DataFrame:
    retained = stored.select(*KEYS, inline("shares")).filter(
        ~col("delivery").eqNullSafe(withdrawn)
    )
    merged = (
        retained.unionByName(sums).groupBy(*KEYS, "delivery").agg(*totals(*AMOUNTS))
    )
    return merged.groupBy(*KEYS).agg(
        *totals(*AMOUNTS), collect_list(struct("delivery", *AMOUNTS)).alias("shares")
    )
