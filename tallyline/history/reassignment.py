"""Reassign stored, attributed order lines to a new month's account owners without rereading the source orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    lower,
    pmod,
    row_number,
    when,
)

from tallyline.functions.lines import has_value
from tallyline.functions.measures import cast_decimals_to_double, total, totals
from tallyline.operators.attribution import (
    assign_owners,
    attribute_by_account,
    normalise_salesperson,
)
from tallyline.operators.joins import lookup_join
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import STORE_KEY
from tallyline.settings import DEFAULTS, ONE_DAY, Settings
from tallyline.sinks.incremental import IncrementalTable
from tallyline.sources.inputs import Source
from tallyline.sources.versions import combined_version, content_version
from tallyline.vocabulary import CURRENT, EBAY
from tallyline.workspace import materialize, output_folder

# The table is partitioned by account hash modulo this number, and only changed partitions are rewritten.
# eBay lines are never reassigned by account, so they share a single partition.
ACCOUNT_SHARDS = 2**16


def statement_reassignment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store this month's lines under last month's owners, apply this month's owners, and report attribution changes.

    This is the change that occurs on the third day of each month, when the new owner snapshot takes effect.
    If that snapshot is corrected, a rerun reattributes the accounts changed by either version. If the orders,
    the product catalogue or last month's owners have changed, the stored lines are reloaded first.
    """
    ledger = OrderViews(spark, source, settings)
    new_month = settings.owner_month
    old_month = f"{datetime.strptime(new_month, '%Y%m') - ONE_DAY:%Y%m}"
    old_owners = ledger.account_assignments(old_month)
    new_owners = ledger.account_assignments(new_month)

    lines = ledger.net(CURRENT).drop("period")
    attributed = assign_owners(
        lines,
        _add_owner_number(old_owners),
        ledger.site_owners(),
        settings.site_owner_columns,
    )
    attributed = normalise_salesperson(attributed).withColumn("shard", _account_shard())
    root = f"{output_folder(spark, settings)}/credited_lines/{settings.run_date}"
    table = IncrementalTable(spark, root, attributed.schema, partition_by="shard")
    base_version = combined_version(
        ledger.version("current_orders", "products"), content_version(old_owners)
    )
    table.merge(
        f"owners-{old_month}",
        attributed,
        lambda _, incoming: incoming.hint("rebalance", "shard"),
        base_version,
    )

    changed = materialize(
        find_changed_accounts(old_owners, new_owners).withColumn(
            "shard", _account_shard()
        )
    )
    delivery = f"owners-{new_month}"
    version = combined_version(base_version, content_version(new_owners))
    table.merge(
        delivery,
        changed,
        lambda stored, _: reassign_owners(stored, new_owners),
        version,
    )
    affected = lookup_join(
        table.read(partitions_of=delivery),
        changed.select(*STORE_KEY),
        STORE_KEY,
        "semi",
    )
    return cast_decimals_to_double(_compute_attribution_changes(affected, old_owners))


def find_changed_accounts(old_owners: DataFrame, new_owners: DataFrame) -> DataFrame:
    """Return the non-eBay accounts whose owner rows differ, comparing salesperson names case-insensitively."""
    signed = old_owners.withColumn("rows", lit(-1)).union(
        new_owners.withColumn("rows", lit(1))
    )
    deltas = signed.groupBy(*STORE_KEY, lower("salesperson")).agg(
        F.sum("rows").alias("rows")
    )
    return (
        deltas.filter(~has_value("platform", EBAY))
        .filter("rows != 0")
        .select(*STORE_KEY)
        .dropna()
        .distinct()
    )


def reassign_owners(stored: DataFrame, owners: DataFrame) -> DataFrame:
    """Reattribute stored non-eBay lines to ``owners``. This operation is idempotent."""
    lines = stored.filter(_is_first_copy()).drop("salesperson", "owner_number")
    attributed = attribute_by_account(
        lines, _add_owner_number(owners)
    ).withColumnRenamed("account_owner", "salesperson")
    return normalise_salesperson(attributed)


def _add_owner_number(owners: DataFrame) -> DataFrame:
    """Number each account's owner rows. After the join fans out, filtering to owner 1 recovers the original lines."""
    return owners.withColumn(
        "owner_number",
        row_number().over(Window.partitionBy(*STORE_KEY).orderBy("salesperson")),
    )


def _is_first_copy() -> Column:
    return coalesce("owner_number", lit(1)) == 1


def _account_shard() -> Column:
    return when(has_value("platform", EBAY), -1).otherwise(
        pmod(F.hash(*STORE_KEY), ACCOUNT_SHARDS)
    )


def _compute_attribution_changes(
    reassigned: DataFrame, old_owners: DataFrame
) -> DataFrame:
    after = reassigned.groupBy(*STORE_KEY, "salesperson", "owner_number").agg(
        count("*").alias("line_count"), *totals("revenue", "profit")
    )
    before = (
        after.filter(_is_first_copy())
        .drop("salesperson")
        .join(old_owners, STORE_KEY, "left")
    )
    signed = after.withColumn("sign", lit(1)).unionByName(
        normalise_salesperson(before).withColumn("sign", lit(-1))
    )
    changes = signed.groupBy(*STORE_KEY, "salesperson").agg(
        total("line_count", has_value("sign", -1)).alias("lines_before"),
        total("line_count", has_value("sign", 1)).alias("lines_after"),
        total(expr("sign * revenue")).alias("revenue_change"),
        total(expr("sign * profit")).alias("profit_change"),
    )
    return changes.filter("lines_before != lines_after")
