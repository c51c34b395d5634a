"""Owner assignments: by store account from monthly snapshots, and by SKU and site on ebay.

Duplicate and co-owner rows are preserved, because each of them is credited in full.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, lower, when

from tallyline.functions.lines import has_value
from tallyline.vocabulary import ACCOUNT_PLACEHOLDERS, EBAY, PRODUCT_PLACEHOLDERS

# Join key from order lines to owners: site and SKU on ebay; elsewhere the account, with an empty site.
OWNER_KEY = ["platform", "owner_site", "owner_key"]


def has_valid_account_owner() -> Column:
    """Check that an owner snapshot row's salesperson is not a placeholder. Null for a null name."""
    return ~col("salesperson").isin(*ACCOUNT_PLACEHOLDERS)


def names_product_owner(column: str) -> Column:
    """Check that a catalogue owner column does not hold a placeholder. Null for a null name."""
    return ~col(column).isin(*PRODUCT_PLACEHOLDERS)


def account_assignments(account_owners: DataFrame, owner_month: str) -> DataFrame:
    """Return ``platform``, ``account`` and ``salesperson`` for one month's rows with a valid owner."""
    valid_df = account_owners.filter(
        has_value("owner_month", owner_month) & has_valid_account_owner()
    )
    return valid_df.select("platform", "account", "salesperson")


def site_owners(
    products: DataFrame, owner_columns: Mapping[str, str], *extra_cols: str
) -> DataFrame:
    """Return each catalogue row's ``sku``, any ``extra_cols``, and a ``site_owners`` map from site to owner or null."""
    entries = []
    for site, owner_col in owner_columns.items():
        entries += [lit(site), when(names_product_owner(owner_col), col(owner_col))]
    return products.select(
        "sku",
        *extra_cols,
        create_map(*entries).cast("map<string,string>").alias("site_owners"),
    )


def site_assignments(
    products: DataFrame, owner_columns: Mapping[str, str]
) -> DataFrame:
    """Return ``site``, ``sku`` and ``salesperson`` for every catalogue row and ebay site that has an owner."""
    owners_df = site_owners(products, owner_columns).select(
        "sku", explode("site_owners").alias("site", "salesperson")
    )
    return owners_df.dropna(subset="salesperson").select("site", "sku", "salesperson")


def owner_rows(owners_by_account: DataFrame, owners_by_site: DataFrame) -> DataFrame:
    """Union account and site assignments under the common ``OWNER_KEY``, with lower-cased salesperson names."""
    salesperson = lower("salesperson")
    accounts_df = owners_by_account.filter(~has_value("platform", EBAY)).select(
        "platform", lit(""), "account", salesperson
    )
    listings_df = owners_by_site.select(lit(EBAY), "site", "sku", salesperson)
    return (
        accounts_df.union(listings_df)
        .toDF(*OWNER_KEY, "salesperson")
        .dropna(subset=OWNER_KEY)
    )


def with_owner_key(lines: DataFrame) -> DataFrame:
    """Add ``owner_site`` and ``owner_key`` to order lines."""
    is_ebay = has_value("platform", EBAY)
    return lines.withColumns(
        {
            "owner_site": when(is_ebay, col("site")).otherwise(""),
            "owner_key": when(is_ebay, col("sku")).otherwise(col("account")),
        }
    )


def reported_site() -> Column:
    """Return the owner key's site for reporting, or null where ownership is not site-based."""
    return when(has_value("platform", EBAY), col("owner_site")).alias("site")
