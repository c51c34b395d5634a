"""Schemas for the nine input tables and the statement built from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

from tallyline.settings import Settings
from tallyline.vocabulary import CURRENT, PRIOR

# Amounts are exact decimals so that sums are deterministic regardless of partitioning.
MONEY = "decimal(18,4)"
MONEY_SUM = "decimal(38,4)"

ORDER_TABLES = {CURRENT: "current_orders", PRIOR: "prior_orders"}

ORDER_COLUMNS = (
    "order_type",
    "platform",
    "site",
    "account",
    "warehouse",
    "order_code",
    "sku",
    "listed_seller",
    "developer",
    "revenue",
    "item_id",
    "profit",
    "quantity",
    "unit_cost",
    "paid_at",
    "country",
)
ENRICHED_COLUMNS = (*ORDER_COLUMNS, "stock_class", "developed_flag", "stock_value")
ATTRIBUTED_COLUMNS = (*ENRICHED_COLUMNS, "salesperson")
STATEMENT_COLUMNS = (*ATTRIBUTED_COLUMNS, "product_title")
PRIOR_STATEMENT_COLUMNS = (*ORDER_COLUMNS, "developed_flag", "salesperson")

# Data types of the non-string columns in typed order lines.
COLUMN_TYPES = {
    "revenue": MONEY,
    "profit": MONEY,
    "quantity": "int",
    "unit_cost": MONEY,
    "paid_at": "timestamp_ntz",
    "stock_value": "decimal(29,4)",
}

# Composite key for a store. Account names are not unique across platforms.
STORE_KEY = ["platform", "account"]

# Composite key for a product within an order. Refunds and resends share the key of the original sale.
ITEM_KEY = ["platform", "order_code", "sku"]

# Rows that match on these columns under null-safe equality are versions of the same order line.
LINE_KEY = [*ITEM_KEY, "order_type", "paid_at"]

# Maps statement columns to the names downstream systems expect. Unlisted columns are not renamed.
OUTPUT_COLUMN_NAMES = {
    "order_type": "orderType",
    "order_code": "orderCode",
    "listed_seller": "seller",
    "revenue": "saleroom",
    "item_id": "itemID",
    "profit": "profits",
    "quantity": "number",
    "unit_cost": "purchasePrice",
    "paid_at": "paytime",
    "stock_class": "sortingdepot",
    "developed_flag": "newon",
    "stock_value": "value",
    "salesperson": "sales",
    "product_title": "productitle",
}


def input_columns(settings: Settings) -> dict[str, tuple[str, ...]]:
    """Return the required columns for each input table. All input columns are strings."""
    return {
        "current_orders": ORDER_COLUMNS,
        "prior_orders": ORDER_COLUMNS,
        "account_owners": ("platform", "account", "salesperson", "owner_month"),
        "products": (
            "sku",
            "product_title",
            *dict.fromkeys(settings.site_owner_columns.values()),
        ),
        "new_listings": ("sku",),
        "clearance_batches": ("batch", "effective_at"),
        "clearance_items": ("batch", "sku"),
        "developed": ("list_period", "sku"),
        "aged_stock": ("list_scope", "stock_key"),
    }


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


def line_schema(columns: Iterable[str]) -> StructType:
    """Build the typed order line schema for the given columns."""
    return StructType.fromDDL(
        ", ".join(f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in columns)
    )
