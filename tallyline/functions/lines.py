"""Expressions that classify order lines and identify their orders. The predicates never return null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    count_if,
    equal_null,
    expr,
    length,
    lit,
    when,
)

from tallyline.vocabulary import AGED, CURRENT, FBA_MARKER, REFUND, RESEND


def has_value(col_name: str, value: object) -> Column:
    """Check whether a column equals ``value``, using null-safe equality."""
    return equal_null(col_name, lit(value))


def is_in(col: Column | str, values: Iterable[str]) -> Column:
    """Check whether a column's value is in ``values``, returning false for nulls."""
    col_expr = F.col(col) if isinstance(col, str) else col
    return coalesce(col_expr.isin(list(values)), lit(False))


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return coalesce(col_name, lit("")) != ""


def is_current() -> Column:
    """Check whether the line comes from the current month's table."""
    return has_value("period", CURRENT)


def is_refund() -> Column:
    """Check whether the line is a refund."""
    return has_value("order_type", REFUND)


def is_resend() -> Column:
    """Check whether the line is a resend (a replacement shipment)."""
    return has_value("order_type", RESEND)


def is_sale() -> Column:
    """Check whether the line is neither a refund nor a resend. Null and misspelled order types count as sales."""
    return ~(is_refund() | is_resend())


def is_loss() -> Column:
    """Check whether the line is a sale with negative profit."""
    return is_sale() & expr("coalesce(profit < 0, false)")


def is_aged() -> Column:
    """Check whether the line is classified as aged stock."""
    return has_value("stock_class", AGED)


def is_fba() -> Column:
    """Check whether the line shipped from a Fulfillment by Amazon (FBA) warehouse."""
    return coalesce(contains("warehouse", lit(FBA_MARKER)), lit(False))


def line_type_counts() -> list[Column]:
    """Return the count aggregates ``sale_lines``, ``refund_lines`` and ``resend_lines``."""
    conditions = {"sale": is_sale(), "refund": is_refund(), "resend": is_resend()}
    return [
        count_if(condition).alias(f"{line_type}_lines")
        for line_type, condition in conditions.items()
    ]


def global_order_key() -> Column:
    """Return an order key that is unique across platforms, or null if the line has no order code."""
    return when(
        is_non_empty("order_code"),
        concat_ws(":", "order_code", "platform", length("platform")),
    )
