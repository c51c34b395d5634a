"""Filter raw order rows and parse their string columns into typed lines. These steps also support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, raise_error, when

from tallyline.functions.dates import midnight
from tallyline.functions.lines import is_in
from tallyline.functions.parsing import (
    is_blank,
    parse_amount,
    parse_quantity,
    parse_time,
)
from tallyline.settings import Settings

PARSERS = {
    "revenue": parse_amount,
    "profit": parse_amount,
    "quantity": parse_quantity,
    "unit_cost": parse_amount,
    "paid_at": parse_time,
}


def select_platforms(lines: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Keep lines whose platform exactly matches one of ``platforms``."""
    return lines.filter(col("platform").isin(*platforms))


def exclude_skus(lines: DataFrame, skus: Sequence[str]) -> DataFrame:
    """Drop lines for the given test and placeholder SKUs. Lines with a null SKU are kept."""
    return lines.filter(~is_in("sku", skus))


def is_unparseable(name: str) -> Column:
    """Return whether a numeric or timestamp column fails to parse. Blanks count as missing, not unparseable."""
    return ~is_blank(name) & isnull(PARSERS[name](name))


def cast_order_columns(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the amount, quantity and payment time columns.

    Unparseable values become null. In strict mode they raise an error when evaluated.
    """
    parsed_cols = {name: parse(name) for name, parse in PARSERS.items()}
    if strict:
        for name, value in parsed_cols.items():
            parse_error = raise_error(concat(lit(f"unreadable {name}: "), name))
            parsed_cols[name] = when(is_unparseable(name), parse_error).otherwise(value)
    return lines.withColumns(parsed_cols)


def filter_reported_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Keep lines from the configured platforms, dropping excluded SKUs."""
    return exclude_skus(
        select_platforms(lines, settings.platforms), settings.excluded_skus
    )


def clean_orders(raw_orders: DataFrame, settings: Settings) -> DataFrame:
    """Filter raw orders to the reported lines and cast their columns."""
    return cast_order_columns(
        filter_reported_lines(raw_orders, settings), settings.strict
    )


def is_before_cutoff(settings: Settings) -> Column:
    """Return whether a prior-month line was paid before the cutoff for month-to-date comparison."""
    return col("paid_at") < midnight(settings.prior_cutoff)


def apply_prior_period_cutoff(lines: DataFrame, settings: Settings) -> DataFrame:
    """Keep prior-month lines paid before the cutoff, with no lower bound. Lines with null ``paid_at`` are dropped."""
    return lines.filter(is_before_cutoff(settings))
