"""Sums and ratios that follow the reports' null-handling conventions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when
from pyspark.sql.types import DecimalType


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def coalesce_zero(col: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(col, lit(0))


def total(col: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally only over rows matching ``where``. Return 0 instead of null if there are no values."""
    return coalesce_zero(F.sum(col if where is None else when(where, _to_column(col))))


def subtotal(col: Column | str, where: Column) -> Column:
    """Sum a column over rows matching ``where``, treating nulls as 0. Return null only if no row matches."""
    return F.sum(when(where, coalesce_zero(col)))


def totals(*col_names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the column's name."""
    return [total(name).alias(name) for name in col_names]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would round to six places."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def growth_rate(current: Column | str, prior: Column | str) -> Column:
    """Return the change relative to the absolute prior value, so that a smaller loss counts as positive growth."""
    return safe_divide(coalesce_zero(current) - _to_column(prior), F.abs(prior))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Jobs do this last, after all aggregation, to keep sums exact."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: expr(f"CAST(`{name}` AS DOUBLE)") for name in decimal_cols}
    )
