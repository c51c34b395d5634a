"""Date and time arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``datetime`` literals depend on the session time zone and shift
timestamps around daylight saving time transitions. These expressions do not.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    expr,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    sequence,
    to_date,
    year,
)


def midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day``."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def hours(count: int) -> Column:
    """Return an interval of ``count`` wall-clock hours."""
    return expr(f"INTERVAL {count:d} HOURS")


def pay_date() -> Column:
    """Return the line's payment date."""
    return to_date("paid_at")


def pay_hour() -> Column:
    """Return the line's payment timestamp truncated to the hour."""
    return pay_date().cast("timestamp_ntz") + make_dt_interval(hours=hour("paid_at"))


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyyMM``."""
    return lpad((year(date_col) * 100 + month(date_col)).cast("string"), 6, "0")


def explode_date_range(start: Column | date, end: Column | date) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return explode(sequence(lit(start), lit(end)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")
