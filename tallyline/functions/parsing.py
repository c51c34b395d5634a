"""Parsers for numbers and timestamps in string columns.

Values are validated with a regex before casting, because a cast alone would also accept ``1e3``, ``.5``
or a timestamp with a time zone. Surrounding spaces are ignored; unparseable values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

from tallyline.schemas import MONEY

_AMOUNT_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+(?:\.0+)? *\z"
_DASHED_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_SLASHED_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}\z"
)
_COMPACT_DATE_PATTERN = r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_MONTH_PATTERN = r"^(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])\z"


def parse_amount(name: str) -> Column:
    """Parse an amount below 1e14, rounding half away from zero to four decimal places."""
    text = col(name)
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def parse_quantity(name: str) -> Column:
    """Parse a 32-bit integer: ``2.0`` becomes 2, but ``1.5`` becomes null."""
    return when(
        col(name).rlike(_INTEGER_PATTERN), substring_index(name, ".", 1).try_cast("int")
    )


def parse_time(name: str) -> Column:
    """A zoneless time written ``2024-02-03 09:05:00``, ``2024/2/3 9:05``, ``2024-02-03`` or ``20240203``."""
    text = trim(name)
    normalized = (
        when(text.rlike(_DASHED_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_SLASHED_TIMESTAMP_PATTERN), translate(text, "/", "-"))
        .when(
            text.rlike(_COMPACT_DATE_PATTERN),
            regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
        )
    )
    return normalized.try_cast("timestamp_ntz")


def parse_month(name: str) -> Column:
    """Parse a ``yyyyMM`` string, such as ``202402``, as the first day of that month."""
    normalized = concat_ws("-", substring(name, 1, 4), substring(name, 5, 2))
    return when(col(name).rlike(_MONTH_PATTERN), normalized.try_cast("date"))


def is_blank(name: str) -> Column:
    """Check whether a string column is null, empty or only spaces."""
    return coalesce(trim(name) == "", lit(True))
