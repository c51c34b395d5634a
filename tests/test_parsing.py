"""Test number and timestamp parsing, and the dates derived from the run date."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings, strategies

from tallyline.functions.parsing import (
    parse_amount,
    parse_month,
    parse_quantity,
    parse_time,
)
from tallyline.settings import Settings
from tests.support import create_df

# The malformed values in these cases are synthetic test data.
AMOUNT_CASES = {
    " +12.5 ": Decimal("12.5"),
    "007": Decimal(7),
    "0.00005": Decimal("0.0001"),
    "-0.00005": Decimal("-0.0001"),
    "15.990000000000004": Decimal("15.99"),
    "0." + "3" * 60: Decimal("0.3333"),
    "99999999999999.9999": Decimal("99999999999999.9999"),
    **dict.fromkeys(
        [
            "100000000000000",
            "1e3",
            ".5",
            "5.",
            "12,50",
            "￥9.99",
            "NaN",
            "２",
            "1\n",
            "\t1",
            "",
            None,
        ]
    ),
}
QUANTITY_CASES = {
    " 2.0 ": 2,
    " 7 ": 7,
    "+3": 3,
    "-0": 0,
    "-2147483648": -(2**31),
    "0000000000002147483647": 2**31 - 1,
    **dict.fromkeys(["2147483648", "1.5", "2.00001", "2.", "２", "n/a", "", None]),
}
TIMESTAMP_CASES = {
    " 2024-02-03 09:05:07 ": datetime(2024, 2, 3, 9, 5, 7),
    "2024/2/3 9:05": datetime(2024, 2, 3, 9, 5),
    "2024/02/03 09:05": datetime(2024, 2, 3, 9, 5),
    "2024-02-29": datetime(2024, 2, 29),
    "20240203": datetime(2024, 2, 3),
    **dict.fromkeys(
        [
            "2023-02-29",
            "20241301",
            "2024-02-03 24:00:00",
            "2024-02-03 23:59:60",
            "0000-01-01",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-2-3",
            "2024/2/3",
            "2024-02-03T09:05:00",
            "2024-02-03 09:05:00Z",
            "now",
            "无",
            "",
            None,
        ]
    ),
}
MONTH_CASES = {
    "202402": date(2024, 2, 1),
    **dict.fromkeys(["202313", "202400", "2024-02", " 202402", "20242", None]),
}


def run_parser(spark, parser, texts):
    return dict(
        create_df(spark, "text string", [(text,) for text in texts])
        .select("text", parser("text"))
        .collect()
    )


@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (parse_amount, AMOUNT_CASES),
        (parse_quantity, QUANTITY_CASES),
        (parse_time, TIMESTAMP_CASES),
        (parse_month, MONTH_CASES),
    ],
)
def test_parses_valid_text_and_returns_null_for_invalid_text(spark, parser, cases):
    assert run_parser(spark, parser, cases) == cases


def reference_parse_amount(text):
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(" ")):
        return None
    with localcontext(prec=60):
        amount = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**14 else None


NUMBER_LIKE = strategies.from_regex(
    r" ?[+-]{0,2}[0-9]{0,16}[.,e]?[0-9]{0,9} ?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(strategies.lists(NUMBER_LIKE, min_size=30, max_size=60))
def test_parse_amount_matches_decimal_reference(spark, texts):
    assert run_parser(spark, parse_amount, texts) == {
        text: reference_parse_amount(text) for text in texts
    }


@pytest.mark.parametrize(
    ("run_date", "owner_month", "cutoff", "month_start"),
    [
        (date(2024, 2, 26), "202402", date(2024, 1, 25), date(2024, 2, 1)),
        (date(2024, 3, 1), "202402", date(2024, 1, 31), date(2024, 2, 1)),
        (date(2024, 3, 2), "202402", date(2024, 2, 1), date(2024, 3, 1)),
        (date(2024, 3, 3), "202403", date(2024, 2, 2), date(2024, 3, 1)),
        (date(2024, 3, 31), "202403", date(2024, 2, 28), date(2024, 3, 1)),
        (date(2025, 1, 2), "202412", date(2024, 12, 1), date(2025, 1, 1)),
    ],
)
def test_dates_are_derived_from_run_date(run_date, owner_month, cutoff, month_start):
    run_settings = Settings(run_date)
    assert (
        run_settings.owner_month,
        run_settings.prior_cutoff,
        run_settings.month_start,
    ) == (owner_month, cutoff, month_start)


@pytest.mark.parametrize(
    "mistake", [{"platforms": "amazon"}, {"platforms": ()}, {"clearance_miss": "drop"}]
)
def test_invalid_settings_are_rejected(mistake):
    with pytest.raises((TypeError, ValueError)):
        Settings(date(2024, 2, 26), **mistake)
