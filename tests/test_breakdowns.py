"""Test grouped totals and the correction and dropped-line audits against hand-calculated values."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

import pytest

from tallyline.audits.credit import dropped_line_audit, statement_reconciliation
from tallyline.audits.orders import redelivered_lines
from tallyline.plans.report_parts import order_report, totals_with_subtotals
from tallyline.plans.steps import tag_clearance
from tallyline.schemas import ATTRIBUTED_COLUMNS
from tallyline.settings import DEFAULTS
from tests.comparison import sorted_rows
from tests.tables import DEFAULT_SALE, SZC, make_order_line, write_inputs


def test_totals_preserve_group_key_with_duplicate_owner_rows(spark, inputs):
    owners = [("amazon", "shop", "Ann", "202402")] * 3
    source = write_inputs(
        inputs, current_orders=[make_order_line(profit="-2")] * 2, account_owners=owners
    )
    typed_values = {
        "revenue": 10,
        "profit": -2,
        "quantity": 1,
        "unit_cost": 4,
        "paid_at": datetime(2024, 2, 10, 12),
    }
    derived_values = {
        "stock_class": "海外仓",
        "developed_flag": "非开发新品",
        "stock_value": 4,
        "salesperson": "ann",
    }

    with ThreadPoolExecutor(4) as pool:
        reports = pool.map(
            lambda group_col: totals_with_subtotals(
                spark, source, by=group_col
            ).toArrow(),
            ATTRIBUTED_COLUMNS,
        )
    for group_col, report in zip(ATTRIBUTED_COLUMNS, reports):
        assert sorted_rows(report) == [
            ((DEFAULT_SALE | typed_values | derived_values)[group_col], -12, 60, 0, -12)
        ]
        assert report.column_names[0] == (
            f"line_{group_col}" if group_col in ("revenue", "profit") else group_col
        )
    with pytest.raises(ValueError, match="by must be one of"):
        totals_with_subtotals(spark, source, by="colour")


def test_duplicates_are_not_reported_as_corrections(spark, inputs):
    prior = [make_order_line(order_code="same")] * 2 + [
        make_order_line(order_code="raised")
    ]
    current = [make_order_line(order_code="same")] + [
        make_order_line(order_code="raised", profit="5")
    ] * 2
    redelivered_df = redelivered_lines(
        spark, write_inputs(inputs, prior_orders=prior, current_orders=current)
    )
    assert sorted_rows(
        redelivered_df.select("order_code", "profit_change", "repeat_effect")
    ) == [("raised", 3, 5), ("same", 0, -2)]


def test_undated_lines_are_dropped_only_from_prior_period(spark, inputs):
    undated = [make_order_line(paid_at=None), make_order_line(paid_at="soon")]
    audit_df = dropped_line_audit(
        spark,
        write_inputs(
            inputs, prior_orders=[*undated, make_order_line()], current_orders=undated
        ),
    )
    assert sorted_rows(audit_df) == [("上期", "paid_at", None, False, 2, 20, 4)]


@pytest.mark.parametrize("audit", [dropped_line_audit, statement_reconciliation])
def test_audits_raise_on_unparseable_amount_in_strict_mode(spark, inputs, audit):
    # The unparseable value is synthetic test data.
    source = write_inputs(
        inputs, current_orders=[make_order_line(sku="TEST1", profit="n/a")]
    )
    with pytest.raises(Exception, match="unreadable profit"):
        audit(spark, source, replace(DEFAULTS, strict=True)).collect()


def test_tag_clearance_respects_clearance_miss_setting(spark, inputs):
    clearance_tables = {
        "clearance_batches": [("one", "2024-02-01")],
        "clearance_items": [("one", "A")],
    }
    source = write_inputs(
        inputs,
        current_orders=[make_order_line(), make_order_line(sku="B")],
        **clearance_tables,
    )
    tagged_df = tag_clearance(spark, source, replace(DEFAULTS, clearance_miss="null"))
    assert sorted_rows(tagged_df.select("sku", "stock_class")) == [
        ("A", "当月转清仓"),
        ("B", None),
    ]


def test_site_report_is_sorted_in_published_order(spark, inputs):
    orders = {
        "current_orders": [
            make_order_line(),
            make_order_line(site="UK", warehouse=SZC),
        ],
        "prior_orders": [make_order_line(paid_at="2024-01-02")],
    }
    rows = order_report(spark, write_inputs(inputs, **orders)).collect()
    assert [(row.period, row.bucket) for row in rows] == [
        *(
            ("本期", bucket)
            for bucket in [
                "UK",
                "US",
                "`UK",
                "`非UK",
                "amazon非FBA",
                "amazonFBA",
                "FBA仓",
                "深圳仓",
            ]
        ),
        *(("上期", bucket) for bucket in ["US", "`非UK", "amazonFBA", "FBA仓"]),
    ]
