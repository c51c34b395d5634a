"""End-to-end tests of the statement and reports against hand-calculated results for 15 synthetic order lines."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from tallyline.plans import daily, reports, statements
from tallyline.settings import DEFAULTS
from tests.comparison import sorted_rows
from tests.support import csv_records
from tests.tables import FBA, GSW, SH, SHZZ, SZC, UK, WZC, make_order_line, write_inputs

FIELDS = "order_code order_type platform site account warehouse sku developer revenue profit quantity unit_cost paid_at"
LINES = [
    (
        1,
        "sale",
        "amazon",
        "Amazon.co.uk",
        "north",
        FBA,
        "A",
        "dee",
        100,
        30,
        2,
        10,
        "2024-02-05",
    ),
    (
        2,
        "sale",
        "amazon",
        "Amazon.com",
        "north",
        SH,
        "A",
        "dee",
        50,
        -5,
        1,
        10,
        "2024-02-06",
    ),
    (
        3,
        "refund",
        "amazon",
        "Amazon.co.uk",
        "north",
        FBA,
        "B",
        "don",
        40,
        -40,
        1,
        8,
        "2024-02-07",
    ),
    (
        4,
        "resend",
        "amazon",
        "Amazon.com",
        "south",
        FBA,
        "A",
        "dee",
        0,
        -12,
        1,
        10,
        "2024-02-08",
    ),
    (
        5,
        "sale",
        "ebay",
        "UK",
        "bazaar",
        UK,
        "C",
        "don",
        80,
        20,
        1,
        30,
        "2024-02-10 00:00:00",
    ),
    (
        6,
        "sale",
        "ebay",
        "US",
        "bazaar",
        GSW,
        "C",
        "don",
        70,
        10,
        1,
        30,
        "2024-02-09 23:59:59",
    ),
    (7, "sale", "ebay", "AU", "bazaar", SH, "C", "don", 60, 6, 1, 30, "2024-02-11"),
    (8, "sale", "wish", "global", "well", SHZZ, "B", "don", 30, 9, 1, 8, "2024-02-12"),
    (9, "sale", "wish", "global", "well", SZC, "C", "don", 20, 4, 1, 30, "2024-02-12"),
    (10, "sale", "wish", "global", "well", WZC, "D", "dee", 10, -3, 3, 5, "2024-02-13"),
    (
        11,
        "sale",
        "shopee",
        "MY",
        "stall",
        SZC,
        "TEST1",
        "dee",
        999,
        999,
        1,
        1,
        "2024-02-14",
    ),
    (12, "sale", "shopee", "MY", "stall", SZC, "B", "don", 25, 5, 1, 8, "2024-02-14"),
    (
        13,
        "sale",
        "amazon",
        "Amazon.co.uk",
        "north",
        FBA,
        "B",
        "don",
        90,
        25,
        1,
        8,
        "2024-01-24 23:59:59",
    ),
    (
        14,
        "refund",
        "ebay",
        "UK",
        "bazaar",
        UK,
        "C",
        "don",
        80,
        -80,
        1,
        30,
        "2024-01-10",
    ),
    (
        15,
        "sale",
        "amazon",
        "Amazon.com",
        "north",
        SH,
        "B",
        "don",
        55,
        11,
        1,
        8,
        "2024-01-25 00:00:00",
    ),
]
ORDERS = [make_order_line(**dict(zip(FIELDS.split(), values))) for values in LINES]
TABLES = {
    "current_orders": ORDERS[:12],
    "prior_orders": ORDERS[12:],
    "account_owners": [
        ("amazon", "north", "Alice", "202402"),
        ("amazon", "north", "Carol", "202401"),
        ("amazon", "south", "未分配", "202402"),
        ("ebay", "bazaar", "Erin", "202402"),
        ("wish", "well", "ALICE", "202402"),
        ("shopee", "stall", "Carol", "202401"),
    ],
    "products": [
        ("A", "Lamp", "不做", "未指定"),
        ("B", "Mug", "Bob", "Bob"),
        ("C", "Desk", "Bob", "侵权"),
    ],
    "new_listings": [("C",), ("D",)],
    "clearance_batches": [
        ("first", "2024-02-10 00:00:00"),
        ("second", "2024-02-20 00:00:00"),
        ("third", "无"),
    ],
    "clearance_items": [("first", "C"), ("second", "C"), ("third", "B")],
    "developed": [("本月", "A"), ("上月", "B")],
    "aged_stock": [("amazon", FBA + "A"), ("其他平台", "A"), ("其他平台", "D")],
}

REPORT_FILES = {
    "salesperson_scorecard": [
        (
            "salesperson",
            "profit",
            "revenue",
            "aged_stock_value",
            "loss_profit",
            "regular_loss_profit",
        ),
        ("alice", -5, 210, 35, -8, -5),
        ("bob", 20, 80, "", "", ""),
        ("未指定", 3, 95, 0, "", ""),
    ],
    "salesperson_by_class": [
        ("salesperson", "stock_class", "profit", "revenue"),
        ("alice", "中仓", -5, 50),
        ("alice", "新品", 4, 20),
        ("alice", "海外仓", -31, 30),
        ("alice", "特定库龄", 27, 110),
        ("bob", "当月转清仓", 20, 80),
        ("未指定", "中仓", 5, 25),
        ("未指定", "海外仓", 10, 70),
        ("未指定", "特定库龄", -12, 0),
    ],
    "account_report": [
        ("account", "revenue", "profit", "fba_revenue", "fba_profit"),
        ("bazaar", 150, 30, 0, 0),
        ("north", 150, -15, 100, -10),
        ("south", 0, -12, 0, -12),
        ("stall", 25, 5, 0, 0),
        ("well", 60, 10, 0, 0),
    ],
    "developer_current": [("developer", "profit", "revenue"), ("dee", 13, 150)],
    "developer_prior": [("developer", "profit", "revenue"), ("don", 25, 90)],
    "salesperson_prior": [
        ("salesperson", "profit", "revenue"),
        ("alice", 25, 90),
        ("bob", -80, 0),
    ],
    "site_report": [
        (
            "period",
            "section",
            "bucket",
            "row_order",
            "profit",
            "revenue",
            "refund_amount",
        ),
        ("本期", "site", "Amazon.co.uk", 1, -10, 100, -40),
        ("本期", "site", "Amazon.com", 2, -17, 50, 0),
        ("本期", "site", "MY", 3, 5, 25, 0),
        ("本期", "site", "UK", 4, 20, 80, 0),
        ("本期", "site", "US", 5, 10, 70, 0),
        ("本期", "uk", "`UK", 6, 10, 180, -40),
        ("本期", "uk", "`非UK", 7, 8, 205, 0),
        ("本期", "fba", "amazon非FBA", 8, -5, 50, 0),
        ("本期", "fba", "amazonFBA", 9, -22, 100, -40),
        ("本期", "warehouse", "中&温", 10, 1, 90, 0),
        ("本期", "warehouse", "FBA仓", 11, -22, 100, -40),
        ("本期", "warehouse", "UK仓", 12, 20, 80, 0),
        ("本期", "warehouse", "US仓", 13, 10, 70, 0),
        ("本期", "warehouse", "深圳仓", 14, 9, 45, 0),
        ("上期", "site", "Amazon.co.uk", 1, 25, 90, 0),
        ("上期", "site", "UK", 2, -80, 0, -80),
        ("上期", "uk", "`UK", 3, -55, 90, -80),
        ("上期", "fba", "amazonFBA", 4, 25, 90, 0),
        ("上期", "warehouse", "FBA仓", 5, 25, 90, 0),
        ("上期", "warehouse", "UK仓", 6, -80, 0, -80),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.fixture(scope="module")
def written(spark, example, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("written")
    daily.daily_run(spark, example, replace(DEFAULTS, output_dir=str(output_dir)))
    return output_dir


def test_current_statement_matches_expected_rows(spark, example):
    statement_df = statements.current_statement(spark, example)
    actual_df = statement_df.select(
        "order_code", "stock_class", "stock_value", "salesperson", "product_title"
    )
    assert {int(code): rest for code, *rest in sorted_rows(actual_df)} == {
        1: ["特定库龄", 20, "alice", "Lamp"],
        2: ["中仓", 10, "alice", "Lamp"],
        3: ["海外仓", 8, "alice", "Mug"],
        4: ["特定库龄", 0, "未指定", "Lamp"],
        5: ["当月转清仓", 30, "bob", "Desk"],
        6: ["海外仓", 30, "未指定", "Desk"],
        8: ["海外仓", 8, "alice", "Mug"],
        9: ["新品", 30, "alice", "Desk"],
        10: ["特定库龄", 15, "alice", None],
        12: ["中仓", 8, "未指定", "Mug"],
    }


@pytest.mark.parametrize("name", REPORT_FILES)
def test_report_csv_matches_expected_rows_in_order(written, name):
    report_dir = written / "reports" / name
    assert len(list(report_dir.glob("*.csv"))) == 1
    records = [
        tuple(Decimal(cell) if cell[-1:].isdigit() else cell for cell in row)
        for row in csv_records(report_dir)
    ]
    assert records == REPORT_FILES[name]


def test_detail_files_preserve_platform_column_and_raw_owner_name(written):
    date_dir = written / "platform_detail" / "2024-02-26"
    header, *records = csv_records(date_dir / "file_stem=wish20240226")
    assert len(header) == 20
    assert {(record[header.index("platform")], record[-1]) for record in records} == {
        ("wish", "ALICE")
    }
    assert [
        record[-1] for record in csv_records(date_dir / "file_stem=shopee20240226")
    ] == ["salesperson", ""]


def test_clearance_miss_null_leaves_unmatched_lines_unclassified(spark, example):
    by_class_df = reports.salesperson_by_class(
        spark, example, replace(DEFAULTS, clearance_miss="null")
    )
    assert {row.stock_class for row in by_class_df.collect()} == {
        "新品",
        "特定库龄",
        "当月转清仓",
    }


def test_stock_class_is_not_nulled_without_active_clearance_batch(spark, inputs):
    source = write_inputs(inputs, **{**TABLES, "clearance_batches": [("first", "无")]})
    enriched_df = statements.enrich_orders(
        spark, source, replace(DEFAULTS, clearance_miss="null")
    )
    assert {row.stock_class for row in enriched_df.collect()} == {
        "新品",
        "特定库龄",
        "中仓",
        "海外仓",
    }
