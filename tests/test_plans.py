"""Test the query plan properties that job performance depends on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyline import ParquetFolder
from tallyline.analytics.people import profit_bridge, top_skus_per_salesperson
from tallyline.analytics.stores import store_hierarchy_totals
from tallyline.jobs import discover_jobs
from tallyline.operators import enrichment, joins, reports
from tallyline.operators.site_report import site_report
from tallyline.plans.ledger import AGED_LIST, CLASS_LISTS, OrderViews
from tallyline.plans.report_parts import loss_profit, totals_with_subtotals
from tallyline.plans.reports import build_developer_report, site_sums
from tallyline.plans.statements import loss_lines
from tallyline.settings import DEFAULTS
from tests.comparison import assert_tables_equal, run_reference_query, sorted_rows
from tests.support import (
    LARGE_TABLE_CONF,
    get_physical_plan,
    session_options,
    shuffle_row_counts,
)
from tests.tables import FBA, make_order_line, write_inputs


@pytest.fixture
def ledger(spark, samples):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield OrderViews(spark, samples / "sf0.1", DEFAULTS)


def order_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "_orders.parquet" in line
    ]


def test_scorecard_uses_predicate_pushdown_and_column_pruning(ledger):
    plan = get_physical_plan(
        reports.salesperson_scorecard(ledger.class_sums(AGED_LIST))
    )
    (scan,) = order_scans(plan)
    assert "In(platform" in scan.partition("PushedFilters")[2]
    assert not re.search(
        "order_code|item_id|developer|country", scan.partition("ReadSchema")[2]
    )
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_site_report_scans_each_period_once_and_reads_paid_at_only_for_cutoff(ledger):
    scans = order_scans(get_physical_plan(site_report(site_sums(ledger))))
    assert sorted(("prior_orders" in scan, "paid_at" in scan) for scan in scans) == [
        (False, False),
        (True, True),
    ]


def test_large_sku_joins_share_one_shuffle_of_order_lines(spark, ledger):
    # Only the two tables that do not grow with the catalog fit under this broadcast threshold.
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        plan = get_physical_plan(ledger.statement())
    assert len(re.findall(r"SortMergeJoin \[sku#\d+, _salt_sku", plan)) == 3
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*\b_salt_sku", plan)) == 1
    assert not re.search(r"BroadcastHashJoin \[(sku|stock_key)", plan)
    assert len(order_scans(plan)) == 1
    assert "stock_key" not in plan


def test_single_order_scan_prepares_all_shuffle_joins(spark, ledger, monkeypatch):
    materialized_plans = []
    materialize = enrichment.materialize
    monkeypatch.setattr(
        enrichment,
        "materialize",
        lambda df: materialized_plans.append(get_physical_plan(df)) or materialize(df),
    )
    monkeypatch.setattr(
        joins, "key_sample", lambda *_: pytest.fail("the keys were sampled again")
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        ledger.statement()
    assert sum(len(order_scans(plan)) for plan in materialized_plans) == 1


def test_summaries_and_loss_lines_aggregate_or_filter_before_shuffle(spark, inputs):
    orders = [
        make_order_line(sku=f"K{number}", order_code=number, profit=number - 10)
        for number in range(5000)
    ]
    listed_skus = [f"K{number}" for number in range(20)]
    source = write_inputs(
        inputs,
        current_orders=orders
        + [make_order_line(platform=platform) for platform in ("ebay", "wish")] * 1000,
        aged_stock=[("amazon", FBA + sku) for sku in listed_skus] + [("其他平台", "A")],
        developed=[("本月", sku) for sku in listed_skus],
        new_listings=[("A",)],
        clearance_batches=[("one", "2024-02-01")],
        clearance_items=[("one", sku) for sku in listed_skus],
        products=[("A", "Lamp", "Una", "Uri")],
        account_owners=[("amazon", "shop", "Ann", "202402")],
    )
    views = OrderViews(spark, source, DEFAULTS)
    with session_options(spark, LARGE_TABLE_CONF):
        summaries = [
            views.class_sums(AGED_LIST),
            views.class_sums(CLASS_LISTS),
            build_developer_report(views),
        ]
        for result_df in [
            *summaries,
            *(
                job(spark, source)
                for job in (loss_profit, totals_with_subtotals, loss_lines)
            ),
        ]:
            assert 0 < max(shuffle_row_counts(result_df)) < 30
        for job in (top_skus_per_salesperson, profit_bridge):
            result_df = job(spark, source)
            assert "_salt" not in get_physical_plan(result_df)
            assert max(shuffle_row_counts(result_df)) == len(orders) + 2


def test_top_n_limit_is_applied_before_shuffle(spark, samples):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(top_skus_per_salesperson(spark, samples / "sf0.001")),
    )


def test_orders_are_repartitioned_before_parsing_only_when_configured(spark, ledger):
    assert "Exchange" not in get_physical_plan(ledger.typed())
    assert "Exchange" in get_physical_plan(
        OrderViews(
            spark, ParquetFolder(str(ledger.source), spread_over=8), DEFAULTS
        ).typed()
    )


@pytest.mark.parametrize(
    "name",
    ["daily_run", "salesperson_scorecard", "salesperson_by_class", "developer_report"],
)
def test_repartitioning_orders_does_not_change_results(spark, samples, name):
    source = ParquetFolder(str(samples / "sf0.1"), spread_over=8)
    assert_tables_equal(
        discover_jobs()[name](spark, source), run_reference_query(source.root, name)
    )


def test_summaries_avoid_join_fanout_on_duplicate_owner_rows(spark, inputs):
    source = write_inputs(
        inputs,
        current_orders=[make_order_line(platform="ebay"), make_order_line()] * 500,
        products=[("A", f"title {number}", None, "Una") for number in range(3000)],
        account_owners=[("amazon", "shop", "Uri", "202402")] * 2000,
    )
    views = OrderViews(spark, source, DEFAULTS)
    for attributed_df, row_count in (
        (views.credit_for_summing(views.net()), 500),
        (views.credit_sums(views.net()), 1),
    ):
        totals_df = attributed_df.groupBy("salesperson").agg(
            count("*"), F.sum("line_count"), F.sum("revenue")
        )
        assert sorted_rows(totals_df) == [
            ("una", row_count, 1_500_000, 15_000_000),
            ("uri", row_count, 1_000_000, 10_000_000),
        ]


def test_store_totals_count_distinct_orders_without_expanding_per_rollup_level(
    spark, inputs
):
    stores = [
        ("US", "shop"),
        ("US", None),
        ("UK", "shop"),
        (None, "shop"),
        (None, None),
    ]
    single_store_orders = [make_order_line(order_code=number) for number in range(1000)]
    multi_store_orders = [
        make_order_line(order_code=code, site=site, account=name)
        for site, name in stores
        for code in ("X", "", None)
    ]
    orders = [
        *single_store_orders,
        *multi_store_orders,
        *multi_store_orders,
        make_order_line(order_code="X", platform="wish"),
    ]
    with session_options(spark, LARGE_TABLE_CONF):
        result_df = store_hierarchy_totals(
            spark, write_inputs(inputs, files=3, current_orders=orders)
        )
        shuffle_counts = shuffle_row_counts(result_df)
        counts = {
            tuple(row[:4]): (row.line_count, row.order_count)
            for row in result_df.collect()
        }
    assert counts == {
        (0, None, None, None): (1031, 1002),
        (1, "amazon", None, None): (1030, 1001),
        (1, "wish", None, None): (1, 1),
        (2, "amazon", "US", None): (1012, 1001),
        (2, "amazon", "UK", None): (6, 1),
        (2, "amazon", None, None): (12, 1),
        (2, "wish", "US", None): (1, 1),
        (3, "amazon", "US", "shop"): (1006, 1001),
        (3, "amazon", "US", None): (6, 1),
        (3, "amazon", "UK", "shop"): (6, 1),
        (3, "amazon", None, "shop"): (6, 1),
        (3, "amazon", None, None): (6, 1),
        (3, "wish", "US", "shop"): (1, 1),
    }
    assert max(shuffle_counts) <= len(orders)
