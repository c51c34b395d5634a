"""Test incremental table updates, including changed inputs and recovery from interrupted runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tallyline import Frames, ParquetFolder
from tallyline.functions.measures import cast_decimals_to_double
from tallyline.history import totals
from tallyline.history.backfill import report_backfill
from tallyline.history.closing import month_end_close
from tallyline.history.orders import (
    merge_into_history,
    order_history_upsert,
    read_history,
)
from tallyline.history.reassignment import reassign_owners, statement_reassignment
from tallyline.history.totals import (
    merge_into_daily_totals,
    daily_totals_merge,
    read_daily_totals,
)
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import ORDER_COLUMNS
from tallyline.settings import DEFAULTS
from tallyline.sinks.incremental import (
    IncrementalTable,
    make_sum_combiner,
    read_incremental,
)
from tallyline.vocabulary import CURRENT, PRIOR
from tests.comparison import assert_tables_equal, run_reference_query, sorted_rows
from tests.support import (
    LARGE_TABLE_CONF,
    csv_records,
    data_files,
    create_df,
    count_rows_read,
    session_options,
    stopped_at,
)
from tests.tables import append_input_file, make_order_line, write_inputs

COUNTS_SCHEMA = "name string, amount bigint, part int"
SUM_COMBINER = make_sum_combiner(["name", "part"])

# A merge writes its rows to inactive directories, writes a temporary manifest, then commits that manifest.
FAILURE_POINTS = {
    "before the rows": (
        "tallyline.sinks.incremental.IncrementalTable._write",
        1,
        False,
    ),
    "after the rows": ("tallyline.sinks.incremental.IncrementalTable._write", 1, True),
    "after the draft": ("tallyline.filesystem.write_bytes", 1, True),
    "after the manifest": ("tallyline.filesystem.replace_text", 1, True),
}


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_merge_is_atomic_and_idempotent_at_each_failure_point(spark, tmp_path, moment):
    table = IncrementalTable(spark, str(tmp_path), COUNTS_SCHEMA, partition_by="part")
    table.merge(
        "first",
        create_df(spark, COUNTS_SCHEMA, [("a", 1, 1), ("b", 1, 2)]),
        SUM_COMBINER,
    )
    second_batch_df = create_df(spark, COUNTS_SCHEMA, [("a", 10, 1), ("c", 10, 3)])
    with stopped_at(*FAILURE_POINTS[moment]):
        table.merge("second/一", second_batch_df, SUM_COMBINER)
    assert sorted_rows(table.read()) in (
        [("a", 1, 1), ("b", 1, 2)],
        [("a", 11, 1), ("b", 1, 2), ("c", 10, 3)],
    )

    table.merge("third", create_df(spark, COUNTS_SCHEMA, [("a", 100, 1)]), SUM_COMBINER)
    table.merge("second/一", second_batch_df, SUM_COMBINER)
    table.merge("second/一", second_batch_df, SUM_COMBINER)
    assert sorted_rows(read_incremental(spark, str(tmp_path))) == [
        ("a", 111, 1),
        ("b", 1, 2),
        ("c", 10, 3),
    ]
    assert table.deliveries().keys() == {"first", "second/一", "third"}
    # The only extra file is one stale copy of the rewritten partition.
    assert len(data_files(tmp_path)) == 4


def test_interrupted_initial_load_commits_no_rows(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), COUNTS_SCHEMA, partition_by="part")
    with stopped_at(*FAILURE_POINTS["after the rows"]):
        table.merge(
            "first", create_df(spark, COUNTS_SCHEMA, [("a", 1, 1)]), SUM_COMBINER
        )
    assert table.read().isEmpty()
    table.merge("other", create_df(spark, COUNTS_SCHEMA, [("b", 1, 2)]), SUM_COMBINER)
    assert sorted_rows(table.read()) == [("b", 1, 2)]


def test_emptied_partition_does_not_expose_stale_rows(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), COUNTS_SCHEMA, partition_by="part")
    for version, rows in enumerate(
        [[("a", 1, 1)], [("a", 2, 1)], [("b", 3, 2)], [], [("c", 4, 1)]]
    ):
        table.merge(
            "only",
            create_df(spark, COUNTS_SCHEMA, rows),
            lambda _, incoming_df: incoming_df,
            str(version),
        )
        assert sorted_rows(table.read()) == rows


def test_history_merge_rewrites_only_affected_month_partitions(spark, inputs, output):
    january = {"paid_at": "2024-01-09", "sku": None}
    prior = [
        make_order_line(paid_at="2023-12-30"),
        make_order_line(**january),
        make_order_line(**january),
        make_order_line(paid_at=None),
        make_order_line(order_code=""),
    ]
    current = [
        make_order_line(**january, profit="9"),
        make_order_line(),
        make_order_line(order_code=None),
    ]
    views = OrderViews(
        spark,
        write_inputs(inputs, prior_orders=prior, current_orders=current),
        DEFAULTS,
    )

    def list_unaffected_files():
        return {
            file
            for file in data_files(output)
            if file.parent.name in ("shelf=202312", "shelf=undated")
        }

    merge_into_history(str(output), "202401", "first", views.typed(PRIOR))
    files_before = list_unaffected_files()
    for batch_id, version in (
        ("202402", "first"),
        ("202402", "again"),
        ("202403", "first"),
    ):
        merge_into_history(str(output), batch_id, version, views.typed(CURRENT))
        assert sorted_rows(
            read_history(spark, str(output)).select("pay_month", "profit")
        ) == [
            ("202312", 2),
            ("202401", 9),
            ("202402", 2),
            ("undated", 2),
        ]
    assert len(files_before) == 2
    assert list_unaffected_files() == files_before
    assert (
        spark.read.parquet(str(output / "quarantine" / "delivery=202401")).count() == 1
    )


@pytest.mark.parametrize(
    "options", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def test_initial_load_and_merge_stay_within_scan_limits(spark, inputs, output, options):
    prior, current = (
        [make_order_line(order_code=number) for number in range(start, start + 1000)]
        for start in (0, 995)
    )
    views = OrderViews(
        spark,
        write_inputs(inputs, prior_orders=prior, current_orders=current),
        DEFAULTS,
    )
    with session_options(spark, options):
        load_rows_read = count_rows_read(
            spark,
            lambda: merge_into_history(
                str(output), "202401", "first", views.typed(PRIOR)
            ),
        )
        merge_rows_read = count_rows_read(
            spark,
            lambda: merge_into_history(
                str(output), "202402", "first", views.typed(CURRENT)
            ),
        )
    assert len(prior) <= load_rows_read <= 2 * len(prior)
    assert merge_rows_read < 3 * len(prior) + 4 * len(current) + 100
    assert read_history(spark, str(output)).count() == 1995


def test_single_batch_can_be_corrected_then_followed_by_empty_batch(
    spark, tmp_path, output
):
    runs = [
        ("202401", [make_order_line(paid_at="2023-12-30")]),
        ("202401", [make_order_line(profit="9")] * 2),
        ("202402", []),
    ]
    for run, (batch_id, orders) in enumerate(runs):
        source = ParquetFolder(
            write_inputs(tmp_path / str(run), current_orders=orders), spread_over=2
        )
        merge_into_history(
            str(output),
            batch_id,
            str(run),
            OrderViews(spark, source, DEFAULTS).typed(CURRENT),
        )
    assert (
        sorted_rows(read_history(spark, str(output)).select("pay_month", "profit"))
        == [("202402", 9)] * 2
    )


def test_retracted_correction_restores_previous_line(spark, tmp_path, settings):
    for run, (current, expected) in enumerate(
        [([make_order_line(profit="9")], (9, "replaced")), ([], (2, "kept"))]
    ):
        current_source = write_inputs(
            tmp_path / str(run),
            prior_orders=[make_order_line()],
            current_orders=current,
        )
        history_df = order_history_upsert(
            spark, Frames({"current_orders": current_source}, tmp_path / "0"), settings
        )
        assert sorted_rows(history_df.select("profit", "merge_action")) == [expected]


def test_daily_totals_merge_is_order_independent_and_idempotent(spark, samples, output):
    source = str(samples / "sf0.001")
    views = OrderViews(spark, source, DEFAULTS)
    for period in (CURRENT, PRIOR, CURRENT):
        merge_into_daily_totals(str(output), period, "first", views.net(period), views)
    assert_tables_equal(
        cast_decimals_to_double(read_daily_totals(spark, str(output))),
        run_reference_query(source, "daily_totals_merge"),
    )


def backfilled(spark, source, settings):
    return report_backfill(spark, source, settings, first_date=settings.run_date)


def reassigned(spark, source, settings):
    statement_reassignment(spark, source, settings)
    return read_incremental(
        spark, f"{settings.output_dir}/credited_lines/{settings.run_date}"
    )


@pytest.mark.parametrize(
    "job", [daily_totals_merge, order_history_upsert, backfilled, reassigned]
)
def test_daily_runs_sharing_output_dir_count_each_line_once(
    spark, tmp_path, settings, job
):
    # Each line's profit is a distinct power of two, so a sum identifies exactly which lines it includes.
    def make_sales(*profits):
        return [make_order_line(order_code=profit, profit=profit) for profit in profits]

    def run_and_sum_profit(source, month, day):
        return (
            job(spark, source, replace(settings, run_date=date(2024, month, day)))
            .agg(F.sum("profit"))
            .first()[0]
        )

    incremental_source = write_inputs(
        tmp_path / "growing", current_orders=make_sales(1)
    )
    assert run_and_sum_profit(incremental_source, 2, 26) == 1
    append_input_file(tmp_path / "growing", "current_orders", make_sales(2, 4))
    assert run_and_sum_profit(incremental_source, 2, 27) == 7

    files_before = data_files(tmp_path / "output")
    assert run_and_sum_profit(incremental_source, 2, 27) == 7
    assert data_files(tmp_path / "output") == files_before

    assert (
        run_and_sum_profit(
            write_inputs(tmp_path / "corrected", current_orders=make_sales(1, 2, 8)),
            2,
            27,
        )
        == 11
    )
    march_source = write_inputs(
        tmp_path / "march",
        prior_orders=make_sales(1, 2, 8, 16),
        current_orders=make_sales(32),
    )
    assert run_and_sum_profit(march_source, 3, 20) == (
        32 if job is reassigned else 1 + 2 + 8 + 16 + 32
    )


@pytest.mark.parametrize("spread_over", [None, 2])
def test_daily_totals_read_only_new_files(
    spark, inputs, settings, monkeypatch, spread_over
):
    source = ParquetFolder(
        write_inputs(
            inputs,
            current_orders=[make_order_line()] * 5,
            prior_orders=[make_order_line()] * 3,
        ),
        spread_over,
    )
    daily_totals_merge(spark, source, settings)
    append_input_file(inputs, "current_orders", [make_order_line()] * 2)

    captured_dfs = []
    original_daily_sums = totals.daily_sums
    monkeypatch.setattr(
        totals,
        "daily_sums",
        lambda df, views: captured_dfs.append(df) or original_daily_sums(df, views),
    )
    assert sorted_rows(
        daily_totals_merge(spark, source, settings).select("line_count", "deliveries")
    ) == [(10, 2)]
    assert [df.count() for df in captured_dfs] == [0, 2]


def test_dataframe_source_changes_are_detected_by_content(spark, inputs, settings):
    input_dir = write_inputs(inputs)
    schema = ", ".join(f"{name} string" for name in ORDER_COLUMNS)
    for orders in (
        [make_order_line()],
        [make_order_line()],
        [make_order_line(), make_order_line()],
        [make_order_line()],
    ):
        source = Frames(
            {"current_orders": create_df(spark, schema, orders)}, otherwise=input_dir
        )
        assert daily_totals_merge(spark, source, settings).first().line_count == len(
            orders
        )


def test_reassignment_matches_full_recompute(spark, samples, settings):
    source = str(samples / "sf0.001")
    with stopped_at("tallyline.filesystem.replace_text", 2):
        statement_reassignment(spark, source, settings)
    assert_tables_equal(
        statement_reassignment(spark, source, settings),
        run_reference_query(source, "statement_reassignment"),
    )

    views = OrderViews(spark, source, settings)
    columns = [*ORDER_COLUMNS, "salesperson"]
    stored_df = reassigned(spark, source, settings)
    recomputed_df = views.credit(views.net(CURRENT)).select(columns)
    assert_tables_equal(stored_df.select(columns), recomputed_df)
    reapplied_df = reassign_owners(
        stored_df.filter("platform != 'ebay'"), views.account_assignments()
    )
    assert_tables_equal(
        reapplied_df.select(columns), recomputed_df.filter("platform != 'ebay'")
    )


def test_owner_corrections_apply_without_rewriting_unchanged_accounts(
    spark, tmp_path, settings, output
):
    accounts = [f"shop{number}" for number in range(10)]
    orders_source = write_inputs(
        tmp_path / "orders",
        current_orders=[make_order_line(account=account) for account in accounts],
    )
    january_owners = [("amazon", account, "Jan", "202401") for account in accounts]

    for run, changes in enumerate([{"shop0": "Wrong"}, {"shop1": "Right"}]):
        february_owners = [
            ("amazon", account, changes.get(account, "Jan"), "202402")
            for account in accounts
        ]
        owners_source = write_inputs(
            tmp_path / str(run), account_owners=january_owners + february_owners
        )
        source = Frames({"account_owners": owners_source}, otherwise=orders_source)
        stored_df = reassigned(spark, source, settings)
        assert sorted_rows(stored_df.select("account", "salesperson")) == [
            (row[1], row[2].lower()) for row in february_owners
        ]

    assert sorted_rows(
        statement_reassignment(spark, source, settings).select(
            "salesperson", "profit_change"
        )
    ) == [
        ("jan", -2),
        ("right", 2),
    ]
    initial_load_suffix = min(
        data_files(output), key=lambda file: file.stat().st_mtime
    ).name.partition("-")[2][6:]
    initial_load_df = stored_df.filter(input_file_name().endswith(initial_load_suffix))
    assert sorted_rows(initial_load_df.select("account")) == [
        (account,) for account in accounts[2:]
    ]


def test_interrupted_backfill_resumes_with_pending_dates(
    spark, samples, settings, output
):
    source = str(samples / "sf0.001")
    with stopped_at("tallyline.history.backfill.write_report_per", 2):
        report_backfill(spark, source, settings)
    completed_files = data_files(output)
    assert {file.parent.name for file in completed_files} == {
        "run_date=2024-02-01",
        "run_date=2024-02-02",
    }

    assert_tables_equal(
        report_backfill(spark, source, settings),
        run_reference_query(source, "report_backfill"),
    )
    assert completed_files < data_files(output)
    assert len(data_files(output)) == 26


def test_later_backfill_overwrites_only_requested_dates_even_when_empty(
    spark, tmp_path, settings, output
):
    first_date = date(2024, 2, 11)
    second_date = date(2024, 2, 12)
    single_sale_source = write_inputs(
        tmp_path / "one", current_orders=[make_order_line()]
    )
    report_backfill(
        spark,
        single_sale_source,
        settings,
        first_date=first_date,
        last_date=second_date,
    )
    next_day_settings = replace(settings, run_date=date(2024, 2, 27))
    report_backfill(
        spark,
        write_inputs(tmp_path / "none"),
        next_day_settings,
        first_date=second_date,
        last_date=second_date,
    )

    reports_dir = output / "backfill" / "reports"
    assert csv_records(reports_dir / f"run_date={first_date}")[1:] == [
        ["本期", "未指定", "2.0000", "10.0000"]
    ]
    assert csv_records(reports_dir / f"run_date={second_date}") == [
        ["period", "salesperson", "profit", "revenue"]
    ]


def test_month_end_close_reports_late_and_corrected_lines_and_overwrites_only_its_month(
    spark, tmp_path, settings, output
):
    def make_sale(order_code, profit, **overrides):
        return make_order_line(
            **{
                "order_code": order_code,
                "profit": profit,
                "paid_at": "2024-01-15",
                **overrides,
            }
        )

    booked = [
        make_sale("same", 1),
        make_sale("twice", 2),
        make_sale("twice", 2),
        make_sale("moved", 8),
        make_sale("", 16),
    ]
    incoming = [
        make_sale("same", 1),
        make_sale("twice", 3),
        make_sale("moved", 8, account="other"),
        make_sale("", 16),
        make_sale("late", 32),
    ]
    out_of_period = [
        make_sale("old", 64, paid_at="2023-12-31 23:59:59"),
        make_sale("undated", 128, paid_at=None),
        make_order_line(),
    ]
    owners = [("amazon", "shop", "Jan", "202401"), ("amazon", "shop", "Feb", "202402")]
    orders = {"prior_orders": booked + out_of_period, "current_orders": incoming}
    source = write_inputs(tmp_path / "in", **orders, account_owners=owners)

    assert sorted_rows(month_end_close(spark, source, settings)) == [
        ("jan", 50, 20, -20, 50, 29, 48, -9, 68),
        ("未指定", 0, 0, 10, 10, 0, 0, 8, 8),
    ]
    month_end_close(spark, source, settings, month="202312")
    assert month_end_close(spark, write_inputs(tmp_path / "none"), settings).isEmpty()
    assert sorted_rows(
        spark.read.parquet(str(output / "closed_months")).select(
            "table", "final_profit"
        )
    ) == [(202312, 64)]


def test_correction_can_move_line_into_or_out_of_reported_site(spark, inputs):
    def make_sale(order_code, site, profit):
        return make_order_line(
            platform="ebay",
            order_code=order_code,
            site=site,
            profit=profit,
            paid_at="2024-01-15",
        )

    booked = [make_sale("off", "UK", 1), make_sale("onto", "uk", 2)]
    incoming = [make_sale("off", "uk", 4), make_sale("onto", "UK", 8)]
    close_df = month_end_close(
        spark, write_inputs(inputs, prior_orders=booked, current_orders=incoming)
    )
    assert sorted_rows(
        close_df.select(
            "booked_profit", "late_profit", "profit_correction", "final_profit"
        )
    ) == [(1, 0, 7, 8)]
