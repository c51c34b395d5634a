"""Test output files and tables: round trips, reruns and recovery from interrupted runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import example, given, strategies
from hypothesis import settings as hypothesis_settings

from tallyline.audits.orders import order_quarantine
from tallyline.filesystem import exists
from tallyline.plans import daily, reports, statements
from tallyline.sinks.csv_files import write_lines
from tallyline.sinks.tables import refresh_file_table
from tallyline.workspace import materialize, shared_folder, short_lived_scratch
from tests.comparison import assert_tables_equal, run_reference_query, sorted_rows
from tests.support import csv_records, create_df, count_rows_read, stopped_at
from tests.tables import make_order_line, write_inputs

TEXT = strategies.none() | strategies.text(alphabet=',"\\\r\n\t #a灯😀', max_size=6)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.tuples(TEXT, TEXT, TEXT), min_size=40, max_size=80))
@example(
    [
        ("", None, '"'),
        (None, None, None),
        ("a\r\nb", "\r", "x" * 20_000),
        (" ", "\\", '\\"'),
    ]
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    output_dir = tmp_path_factory.mktemp("csv")
    df = create_df(spark, "first string, second string, third string", rows)
    assert_tables_equal(write_lines(df, str(output_dir)), df)
    header, *records = csv_records(output_dir)
    assert header == ["first", "second", "third"]
    assert sorted(records) == sorted([text or "" for text in row] for row in rows)


def test_detail_export_overwrites_only_its_run_date(spark, tmp_path, settings, output):
    two_platforms = write_inputs(
        tmp_path / "two",
        current_orders=[make_order_line(), make_order_line(platform="wish")],
    )
    only_wish = write_inputs(
        tmp_path / "one",
        current_orders=[make_order_line(platform="wish", order_code="new")],
    )
    statements.export_platform_detail(
        spark, two_platforms, replace(settings, run_date=date(2024, 2, 25))
    )
    statements.export_platform_detail(spark, two_platforms, settings)
    rerun_df = statements.export_platform_detail(spark, only_wish, settings)

    assert sorted_rows(rerun_df.select("file_stem", "order_code")) == [
        ("wish20240226", "new")
    ]
    stems = {
        path.name.removeprefix("file_stem=")
        for path in output.glob("platform_detail/*/file_stem=*")
    }
    assert stems == {"amazon20240225", "wish20240225", "wish20240226"}


def test_failed_refresh_preserves_rows_and_empty_refresh_truncates_table(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    refresh_file_table(spark.range(2), output_dir, "neighbour")
    refresh_file_table(spark.range(5), output_dir, "numbers")
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('last row')) AS id"
    )
    with pytest.raises(Exception, match="last row"):
        refresh_file_table(failing_df, output_dir, "numbers")
    assert spark.read.parquet(f"{output_dir}/table=numbers").count() == 5

    assert refresh_file_table(spark.range(3), output_dir, "numbers").count() == 3
    assert refresh_file_table(spark.range(0), output_dir, "numbers").count() == 0
    assert spark.read.parquet(f"{output_dir}/table=neighbour").count() == 2


def test_rerun_completes_interrupted_daily_run(spark, samples, settings, output):
    source = str(samples / "sf0.001")
    with stopped_at("tallyline.plans.outputs.write_report"):
        daily.daily_run(spark, source, settings)
    assert not (output / "receipts").exists()
    totals = daily.daily_run(spark, source, settings).toArrow()
    assert len(csv_records(output / "receipts" / "2024-02-26")) == 1 + totals.num_rows
    assert_tables_equal(totals, run_reference_query(source, "daily_run"))

    profit_by_output = dict(
        zip(totals["output_name"].to_pylist(), totals["profit"].to_pylist())
    )
    detail_profit = sum(
        amount
        for name, amount in profit_by_output.items()
        if name.startswith("detail_")
    )
    assert (
        profit_by_output["salesperson_scorecard"]
        == profit_by_output["salesperson_by_class"]
        == pytest.approx(detail_profit)
    )


def test_daily_reports_share_one_scan_of_attributed_lines(spark, inputs, settings):
    current = [make_order_line()] * 2000
    prior = [make_order_line(paid_at="2024-01-10")] * 2000
    source = write_inputs(inputs, current_orders=current, prior_orders=prior)
    rows_read = count_rows_read(spark, lambda: daily.daily_run(spark, source, settings))
    # All lines are attributed and aggregated. Current-month lines are also written to three outputs and read back from each.
    min_rows_read = 8 * len(current) + 2 * len(prior)
    assert min_rows_read <= rows_read < min_rows_read + 200


def test_daily_run_reports_match_standalone_jobs(
    spark, awkward, tmp_path, settings, output
):
    daily.daily_run(spark, awkward, settings)
    standalone_dir = tmp_path / "apart"
    salesperson_jobs = (
        reports.salesperson_scorecard,
        reports.salesperson_by_class,
        reports.salesperson_prior,
    )
    for job in (
        *salesperson_jobs,
        reports.account_report,
        reports.developer_report,
        reports.site_report,
    ):
        job(spark, awkward, replace(settings, output_dir=str(standalone_dir)))

    def read_reports(output_dir):
        return {
            report.name: csv_records(report)
            for report in (output_dir / "reports").iterdir()
        }

    assert len(read_reports(output)) == 7
    assert read_reports(output) == read_reports(standalone_dir)


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, inputs, settings, output
):
    # The malformed values are synthetic test data.
    source = write_inputs(
        inputs,
        current_orders=[
            make_order_line(),
            make_order_line(revenue=""),
            *[make_order_line(profit="?", paid_at="soon")] * 2,
        ],
    )
    assert (
        sorted_rows(order_quarantine(spark, source, settings).select("bad_columns"))
        == [("profit,paid_at",)] * 2
    )

    stored_df = spark.read.parquet(str(output / "order_validation" / "rows"))
    assert_tables_equal(
        stored_df.drop("bad_columns", "verdict"),
        run_reference_query(source, "raw_lines"),
    )
    counts_df = spark.read.parquet(str(output / "order_validation" / "counts"))
    assert sorted_rows(counts_df) == [("上期", 0, 0, 0), ("本期", 4, 2, 2)]


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    def write_scratch_file():
        return materialize(spark.range(3)).inputFiles()[0]

    existing_file = write_scratch_file()
    with short_lived_scratch(spark):
        scoped_file = write_scratch_file()
    assert [
        exists(spark, file)
        for file in (existing_file, scoped_file, write_scratch_file())
    ] == [True, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(options):
        return SimpleNamespace(
            conf=options,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
