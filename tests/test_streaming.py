"""Test streaming jobs with multiple micro-batches, out-of-order data and restarts."""

from __future__ import annotations

import csv
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

import pytest

from tallyline import Frames, ParquetFolder
from tallyline.plans.reports import site_report
from tallyline.schemas import ORDER_COLUMNS, ORDER_TABLES, text_schema
from tallyline.sinks.csv_files import write_lines
from tallyline.streaming import lines, totals, watches
from tallyline.streaming.feed import StreamConfig
from tallyline.streaming.file_ingest import ingest_order_files
from tests.comparison import assert_tables_equal, run_reference_query, sorted_rows
from tests.support import count_shuffle_rows_read, session_options
from tests.tables import (
    make_edge_case_tables,
    append_input_file,
    make_order_line,
    write_inputs,
)

ONE_FILE_PER_BATCH = StreamConfig(files_per_delivery=1)

# Each stream fails in its second micro-batch, after writing to the sink but before committing the batch.
FAILURE_POINTS = {
    lines.stream_statement: ("tallyline.streaming.lines.append_delivery", 2),
    lines.stream_distinct_lines: ("tallyline.streaming.lines.append_delivery", 2),
    totals.stream_scorecard: ("tallyline.sinks.incremental.IncrementalTable._write", 2),
    totals.stream_site_hourly: (
        "tallyline.sinks.incremental.IncrementalTable._write",
        2,
    ),
    watches.stream_loss_alerts: (
        "tallyline.sinks.incremental.IncrementalTable._write",
        2,
    ),
    watches.stream_account_spells: (
        "tallyline.sinks.incremental.IncrementalTable._write",
        2,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_distinct_lines_shuffle_once_and_hot_keys_are_deduplicated_before_final_shuffle(
    spark, inputs, settings, output
):
    def run_stream():
        return lines.stream_distinct_lines(spark, inputs, settings)

    orders = [make_order_line(order_code=number) for number in range(1000)]
    write_inputs(inputs, files=2, current_orders=orders)
    assert count_shuffle_rows_read(spark, run_stream)[1] < 1010

    append_input_file(
        inputs,
        "current_orders",
        [*orders, *orders[:1] * 5000, make_order_line(sku="B")],
    )
    final_shuffle_rows, total_shuffle_rows = count_shuffle_rows_read(spark, run_stream)
    assert 1000 < final_shuffle_rows < 1010
    assert total_shuffle_rows < 6020
    assert run_stream().count() == 1001
    # Both branches must read the same files in each micro-batch, so they share one file source log.
    assert (
        len(
            list(
                (
                    output / "live" / "distinct_lines" / "checkpoint" / "sources"
                ).iterdir()
            )
        )
        == 1
    )


@pytest.mark.parametrize("begins_as_folder", [False, True])
def test_distinct_lines_resume_with_original_query_branches(
    spark, inputs, settings, begins_as_folder
):
    input_dir = write_inputs(inputs, current_orders=[make_order_line()])
    orders_df = spark.readStream.schema(text_schema(ORDER_COLUMNS)).parquet(
        f"{input_dir}/current_orders.parquet"
    )
    frames = Frames({"current_orders": orders_df})
    initial_source, restart_source = (
        (input_dir, frames) if begins_as_folder else (frames, input_dir)
    )
    lines.stream_distinct_lines(spark, initial_source, settings)
    append_input_file(
        inputs, "current_orders", [make_order_line(), make_order_line(sku="B")]
    )
    assert lines.stream_distinct_lines(spark, restart_source, settings).count() == 2


def test_lines_with_null_and_empty_values_are_deduplicated_with_and_without_skew(
    spark, inputs, settings
):
    blank_orders = [
        make_order_line(**dict.fromkeys(set(ORDER_COLUMNS) - {"platform"}, blank))
        for blank in (None, "", " ")
    ]
    source = ParquetFolder(str(inputs), spread_over=2)
    for orders in (
        blank_orders * 100,
        blank_orders + [make_order_line(order_code=number) for number in range(100)],
        [],
    ):
        append_input_file(
            inputs,
            "current_orders",
            orders,
            [f"column{number}" for number in range(16)],
        )
        stored_df = lines.stream_distinct_lines(spark, source, settings)
    assert stored_df.count() == stored_df.distinct().count() == 103


def test_refunds_match_sales_across_restarts_in_any_arrival_order(
    spark, inputs, settings
):
    refund = make_order_line(order_type="refund", paid_at="2024-02-09 12:00:00")
    source = write_inputs(inputs, current_orders=[refund])
    assert lines.stream_refund_matches(spark, source, settings).isEmpty()

    sale_times = [
        "2024-01-10 11:59:59",
        "2024-01-10 12:00:00",
        "2024-02-09 12:00:00",
        "2024-02-09 12:00:01",
        None,
    ]
    append_input_file(
        inputs,
        "prior_orders",
        [make_order_line(paid_at=paid_at) for paid_at in sale_times],
    )
    assert lines.stream_refund_matches(spark, source, settings).count() == 2

    append_input_file(inputs, "current_orders", [refund])
    matches_df = lines.stream_refund_matches(spark, source, settings)
    assert matches_df.count() == 4
    assert_tables_equal(
        matches_df, run_reference_query(source, "stream_refund_matches")
    )


def test_refund_matches_are_written_exactly_once_after_mid_batch_failure(
    spark, inputs, settings, output
):
    source = write_inputs(inputs, files=2, **make_edge_case_tables(500))
    lines.stream_refund_matches(spark, source, settings, feed=ONE_FILE_PER_BATCH)
    # Simulate a crash: the second micro-batch's files are written, but neither the commit log nor the sink log records it.
    root = output / "live" / "refund_matches"
    for log_dir in (root / "checkpoint" / "commits", root / "rows" / "_spark_metadata"):
        (log_dir / "1").unlink()
        (log_dir / ".1.crc").unlink()
    resumed_df = lines.stream_refund_matches(
        spark, source, settings, feed=ONE_FILE_PER_BATCH
    )
    assert_tables_equal(
        resumed_df, run_reference_query(source, "stream_refund_matches")
    )


def test_late_sale_retracts_loss_alert(spark, inputs, settings):
    source = write_inputs(inputs, current_orders=[make_order_line(profit="-1")] * 3)
    assert watches.stream_loss_alerts(spark, source, settings).count() == 4
    append_input_file(inputs, "current_orders", [make_order_line(profit="3")])
    assert watches.stream_loss_alerts(spark, source, settings).isEmpty()


def test_late_sale_merges_two_sessions(spark, inputs, settings):
    source = write_inputs(
        inputs,
        current_orders=[
            make_order_line(paid_at="2024-02-01"),
            make_order_line(paid_at="2024-02-03"),
        ],
    )
    assert watches.stream_account_spells(spark, source, settings).count() == 2
    append_input_file(inputs, "current_orders", [make_order_line(paid_at="2024-02-02")])
    sessions_df = watches.stream_account_spells(spark, source, settings)
    assert sorted_rows(sessions_df) == [
        ("amazon", "shop", datetime(2024, 2, 1), datetime(2024, 2, 3), 3, 30)
    ]


def test_stream_accepts_streaming_dataframe_and_restores_session_conf(spark, inputs):
    source = write_inputs(
        inputs, current_orders=[make_order_line(), make_order_line(quantity="1.0")]
    )
    orders_df = spark.readStream.schema(text_schema(ORDER_COLUMNS)).parquet(
        f"{source}/current_orders.parquet"
    )
    original_conf = spark.conf.getAll
    assert (
        lines.stream_distinct_lines(
            spark, Frames({"current_orders": orders_df})
        ).count()
        == 1
    )
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_stream_can_start_before_first_file_arrives(spark, inputs, settings):
    (inputs / "current_orders.parquet").mkdir(parents=True)
    assert lines.stream_distinct_lines(spark, inputs, settings).isEmpty()
    append_input_file(inputs, "current_orders", [make_order_line(), make_order_line()])
    assert lines.stream_distinct_lines(spark, inputs, settings).count() == 1


def test_polling_stream_ingests_new_files_while_running(
    spark, inputs, settings, output
):
    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (
            output / "live" / "scorecard" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    source = write_inputs(inputs, current_orders=[make_order_line()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.stream_scorecard,
            spark,
            source,
            settings,
            feed=StreamConfig(poll_every="1 second"),
        )
        try:
            wait_for_commit(0)
            append_input_file(inputs, "current_orders", [make_order_line(profit="-5")])
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted_rows(future.result()) == [("未指定", 2, -3, 20, None, -5, -5)]


def test_export_files_are_ingested_once_and_malformed_records_are_quarantined(
    spark, inputs, settings, output
):
    def write_export(name, records, line_terminator):
        with (inputs / name).open("w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file, lineterminator=line_terminator).writerows(
                [[f"列{n}" for n in range(16)], *records]
            )

    def ingest():
        return sorted_rows(
            ingest_order_files(spark, str(inputs), settings).drop("last_paid_at")
        )

    inputs.mkdir()
    # The records with too few and too many fields are intentionally malformed.
    write_export(
        "monday.csv",
        [
            make_order_line(listed_seller='a,"b"\nc'),
            make_order_line()[:3],
            (*make_order_line(), "extra"),
            make_order_line(sku="TEST1"),
        ],
        "\r\n",
    )
    assert ingest() == ingest() == [("amazon", 1, 1, 1, 10, 2)]
    write_export(
        "tuesday.csv",
        [
            make_order_line(sku="", revenue="n/a", country=None),
            make_order_line(sku="A "),
        ],
        "\n",
    )
    assert ingest() == [("amazon", 3, 2, 3, 20, 6)]

    stored_df = spark.read.parquet(str(output / "ingested_orders" / "typed")).filter(
        "delivery = 0"
    )
    assert sorted_rows(stored_df.select("listed_seller", "country")) == [
        ('a,"b"\nc', "US")
    ]
    quarantined = spark.read.parquet(
        str(output / "ingested_orders" / "current" / "quarantine")
    ).collect()
    assert [row.file_name for row in quarantined] == ["monday.csv"] * 2
    assert "sale,amazon,US" in {row.bad_record.strip() for row in quarantined}


def test_report_runs_from_ingested_exports(spark, awkward, inputs, settings, output):
    for period, table in ORDER_TABLES.items():
        write_lines(
            spark.read.parquet(f"{awkward}/{table}.parquet"), str(inputs / table)
        )
        ingest_order_files(spark, str(inputs / table), settings, period=period)
    source_without_orders = Frames(
        dict.fromkeys(ORDER_TABLES.values()), otherwise=awkward
    )
    report_df = site_report(
        spark,
        source_without_orders,
        replace(settings, typed_dir=str(output / "ingested_orders" / "typed")),
    )
    assert_tables_equal(report_df, run_reference_query(awkward, "site_report"))
