"""Backfill of salesperson totals for past run dates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyline import filesystem
from tallyline.functions.dates import pay_date
from tallyline.functions.lines import is_current
from tallyline.functions.measures import cast_decimals_to_double, totals
from tallyline.operators.attribution import credit_sums
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import MONEY_SUM, ORDER_TABLES
from tallyline.settings import DEFAULTS, ONE_DAY, Settings
from tallyline.sinks.csv_files import write_report_per
from tallyline.sources.csv_files import read_written_csv
from tallyline.sources.inputs import Source
from tallyline.workspace import materialize, output_folder

REPORT_SCHEMA = f"period string, salesperson string, profit {MONEY_SUM}, revenue {MONEY_SUM}, run_date date"


def report_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write salesperson totals for both periods for every run date in a range (month to date by default).

    Each date has its own cutoffs and owner month, but the orders are scanned only once. Completed dates
    are marked with the input version, so a restarted backfill resumes with the remaining dates. If an
    input has been appended to or corrected, all dates are rebuilt.
    """
    first_date, last_date = (
        first_date or settings.month_start,
        last_date or settings.run_date,
    )
    if first_date > last_date:
        raise ValueError(f"the range {first_date} to {last_date} holds no run date")
    output_dir = f"{output_folder(spark, settings)}/backfill"
    views = OrderViews(spark, source, settings)
    marker_dir = f"{output_dir}/input_versions"
    input_version = views.version(*ORDER_TABLES.values(), "account_owners", "products")
    days = (
        first_date + offset * ONE_DAY
        for offset in range((last_date - first_date).days + 1)
    )
    stale_dates = (
        day
        for day in days
        if filesystem.read_text(spark, f"{marker_dir}/{day}") != input_version
    )
    pending_runs = [replace(settings, run_date=day) for day in stale_dates]

    if pending_runs:
        sums_df = materialize(
            views.owner_sums(
                views.net().withColumn("pay_date", pay_date()), ["period", "pay_date"]
            )
        )
        for owner_month, group in groupby(
            pending_runs, key=lambda run: run.owner_month
        ):
            runs = list(group)
            reports_df = _aggregate_by_run_date(
                credit_sums(sums_df, views.owner_rows(owner_month)), runs
            )
            dates = [run.run_date for run in runs]
            _write_version_markers(spark, marker_dir, dates, "unfinished")
            write_report_per(
                reports_df,
                f"{output_dir}/reports",
                "run_date",
                dates,
                order=["period", "salesperson"],
            )
            _write_version_markers(spark, marker_dir, dates, input_version)

    stored_df = read_written_csv(spark, f"{output_dir}/reports", REPORT_SCHEMA)
    in_range_df = stored_df.filter(col("run_date").between(first_date, last_date))
    return cast_decimals_to_double(
        in_range_df.select("run_date", "period", "salesperson", "profit", "revenue")
    )


def _write_version_markers(
    spark: SparkSession, marker_dir: str, dates: Sequence[date], version: str
) -> None:
    for day in dates:
        filesystem.replace_text(spark, f"{marker_dir}/{day}", version)


def _aggregate_by_run_date(
    attributed_df: DataFrame, runs: Sequence[Settings]
) -> DataFrame:
    """Sum each salesperson's daily totals before each run's cutoff. All runs must share one owner month."""
    daily_df = attributed_df.groupBy("period", "salesperson", "pay_date").agg(
        *totals("profit", "revenue")
    )
    run_cutoffs = array(
        *(struct(lit(run.run_date), lit(run.prior_cutoff)) for run in runs)
    )
    cutoff = when(is_current(), col("run_date")).otherwise(col("prior_cutoff"))
    return (
        daily_df.select("*", inline(run_cutoffs).alias("run_date", "prior_cutoff"))
        .filter(col("pay_date") < cutoff)
        .groupBy("run_date", "period", "salesperson")
        .agg(*totals("profit", "revenue"))
    )
