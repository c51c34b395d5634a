"""Names, paths and sort orders of the daily outputs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, count, lit

from tallyline.functions.measures import totals
from tallyline.operators import site_report
from tallyline.schemas import OUTPUT_COLUMN_NAMES, STATEMENT_COLUMNS
from tallyline.settings import Settings
from tallyline.sinks.csv_files import write_lines, write_report
from tallyline.sinks.tables import refresh_database_table, refresh_file_table
from tallyline.sources.inputs import Database
from tallyline.workspace import output_folder

STATEMENT_TABLE = "custom_statement"

REPORT_KEYS = {
    "salesperson_scorecard": ["salesperson"],
    "salesperson_by_class": ["salesperson", "stock_class"],
    "account_report": ["account"],
    "developer_current": ["developer"],
    "developer_prior": ["developer"],
    "salesperson_prior": ["salesperson"],
}


class OutputWriter:
    """Idempotent writers for one output directory. Each method overwrites its output, reads it back and returns it."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.folder = output_folder(spark, settings)
        self.run_date = settings.run_date

    def platform_detail(self, assigned_df: DataFrame) -> DataFrame:
        """Write the run date's lines as CSV, with one ``file_stem`` partition per platform. Other dates are kept."""
        file_stem = concat("platform", lit(f"{self.run_date:%Y%m%d}"))
        path = f"{self.folder}/platform_detail/{self.run_date.isoformat()}"
        return write_lines(
            assigned_df.withColumn("file_stem", file_stem), path, folder_per="file_stem"
        )

    def statement(self, statement_df: DataFrame) -> DataFrame:
        """Write the all-platform statement as CSV."""
        return write_lines(statement_df, f"{self.folder}/current_statement")

    def statement_table(
        self, statement_df: DataFrame, database: Database | None = None
    ) -> DataFrame:
        """Write the statement with its published column names to ``database`` if given, otherwise to Parquet."""
        output_df = statement_columns(statement_df)
        if database is not None:
            return refresh_database_table(output_df, database, STATEMENT_TABLE)
        return refresh_file_table(output_df, f"{self.folder}/tables", STATEMENT_TABLE)

    def report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write the named report as a single sorted CSV file."""
        sort_keys = (
            site_report.row_order() if name == "site_report" else REPORT_KEYS[name]
        )
        return write_report(report_df, f"{self.folder}/reports/{name}", sort_keys)

    def receipt(self, control_totals_df: DataFrame) -> DataFrame:
        """Write the control totals for the run date's outputs. All dates are retained as an audit trail."""
        return write_report(
            control_totals_df,
            f"{self.folder}/receipts/{self.run_date.isoformat()}",
            ["output_name"],
        )


def statement_columns(statement_df: DataFrame) -> DataFrame:
    """Select the statement columns and rename them for downstream systems."""
    return statement_df.select(*STATEMENT_COLUMNS).withColumnsRenamed(
        OUTPUT_COLUMN_NAMES
    )


def control_measures() -> list[Column]:
    """Return the aggregate expressions recorded for every output: row count, revenue and profit."""
    return [count("*").alias("row_count"), *totals("revenue", "profit")]


def control_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute one row of control totals per named output. Empty outputs produce zeros."""
    totals_dfs = (
        df.agg(lit(name).alias("output_name"), *control_measures())
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, totals_dfs)
