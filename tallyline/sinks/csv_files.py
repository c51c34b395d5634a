"""Spreadsheet-compatible CSV writers. Writers that return a DataFrame read it back from the written files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

from tallyline import filesystem
from tallyline.sources.csv_files import DIALECT, LINE_END, read_written_csv

# Spreadsheets use the BOM to detect UTF-8. Prefixing the first column name puts it at the start of every file.
BYTE_ORDER_MARK = "\ufeff"

# Each file must fit in a worksheet. The limit also keeps reads parallel, since multiline CSV is not splittable.
ROWS_PER_FILE = 1_000_000


def _writer(df: DataFrame) -> DataFrameWriter:
    first_col = df.columns[0]
    bom_df = df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
    return bom_df.write.mode("overwrite").options(
        **DIALECT, lineSep=LINE_END, partitionOverwriteMode="static"
    )


def write_lines(df: DataFrame, path: str, folder_per: str | None = None) -> DataFrame:
    """Overwrite ``path`` with detail rows in parallel, optionally partitioned by the ``folder_per`` column."""
    partition_cols = [folder_per] if folder_per else []
    df = df.select(
        *(name for name in df.columns if name not in partition_cols), *partition_cols
    )
    _writer(df).option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
        *partition_cols
    ).csv(path)
    return read_written_csv(df.sparkSession, path, df.schema)


def sort_report(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort a report into a single partition. Use only for summaries, never for order lines."""
    return df.repartition(1).sortWithinPartitions(*order)


def write_report(df: DataFrame, path: str, order: Sequence[Column | str]) -> DataFrame:
    """Overwrite ``path`` with a summary report, as a single file sorted by ``order``."""
    _writer(sort_report(df, order)).option("maxRecordsPerFile", 0).csv(path)
    return read_written_csv(df.sparkSession, path, df.schema)


def write_report_per(
    df: DataFrame, path: str, key: str, values: Sequence[object], order: Sequence[str]
) -> None:
    """Overwrite the single-file report at ``<path>/<key>=<value>`` for each value, preserving other partitions."""
    spark, report_df = df.sparkSession, df.drop(key)
    partition_dirs = (f"{path}/{key}={value}" for value in values)
    old_files = {
        directory: filesystem.get_first_entry_name(spark, directory)
        for directory in partition_dirs
    }
    sorted_df = (
        df.select(*report_df.columns, key)
        .repartition(key)
        .sortWithinPartitions(key, *order)
    )
    _writer(sorted_df).options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=0
    ).partitionBy(key).csv(path)
    for directory, old_file in old_files.items():
        if filesystem.get_first_entry_name(spark, directory) == old_file:
            write_report(report_df.limit(0), directory, order)
