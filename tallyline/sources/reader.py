"""Per-run input table reader that pushes filters and column selection down to database sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from tallyline.schemas import input_columns
from tallyline.settings import Settings
from tallyline.sources.inputs import (
    CsvFolder,
    Database,
    ParquetFolder,
    Source,
    resolve_table_source,
    read_table,
)
from tallyline.workspace import materialize


class InputReader:
    """Opens and validates each input table on first use."""

    def __init__(self, spark: SparkSession, source: Source, settings: Settings) -> None:
        self._spark = spark
        self._source = source
        self._columns = input_columns(settings)
        self._opened: dict[str, DataFrame] = {}
        self._snapshots: dict[str, DataFrame] = {}
        self._fetching = Lock()

    def open(self, name: str) -> DataFrame:
        """Return the full table with string columns, without fetching any rows."""
        if name not in self._opened:
            self._opened[name] = read_table(
                self._spark, self._source, name, self._columns[name]
            )
        return self._opened[name]

    def fetch(
        self,
        name: str,
        where: Column | None = None,
        columns: Sequence[str] = (),
        parts: Sequence[Column] = (),
    ) -> DataFrame:
        """Read a table with an optional row filter and column selection.

        Database queries run once and are materialized as a snapshot. Each predicate in ``parts`` is read over
        its own connection, and every requested row must match exactly one. Database comparisons may ignore
        case or padding, so the filter is reapplied to the snapshot.
        """

        def filter_and_select(df: DataFrame) -> DataFrame:
            filtered_df = df if where is None else df.filter(where)
            return filtered_df.select(*columns) if columns else filtered_df

        df = filter_and_select(self.open(name))
        if not isinstance(resolve_table_source(self._source, name), Database):
            return df
        cache_key = repr((name, where, columns))
        with self._fetching:
            if cache_key not in self._snapshots:
                partition_dfs = [df.filter(predicate) for predicate in parts] or [df]
                self._snapshots[cache_key] = materialize(
                    reduce(DataFrame.union, partition_dfs)
                )
        return filter_and_select(self._snapshots[cache_key])

    def is_in_folder(self, name: str) -> bool:
        """Return whether the table is read directly from Parquet or CSV files."""
        return isinstance(
            resolve_table_source(self._source, name), (ParquetFolder, CsvFolder)
        )
