"""Input table sources and the schema validation applied before jobs use a table."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyline import filesystem
from tallyline.schemas import ORDER_COLUMNS, ORDER_TABLES, text_schema
from tallyline.sources.csv_files import READ_OPTIONS


class InputError(ValueError):
    """Raised when an input table is missing or lacks required columns."""


class TableSource(Protocol):
    """Interface for loading input tables by name."""

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load the table with its source column names."""


# A plain path is treated as a ParquetFolder.
Source = TableSource | str | os.PathLike


@dataclass(frozen=True, kw_only=True)
class NameMapping:
    """Maps canonical table and column names to a source system's names, where they differ.

    Attributes:
        table_names: Canonical table name to source table name.
        column_names: Per table, canonical column name to source column name. Order tables map by position instead.
    """

    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def name_of(self, table: str) -> str:
        """Return the table's name in the source system."""
        return self.table_names.get(table, table)


@dataclass(frozen=True)
class ParquetFolder(NameMapping):
    """A directory that stores each table as ``<table>.parquet``, either a single file or a directory of files.

    Spark cannot split a row group, so a small order table uses only one core. ``spread_over`` repartitions order
    rows into that many partitions before parsing. It does not affect results; leave it unset for large inputs.
    """

    root: str
    spread_over: int | None = None

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{self.root.rstrip('/')}/{self.name_of(table)}.parquet"

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load the table with an all-string schema."""
        df = spark.read.schema(text_schema(self._columns(spark, table))).parquet(
            self.path(table)
        )
        if self.spread_over and table in ORDER_TABLES.values():
            return df.repartition(self.spread_over, expr("_metadata.row_index div 64"))
        return df

    def stream(
        self, spark: SparkSession, table: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Stream an order table's existing and new files. The directory may initially be empty."""
        path = self.path(table)
        is_empty = (
            filesystem.exists(spark, path)
            and filesystem.get_first_entry_name(spark, path) is None
        )
        schema = text_schema(ORDER_COLUMNS if is_empty else self._columns(spark, table))
        if filesystem.is_file(spark, path):
            # The file source requires a directory or a glob, so turn the file path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return spark.readStream.schema(schema).options(**options).parquet(path)

    def _columns(self, spark: SparkSession, table: str) -> list[str]:
        """Return the column names from one Parquet footer, or by schema inference if there are subdirectories."""
        path = self.path(table)
        if filesystem.is_file(spark, path):
            return filesystem.read_parquet_columns(spark, path)
        first_entry = filesystem.get_first_entry_name(spark, path)
        if first_entry is None:
            raise InputError(f"table {table} has no files at {path}")
        is_flat = filesystem.is_file(spark, f"{path}/{first_entry}")
        return (
            filesystem.read_parquet_columns(spark, f"{path}/{first_entry}")
            if is_flat
            else spark.read.parquet(path).columns
        )


@dataclass(frozen=True)
class CsvFolder(NameMapping):
    """A directory that stores each table as ``<table>.csv`` with a header row, such as spreadsheet exports.

    With ``multi_line``, values may contain newlines and each file is read by one task. Disable it to split large files.
    """

    root: str
    multi_line: bool = True

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load the table with all columns as strings."""
        reader = spark.read.options(**READ_OPTIONS, mode="FAILFAST").option(
            "multiLine", self.multi_line
        )
        return reader.csv(f"{self.root.rstrip('/')}/{self.name_of(table)}.csv")


@dataclass(frozen=True)
class Database(NameMapping):
    """A JDBC table source.

    Jobs query only the rows and columns they need and snapshot the result, so the database is read once and
    every step sees the same data. Order table reads are partitioned by platform.

    Attributes:
        url: The JDBC URL.
        properties: Spark JDBC options, such as ``user``, ``password`` and ``fetchsize``.
            ``numPartitions`` limits concurrent write connections.
        slices: Per table, SQL predicates that further partition a large table for parallel reads.
            Every row must match exactly one predicate; see ``sources.slices`` for helpers.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load the table lazily. Each action queries the current state of the database."""
        predicates = list(self.slices.get(table, ())) or None
        reader = spark.read.option("preferTimestampNTZ", "true")
        return reader.jdbc(
            self.url,
            self.name_of(table),
            predicates=predicates,
            properties=dict(self.properties),
        )


@dataclass(frozen=True)
class Frames:
    """Maps individual tables to DataFrames or sources, with an optional fallback source for the rest."""

    tables: Mapping[str, DataFrame | Source]
    otherwise: Source | None = None

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load the table from its configured DataFrame or source."""
        source = self._holder(table)
        return (
            source
            if isinstance(source, DataFrame)
            else as_source(source).load(spark, table)
        )

    def stream(
        self, spark: SparkSession, table: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Stream the table. Map it to a streaming DataFrame to use any Spark streaming source."""
        source = self._holder(table)
        return (
            source
            if isinstance(source, DataFrame)
            else stream_orders(spark, source, table, options)
        )

    def _holder(self, table: str) -> DataFrame | Source:
        source = self.tables.get(table, self.otherwise)
        if source is None:
            raise InputError(f"no source was given for table {table}")
        return source


def as_source(source: Source) -> TableSource:
    """Wrap a plain path in a ``ParquetFolder``; return any other source unchanged."""
    return (
        ParquetFolder(os.fspath(source))
        if isinstance(source, (str, os.PathLike))
        else source
    )


def resolve_table_source(source: Source, table: str) -> TableSource | DataFrame:
    """Return a table's underlying source or DataFrame, unwrapping any nested ``Frames``."""
    while isinstance(source, Frames):
        source = source._holder(table)
    return source if isinstance(source, DataFrame) else as_source(source)


def read_table(
    spark: SparkSession, source: Source, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read an input table as strings. Columns are resolved by position for order tables and by name otherwise."""
    df = as_source(source).load(spark, table)
    table_source = resolve_table_source(source, table)
    if table in ORDER_TABLES.values():
        return bind_order_columns(df, table)
    overrides = (
        table_source.column_names.get(table, {})
        if isinstance(table_source, NameMapping)
        else {}
    )
    column_mapping = {name: overrides.get(name, name) for name in columns}
    actual_names = {name.lower(): name for name in df.columns}
    missing = [
        name for name in column_mapping.values() if name.lower() not in actual_names
    ]
    if missing:
        raise InputError(f"table {table} lacks the column(s) {', '.join(missing)}")
    return _cast_to_string(
        df,
        {
            name: actual_names[source_col.lower()]
            for name, source_col in column_mapping.items()
        },
    )


def stream_orders(
    spark: SparkSession, source: Source, table: str, options: Mapping[str, str]
) -> DataFrame:
    """Read an order table as a streaming DataFrame of string columns."""
    table_source = as_source(source)
    if not hasattr(table_source, "stream"):
        raise InputError(
            f"a {type(table_source).__name__} cannot deliver {table} as a stream"
        )
    return bind_order_columns(table_source.stream(spark, table, options), table)


def bind_order_columns(df: DataFrame, table: str = "orders") -> DataFrame:
    """Rename an order table's columns by position, ignoring their source names, and cast them to strings."""
    if len(df.columns) != len(ORDER_COLUMNS):
        raise InputError(
            f"table {table} has {len(df.columns)} columns instead of {len(ORDER_COLUMNS)}"
        )
    renamed_df = df if tuple(df.columns) == ORDER_COLUMNS else df.toDF(*ORDER_COLUMNS)
    return _cast_to_string(renamed_df, {name: name for name in ORDER_COLUMNS})


def _cast_to_string(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    if df.schema == text_schema(column_mapping):
        return df
    # Skip redundant casts on string columns, which would block JDBC predicate pushdown.
    exprs = {
        name: f"`{name}`" if dtype == "string" else f"CAST(`{name}` AS STRING)"
        for name, dtype in df.dtypes
    }
    return df.selectExpr(
        *(f"{exprs[old]} AS `{new}`" for new, old in column_mapping.items())
    )
