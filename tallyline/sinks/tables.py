"""Full-refresh and append table writers. Full-refresh writers read the table back and return it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyline import filesystem
from tallyline.sources.inputs import Database
from tallyline.workspace import materialize


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer treats as an empty relation."""
    return spark.read.schema(schema).parquet().limit(0)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table with columns in schema order, or return an empty DataFrame if ``path`` does not exist."""
    if not filesystem.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table, dropping stale partitions. Use only for tables that can always be rebuilt."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return read_parquet_or_empty(rows.sparkSession, path, rows.schema)


def append_delivery(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to a Parquet table as its own partition, so retries are idempotent."""
    rows.write.parquet(f"{path}/delivery={batch_id}", "overwrite")


def file_table_path(base_dir: str, name: str) -> str:
    """Return the path that ``refresh_file_table`` writes a table to."""
    return f"{base_dir}/table={name}"


def refresh_file_table(rows: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``<base_dir>/table=<name>``, keeping the old data until the write succeeds.

    The table is one partition of ``base_dir``. Dynamic partition overwrite stages the new partition and swaps
    it in only after the whole job succeeds, so the data is written just once.
    """
    spark = rows.sparkSession
    path = file_table_path(base_dir, name)
    old_file = filesystem.get_first_entry_name(spark, path)
    writer = rows.withColumn("table", lit(name)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(base_dir, "overwrite", "table")
    if filesystem.get_first_entry_name(spark, path) == old_file:
        # Dynamic overwrite is a no-op for empty input, so clear the table explicitly.
        rows.limit(0).write.parquet(path, "overwrite")
    return read_parquet_or_empty(spark, path, rows.schema)


def refresh_database_table(rows: DataFrame, database: Database, name: str) -> DataFrame:
    """Truncate and reload a database table, preserving its definition. The new rows are materialized first."""
    writer = materialize(rows).write.option("truncate", "true")
    writer.jdbc(
        database.url, database.name_of(name), "overwrite", dict(database.properties)
    )
    return database.load(rows.sparkSession, name)
