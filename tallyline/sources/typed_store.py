"""Storage for typed order lines, so jobs can avoid re-parsing the raw input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, when

from tallyline.functions.lines import has_value, is_current
from tallyline.schemas import ORDER_COLUMNS, line_schema
from tallyline.vocabulary import CURRENT, PRIOR

# Use ASCII directory names for portability across file systems and locales.
PERIOD_FOLDERS = {CURRENT: "current", PRIOR: "prior"}


@dataclass(frozen=True)
class TypedStore:
    """A Parquet table of typed order lines for both periods, partitioned by period and platform."""

    path: str

    def write(self, df: DataFrame) -> None:
        """Overwrite the stored order lines."""
        _writer(df, "static").parquet(self.path, "overwrite", ["period", "platform"])

    def append(self, df: DataFrame, delivery: int) -> None:
        """Append a batch idempotently, keyed by the batch ID ``delivery``. Do not mix with ``write`` on one store."""
        batch_df = df.withColumn("delivery", lit(delivery))
        _writer(batch_df, "dynamic").parquet(
            self.path, "overwrite", ["period", "platform", "delivery"]
        )

    def read(self, spark: SparkSession, period: str) -> DataFrame:
        """Read one period's order lines. Platform filters prune partitions; payment time filters skip row groups."""
        df = spark.read.schema(line_schema(["period", *ORDER_COLUMNS])).parquet(
            self.path
        )
        period_df = df.filter(has_value("period", PERIOD_FOLDERS[period]))
        return period_df.select(lit(period).alias("period"), *ORDER_COLUMNS)


def _writer(df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    partition_value = when(is_current(), PERIOD_FOLDERS[CURRENT]).otherwise(
        PERIOD_FOLDERS[PRIOR]
    )
    return df.withColumn("period", partition_value).write.option(
        "partitionOverwriteMode", overwrite_mode
    )
