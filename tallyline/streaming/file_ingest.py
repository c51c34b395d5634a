"""Streaming ingestion of order lines from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from tallyline.filesystem import exists
from tallyline.functions.lines import is_non_empty
from tallyline.functions.measures import cast_decimals_to_double, total, totals
from tallyline.operators.cleaning import clean_orders
from tallyline.schemas import ORDER_COLUMNS, line_schema, text_schema
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.tables import append_delivery, empty_dataframe
from tallyline.sources.csv_files import READ_OPTIONS
from tallyline.sources.typed_store import PERIOD_FOLDERS, TypedStore
from tallyline.streaming.feed import AVAILABLE_NOW, StreamConfig
from tallyline.vocabulary import CURRENT
from tallyline.workspace import cached, output_folder


def ingest_order_files(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    *,
    period: str = CURRENT,
    multi_line: bool = True,
    feed: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest new CSV files from ``folder`` into the typed table and return its control totals per platform.

    Each file's header row is skipped and the 16 fields are mapped by position. Records with a different field
    count are quarantined with their file name. Previously ingested files are skipped.
    If no values contain newlines, disable ``multi_line`` so large files can be split across tasks.

    Order lines are written to the ``period`` partition of ``<output>/ingested_orders/typed``, which other jobs
    can use as their ``typed_dir``.
    """
    root = f"{output_folder(spark, settings)}/ingested_orders"
    store = TypedStore(f"{root}/typed")
    period_dir = f"{root}/{PERIOD_FOLDERS[period]}"
    raw_df = (
        spark.readStream.schema(text_schema([*ORDER_COLUMNS, "bad_record"]))
        .options(
            **READ_OPTIONS,
            **feed.source_options,
            columnNameOfCorruptRecord="bad_record",
        )
        .option("multiLine", multi_line)
        .csv(folder)
        .withColumn("file_name", col("_metadata.file_name"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            is_valid = isnull("bad_record")
            cleaned_df = clean_orders(
                batch_df.filter(is_valid).select(*ORDER_COLUMNS), settings
            )
            store.append(cleaned_df.withColumn("period", lit(period)), batch_id)
            append_delivery(
                batch_df.filter(~is_valid).select("file_name", "bad_record"),
                f"{period_dir}/quarantine",
                batch_id,
            )

    feed.run(spark, raw_df.writeStream.foreachBatch(process_batch), period_dir)
    ingested_df = (
        store.read(spark, period)
        if exists(spark, store.path)
        else empty_dataframe(spark, line_schema(ORDER_COLUMNS))
    )
    return cast_decimals_to_double(platform_control_totals(ingested_df))


def platform_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-platform control totals to reconcile a load with its source export. Refunds are not adjusted."""
    return df.groupBy("platform").agg(
        count("*").alias("line_count"),
        count_distinct(when(is_non_empty("sku"), col("sku"))).alias("sku_count"),
        total("quantity").alias("units"),
        *totals("revenue", "profit"),
        F.max("paid_at").alias("last_paid_at"),
    )
