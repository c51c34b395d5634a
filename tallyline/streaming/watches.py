"""Monitoring streams that detect products sold at a loss and inactive stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, pmod, trunc, window

from tallyline.functions.dates import hours, pay_date
from tallyline.functions.lines import is_sale
from tallyline.functions.measures import cast_decimals_to_double, totals
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import MONEY_SUM, STORE_KEY
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.incremental import IncrementalTable
from tallyline.sources.inputs import Source
from tallyline.streaming.feed import AVAILABLE_NOW, StreamConfig
from tallyline.vocabulary import CURRENT
from tallyline.workspace import cached, cached_summary, output_folder

MIN_LOSING_LINES = 3
ALERT_KEY = ["platform", "sku", "span_start"]

# Session gap: longer inactivity ends a session. Must be at least a day, because sales are pre-aggregated by day.
SILENCE_HOURS = 24

# Sessions are partitioned by a hash of the store key, so a micro-batch rewrites only the shards of its own stores.
STORE_SHARDS = 16
SALES_SESSION_SCHEMA = f"""
    platform string, account string, first_sale_at timestamp_ntz, last_sale_at timestamp_ntz,
    sale_lines bigint, revenue {MONEY_SUM}, shard int
"""


def stream_loss_alerts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert when a SKU repeatedly sells at a loss on a platform within 24 hours, which suggests a pricing error.

    Windows slide every six hours. A window has an alert while it has at least three loss-making sales and
    a negative total profit, so a late line can raise or retract an alert.
    """
    root = f"{output_folder(spark, settings)}/live/loss_alerts"
    # The count of loss-making sales never decreases, so a window below the threshold has no alert to retract.
    candidates_df = (
        feed.typed(spark, source, settings)
        .filter(is_sale() & isnotnull("sku"))
        .groupBy("platform", "sku", window("paid_at", "24 hours", "6 hours"))
        .agg(
            count("profit").alias("sale_lines"),
            count_if(col("profit") < 0).alias("losing_lines"),
            *totals("profit"),
        )
        .filter(col("losing_lines") >= MIN_LOSING_LINES)
        .select(
            "platform",
            "sku",
            col("window.start").alias("span_start"),
            "sale_lines",
            "losing_lines",
            "profit",
        )
        .withColumn("week", trunc("span_start", "week"))
    )
    table = IncrementalTable(spark, root, candidates_df.schema, partition_by="week")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation even if the batch is already merged: Spark only saves state for computed batches.
            batch_df.count()
            table.merge(str(batch_id), batch_df, _merge_alerts)

    feed.run(
        spark,
        candidates_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        root,
    )
    return cast_decimals_to_double(table.read().drop("week"))


def _merge_alerts(alerts: DataFrame, changed_spans: DataFrame) -> DataFrame:
    return alerts.join(changed_spans, ALERT_KEY, "anti").unionByName(
        changed_spans.filter("profit < 0")
    )


def stream_account_spells(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each store's sales so that gaps caused by a suspension or outage show up quickly.

    The stored sessions are the only state. Each micro-batch is aggregated to one session per store and day, then
    merged with the stored sessions, so a late sale can extend a session or merge two.
    """
    root = f"{output_folder(spark, settings)}/live/account_spells"
    table = IncrementalTable(spark, root, SALES_SESSION_SCHEMA, partition_by="shard")

    def merge_batch(views: OrderViews, batch_id: int) -> None:
        sales_df = views.sales(CURRENT).dropna(subset=["account", "paid_at"])
        daily_df = sales_df.groupBy(*STORE_KEY, pay_date().alias("pay_date")).agg(
            F.min("paid_at").alias("first_sale_at"),
            F.max("paid_at").alias("last_sale_at"),
            count("*").alias("sale_lines"),
            *totals("revenue"),
        )
        with cached_summary(
            daily_df.drop("pay_date").withColumn(
                "shard", pmod(F.hash(*STORE_KEY), STORE_SHARDS)
            )
        ) as sessions_df:
            table.merge(str(batch_id), sessions_df, _merge_sessions)

    feed.run_with_ledger(spark, source, settings, root, merge_batch)
    return cast_decimals_to_double(table.read().drop("shard"))


def _merge_sessions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    store_window = Window.partitionBy(*STORE_KEY).orderBy("first_sale_at")
    previous_end = F.max("last_sale_at").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stored.unionByName(delivered)
        .withColumn(
            "ends_silence", col("first_sale_at") - previous_end > hours(SILENCE_HOURS)
        )
        .withColumn("spell", count_if("ends_silence").over(store_window))
        .groupBy(*STORE_KEY, "shard", "spell")
        .agg(
            F.min("first_sale_at").alias("first_sale_at"),
            F.max("last_sale_at").alias("last_sale_at"),
            *totals("sale_lines", "revenue"),
        )
    )
