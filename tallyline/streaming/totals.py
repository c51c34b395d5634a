"""Streaming aggregations that merge each micro-batch into stored totals.

The output table is the only state, so late lines are simply added to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.dates import month_label, pay_hour
from tallyline.functions.measures import cast_decimals_to_double, totals
from tallyline.operators.reports import salesperson_scorecard
from tallyline.operators.site_report import BUCKET_INPUTS, bucket_totals
from tallyline.plans.ledger import AGED_LIST, OrderViews
from tallyline.schemas import MONEY_SUM
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.incremental import IncrementalTable, make_sum_combiner
from tallyline.sources.inputs import Source
from tallyline.streaming.feed import AVAILABLE_NOW, StreamConfig
from tallyline.vocabulary import CURRENT
from tallyline.workspace import cached_summary, output_folder

SCORECARD_SCHEMA = f"""
    salesperson string, line_count bigint, profit {MONEY_SUM}, revenue {MONEY_SUM},
    aged_stock_value {MONEY_SUM}, loss_profit {MONEY_SUM}, regular_loss_profit {MONEY_SUM}
"""
HOURLY_SCHEMA = f"""
    hour_start timestamp_ntz, section string, bucket string, line_count bigint,
    profit {MONEY_SUM}, revenue {MONEY_SUM}, refund_amount {MONEY_SUM}, pay_month string
"""


def stream_scorecard(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the salesperson scorecard, including line counts, without recomputing the month."""
    root = f"{output_folder(spark, settings)}/live/scorecard"
    table = IncrementalTable(spark, root, SCORECARD_SCHEMA)

    def merge_batch(views: OrderViews, batch_id: int) -> None:
        totals_df = salesperson_scorecard(
            views.class_sums(AGED_LIST), *totals("line_count")
        )
        table.merge(str(batch_id), totals_df, make_sum_combiner(["salesperson"]))

    feed.run_with_ledger(spark, source, settings, root, merge_batch)
    return cast_decimals_to_double(table.read())


def stream_site_hourly(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the totals for each site report bucket, grouped by hour of payment."""
    root = f"{output_folder(spark, settings)}/live/site_hourly"
    table = IncrementalTable(spark, root, HOURLY_SCHEMA, partition_by="pay_month")

    def merge_batch(views: OrderViews, batch_id: int) -> None:
        lines_df = (
            views.net(CURRENT)
            .dropna(subset="paid_at")
            .withColumn("hour_start", pay_hour())
        )
        attributed_df = views.credit_sums(
            lines_df, ["hour_start", "order_type", *BUCKET_INPUTS]
        )
        hourly_df = bucket_totals(attributed_df, ["hour_start"], *totals("line_count"))
        with cached_summary(
            hourly_df.withColumn("pay_month", month_label("hour_start"))
        ) as totals_df:
            table.merge(
                str(batch_id),
                totals_df,
                make_sum_combiner(["hour_start", "section", "bucket", "pay_month"]),
            )

    feed.run_with_ledger(spark, source, settings, root, merge_batch)
    return cast_decimals_to_double(table.read().drop("pay_month"))
