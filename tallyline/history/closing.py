"""Month-end close: final totals per salesperson, with late-arriving lines and corrections reported separately."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tallyline.functions.dates import month_label, pay_date
from tallyline.functions.lines import is_current, is_non_empty
from tallyline.functions.measures import cast_decimals_to_double, total
from tallyline.operators.attribution import (
    credit_sums,
    is_attributable,
    reaggregate_sums,
)
from tallyline.operators.owners import with_owner_key
from tallyline.operators.prefilter import nullify_unmatched_keys
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import LINE_KEY
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.tables import refresh_file_table
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT, PRIOR
from tallyline.workspace import materialize, output_folder


def month_end_close(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    month: str | None = None,
) -> DataFrame:
    """Write each salesperson's final totals for the lines paid in a month, attributed to that month's owners.

    ``month`` is ``yyyyMM`` and defaults to the prior month. Lines in the prior table were booked on time. A line in
    the current table is a correction if its key matches a booked line, and replaces all booked lines with that key;
    otherwise it is late-arriving. Rerunning the close overwrites only that month's totals.
    """
    month = month or f"{settings.prior_month_start:%Y%m}"
    if not re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month} is not a month of the form yyyyMM")
    views = OrderViews(spark, source, settings)

    def get_lines_paid_in_month(period: str) -> DataFrame:
        line_key = when(is_non_empty("order_code"), struct(*LINE_KEY)).alias("identity")
        lines_df = views.net(period).filter(month_label(pay_date()) == month)
        return lines_df.select(
            "period",
            line_key,
            "platform",
            "site",
            "account",
            "sku",
            "revenue",
            "profit",
        )

    # Few lines arrive after month end, so booked lines that none of them can correct are aggregated without a line key.
    late_df = materialize(get_lines_paid_in_month(CURRENT))
    booked_df = nullify_unmatched_keys(
        get_lines_paid_in_month(PRIOR), late_df, "identity"
    )
    sums_df = reaggregate_sums(
        with_owner_key(booked_df.unionByName(late_df)), ["period", "identity", "site"]
    )

    # Flag corrections before dropping unattributable lines, which may still correct another line or be corrected.
    line_window = Window.partitionBy(
        "identity", when(isnull("identity"), struct("period", "owner_key"))
    )
    in_both_tables = F.min("period").over(line_window) != F.max("period").over(
        line_window
    )
    flagged_df = sums_df.withColumn("corrected", in_both_tables).filter(
        is_attributable(settings.site_owner_columns)
    )
    grouped = credit_sums(
        reaggregate_sums(flagged_df, ["period", "corrected"]), views.owner_rows(month)
    ).groupBy("salesperson")
    totals_df = grouped.agg(*_closing_aggs("revenue"), *_closing_aggs("profit"))
    return cast_decimals_to_double(
        refresh_file_table(
            totals_df, f"{output_folder(spark, settings)}/closed_months", month
        )
    )


def _closing_aggs(metric: str) -> list[Column]:
    is_late = is_current()
    is_corrected = col("corrected")
    return [
        total(metric, ~is_late).alias(f"booked_{metric}"),
        total(metric, is_late & ~is_corrected).alias(f"late_{metric}"),
        total(when(is_late, col(metric)).otherwise(-col(metric)), is_corrected).alias(
            f"{metric}_correction"
        ),
        total(metric, is_late | ~is_corrected).alias(f"final_{metric}"),
    ]
