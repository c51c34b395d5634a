"""Order table audits: unparseable values, duplicates, out-of-period payments and mistyped SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    length,
    lit,
    negative,
    struct,
    trim,
    when,
)

from tallyline.functions.dates import midnight
from tallyline.functions.lines import has_value, is_current, is_non_empty
from tallyline.functions.measures import (
    cast_decimals_to_double,
    coalesce_zero,
    total,
    totals,
)
from tallyline.operators.catalogue import catalogue_skus
from tallyline.operators.cleaning import PARSERS, is_unparseable
from tallyline.operators.near_matches import find_nearest_codes
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import LINE_KEY, ORDER_COLUMNS
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.tables import replace_table
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT, PRIOR
from tallyline.workspace import materialize, output_folder


def order_quarantine(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine raw rows with an unparseable number or timestamp, listing the invalid columns in ``bad_columns``.

    Accepted and quarantined rows are written to separate partitions in a single pass. Row counts per period
    are stored alongside them.
    """
    output_dir = f"{output_folder(spark, settings)}/order_validation"
    bad_columns = concat_ws(
        ",", *(when(is_unparseable(name), name) for name in PARSERS)
    )
    validated_df = (
        OrderViews(spark, source, settings).raw().withColumn("bad_columns", bad_columns)
    )
    status = when(has_value("bad_columns", ""), "accepted").otherwise("quarantined")
    stored_df = replace_table(
        validated_df.withColumn("verdict", status), f"{output_dir}/rows", ["verdict"]
    )

    is_quarantined = col("verdict") == "quarantined"
    counts_df = stored_df.groupBy("period").agg(
        count("*").alias("input_count"),
        count_if(~is_quarantined).alias("accepted_count"),
        count_if(is_quarantined).alias("quarantined_count"),
    )
    replace_table(
        _build_periods_df(spark).join(counts_df, "period", "left").fillna(0),
        f"{output_dir}/counts",
    )
    return stored_df.filter(is_quarantined).drop("verdict")


def order_column_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile every raw order column per period, to catch a broken export before the reports run."""
    long_df = (
        OrderViews(spark, source, settings)
        .raw()
        .unpivot("period", list(ORDER_COLUMNS), "column_name", "value")
    )
    value_counts_df = long_df.groupBy("period", "column_name", "value").agg(
        count("*").alias("copies")
    )

    value, trimmed = col("value"), trim("value")
    most_frequent = F.min(
        when(value.isNotNull(), struct(negative("copies"), "value", "copies"))
    )
    profile_df = value_counts_df.groupBy("period", "column_name").agg(
        total("copies").alias("row_count"),
        total("copies", value.isNull()).alias("null_count"),
        total("copies", trimmed == "").alias("blank_count"),
        total("copies", (trimmed != "") & (trimmed != value)).alias("padded_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        most_frequent["copies"].alias("top_count"),
    )
    # Emit a row for every period and column so that an empty export still shows up in the profile.
    expected_df = _build_periods_df(spark).withColumn(
        "column_name", explode(lit(list(ORDER_COLUMNS)))
    )
    count_cols = [name for name in profile_df.columns if name.endswith("_count")]
    return expected_df.join(profile_df, ["period", "column_name"], "left").fillna(
        0, count_cols
    )


def duplicate_order_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find exact duplicate raw rows, within one order table or across both."""
    return (
        OrderViews(spark, source, settings)
        .raw()
        .groupBy(*ORDER_COLUMNS)
        .agg(
            count_if(is_current()).alias("current_copies"),
            count_if(~is_current()).alias("prior_copies"),
        )
        .filter("current_copies + prior_copies > 1")
    )


def redelivered_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List prior-month lines that reappear in the current month's table, with their profit corrections.

    The daily reports count these lines in full in both months, although only the correction is new.
    ``profit_change`` is the change in average profit per row. ``repeat_effect`` is the remaining difference in
    total profit between the two tables, which is caused only by duplicate rows.
    """
    in_current = is_current()
    return cast_decimals_to_double(
        OrderViews(spark, source, settings)
        .net()
        .filter(is_non_empty("order_code"))
        .groupBy(*LINE_KEY)
        .agg(
            count_if(~in_current).alias("prior_copies"),
            count_if(in_current).alias("current_copies"),
            total("revenue", in_current).alias("current_revenue"),
            total("profit", ~in_current).alias("prior_profit"),
            total("profit", in_current).alias("current_profit"),
        )
        .filter("prior_copies > 0 AND current_copies > 0")
        .withColumn(
            "profit_change",
            expr("current_profit / current_copies - prior_profit / prior_copies"),
        )
        .withColumn(
            "repeat_effect", expr("current_profit - prior_profit - profit_change")
        )
    )


def payment_period_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate lines paid before, within or after their table's period, which the reports assume is correct."""
    paid_at = col("paid_at")
    month_start = midnight(settings.month_start)
    start = when(is_current(), month_start).otherwise(
        midnight(settings.prior_month_start)
    )
    end = when(is_current(), midnight(settings.run_date)).otherwise(month_start)
    timing = (
        when(paid_at.isNull(), "missing")
        .when(paid_at < start, "before")
        .when(paid_at < end, "inside")
    )
    return cast_decimals_to_double(
        OrderViews(spark, source, settings)
        .net()
        .groupBy("period", "platform", timing.otherwise("after").alias("timing"))
        .agg(
            count("*").alias("line_count"),
            *totals("revenue", "profit"),
            F.min("paid_at").alias("first_paid_at"),
            F.max("paid_at").alias("last_paid_at"),
        )
    )


def repeated_order_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag orders that appear to repeat the order total on every line, which overstates total revenue."""
    return cast_decimals_to_double(
        find_orders_with_repeated_revenue(OrderViews(spark, source, settings).sales())
    )


def find_orders_with_repeated_revenue(sales_df: DataFrame) -> DataFrame:
    """Return multi-SKU orders whose sale lines all have the same positive revenue."""
    orders_df = (
        sales_df.filter(is_non_empty("order_code"))
        .groupBy("period", "platform", "order_code")
        .agg(
            count("*").alias("line_count"),
            count_distinct("sku").alias("sku_count"),
            F.min(coalesce_zero("revenue")).alias("line_revenue"),
            F.max("revenue").alias("highest"),
        )
    )
    flagged_df = orders_df.filter(
        "sku_count > 1 AND line_revenue > 0 AND line_revenue = highest"
    ).drop("highest")
    return flagged_df.withColumn(
        "excess_revenue", expr("line_revenue * (line_count - 1)")
    )


def unknown_sku_matches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List ordered SKUs missing from the catalogue, suggesting a match within edit distance 1 where one exists."""
    views = OrderViews(spark, source, settings)
    catalogue_df = catalogue_skus(views.table("products"))
    sku_counts_df = (
        views.typed()
        .dropna(subset="sku")
        .groupBy("sku")
        .agg(count("*").alias("line_count"))
    )
    unknown_df = materialize(sku_counts_df.join(catalogue_df, "sku", "anti"))
    return unknown_df.join(
        find_nearest_codes(unknown_df, catalogue_df, "sku"), "sku", "left"
    ).select(
        "sku",
        "line_count",
        col("suggestion").alias("suggested_sku"),
        "distance",
        coalesce_zero("candidate_count").alias("candidate_count"),
    )


def _build_periods_df(spark: SparkSession) -> DataFrame:
    return spark.range(0, 1, numPartitions=1).select(
        explode(lit([CURRENT, PRIOR])).alias("period")
    )
