"""Short-term forecasts from exponentially weighted averages, each with a backtest that starts a week earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    dayofweek,
    explode,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from tallyline.functions.dates import explode_date_range, pay_date
from tallyline.functions.measures import cast_decimals_to_double, total, totals
from tallyline.history.totals import daily_sums
from tallyline.plans.ledger import OrderViews
from tallyline.settings import DEFAULTS, ONE_DAY, Settings
from tallyline.sources.inputs import Source
from tallyline.workspace import materialize

DAYS_PER_WEEK = 7

# Exponential decay with a 14-day half-life.
DAILY_DECAY = 0.5 ** (1 / 14)


def month_end_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each salesperson's daily revenue through month end, alongside actual revenue where available.

    Weekly seasonality comes from the company-wide average line count (traffic) per weekday, as one salesperson's
    data is too sparse to estimate it. The level is the salesperson's recent revenue per unit of that traffic.
    """
    views = OrderViews(spark, source, settings)
    first_day = settings.prior_month_start
    daily = (
        daily_sums(views.net(), views)
        .groupBy("salesperson", "pay_date")
        .agg(*totals("line_count", "revenue"))
    )
    daily = materialize(cast_decimals_to_double(daily)).filter(
        col("pay_date").between(first_day, settings.last_day)
    )

    is_history = expr("pay_date < origin_date")
    salespeople = (
        daily.withColumn("origin_date", _forecast_origins(settings))
        .filter(is_history)
        .select("origin_date", "salesperson")
    )
    date_spine = salespeople.distinct().withColumn(
        "pay_date", explode_date_range(first_day, settings.month_end)
    )
    daily_filled = date_spine.join(daily, ["salesperson", "pay_date"], "left").fillna(0)

    by_weekday = Window.partitionBy("origin_date", dayofweek("pay_date"))
    by_salesperson = Window.partitionBy("origin_date", "salesperson")
    weight = when(is_history, _recency_weight("origin_date"))
    revenue = col("revenue")
    traffic = col("traffic")
    level = try_divide(
        F.sum(weight * revenue).over(by_salesperson),
        F.sum(weight * traffic).over(by_salesperson),
    )
    return (
        daily_filled.withColumn(
            "traffic", avg(when(is_history, col("line_count"))).over(by_weekday)
        )
        .select(
            "origin_date",
            "salesperson",
            "pay_date",
            when(col("pay_date") <= settings.last_day, revenue).alias("actual_revenue"),
            greatest(level * traffic, lit(0.0)).alias("forecast_revenue"),
        )
        .filter(~is_history)
    )


def sku_demand_forecast(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next week's units for every SKU with sales, alongside the previous week's units and actuals."""
    first_day = settings.prior_month_start
    daily = (
        OrderViews(spark, source, settings)
        .sales()
        .filter("sku IS NOT NULL AND quantity > 0")
        .select("sku", pay_date().alias("pay_date"), "quantity")
        .withColumn("week_start", _forecast_origins(settings))
    )
    age_days = datediff("week_start", "pay_date")
    history_days = datediff("week_start", lit(first_day))
    # Days without sales count too, so the weights of all days are summed as a geometric series.
    total_weight = (1 - F.pow(DAILY_DECAY, history_days)) / (1 - DAILY_DECAY)
    weighted_units = F.sum(
        when(
            age_days.between(1, history_days),
            _recency_weight("week_start") * col("quantity"),
        )
    )
    is_backtest = col("week_start") < settings.run_date
    return (
        daily.groupBy("week_start", "sku")
        .agg(
            total("quantity", age_days.between(1, DAYS_PER_WEEK)).alias(
                "last_week_units"
            ),
            when(
                is_backtest, total("quantity", age_days.between(1 - DAYS_PER_WEEK, 0))
            ).alias("actual_units"),
            (DAYS_PER_WEEK * weighted_units / total_weight).alias("forecast_units"),
        )
        .dropna(subset="forecast_units")
    )


def _forecast_origins(settings: Settings) -> Column:
    return explode(
        lit([settings.run_date - DAYS_PER_WEEK * ONE_DAY, settings.run_date])
    )


def _recency_weight(origin_col: str) -> Column:
    return F.pow(DAILY_DECAY, datediff(origin_col, "pay_date") - 1)
