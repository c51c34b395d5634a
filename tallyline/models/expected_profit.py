"""Expected profit per sales line.

Each line records its revenue and cost of goods; the model estimates the remaining selling cost. This is
a fraction of revenue, such as fees, plus an amount per unit, such as postage. Both are fitted globally
and then corrected by ridge regression per shipping channel and per SKU.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, try_divide

from tallyline.audits.orders import find_orders_with_repeated_revenue
from tallyline.functions.measures import cast_decimals_to_double, total
from tallyline.models.layered import LayeredModel
from tallyline.operators.joins import lookup_join
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import ITEM_KEY
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT, PRIOR
from tallyline.workspace import materialize, output_folder

# Shrinks each correction towards zero, equivalent to adding this many typical lines with zero residual.
RIDGE_PENALTY = 1.0


def _ridge_step() -> list[Column]:
    """Solve the 2x2 ridge normal equations on the residuals of the current parameters."""
    ridge = 1 + try_divide(lit(RIDGE_PENALTY), F.sum("lines"))
    revenue_sq = F.sum("revenue_sq") * ridge
    units_sq = F.sum("units_sq") * ridge
    cross = F.sum("revenue_units")
    revenue_rhs = total(
        expr("revenue_cost - fee_share * revenue_sq - per_unit * revenue_units")
    )
    units_rhs = total(
        expr("units_cost - fee_share * revenue_units - per_unit * units_sq")
    )
    determinant = revenue_sq * units_sq - cross * cross
    return [
        try_divide(revenue_rhs * units_sq - units_rhs * cross, determinant),
        try_divide(units_rhs * revenue_sq - revenue_rhs * cross, determinant),
    ]


MODEL = LayeredModel(
    layers={"overall": [], "channel": ["platform", "warehouse"], "sku": ["sku"]},
    parameters=["fee_share", "per_unit"],
    corrections=_ridge_step,
)


def expected_profit_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    cost_limit: float = 3.0,
) -> DataFrame:
    """Train on last month's sales, save the model, and predict the profit of this month's sales.

    Sales must have positive revenue, quantity and unit cost. Orders that repeat their total on every line are
    excluded, since their revenue is not line-level. For training, selling cost is clipped to plus or minus
    ``cost_limit`` times the line's revenue, so that a mistyped profit cannot dominate the fit.
    """
    views = OrderViews(spark, source, settings)
    path = f"{output_folder(spark, settings)}/models/expected_profit"
    order_key = ["period", "platform", "order_code"]
    invalid_orders = materialize(
        find_orders_with_repeated_revenue(views.sales()).select(*order_key)
    )

    def get_valid_sales(period: str) -> DataFrame:
        sales = lookup_join(views.sales(period), invalid_orders, order_key, "anti")
        return sales.filter("revenue > 0 AND quantity > 0 AND unit_cost > 0")

    train(get_valid_sales(PRIOR), path, cost_limit)
    return cast_decimals_to_double(
        score(get_valid_sales(CURRENT), path).select(
            *ITEM_KEY, "paid_at", "revenue", "profit", "expected_profit"
        )
    )


def train(sales: DataFrame, path: str, cost_limit: float) -> None:
    """Fit the model on sales with a non-null profit and save it to ``path``."""
    revenue = col("revenue").cast("double")
    units = col("quantity").cast("double")
    raw_cost = _gross_profit() - col("profit")
    cost = greatest(least(raw_cost, cost_limit * revenue), -cost_limit * revenue)
    # Errors grow with line size, so use inverse-variance weights. This also stops one huge line dominating the fit.
    weight = F.pow(revenue + units, -2)
    sufficient_stats = (
        sales.dropna(subset="profit")
        .groupBy("platform", "warehouse", "sku")
        .agg(
            count("*").alias("lines"),
            F.sum(weight * revenue * revenue).alias("revenue_sq"),
            F.sum(weight * revenue * units).alias("revenue_units"),
            F.sum(weight * units * units).alias("units_sq"),
            F.sum(weight * revenue * cost).alias("revenue_cost"),
            F.sum(weight * units * cost).alias("units_cost"),
        )
    )
    MODEL.fit(sufficient_stats, path)


def score(sales: DataFrame, path: str) -> DataFrame:
    """Add ``expected_profit`` to sales lines using a saved model. The ``profit`` column is not used."""
    expected = _gross_profit() - expr("fee_share * revenue + per_unit * quantity")
    return (
        MODEL.apply(sales, path)
        .withColumn("expected_profit", expected)
        .drop(*MODEL.parameters)
    )


def _gross_profit() -> Column:
    return expr("CAST(revenue - quantity * unit_cost AS DOUBLE)")
