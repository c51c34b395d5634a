"""Estimate the probability that a sold item is refunded.

The overall refund rate is multiplied by a relative risk for the item's platform, warehouse, developer
and SKU in turn. Each is the ratio of the group's observed refunds to those expected from earlier layers,
shrunk towards 1 for groups with little history: the posterior mean under a gamma prior.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    least,
    lit,
    log,
    when,
)

from tallyline.functions.lines import is_non_empty, is_refund, is_sale
from tallyline.functions.measures import total
from tallyline.models.layered import LayeredModel
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import ITEM_KEY
from tallyline.session import run_concurrently
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT, PRIOR
from tallyline.workspace import materialize, output_folder

# Prior strength: a pseudo-count added to both observed and expected refunds.
PRIOR_REFUNDS = 4.0


def _log_relative_risk() -> list[Column]:
    expected_refunds = total(expr("items * exp(log_risk)"))
    return [
        log((total("refunds") + PRIOR_REFUNDS) / (expected_refunds + PRIOR_REFUNDS))
    ]


MODEL = LayeredModel(
    layers={
        "overall": [],
        **{name: [name] for name in ("platform", "warehouse", "developer", "sku")},
    },
    parameters=["log_risk"],
    corrections=_log_relative_risk,
)


def refund_risk_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the refund model on the prior month, save it, and score the current month's items."""
    views = OrderViews(spark, source, settings)
    path = f"{output_folder(spark, settings)}/models/refund_risk"
    prior_items = sold_items(views.typed(PRIOR))
    current_items = sold_items(views.typed(CURRENT))
    _, items = run_concurrently(
        spark, partial(train, prior_items, path), partial(materialize, current_items)
    )
    return score(items, path).select(*ITEM_KEY, "refunded", "risk")


def sold_items(lines: DataFrame) -> DataFrame:
    """Return one row per sold item with a ``refunded`` flag. Attributes come from sale lines only."""
    is_sale_line = is_sale()
    attributes = (
        F.min(when(is_sale_line, col(name))).alias(name)
        for name in ("warehouse", "developer")
    )
    return (
        lines.filter(is_non_empty("order_code") & isnotnull("sku"))
        .groupBy(*ITEM_KEY)
        .agg(
            bool_or(is_sale_line).alias("sold"),
            bool_or(is_refund()).alias("refunded"),
            *attributes,
        )
        .filter("sold")
        .drop("sold")
    )


def train(items: DataFrame, path: str) -> None:
    """Fit the model to the output of ``sold_items`` and save it to ``path``."""
    grouped_items = items.groupBy("platform", "warehouse", "developer", "sku")
    MODEL.fit(
        grouped_items.agg(
            count("*").alias("items"), count_if("refunded").alias("refunds")
        ),
        path,
    )


def score(sales: DataFrame, path: str) -> DataFrame:
    """Add a ``risk`` column to items or sale lines using the model saved at ``path``."""
    return (
        MODEL.apply(sales, path)
        .withColumn("risk", least(exp("log_risk"), lit(1.0)))
        .drop("log_risk")
    )
