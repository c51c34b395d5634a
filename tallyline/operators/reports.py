"""Daily summary reports over attributed order lines.

Each is a single aggregation with conditional sums, so its input is scanned once and partially aggregated before
the shuffle. Inputs may be pre-aggregated; for the scorecard, loss-making lines must be aggregated separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallyline.functions.lines import has_value, is_aged, is_current, is_fba, is_loss
from tallyline.functions.measures import (
    growth_rate,
    coalesce_zero,
    subtotal,
    total,
    totals,
)
from tallyline.vocabulary import DEVELOPED


def totals_with_subtotals(
    lines: DataFrame, keys: Sequence[str], *subtotals: Column
) -> DataFrame:
    """Aggregate profit, revenue and any extra measures per group. Lines with a null key are excluded."""
    return (
        lines.groupBy(*keys)
        .agg(*totals("profit", "revenue"), *subtotals)
        .dropna(subset=list(keys))
    )


def aged_stock_value() -> Column:
    """Sum the purchase value of aged-stock lines, including refunds."""
    return subtotal("stock_value", is_aged()).alias("aged_stock_value")


def loss_profit() -> Column:
    """Sum the profit of loss-making sales."""
    return subtotal("profit", is_loss()).alias("loss_profit")


def regular_loss_profit() -> Column:
    """Sum the profit of loss-making sales, excluding aged stock, which is expected to sell at a loss."""
    return subtotal("profit", is_loss() & ~is_aged()).alias("regular_loss_profit")


def salesperson_totals(lines: DataFrame) -> DataFrame:
    """Sum profit and revenue per salesperson."""
    return totals_with_subtotals(lines, ["salesperson"])


def salesperson_scorecard(lines: DataFrame, *extra_measures: Column) -> DataFrame:
    """Aggregate totals, aged stock value and losses per salesperson. A subtotal with no matching lines is null."""
    measures = (
        aged_stock_value(),
        loss_profit(),
        regular_loss_profit(),
        *extra_measures,
    )
    return totals_with_subtotals(lines, ["salesperson"], *measures)


def salesperson_by_class(lines: DataFrame) -> DataFrame:
    """Sum profit and revenue per salesperson and stock class."""
    return totals_with_subtotals(lines, ["salesperson", "stock_class"])


def developer_totals(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum profit and revenue of newly developed products per developer."""
    return totals_with_subtotals(
        lines.filter(has_value("developed_flag", DEVELOPED)), [*group_cols, "developer"]
    )


def account_report(lines: DataFrame) -> DataFrame:
    """Sum revenue and profit per account name across platforms, with subtotals for FBA warehouses."""
    fba_measures = [
        total(name, is_fba()).alias(f"fba_{name}") for name in ("revenue", "profit")
    ]
    report_df = totals_with_subtotals(lines, ["account"], *fba_measures)
    return report_df.select("account", "revenue", "profit", "fba_revenue", "fba_profit")


def loss_lines(lines: DataFrame) -> DataFrame:
    """Filter to loss-making sales, adding a ``regular`` flag for those that were not aged stock."""
    return lines.filter(is_loss()).withColumn("regular", ~is_aged())


def compare_periods(lines: DataFrame, key: str) -> DataFrame:
    """Compare current and prior revenue and profit, with change and growth. A period with no lines is null."""
    measures = []
    for name in ("revenue", "profit"):
        current = subtotal(name, is_current())
        prior = subtotal(name, ~is_current())
        measures += [
            current.alias(f"current_{name}"),
            prior.alias(f"prior_{name}"),
            (coalesce_zero(current) - coalesce_zero(prior)).alias(f"{name}_change"),
            growth_rate(current, prior).alias(f"{name}_growth"),
        ]
    return lines.groupBy(key).agg(*measures).dropna(subset=key)
