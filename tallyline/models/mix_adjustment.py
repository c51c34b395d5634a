"""Estimate each salesperson's effect on margin, controlling for SKU mix.

A line's margin is modelled as the overall margin plus a salesperson effect and a SKU effect, fitted by
revenue-weighted ridge regression. Given the salesperson effects, each SKU effect has a closed form.
Substituting it leaves a linear system in the salesperson effects, solved by the conjugate gradient method
with one pass over the SKUs per iteration. Only per-salesperson aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    row_number,
)

from tallyline.functions.measures import safe_divide, totals
from tallyline.operators.joins import lookup_join
from tallyline.plans.ledger import OrderViews
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT
from tallyline.workspace import materialize

# Convergence tolerance for the residual norm, relative to its initial value.
TOLERANCE = 1e-12
MAX_ITERATIONS = 1000


def mix_adjusted_margins(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    ridge: float = 100.0,
    max_people: int = 20_000,
) -> DataFrame:
    """Return each salesperson's current-month margin, both actual and adjusted to an average SKU mix.

    ``ridge`` is the penalty in units of revenue: effects supported by much less revenue shrink towards 0.
    The solver's vectors are held on the driver, so more than ``max_people`` salespeople raises ``ValueError``.
    """
    views = OrderViews(spark, source, settings)
    sales = views.sales(CURRENT).filter(
        "sku IS NOT NULL AND profit IS NOT NULL AND revenue > 0"
    )
    grouped_sales = views.credit_sums(sales, ["sku"]).groupBy("salesperson", "sku")
    pair_totals = materialize(
        grouped_sales.agg(*totals("line_count", "revenue", "profit"))
    )
    person_totals = materialize(
        pair_totals.groupBy("salesperson").agg(
            *totals("line_count", "revenue", "profit")
        )
    )
    if person_totals.count() > max_people:
        raise ValueError(f"there are more than max_people={max_people} salespeople")
    # One row per salesperson, each assigned an index into the solver's vectors.
    full_window = Window.orderBy("salesperson").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    people = materialize(
        person_totals.select(
            "*",
            (row_number().over(Window.orderBy("salesperson")) - 1).alias("person"),
            safe_divide(
                F.sum("profit").over(full_window), F.sum("revenue").over(full_window)
            ).alias("overall"),
        )
    )
    indexed = lookup_join(
        pair_totals,
        people.select("salesperson", "person", "overall"),
        ["salesperson"],
        "inner",
    )
    effect = get(lit(_fit_salesperson_effects(indexed, ridge)), "person")
    return people.select(
        "salesperson",
        "line_count",
        safe_divide("profit", "revenue").alias("margin"),
        (col("overall") + effect).alias("adjusted_margin"),
    )


def _fit_salesperson_effects(pair_totals: DataFrame, ridge: float) -> np.ndarray:
    seller = expr(
        "struct(person, double(revenue) AS weight, profit - overall * revenue AS surplus)"
    )
    # Each SKU's list is bounded by the number of salespeople, regardless of its line count.
    skus = materialize(
        pair_totals.groupBy("sku").agg(
            collect_list(seller).alias("sellers"),
            (F.sum(seller["weight"]) + ridge).alias("sku_weight"),
            F.sum(seller["surplus"]).alias("sku_surplus"),
        )
    )

    def matvec(vector: np.ndarray) -> np.ndarray:
        effects = lit(vector)
        weighted_sum = aggregate(
            "sellers", lit(0.0), lambda acc, x: acc + x.weight * effects[x.person]
        )
        person_term = col("weight") * (get(effects, "person") - col("absorbed"))
        (sums,) = _sum_by_salesperson(
            skus.withColumn("absorbed", weighted_sum / col("sku_weight")), person_term
        )
        return sums + ridge * vector

    rhs, diagonal = _sum_by_salesperson(
        skus,
        expr("surplus - weight * sku_surplus / sku_weight"),
        expr("weight * (1 - weight / sku_weight)"),
    )
    return _solve_conjugate_gradient(matvec, rhs, diagonal + ridge)


def _sum_by_salesperson(skus: DataFrame, *values: Column) -> np.ndarray:
    sums = (
        skus.select("*", inline("sellers"))
        .groupBy("person")
        .agg(*map(F.sum, values))
        .collect()
    )
    return np.array(sorted(sums), dtype=float).reshape(-1, 1 + len(values)).T[1:]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite matrix, using a Jacobi (diagonal) preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(MAX_ITERATIONS):
        if error <= TOLERANCE**2 * initial_error:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    raise ArithmeticError(f"the effects did not converge in {MAX_ITERATIONS} steps")
