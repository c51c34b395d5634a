"""Test model output rows and non-prediction columns on varied inputs, and model accuracy on held-out data."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, month

from tallyline import Frames
from tallyline.functions.parsing import parse_time
from tallyline.models import expected_profit, forecasts, refund_risk
from tallyline.models.mix_adjustment import mix_adjusted_margins
from tallyline.models.recommendations import account_sku_recommendations
from tallyline.models.segments import sku_segments
from tallyline.plans.ledger import OrderViews
from tallyline.settings import DEFAULTS
from tests.comparison import assert_tables_equal, run_reference_query, sorted_rows
from tests.support import LARGE_TABLE_CONF, session_options
from tests.tables import make_order_line, write_inputs


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positives = is_positive.sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (~is_positive).sum())


def make_holdout_sales(spark, input_dir, settings):
    orders = [
        make_order_line(sku="new", warehouse=None, developer=None, profit=None),
        make_order_line(sku=None, warehouse="new"),
    ]
    return OrderViews(
        spark, write_inputs(input_dir, current_orders=orders), settings
    ).sales()


@pytest.mark.parametrize(
    ("job", "view", "column", "lowest", "highest"),
    [
        (refund_risk.refund_risk_model, "current_items", "risk", 0, 1),
        (
            expected_profit.expected_profit_model,
            "estimated_sales",
            "expected_profit",
            -1e6,
            1e6,
        ),
        (forecasts.month_end_forecast, "forecast_days", "forecast_revenue", 0, 1e6),
        (forecasts.sku_demand_forecast, "forecast_weeks", "forecast_units", 0, 1e6),
        (sku_segments, "segmented_skus", "segment", 1, 5),
    ],
)
def test_every_row_has_prediction_in_range(
    spark, varied, job, view, column, lowest, highest
):
    result = job(spark, varied).toArrow()
    assert_tables_equal(result.drop_columns(column), run_reference_query(varied, view))
    assert all(lowest <= value <= highest for value in result[column].to_pylist())


def test_refund_risk_beats_platform_baseline_and_scores_unseen_sales(
    spark, sample, inputs, settings
):
    scored = (
        refund_risk.refund_risk_model(spark, sample, settings).toArrow().to_pandas()
    )
    training_items = (
        run_reference_query(sample, "sold_items").to_pandas().query("period == '上期'")
    )
    baseline_scores = scored["platform"].map(
        training_items.groupby("platform")["refunded"].mean()
    )
    baseline_auc = area_under_curve(baseline_scores, scored["refunded"])
    assert area_under_curve(scored["risk"], scored["refunded"]) >= baseline_auc + 0.03
    assert 1 / 1.5 <= scored["risk"].mean() / training_items["refunded"].mean() <= 1.5

    holdout_df = refund_risk.score(
        make_holdout_sales(spark, inputs, settings),
        f"{settings.output_dir}/models/refund_risk",
    )
    amazon_rate = training_items.query("platform == 'amazon'")["refunded"].mean()
    assert [row.risk for row in holdout_df.collect()] == pytest.approx(
        [amazon_rate] * 2, rel=0.05
    )


def test_refund_risk_does_not_leak_current_month_refunds(spark, tmp_path):
    prior = [
        make_order_line(order_code=code, order_type=order_type)
        for code, order_type in ((1, "sale"), (1, "refund"), (2, "sale"))
    ]

    def predict_risk(dir_name, *reversals):
        source = write_inputs(
            tmp_path / dir_name,
            prior_orders=prior,
            current_orders=[make_order_line(), *reversals],
        )
        return refund_risk.refund_risk_model(spark, source).first().risk

    assert predict_risk("kept") == predict_risk(
        "refunded", make_order_line(order_type="refund", warehouse="A", developer="A")
    )


def test_expected_profit_beats_flat_margin_without_target_leakage(
    spark, sample, inputs, settings
):
    orders_df = spark.read.parquet(f"{sample}/current_orders.parquet")
    masked_source = Frames(
        {"current_orders": orders_df.withColumn("profit", lit(None).cast("string"))},
        sample,
    )
    scored = expected_profit.expected_profit_model(spark, sample, settings).toArrow()
    assert_tables_equal(
        expected_profit.expected_profit_model(spark, masked_source).drop("profit"),
        scored.drop_columns("profit"),
    )

    sales = scored.to_pandas().dropna(subset="profit")
    training_sales = (
        run_reference_query(sample, "priced_sales")
        .to_pandas()
        .query("period == '上期'")
        .dropna(subset="profit")
    )
    baseline_profit = (
        sales["revenue"]
        * training_sales["profit"].sum()
        / training_sales["revenue"].sum()
    )
    assert (sales["expected_profit"] - sales["profit"]).abs().mean() <= 0.75 * (
        baseline_profit - sales["profit"]
    ).abs().mean()

    model_path = f"{settings.output_dir}/models/expected_profit"
    holdout_rows = expected_profit.score(
        make_holdout_sales(spark, inputs, settings), model_path
    ).collect()
    assert [-4 < row.expected_profit < 6 for row in holdout_rows] == [True, True]


def test_expected_profit_is_robust_to_single_outlier(spark, inputs):
    sales = [
        make_order_line(
            order_code=price, revenue=price, profit=round(0.8 * price - 5, 2)
        )
        for price in range(10, 400)
    ]
    outlier = make_order_line(
        order_code="x", sku="B", revenue="90000000000000", profit="-90000000000000"
    )
    source = write_inputs(
        inputs,
        prior_orders=[*sales, outlier],
        current_orders=[make_order_line(revenue="100")],
    )
    assert expected_profit.expected_profit_model(
        spark, source
    ).first().expected_profit == pytest.approx(75, abs=0.5)


def test_revenue_forecast_beats_previous_week_baseline(spark, sample):
    daily_revenue = (
        run_reference_query(sample, "daily_totals_merge")
        .to_pandas()
        .groupby(["salesperson", "pay_date"])["revenue"]
        .sum()
    )
    backtest_rows = forecasts.month_end_forecast(spark, sample).dropna().collect()
    week = pd.Timedelta(days=7)
    baseline_error = sum(
        abs(
            row.actual_revenue
            - daily_revenue.get((row.salesperson, row.pay_date - week), 0)
        )
        for row in backtest_rows
    )
    assert (
        sum(abs(row.actual_revenue - row.forecast_revenue) for row in backtest_rows)
        <= 0.95 * baseline_error
    )


def test_demand_forecast_beats_previous_week_baseline(spark, sample):
    backtest_rows = forecasts.sku_demand_forecast(spark, sample).dropna().collect()
    baseline_error = sum(
        abs(row.actual_units - row.last_week_units) for row in backtest_rows
    )
    assert (
        sum(abs(row.actual_units - row.forecast_units) for row in backtest_rows)
        < baseline_error
    )


def test_constant_sales_forecast_ignores_rows_outside_training_window(spark, inputs):
    constant_sales = [
        make_order_line(paid_at=day.date())
        for day in pd.date_range("2024-01-01", "2024-02-18")
    ]
    out_of_window_sales = [
        make_order_line(paid_at=day, revenue="5000", quantity="900")
        for day in ("2023-12-31", "2024-02-19")
    ]
    source = write_inputs(
        inputs, prior_orders=constant_sales, current_orders=out_of_window_sales
    )
    revenue_df = forecasts.month_end_forecast(spark, source).filter(
        "origin_date = '2024-02-19'"
    )
    assert [row.forecast_revenue for row in revenue_df.collect()] == pytest.approx(
        [10] * 11
    )
    units_df = forecasts.sku_demand_forecast(spark, source).filter(
        "week_start = '2024-02-19'"
    )
    assert units_df.first().forecast_units == pytest.approx(7)


def test_adjusted_margins_match_closed_form_ridge_regression(spark, varied):
    lines = (
        run_reference_query(varied, "attribute_orders")
        .to_pandas()
        .dropna(subset=["sku", "profit"])
    )
    sales = lines[
        ~lines["order_type"].isin(["refund", "resend"]) & (lines["revenue"] > 0)
    ]
    actual = (
        mix_adjusted_margins(spark, varied)
        .toArrow()
        .to_pandas()
        .set_index("salesperson")
    )
    assert actual["line_count"].to_dict() == Counter(sales["salesperson"])
    if sales.empty:
        return

    overall_margin = sales["profit"].sum() / sales["revenue"].sum()
    pair_totals = sales.groupby(["salesperson", "sku"], as_index=False)[
        ["revenue", "profit"]
    ].sum()
    salesperson_dummies = pd.get_dummies(pair_totals["salesperson"])
    design_matrix = np.hstack(
        [salesperson_dummies, pd.get_dummies(pair_totals["sku"])]
    ).astype(float)
    normal_matrix = design_matrix.T * pair_totals[
        "revenue"
    ].to_numpy() @ design_matrix + 100 * np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(
        normal_matrix,
        design_matrix.T
        @ (pair_totals["profit"] - overall_margin * pair_totals["revenue"]),
    )
    salesperson_totals = pair_totals.groupby("salesperson")[["revenue", "profit"]].sum()
    assert actual["margin"].to_dict() == pytest.approx(
        (salesperson_totals["profit"] / salesperson_totals["revenue"]).to_dict()
    )
    assert actual["adjusted_margin"].to_dict() == pytest.approx(
        dict(zip(salesperson_dummies, overall_margin + effects)), abs=1e-10
    )


def test_segments_are_compact_and_independent_of_partitioning(spark, sample):
    result = sku_segments(spark, sample).toArrow()
    with session_options(
        spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "5"}
    ):
        assert_tables_equal(sku_segments(spark, sample), result)

    skus = result.to_pandas()
    features = np.column_stack(
        [np.log(skus["sale_lines"]), np.log(skus["mean_revenue"]), skus["margin"]]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = skus["segment"].to_numpy() - 1
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_recommendations_recover_held_out_products_per_category(spark, inputs):
    rng = random.Random(3)
    orders = []
    held_out = set()
    skus_by_category = {
        category: [f"{category}{number}" for number in range(30)]
        for category in ("garden", "kitchen", "toy")
    }
    for category, skus in skus_by_category.items():
        for account in (f"{category}-shop{number}" for number in range(8)):
            held_out_skus = rng.sample(skus, 3)
            held_out |= {(account, sku) for sku in held_out_skus}
            orders += [
                make_order_line(account=account, sku=sku)
                for sku in skus
                if sku not in held_out_skus
            ]
    products = [
        (sku, sku, None, None) for skus in skus_by_category.values() for sku in skus
    ]
    source = write_inputs(inputs, current_orders=orders, products=products)

    recommendations_df = account_sku_recommendations(
        spark, source, count=3, peer_groups=3
    )
    assert set(sorted_rows(recommendations_df.select("account", "sku"))) == held_out


def test_peer_groups_beat_popularity_baseline_for_specialised_accounts(spark, samples):
    sample_dir = samples / "sf0.1"
    archive_df = spark.read.parquet(str(sample_dir / "archived_orders.parquet"))
    in_december = month(parse_time("paid_at")) == 12

    def make_source(orders_df):
        return Frames(
            {"current_orders": orders_df, "prior_orders": orders_df.limit(0)},
            otherwise=sample_dir,
        )

    holdout_df = (
        OrderViews(spark, make_source(archive_df.filter(in_december)), DEFAULTS)
        .sales()
        .filter("profit > 0")
    )

    def compute_hit_rate(**options):
        recommendations_df = account_sku_recommendations(
            spark, make_source(archive_df.filter(~in_december)), **options
        )
        return (
            recommendations_df.join(
                holdout_df, ["platform", "account", "sku"], "semi"
            ).count()
            / recommendations_df.count()
        )

    assert compute_hit_rate() > 1.1 * compute_hit_rate(peer_groups=1)


def test_recommends_remaining_eligible_skus_when_account_sells_nearly_all(
    spark, inputs
):
    skus = [f"K{number:03}" for number in range(200)]
    orders = [make_order_line(account="all", sku=sku) for sku in [*skus, "hazard"]] + [
        make_order_line(account="all", sku="loser", profit=-1)
    ]
    orders += [make_order_line(account="most", sku=sku) for sku in skus[:-2]]
    products = [(sku, None, None, None) for sku in [*skus, "loser"]] + [
        ("hazard", None, "侵权", None)
    ]
    recommendations_df = account_sku_recommendations(
        spark, write_inputs(inputs, current_orders=orders, products=products)
    )
    assert sorted_rows(recommendations_df.select("account", "place", "sku")) == [
        ("most", 1, "K198"),
        ("most", 2, "K199"),
    ]
