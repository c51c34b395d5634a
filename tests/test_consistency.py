"""Test that metrics reconcile across jobs."""

from __future__ import annotations

from functools import cache

import pytest

from tallyline.jobs import discover_jobs

AMOUNT_COLUMNS = ["revenue", "profit"]


@pytest.fixture(scope="module")
def result(spark, awkward):
    return cache(
        lambda job_name: discover_jobs()[job_name](spark, awkward).toArrow().to_pandas()
    )


@pytest.fixture
def scorecard(result):
    return result("salesperson_scorecard").set_index("salesperson").sort_index()


@pytest.fixture
def stages(result):
    return result("statement_reconciliation").set_index("stage")


def approx_array(expected):
    return pytest.approx(expected.to_numpy(dtype=float))


def test_class_totals_match_scorecard_per_salesperson(result, scorecard):
    assert result("salesperson_by_class").groupby("salesperson")[
        AMOUNT_COLUMNS
    ].sum().values == approx_array(scorecard[AMOUNT_COLUMNS])


def test_loss_lines_sum_to_scorecard_losses(result, scorecard):
    losses = result("loss_lines")
    for column, lines in (
        ("loss_profit", losses),
        ("regular_loss_profit", losses[losses["regular"]]),
    ):
        assert lines.groupby("salesperson")["profit"].sum().values == approx_array(
            scorecard[column].dropna()
        )


def test_uk_and_non_uk_sites_sum_to_credited_total(result, stages):
    uk_section = result("site_report").query("period == '本期' and section == 'uk'")
    assert uk_section[AMOUNT_COLUMNS].sum().values == approx_array(
        stages.loc["owners", AMOUNT_COLUMNS]
    )


def test_unassigned_revenue_matches_scorecard_fallback_row(result, scorecard):
    assert result("unassigned_revenue")[AMOUNT_COLUMNS].sum().values == approx_array(
        scorecard.loc["未指定", AMOUNT_COLUMNS]
    )


def test_owner_conflict_excess_matches_attribution_increase(result, stages):
    excess = result("owner_conflicts")[["excess_revenue", "excess_profit"]].sum()
    assert excess.values == approx_array(
        stages.loc["owners", ["revenue_change", "profit_change"]]
    )


def test_split_credit_sums_to_company_totals(result, stages):
    shares = result("split_credit_totals")[["line_share", *AMOUNT_COLUMNS]].sum()
    assert shares.values == approx_array(
        stages.loc["sites", ["line_count", *AMOUNT_COLUMNS]]
    )


def test_every_raw_line_is_either_dropped_or_credited(result, stages):
    dropped_count = (
        result("dropped_line_audit").query("period == '本期'")["line_count"].sum()
    )
    assert (
        dropped_count + stages.loc["sites", "line_count"]
        == stages.loc["raw", "line_count"]
    )


def test_profit_bridge_reconciles_prior_profit_to_scorecard(result, scorecard):
    bridge = (
        result("profit_bridge").set_index("salesperson").drop(columns="current_profit")
    )
    assert bridge.sum(axis=1).values == approx_array(
        scorecard["profit"].reindex(bridge.index, fill_value=0)
    )
