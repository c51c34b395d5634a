"""Test that estimates and samples match exact results within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tallyline import Frames
from tallyline.analytics import estimates
from tallyline.analytics.people import credit_audit_sample
from tests.comparison import run_reference_query, sorted_rows
from tests.tables import DEFAULT_SALE


def exact_counts(lines):
    rows = []
    for group_key, group in lines.groupby(["period", "section", "bucket"]):
        orders = group.loc[
            group["order_code"].fillna("") != "", ["platform", "order_code"]
        ].drop_duplicates()
        rows.append((*group_key, len(group), len(orders), group["sku"].nunique()))
    return sorted(rows)


def assert_counts_close(result, lines):
    actual = sorted(sorted_rows(result))
    expected = exact_counts(lines)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=0.05, abs=2)
        assert [count == 0 for count in actual_row[4:]] == [
            count == 0 for count in expected_row[4:]
        ]


def test_approx_distinct_counts_over_full_and_partial_date_ranges(
    spark, varied, settings, output
):
    lines = run_reference_query(varied, "bucketed_lines").to_pandas()
    assert_counts_close(
        estimates.approx_distinct_orders(spark, varied, settings), lines
    )

    summaries_df = spark.read.parquet(str(output / "daily_bucket_summaries"))
    recent_df = estimates.distinct_estimates(
        summaries_df.filter("pay_date >= '2024-02-12'")
    )
    assert_counts_close(recent_df, lines[lines["paid_at"] >= "2024-02-12"])


def test_margin_quantile_rank_error_is_within_one_percent(spark, varied):
    expected = sorted_rows(run_reference_query(varied, "sale_margins"))
    actual = sorted_rows(estimates.approx_margin_quantiles(spark, varied))
    assert [row[:3] for row in actual] == [(*row[:2], len(row[2])) for row in expected]
    for row, (*_, margins) in zip(actual, expected):
        assert min(margins) - 1e-9 <= row[3] <= row[4] <= row[5] <= max(margins) + 1e-9
        for quantile, estimate in zip(estimates.QUANTILES.values(), row[3:]):
            assert (
                sum(margin < estimate - 1e-6 for margin in margins)
                <= (quantile + 0.01) * len(margins) + 1
            )
            assert (
                sum(margin > estimate + 1e-6 for margin in margins)
                <= (1.01 - quantile) * len(margins) + 1
            )


def test_heavy_hitters_include_frequent_and_exclude_infrequent_skus(spark, varied):
    sales = sorted_rows(
        run_reference_query(varied, "sale_lines")
        .select(["platform", "sku"])
        .drop_null()
    )
    sku_counts = Counter(sales)
    platform_counts = Counter(platform for platform, _ in sales)
    heavy_hitters = {
        (row.platform, row.sku): row
        for row in estimates.heavy_hitter_skus(spark, varied).collect()
    }
    assert heavy_hitters.keys() >= {
        key
        for key, count in sku_counts.items()
        if count >= 0.005 * platform_counts[key[0]]
    }
    for key, row in heavy_hitters.items():
        assert row.platform_lines == platform_counts[row.platform]
        assert sku_counts[key] >= 0.004 * row.platform_lines
        assert abs(row.line_estimate - sku_counts[key]) <= 0.001 * row.platform_lines


@pytest.mark.parametrize("min_share", [0.005, 0.0002])
def test_heavy_hitter_error_bound_holds_with_more_skus_than_counters(spark, min_share):
    num_lines = 400_000
    bucket_size = round(min_share * 400_000 / 10)
    # Three SKUs have 1.0, 1.1 and 0.7 times min_share. All remaining lines have a unique SKU.
    bucket_expr = f"id * 7919 % {num_lines} div {bucket_size}"
    sku_expr = f"CASE WHEN {bucket_expr} < 10 THEN 'at' WHEN {bucket_expr} < 21 THEN 'over' WHEN {bucket_expr} < 28 THEN 'under' END"
    columns = {name: lit(value) for name, value in DEFAULT_SALE.items()} | {
        "sku": expr(f"nvl({sku_expr}, string(id))")
    }
    orders_df = spark.range(num_lines).withColumns(columns).drop("id")
    source = Frames({"current_orders": orders_df, "prior_orders": orders_df.limit(0)})
    heavy_hitters_df = estimates.heavy_hitter_skus(
        spark, source, min_share=min_share
    ).select("sku", "line_estimate")
    assert dict(heavy_hitters_df.collect()) == pytest.approx(
        {"at": 10 * bucket_size, "over": 11 * bucket_size}, abs=bucket_size
    )


def test_audit_sample_is_uniform_per_salesperson(spark, varied):
    audit_sample = credit_audit_sample(spark, varied).toArrow()
    line_columns = [
        column
        for column in audit_sample.column_names
        if column not in ("draw_number", "weight")
    ]
    population = run_reference_query(varied, "attribute_orders").select(line_columns)
    assert Counter(sorted_rows(audit_sample.select(line_columns))) <= Counter(
        sorted_rows(population)
    )

    stratum_sizes = Counter(population["salesperson"].to_pylist())
    assert sorted(
        sorted_rows(audit_sample.select(["salesperson", "draw_number", "weight"]))
    ) == sorted(
        (salesperson, index + 1, size / min(size, 20))
        for salesperson, size in stratum_sizes.items()
        for index in range(min(size, 20))
    )
    for column in ("paid_at", "profit") if stratum_sizes else ():
        lines = population.select(["salesperson", column]).to_pandas()
        rank = lines.groupby("salesperson")[column].rank(na_option="top")
        lines["percentile"] = (rank - 0.5) / lines["salesperson"].map(stratum_sizes)
        percentiles = (
            audit_sample.select(["salesperson", column])
            .to_pandas()
            .merge(lines.drop_duplicates())["percentile"]
        )
        assert percentiles.mean() == pytest.approx(
            0.5, abs=1.5 / math.sqrt(audit_sample.num_rows)
        )
