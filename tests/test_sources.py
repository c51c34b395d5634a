"""Test file and database sources, and the settings that filter their data."""

from __future__ import annotations

import csv
import uuid
from dataclasses import replace
from datetime import date

import pytest

from tallyline import CsvFolder, Database, Frames
from tallyline.analytics.people import salesperson_daily_progress
from tallyline.plans import daily, statements, steps
from tallyline.schemas import ORDER_COLUMNS
from tallyline.settings import DEFAULTS
from tallyline.sources.inputs import InputError
from tests.comparison import assert_tables_equal, run_reference_query, sorted_rows
from tests.support import create_df, session_options
from tests.tables import append_input_file, make_order_line, write_inputs


@pytest.fixture
def database():
    """Return an in-memory Derby database that runs in the Spark session's JVM, so no server is needed."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def test_order_columns_are_resolved_by_position(spark, inputs):
    append_input_file(
        inputs,
        "current_orders",
        [make_order_line()],
        columns=[f"字段 (第{number}.列)" for number in range(16)],
    )
    assert steps.scan_orders(spark, inputs).first().asDict() == dict(
        zip(ORDER_COLUMNS, make_order_line())
    )


def test_lookup_table_columns_are_resolved_by_name(spark, inputs):
    append_input_file(
        inputs,
        "developed",
        [("note", "A", "本月")],
        columns=["remark", "SKU", "list_period"],
    )
    assert sorted_rows(steps.developed_skus(spark, inputs)) == [("A",)]


def test_reads_partitioned_table(spark, inputs):
    developed_df = create_df(
        spark, "list_period string, sku string", [("next", "A"), ("other", "B")]
    )
    developed_df.write.partitionBy("list_period").parquet(
        str(inputs / "developed.parquet")
    )
    assert sorted_rows(steps.developed_skus(spark, inputs, sheet="next")) == [("A",)]


@pytest.mark.parametrize(
    ("table", "columns", "message"),
    [
        ("prior_orders", ORDER_COLUMNS[:15], "15 columns instead of 16"),
        ("current_orders", (*ORDER_COLUMNS, "extra"), "17 columns instead of 16"),
        ("products", ("sku", "product_title", "owner_uk"), "owner_us"),
        ("developed", ("sku",), "list_period"),
    ],
)
def test_schema_mismatch_fails_run_before_any_write(
    spark, tmp_path, settings, output, table, columns, message
):
    append_input_file(tmp_path / "wrong", table, [], columns)
    source = Frames(
        {table: tmp_path / "wrong"},
        otherwise=write_inputs(tmp_path / "right", current_orders=[make_order_line()]),
    )
    with pytest.raises(InputError, match=message):
        daily.daily_run(spark, source, settings)
    assert not output.exists()


def test_missing_table_error_includes_table_name(spark, inputs):
    with pytest.raises(InputError, match="new_listings"):
        steps.new_listing_skus(spark, inputs)


def test_reads_csv_exported_from_spreadsheet(spark, tmp_path):
    with (tmp_path / "products.csv").open(
        "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file).writerows(
            [
                ("sku", "owner_uk", "owner_us", "product_title"),
                ("007", "", "", '灯, "a"\nb '),
            ]
        )
    assert sorted_rows(steps.product_titles(spark, CsvFolder(str(tmp_path)))) == [
        ("007", '灯, "a"\nb ')
    ]


def test_non_multiline_csv_is_splittable_and_reads_no_text_as_null(spark, tmp_path):
    skus = ["\uffff", *map(str, range(3000))]
    (tmp_path / "new_listings.csv").write_text(
        "\n".join(["sku", *skus]), encoding="utf-8-sig"
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = CsvFolder(str(tmp_path), multi_line=False).load(spark, "new_listings")
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert sorted(row.sku for row in df.collect()) == sorted(skus)


def test_statement_table_is_refreshed_in_database(spark, tmp_path, database):
    old_source = write_inputs(
        tmp_path / "earlier", current_orders=[make_order_line(order_code="old")] * 3
    )
    new_source = write_inputs(
        tmp_path / "later",
        current_orders=[
            make_order_line(country=""),
            make_order_line(site=None, paid_at=None),
        ],
    )
    for source in (old_source, new_source, new_source):
        loaded_df = statements.load_statement_table(spark, source, database=database)
    assert_tables_equal(
        loaded_df, run_reference_query(new_source, "load_statement_table")
    )


def test_database_repr_hides_credentials():
    # This is a dummy password.
    assert "hunter2" not in repr(
        Database("jdbc:none://host?password=hunter2", {"password": "hunter2"})
    )


def test_strict_mode_fails_on_malformed_value_and_preserves_existing_output(
    spark, tmp_path, settings, output
):
    strict_settings = replace(settings, strict=True)
    # The malformed values are synthetic test data.
    tolerated_orders = [
        make_order_line(revenue=" ", paid_at=None),
        make_order_line(platform="other", profit="n/a"),
    ]
    statements.typed_orders(
        spark,
        write_inputs(tmp_path / "good", current_orders=tolerated_orders),
        strict_settings,
    )
    with pytest.raises(Exception, match="unreadable quantity: 1.5"):
        statements.typed_orders(
            spark,
            write_inputs(
                tmp_path / "bad", prior_orders=[make_order_line(quantity="1.5")]
            ),
            strict_settings,
        )

    stored_df = spark.read.parquet(
        str(output / "typed_orders" / "period=current" / "platform=amazon")
    )
    assert stored_df.count() == 1
    assert dict(stored_df.dtypes)["profit"] == "decimal(18,4)"


def test_jobs_run_from_stored_typed_orders(spark, awkward, settings, output):
    statements.typed_orders(spark, awkward, settings)
    source_without_orders = Frames(
        {"current_orders": None, "prior_orders": None}, otherwise=awkward
    )
    typed_settings = replace(DEFAULTS, typed_dir=str(output / "typed_orders"))
    for job in (statements.current_statement, statements.prior_statement):
        assert_tables_equal(
            job(spark, source_without_orders, typed_settings),
            run_reference_query(awkward, job.__name__),
        )


def test_platforms_and_excluded_skus_are_configurable(spark, inputs):
    source = write_inputs(
        inputs,
        current_orders=[
            make_order_line(),
            make_order_line(platform="fair", sku="TEST1"),
        ],
    )
    typed_df = statements.typed_orders(
        spark, source, replace(DEFAULTS, platforms=("fair",), excluded_skus=())
    )
    assert sorted_rows(typed_df.select("platform", "sku")) == [("fair", "TEST1")]


@pytest.mark.parametrize(
    ("sites", "credited"),
    [({"UK": "owner_uk", "IE": "owner_uk"}, [("IE", "una"), ("UK", "una")]), ({}, [])],
)
def test_ebay_site_mapping_is_configurable(spark, inputs, sites, credited):
    orders = [
        make_order_line(platform="ebay", site=site) for site in ("UK", "IE", "US")
    ]
    source = write_inputs(
        inputs, current_orders=orders, products=[("A", "Lamp", "Una", "Uri")]
    )
    attributed_df = statements.attribute_orders(
        spark, source, replace(DEFAULTS, site_owner_columns=sites)
    )
    assert sorted_rows(attributed_df.select("site", "salesperson")) == credited


def test_run_date_determines_cutoff_and_owner_month(spark, inputs):
    orders = [
        make_order_line(order_code=day, paid_at=day)
        for day in ("2023-12-31", "2024-01-01", "2024-01-02")
    ]
    owners = [("amazon", "shop", "Jan", "202401"), ("amazon", "shop", "Feb", "202402")]
    source = write_inputs(inputs, prior_orders=orders, account_owners=owners)

    def get_attributed_orders(run_date):
        statement_df = statements.prior_statement(
            spark, source, replace(DEFAULTS, run_date=run_date)
        )
        return sorted_rows(statement_df.select("order_code", "salesperson"))

    assert get_attributed_orders(date(2024, 2, 2)) == [("2023-12-31", "jan")]
    assert get_attributed_orders(date(2024, 2, 3)) == [
        ("2023-12-31", "feb"),
        ("2024-01-01", "feb"),
    ]


def test_daily_progress_handles_month_longer_than_prior_month(spark, inputs):
    prior = [
        make_order_line(paid_at=day)
        for day in ("2024-02-01", "2024-02-27", "2024-02-28")
    ]
    source = write_inputs(
        inputs,
        prior_orders=prior,
        current_orders=[make_order_line(paid_at="2024-03-30")],
    )
    progress_df = salesperson_daily_progress(
        spark, source, replace(DEFAULTS, run_date=date(2024, 3, 31))
    )
    days = progress_df.orderBy("pay_date").collect()
    assert [day.revenue_to_date for day in days] == [0] * 29 + [10]
    assert [day.prior_revenue_to_date for day in days] == [10] * 26 + [20] + [None] * 3
