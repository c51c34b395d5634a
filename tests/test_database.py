"""Test JDBC queries and extracts. Derby runs embedded in the Spark session's JVM, so no server is needed."""

from __future__ import annotations

import re
import uuid
from dataclasses import replace

import pytest

from tallyline import Database, Frames
from tallyline.plans import daily, reports, steps
from tallyline.plans.extracts import EXTRACTED_TABLES, source_extract
from tallyline.schemas import input_columns
from tallyline.settings import DEFAULTS
from tallyline.sources import reader
from tallyline.sources.inputs import InputError
from tallyline.sources.slices import (
    hash_partition_predicates,
    range_partition_predicates,
)
from tests.comparison import assert_tables_equal, run_reference_query, sorted_rows
from tests.support import data_files, get_physical_plan, session_options
from tests.tables import make_edge_case_tables, write_inputs

TABLE_NAMES = {"current_orders": "live_orders", "products": "goods"}
COLUMN_NAMES = {
    "current_orders": {
        name: f"c{index}"
        for index, name in enumerate(input_columns(DEFAULTS)["current_orders"])
    },
    "account_owners": {"salesperson": "manager", "owner_month": "created"},
    "products": {"sku": "goodsCode", "product_title": "goodsName"},
}


@pytest.fixture(scope="module")
def tables():
    return make_edge_case_tables(300)


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tables):
    return write_inputs(tmp_path_factory.mktemp("copy"), **tables)


@pytest.fixture(scope="module")
def database(spark, tables):
    """Load the four large tables into Derby under source-system names, adding an unused column to the lookup tables."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()
    for table in EXTRACTED_TABLES:
        quoted_columns = [
            f'"{COLUMN_NAMES.get(table, {}).get(name, name)}"'
            for name in input_columns(DEFAULTS)[table]
        ]
        column_defs = [
            f"{name} VARCHAR(100)"
            for name in quoted_columns + ["remark"] * (not table.endswith("orders"))
        ]
        statement.execute(
            f"CREATE TABLE {TABLE_NAMES.get(table, table)} ({', '.join(column_defs)})"
        )
        for start in range(0, len(tables[table]), 50):
            literal_rows = [
                ["NULL" if value is None else f"'{value}'" for value in row]
                for row in tables[table][start:][:50]
            ]
            values = ", ".join(f"({', '.join(row)})" for row in literal_rows)
            statement.execute(
                f"INSERT INTO {TABLE_NAMES.get(table, table)} ({', '.join(quoted_columns)}) VALUES {values}"
            )
    connection.close()
    return Database(url, table_names=TABLE_NAMES, column_names=COLUMN_NAMES)


@pytest.fixture
def requests(spark, monkeypatch):
    """Capture every DataFrame fetched from a database during the test."""
    fetched_dfs = []
    original_materialize = reader.materialize
    monkeypatch.setattr(
        reader,
        "materialize",
        lambda df: fetched_dfs.append(df) or original_materialize(df),
    )
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield fetched_dfs


def find_jdbc_scans(dfs, table):
    return [
        line
        for df in dfs
        for line in get_physical_plan(df).splitlines()
        if f"JDBCRelation({table})" in line
    ]


def test_report_pushes_down_filters_and_prunes_columns(
    spark, database, folder, requests
):
    source = Frames(dict.fromkeys(EXTRACTED_TABLES, database), otherwise=folder)
    assert_tables_equal(
        reports.salesperson_scorecard(spark, source),
        run_reference_query(folder, "salesperson_scorecard"),
    )

    platforms = re.findall(
        r"\*EqualTo\(c1,(\w+)\)", "".join(find_jdbc_scans(requests, "live_orders"))
    )
    assert sorted(platforms) == sorted(DEFAULTS.platforms)
    (owners_scan,) = find_jdbc_scans(requests, "account_owners")
    assert (
        "*EqualTo(created,202402)" in owners_scan
        and "*Not(In(manager" in owners_scan
        and "REMARK" not in owners_scan
    )
    (products_scan,) = find_jdbc_scans(requests, "goods")
    assert "*Or(Not(In(owner_uk" in products_scan and not re.search(
        "goodsName|REMARK", products_scan
    )
    assert not find_jdbc_scans(requests, "prior_orders")


@pytest.mark.parametrize(
    "slices",
    [
        [],
        hash_partition_predicates('LENGTH("c5")', 3),
        range_partition_predicates('"c5"', ["'150'", "'b'"]),
    ],
)
def test_partitioned_read_returns_each_order_row_once(
    spark, database, folder, requests, slices
):
    partitioned_source = replace(database, slices={"current_orders": slices})
    assert_tables_equal(
        steps.scan_orders(spark, partitioned_source),
        run_reference_query(folder, "scan_orders"),
    )
    assert requests[0].selectExpr("spark_partition_id()").distinct().count() >= (
        8 if slices else 4
    )
    assert_tables_equal(
        steps.bind_order_columns(spark, partitioned_source),
        run_reference_query(folder, "bind_order_columns"),
    )


def test_daily_run_uses_extracts_without_database(
    spark, database, folder, requests, settings, output
):
    assert_tables_equal(
        source_extract(spark, database, settings),
        run_reference_query(folder, "source_extract"),
    )
    assert sorted(
        "goodsName" in scan and "owner_uk" not in scan
        for scan in find_jdbc_scans(requests, "goods")
    ) == [0, 1]

    extracts = Frames(
        dict.fromkeys(EXTRACTED_TABLES, output / "extracts"), otherwise=folder
    )
    assert_tables_equal(
        daily.daily_run(spark, extracts), run_reference_query(folder, "daily_run")
    )


def test_extracts_are_overwritten_unless_mapped_column_is_missing(
    spark, database, inputs, settings, output
):
    source_extract(spark, database, settings)
    files_before = data_files(output)
    invalid_source = replace(
        database, column_names=COLUMN_NAMES | {"products": {"sku": "productCode"}}
    )
    with pytest.raises(InputError, match="productCode"):
        source_extract(spark, invalid_source, settings)
    assert data_files(output) == files_before

    updated_source = write_inputs(inputs, products=[("A", "Lamp", None, None)])
    assert sorted_rows(source_extract(spark, updated_source, settings)) == [
        ("titles", "all", 1, 1, 1, None)
    ]
