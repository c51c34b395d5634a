"""Test the CLI and job discovery."""

from __future__ import annotations

import pytest

from tallyline.cli import main
from tallyline.jobs import discover_jobs
from tests.support import csv_records
from tests.tables import make_order_line, write_inputs


def test_list_prints_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys()
        >= discover_jobs().keys()
        >= {"daily_run", "stream_scorecard", "sku_segments"}
    )


def test_run_applies_cli_settings(spark, inputs, output, capsys):
    orders = [
        make_order_line(platform="ebay", site="IE"),
        make_order_line(platform="fair"),
        make_order_line(),
    ]
    owners = [("fair", "shop", "March", "202403")]
    source = write_inputs(
        inputs,
        current_orders=orders,
        account_owners=owners,
        products=[("A", "", "Una", None)],
    )
    options = (
        "--run-date 2024-03-05 --platforms ebay fair --ebay-sites IE=owner_uk".split()
    )
    assert (
        main(
            [
                "run",
                "salesperson_scorecard",
                "--input",
                source,
                "--output",
                str(output),
                *options,
            ]
        )
        == 0
    )
    assert "una" in capsys.readouterr().out
    assert [
        row[0] for row in csv_records(output / "reports" / "salesperson_scorecard")[1:]
    ] == ["march", "una"]


def test_run_passes_job_parameters_and_saves_result(spark, inputs, output):
    source = write_inputs(inputs, current_orders=[make_order_line()] * 5)
    options = ["--run-date", "2024-02-26", "--set", "size=3", "--save", str(output)]
    assert main(["run", "credit_audit_sample", "--input", source, *options]) == 0
    assert spark.read.parquet(str(output)).count() == 3


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("no_such_job", "there is no job"),
        ("daily_run --to-database", "need --database"),
        ("daily_run --poll-every 1m", "takes no feed"),
        ("daily_run --ebay-sites UK", "not of the form NAME=VALUE"),
        ("daily_run --set seed=1", "takes no seed"),
        ("daily_run", "current_orders has no files"),
    ],
)
def test_invalid_invocation_exits_with_error_message(
    spark, inputs, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "run",
                *arguments.split(),
                "--input",
                str(inputs),
                "--run-date",
                "2024-02-26",
            ]
        )
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err
