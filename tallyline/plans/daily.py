"""Entry point of the daily pipeline, which builds every detail file, report and table from the nine input tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, grouping, lit, when

from tallyline.functions.lines import has_value
from tallyline.functions.measures import cast_decimals_to_double, totals
from tallyline.operators import reports
from tallyline.operators.attribution import normalise_salesperson
from tallyline.operators.site_report import BUCKET_INPUTS, site_report
from tallyline.plans.ledger import OrderViews
from tallyline.plans.outputs import (
    STATEMENT_TABLE,
    OutputWriter,
    control_measures,
    control_totals,
)
from tallyline.plans.reports import site_sums
from tallyline.schemas import ATTRIBUTED_COLUMNS, STATEMENT_COLUMNS
from tallyline.session import run_concurrently
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Database, Source
from tallyline.vocabulary import CURRENT, PRIOR
from tallyline.workspace import materialize, short_lived_scratch

SITE_REPORT_INPUTS = ("order_type", *BUCKET_INPUTS, "revenue", "profit")
PRIOR_REPORT_INPUTS = (
    *SITE_REPORT_INPUTS,
    "salesperson",
    "developer",
    "developed_flag",
)

# The grouping sets the reports need for each period. Each is named after a column unique to that set.
PRIOR_GROUPINGS = {
    "salesperson": ("salesperson",),
    "developer": ("developer", "developed_flag"),
    "site": (*BUCKET_INPUTS, "order_type"),
}
CURRENT_GROUPINGS = {
    **PRIOR_GROUPINGS,
    "salesperson": ("salesperson", "stock_class", "order_type", "below_zero"),
    "account": ("account", "warehouse"),
}


def daily_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    database: Database | None = None,
) -> DataFrame:
    """Write all daily outputs, and return the row count, revenue and profit read back from each.

    ``source`` holds the inputs; ``settings`` gives the output folder, run date, platforms and ebay sites.
    The statement table is written to ``database`` if one is given, and otherwise to Parquet files.

    All inputs are validated before the first write. Each month's lines are attributed once, and every output
    overwrites its previous version, so an interrupted run can safely be rerun.
    """
    outputs = OutputWriter(spark, settings)
    with short_lived_scratch(spark):
        titled_df, prior_df = _attribute_both_periods(
            OrderViews(spark, source, settings), OrderViews.titled
        )
        statement_df = normalise_salesperson(titled_df).select(*STATEMENT_COLUMNS)
        # Drop the duplicates from the title join: only the statement repeats a line per catalogue row.
        attributed_df = titled_df.filter("coalesce(title_number, 1) = 1").select(
            *ATTRIBUTED_COLUMNS
        )
        detail_df, statement_file_df, statement_table_df, report_dfs = run_concurrently(
            spark,
            partial(outputs.platform_detail, attributed_df),
            partial(outputs.statement, statement_df),
            partial(outputs.statement_table, statement_df, database),
            partial(
                _write_reports, outputs, normalise_salesperson(attributed_df), prior_df
            ),
        )

    written_dfs = {
        "current_statement": statement_file_df,
        STATEMENT_TABLE: statement_table_df.toDF(*STATEMENT_COLUMNS),
        **report_dfs,
    }
    by_platform = detail_df.groupBy(
        concat(lit("detail_"), "platform").alias("output_name")
    )
    return cast_decimals_to_double(
        outputs.receipt(
            by_platform.agg(*control_measures()).union(control_totals(written_dfs))
        )
    )


def export_statement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write only the all-platform statement file, and return its control totals."""
    written_df = OutputWriter(spark, settings).statement(
        OrderViews(spark, source, settings).statement()
    )
    return cast_decimals_to_double(control_totals({"current_statement": written_df}))


def export_reports(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write only the report files, and return the control totals of each."""
    current_df, prior_df = _attribute_both_periods(
        OrderViews(spark, source, settings), OrderViews.credited
    )
    return cast_decimals_to_double(
        control_totals(
            _write_reports(OutputWriter(spark, settings), current_df, prior_df)
        )
    )


def export_site_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write only the site report, covering both periods, and return its control totals."""
    written_df = OutputWriter(spark, settings).report(
        "site_report", site_report(site_sums(OrderViews(spark, source, settings)))
    )
    return cast_decimals_to_double(control_totals({"site_report": written_df}))


def _attribute_both_periods(
    views: OrderViews, get_current_lines: Callable[[OrderViews], DataFrame]
) -> list[DataFrame]:
    views.check_inputs()
    return run_concurrently(
        views.spark,
        lambda: materialize(get_current_lines(views)),
        lambda: materialize(views.prior_statement().select(*PRIOR_REPORT_INPUTS)),
    )


def _materialize_grouping_sets(
    lines: DataFrame, groupings: Mapping[str, Sequence[str]], *amounts: str
) -> dict[str, DataFrame]:
    """Aggregate all grouping sets in one scan. Grouping by all their columns at once might barely reduce the rows."""
    keys = dict.fromkeys(key for group_cols in groupings.values() for key in group_cols)
    grouping_name = coalesce(
        *(when(grouping(name) == 0, name) for name in groupings)
    ).alias("summed_by")
    totals_df = materialize(
        lines.groupingSets(list(groupings.values()), *keys).agg(
            grouping_name, *totals(*amounts)
        )
    )
    return {
        name: totals_df.filter(has_value("summed_by", name)).select(
            *group_cols, *amounts
        )
        for name, group_cols in groupings.items()
    }


def _write_reports(
    outputs: OutputWriter, current_lines: DataFrame, prior_lines: DataFrame
) -> dict[str, DataFrame]:
    spark = current_lines.sparkSession
    flagged_df = current_lines.withColumn("below_zero", col("profit") < 0)
    current_totals, prior_totals = run_concurrently(
        spark,
        partial(
            _materialize_grouping_sets,
            flagged_df,
            CURRENT_GROUPINGS,
            "revenue",
            "profit",
            "stock_value",
        ),
        partial(
            _materialize_grouping_sets,
            prior_lines,
            PRIOR_GROUPINGS,
            "revenue",
            "profit",
        ),
    )
    current_sites_df = current_totals["site"].select(
        lit(CURRENT).alias("period"), *SITE_REPORT_INPUTS
    )
    prior_sites_df = prior_totals["site"].select(lit(PRIOR), *SITE_REPORT_INPUTS)
    report_dfs = {
        "salesperson_scorecard": reports.salesperson_scorecard(
            current_totals["salesperson"]
        ),
        "salesperson_by_class": reports.salesperson_by_class(
            current_totals["salesperson"]
        ),
        "account_report": reports.account_report(current_totals["account"]),
        "developer_current": reports.developer_totals(current_totals["developer"]),
        "developer_prior": reports.developer_totals(prior_totals["developer"]),
        "salesperson_prior": reports.salesperson_totals(prior_totals["salesperson"]),
        "site_report": site_report(current_sites_df.union(prior_sites_df)),
    }
    write_jobs = (
        partial(outputs.report, name, report_df)
        for name, report_df in report_dfs.items()
    )
    return dict(zip(report_dfs, run_concurrently(spark, *write_jobs)))
