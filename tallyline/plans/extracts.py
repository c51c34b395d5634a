"""Extract the daily run's inputs from a source system, so that the reports no longer depend on it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct

from tallyline.functions.measures import cast_decimals_to_double, coalesce_zero
from tallyline.operators import cleaning
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import MONEY, ORDER_TABLES
from tallyline.session import run_concurrently
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.tables import replace_table
from tallyline.sources.inputs import Source
from tallyline.vocabulary import EBAY
from tallyline.workspace import output_folder, short_lived_scratch

EXTRACTED_TABLES = (*ORDER_TABLES.values(), "account_owners", "products")


def source_extract(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the reported orders, current owners and product titles from the source, and return control totals.

    The source defines its own table and column names. For a database, filters and projections are pushed down,
    and all data is read before the previous extracts are overwritten. ``<output>/extracts`` can then be used as
    the input folder for these four tables; it contains only the owner month of the run date.
    """
    views = OrderViews(spark, source, settings)
    extracts_dir = f"{output_folder(spark, settings)}/extracts"
    views.check_inputs(*EXTRACTED_TABLES)
    with short_lived_scratch(spark):
        tables = {
            name: cleaning.filter_reported_lines(views.reported_rows(name), settings)
            for name in ORDER_TABLES.values()
        }
        account_platforms = [
            platform for platform in settings.platforms if platform != EBAY
        ]
        tables["account_owners"] = views.owner_snapshot(
            settings.owner_month, account_platforms
        )
        tables["products"] = _zip_titles_and_owners(
            views.titles(), views.owned_products()
        )
        run_concurrently(
            spark,
            *(
                partial(replace_table, tables[name], f"{extracts_dir}/{name}.parquet")
                for name in tables
            ),
        )
    return cast_decimals_to_double(
        _control_totals(OrderViews(spark, extracts_dir, settings))
    )


def _zip_titles_and_owners(titles: DataFrame, owners: DataFrame) -> DataFrame:
    """Build a catalogue by pairing each SKU's titles and owners by row number. No report depends on the pairing."""

    def add_row_number(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("product").orderBy(*df.columns)
        )
        return (
            df.withColumn("product", struct("sku"))
            .withColumn("number", row_number)
            .drop("sku")
        )

    joined_df = add_row_number(titles).join(
        add_row_number(owners), ["product", "number"], "full"
    )
    return joined_df.select("product.sku", "product_title", *owners.columns[1:])


def _control_totals(views: OrderViews) -> DataFrame:
    def to_control_schema(
        name: str, df: DataFrame, *columns: Column | str
    ) -> DataFrame:
        return df.select(lit(name), *columns).toDF(
            "extract_name", "slice", "key", "value", "profit"
        )

    order_dfs = {
        name: cleaning.cast_order_columns(views.table(name), views.settings.strict)
        for name in ORDER_TABLES.values()
    }
    null_profit = lit(None).cast(MONEY)
    extract_dfs = [
        *(
            to_control_schema(
                name, df, "platform", "sku", "order_code", coalesce_zero("profit")
            )
            for name, df in order_dfs.items()
        ),
        to_control_schema(
            "account_owners",
            views.table("account_owners"),
            "platform",
            "account",
            "salesperson",
            null_profit,
        ),
        to_control_schema(
            "site_owners",
            views.site_assignments(),
            "site",
            "sku",
            "salesperson",
            null_profit,
        ),
        to_control_schema(
            "titles", views.titles(), lit("all"), "sku", "product_title", null_profit
        ),
    ]
    return (
        reduce(DataFrame.union, extract_dfs)
        .groupBy("extract_name", "slice")
        .agg(
            count("*").alias("row_count"),
            count_distinct("key").alias("key_count"),
            count_distinct("value").alias("value_count"),
            F.sum("profit").alias("profit"),
        )
    )
