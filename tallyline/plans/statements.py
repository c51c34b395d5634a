"""Jobs that cast, classify, attribute and publish order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyline.functions.lines import is_loss
from tallyline.functions.measures import cast_decimals_to_double
from tallyline.operators import reports
from tallyline.operators.catalogue import catalogue_skus
from tallyline.operators.cleaning import clean_orders
from tallyline.plans.ledger import CLASS_LISTS, OrderViews
from tallyline.plans.outputs import OutputWriter
from tallyline.schemas import ATTRIBUTED_COLUMNS
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.tables import replace_table
from tallyline.sources.inputs import Database, Source
from tallyline.sources.typed_store import TypedStore
from tallyline.vocabulary import CURRENT, PRIOR
from tallyline.workspace import materialize, output_folder


def typed_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write both months' reported lines with decimal amounts and timestamps, partitioned by period and platform.

    Unparseable values become null and their rows are kept. With ``settings.strict``, they fail the job
    before the stored data is modified.
    """
    cleaned_df = clean_orders(OrderViews(spark, source, settings).raw(), settings)
    store = TypedStore(f"{output_folder(spark, settings)}/typed_orders")
    store.write(materialize(cleaned_df) if settings.strict else cleaned_df)
    return cast_decimals_to_double(
        store.read(spark, CURRENT).union(store.read(spark, PRIOR))
    )


def clearance_skus(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each SKU's clearance start time, which is the earliest start among its active batches."""
    return OrderViews(spark, source, settings).clearance()


def sku_rule_table(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the manually maintained rule lists as a lookup table with one row per SKU and an ``in_catalog`` flag."""
    views = OrderViews(spark, source, settings)
    catalogue_df = catalogue_skus(views.table("products")).withColumn(
        "in_catalog", lit(True)
    )
    rules_df = (
        views.sku_rules().join(catalogue_df, "sku", "left").fillna(False, "in_catalog")
    )
    return replace_table(rules_df, f"{output_folder(spark, settings)}/sku_rules")


def enrich_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Adjust current-month refunds and resends, and add stock class, developed flag and stock value to each line."""
    return cast_decimals_to_double(OrderViews(spark, source, settings).enriched())


def attribute_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute current-month classified lines to salespeople: by site and SKU on eBay, by store account elsewhere.

    Each co-owner receives full credit for the line. Lines from eBay sites without an owner column are dropped.
    """
    return cast_decimals_to_double(OrderViews(spark, source, settings).credited())


def current_statement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current-month all-platform statement as CSV: typed, classified, attributed lines with titles."""
    return cast_decimals_to_double(
        OutputWriter(spark, settings).statement(
            OrderViews(spark, source, settings).statement()
        )
    )


def prior_statement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the prior month-to-date statement, attributed to current owners so that the months are comparable."""
    return cast_decimals_to_double(
        OrderViews(spark, source, settings).prior_statement()
    )


def export_platform_detail(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export current-month lines as one dated CSV output per platform, with unnormalised owner names.

    Returns the written rows with empty strings replaced by null, since a spreadsheet does not distinguish the two.
    """
    written_df = OutputWriter(spark, settings).platform_detail(
        OrderViews(spark, source, settings).assigned()
    )
    return cast_decimals_to_double(
        written_df.select("file_stem", *ATTRIBUTED_COLUMNS).replace("", None)
    )


def load_statement_table(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    database: Database | None = None,
) -> DataFrame:
    """Fully refresh the statement table for downstream systems, in ``database`` if given, otherwise as Parquet."""
    statement_df = OrderViews(spark, source, settings).statement()
    return cast_decimals_to_double(
        OutputWriter(spark, settings).statement_table(statement_df, database)
    )


def loss_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the negative-profit sales that make up the scorecard's two loss measures."""
    losses_df = reports.loss_lines(
        OrderViews(spark, source, settings).credited(CLASS_LISTS, where=is_loss())
    )
    id_columns = ("salesperson", "platform", "account", "order_code", "sku", "paid_at")
    return cast_decimals_to_double(
        losses_df.select(*id_columns, "stock_class", "revenue", "profit", "regular")
    )
