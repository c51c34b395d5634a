"""A multi-month order history, in which a redelivered order line replaces its earlier version."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyline.functions.dates import month_label, pay_date
from tallyline.functions.lines import has_value, is_non_empty
from tallyline.functions.measures import cast_decimals_to_double
from tallyline.operators.joins import lookup_join
from tallyline.operators.prefilter import split_candidates
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import LINE_KEY, ORDER_COLUMNS, ORDER_TABLES
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.incremental import IncrementalTable, read_incremental
from tallyline.sinks.tables import replace_table
from tallyline.sources.inputs import Source
from tallyline.vocabulary import CURRENT, PRIOR
from tallyline.workspace import materialize, output_folder, short_lived_scratch


def order_history_upsert(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert last month's and then this month's orders into the order history, and return the history.

    Each monthly table is one delivery: if it has grown or been corrected, it replaces the data previously loaded
    for that month. ``merge_action`` records whether this month's table added the line (``inserted``), superseded an
    earlier month's version (``replaced``) or left it unchanged (``kept``).
    """
    ledger = OrderViews(spark, source, settings)
    root = f"{output_folder(spark, settings)}/order_history"
    for period in (PRIOR, CURRENT):
        merge_into_history(
            root,
            ledger.month_of(period),
            ledger.version(ORDER_TABLES[period]),
            ledger.typed(period),
        )

    is_earlier = ~has_value("delivery", ledger.month_of(CURRENT))
    action = (
        when(is_earlier, "kept")
        .when(isnotnull("last_delivery"), "replaced")
        .otherwise("inserted")
    )
    return cast_decimals_to_double(
        read_history(spark, root).select(*ORDER_COLUMNS, action.alias("merge_action"))
    )


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest version of each order line in the history at ``root``."""
    return read_incremental(spark, root).filter(
        "last_delivery IS NULL OR last_delivery = delivery"
    )


def merge_into_history(
    root: str, delivery: str, version: str, lines: DataFrame
) -> None:
    """Merge typed order lines into the history at ``root``, rewriting only the affected payment month partitions.

    Delivery names must sort chronologically, such as ``yyyyMM``. A superseded line is retained and tagged with the
    ``last_delivery`` containing its key, so it is restored if another ``version`` of that delivery omits it.
    Lines without an order code cannot be matched across deliveries, so they are quarantined.
    """
    lines = lines.select(*ORDER_COLUMNS)
    has_order_code = is_non_empty("order_code")
    delivered = lines.filter(has_order_code).withColumns(
        {
            "delivery": lit(delivery),
            "last_delivery": lit(None).cast("string"),
            "pay_month": _pay_month_partition(),
        }
    )
    history = IncrementalTable(
        lines.sparkSession, root, delivered.schema, partition_by="pay_month"
    )
    versions = history.deliveries()
    if versions.get(delivery) == version:
        return

    quarantine_path = f"{root}/quarantine/delivery={quote(delivery, safe='')}"
    if versions.keys() <= {delivery}:
        # A line can only replace one from another delivery, so there is nothing to compare yet.
        replace_table(lines.filter(~has_order_code), quarantine_path)
        history.merge(delivery, delivered, lambda _, incoming: incoming, version)
    else:
        months = _quarantine_and_list_months(lines, has_order_code, quarantine_path)
        with short_lived_scratch(lines.sparkSession):
            history.merge(
                delivery,
                delivered,
                partial(_upsert_delivery, delivery=delivery),
                version,
                partitions=months,
            )


def _pay_month_partition() -> Column:
    return coalesce(month_label(pay_date()), lit("undated"))


def _quarantine_and_list_months(
    lines: DataFrame, is_valid: Column, path: str
) -> list[str]:
    """Write invalid lines to ``path`` and return the payment months of the valid lines, in a single scan."""
    # Select the full row only for rejected lines, to avoid converting the amounts of valid ones.
    month = when(is_valid, _pay_month_partition())
    rejected = when(~is_valid, struct(*ORDER_COLUMNS))
    observation = Observation()
    classified = lines.select(month.alias("pay_month"), rejected.alias("rejected"))
    observed = classified.observe(observation, collect_set("pay_month").alias("months"))
    replace_table(observed.filter(isnotnull("rejected")).select("rejected.*"), path)
    return observation.get["months"]


def _upsert_delivery(
    stored: DataFrame, delivered: DataFrame, delivery: str
) -> DataFrame:
    """Upsert a delivery. Redelivered lines are rare, so detect them from keys alone to avoid shuffling other rows."""
    merged = (
        stored.filter(col("delivery") != delivery)
        .unionByName(delivered)
        .drop("last_delivery")
    )
    lines = merged.withColumn("identity", struct(*LINE_KEY))
    ranges = lines.groupBy("identity").agg(
        F.min("delivery").alias("first"), F.max("delivery").alias("last_delivery")
    )
    duplicates = materialize(ranges.filter("first != last_delivery").drop("first"))
    candidates, others = split_candidates(lines, duplicates, ["identity"])
    return lookup_join(materialize(candidates), duplicates, ["identity"]).unionByName(
        others, allowMissingColumns=True
    )
