"""Append-only streams: the statement, deduplicated order lines, and refunds matched to their sales."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tallyline import filesystem
from tallyline.functions.dates import hours
from tallyline.functions.lines import is_non_empty, is_refund, is_sale
from tallyline.functions.measures import cast_decimals_to_double
from tallyline.operators.joins import shuffle_partitions
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import (
    ITEM_KEY,
    ORDER_COLUMNS,
    ORDER_TABLES,
    STATEMENT_COLUMNS,
    line_schema,
)
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks.tables import append_delivery, read_parquet_or_empty
from tallyline.sources.inputs import InputError, Source
from tallyline.sources.versions import file_modification_time
from tallyline.streaming.feed import AVAILABLE_NOW, StreamConfig
from tallyline.vocabulary import CURRENT, PRIOR
from tallyline.workspace import output_folder

REFUND_WINDOW_HOURS = 720

# A top-k sketch with this many counters finds every item with more than 0.2% of the lines, at any input size.
SKETCH_COUNTERS = 3000


def stream_statement(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Classify, attribute and add titles to incoming order lines, and append them to the statement."""
    root = f"{output_folder(spark, settings)}/live/statement"

    def append_batch(views: OrderViews, batch_id: int) -> None:
        append_delivery(views.statement(), f"{root}/rows", batch_id)

    feed.run_with_ledger(spark, source, settings, root, append_batch)
    return cast_decimals_to_double(
        read_parquet_or_empty(spark, f"{root}/rows", line_schema(STATEMENT_COLUMNS))
    )


def stream_distinct_lines(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and store typed order lines, no matter how often or how late duplicates arrive.

    The state store holds only a SHA-256 digest of each line. Lines are first deduplicated within each input
    partition, so a heavily duplicated line does not skew one task. This costs an extra shuffle, which
    lines known to be rare bypass.
    """
    root = f"{output_folder(spark, settings)}/live/distinct_lines"
    digest = unhex(sha2(to_json(struct(*ORDER_COLUMNS)), 256))
    input_df = feed.typed(spark, source, settings).withColumn("digest", digest)
    views = OrderViews(spark, source, replace(settings, typed_dir=None))
    if _resolve_bypass_enabled(views, root):
        flagged_df = input_df.withColumn("rare", _is_known_rare(views, root))
        pre_deduped_df = flagged_df.filter("rare").union(
            _deduplicate_within_partitions(flagged_df.filter("NOT rare"))
        )
    else:
        pre_deduped_df = _deduplicate_within_partitions(input_df)
    deduped_df = pre_deduped_df.dropDuplicates(["digest"]).select(*ORDER_COLUMNS)
    writer = deduped_df.writeStream
    feed.run(
        spark,
        writer.foreachBatch(
            lambda df, batch_id: append_delivery(df, f"{root}/rows", batch_id)
        ),
        root,
    )
    return cast_decimals_to_double(
        read_parquet_or_empty(spark, f"{root}/rows", deduped_df.schema)
    )


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    tagged_df = df.withColumn("input_partition", spark_partition_id())
    return tagged_df.dropDuplicates(["digest", "input_partition"]).drop(
        "input_partition"
    )


def _resolve_bypass_enabled(views: OrderViews, root: str) -> bool:
    """Return whether the stream has a bypass branch for rare lines.

    The choice is persisted in a marker file because Spark can only resume a checkpoint with the same branches.
    """
    spark = views.spark
    marker_path = f"{root}/has_bypass"
    if views.reads_files(ORDER_TABLES[CURRENT]) and not filesystem.exists(
        spark, f"{root}/checkpoint"
    ):
        filesystem.write_bytes(spark, marker_path, b"")
    return filesystem.exists(spark, marker_path)


def _is_known_rare(views: OrderViews, root: str) -> Column:
    """Return a predicate for lines in files written between the last commit and now whose item is rare in those files.

    This only affects which branch handles a line, never whether it is stored. Each branch prunes files that
    cannot match its filter, so when there are no hot keys each file is read by only one branch.
    """
    if not views.reads_files(ORDER_TABLES[CURRENT]):
        return lit(False)
    since = filesystem.get_latest_mtime(views.spark, f"{root}/checkpoint/commits")
    item_hash = xxhash64(*ITEM_KEY)
    sketch = call_function(
        "approx_top_k", item_hash, lit(SKETCH_COUNTERS), lit(SKETCH_COUNTERS)
    )
    try:
        pending_df = views.reported_rows(ORDER_TABLES[CURRENT]).filter(
            file_modification_time() > since
        )
        line_count, until, top_items = pending_df.agg(
            F.count("*"), F.max(file_modification_time()), sketch
        ).first()
    except InputError:
        # A stream may start before its first file arrives.
        line_count, until, top_items = 0, None, []
    # As in lookup joins, a key is hot if it exceeds a quarter of the average row count per shuffle partition.
    hot_keys = [
        key
        for key, count in top_items
        if count * 4 * shuffle_partitions(pending_df) > line_count
    ]
    return file_modification_time().between(
        since + 1, until or since
    ) & ~item_hash.isin(hot_keys)


def stream_refund_matches(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
    salts: int = 8,
) -> DataFrame:
    """Join each refund to every sale of the same item in the preceding 30 days, regardless of arrival order.

    Both months are read as streams. The join key is salted: an item's sales are spread over ``salts`` buckets,
    and its far fewer refunds are replicated to each bucket. ``salts`` must not change once the stream has run.
    """
    root = f"{output_folder(spark, settings)}/live/refund_matches"
    both_months_df = feed.typed(spark, source, settings, PRIOR).union(
        feed.typed(spark, source, settings, CURRENT)
    )
    lines_df = both_months_df.filter(is_non_empty("order_code"))

    sale_salt = pmod(F.hash("paid_at", spark_partition_id()), salts)
    sales_df = lines_df.filter(is_sale()).select(
        *ITEM_KEY, sale_salt, "paid_at", "profit"
    )
    exploded_salts = explode(lit(list(range(salts))))
    refunds_df = lines_df.filter(is_refund()).select(
        *ITEM_KEY, exploded_salts, "paid_at", "profit"
    )
    join_keys = [*ITEM_KEY, "salt"]
    matches_df = (
        sales_df.toDF(*join_keys, "sale_paid_at", "sale_profit")
        .join(refunds_df.toDF(*join_keys, "refund_paid_at", "refund_profit"), join_keys)
        .filter(
            expr("refund_paid_at - sale_paid_at").between(
                hours(0), hours(REFUND_WINDOW_HOURS)
            )
        )
        .select(
            *ITEM_KEY, "sale_paid_at", "refund_paid_at", "sale_profit", "refund_profit"
        )
    )
    feed.run(
        spark,
        matches_df.writeStream.format("parquet").option("path", f"{root}/rows"),
        root,
    )
    return cast_decimals_to_double(
        read_parquet_or_empty(spark, f"{root}/rows", matches_df.schema)
    )
