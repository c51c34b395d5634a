"""Configuration and helpers for streaming order files and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyline.operators.cleaning import clean_orders
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import ORDER_TABLES
from tallyline.session import is_local
from tallyline.settings import Settings
from tallyline.sources.inputs import Frames, Source, stream_orders
from tallyline.vocabulary import CURRENT
from tallyline.workspace import short_lived_scratch

# A month of state does not fit on the heap, so use the RocksDB state store unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Rate limit and trigger settings for a streaming query.

    Attributes:
        files_per_delivery: Maximum files per micro-batch, so a backlog is processed incrementally.
        poll_every: Trigger interval, such as ``"1 minute"``, for running until stopped. If unset, the job
            processes the available files and returns; the next call resumes from the checkpoint.
    """

    files_per_delivery: int = 1000
    poll_every: str | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """File source options. The default ``maxFileAge`` would skip files over a week older than the newest."""
        return {
            "maxFilesPerTrigger": str(self.files_per_delivery),
            "maxFileAge": "36500d",
        }

    def raw(
        self, spark: SparkSession, source: Source, period: str = CURRENT
    ) -> DataFrame:
        """Stream a period's raw order rows."""
        return stream_orders(spark, source, ORDER_TABLES[period], self.source_options)

    def typed(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings,
        period: str = CURRENT,
    ) -> DataFrame:
        """Stream a period's order lines, typed and filtered for reporting."""
        return clean_orders(self.raw(spark, source, period), settings)

    def run(self, spark: SparkSession, writer: DataStreamWriter, root: str) -> None:
        """Run a streaming query, checkpointing under ``root`` alongside its output table."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        # Each shuffle partition has its own state store, so the default of 200 is excessive in local mode.
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
            if is_local(spark)
            else {}
        )
        with _session_defaults(spark, STATE_DEFAULTS | shuffle_conf):
            query = (
                writer.option("checkpointLocation", f"{root}/checkpoint")
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_with_ledger(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings,
        root: str,
        handler: Callable[[OrderViews, int], None],
    ) -> None:
        """Call ``handler`` per micro-batch with an ``OrderViews`` whose current orders are that batch, and its ID.

        This reuses the batch jobs' lookup joins, which can measure table sizes and redistribute skewed keys.
        Lookup tables are reloaded for each micro-batch, so changes take effect from the next one.
        The last micro-batch may be replayed with the same ID after a restart, so ``handler`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_source = Frames({ORDER_TABLES[CURRENT]: batch_df}, otherwise=source)
            with short_lived_scratch(spark):
                handler(
                    OrderViews(
                        batch_df.sparkSession,
                        batch_source,
                        replace(settings, typed_dir=None),
                    ),
                    batch_id,
                )

        self.run(
            spark, self.raw(spark, source).writeStream.foreachBatch(process_batch), root
        )


AVAILABLE_NOW = StreamConfig()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query can copy them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
