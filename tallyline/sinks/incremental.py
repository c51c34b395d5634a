"""An incremental Parquet table that merges named batches (deliveries) exactly once."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyline import filesystem
from tallyline.sinks.tables import empty_dataframe

# Takes the existing rows of the affected partitions and an incoming batch; returns their full new contents.
Combine = Callable[[DataFrame, DataFrame], DataFrame]

_DEFAULT_PARTITION = "all"

_log = logging.getLogger(__name__)


class IncrementalTable:
    """A Parquet table with double-buffered partitions, stored at ``<root>/versions/slot=<0 or 1>/shelf=<value>``.

    A manifest tracks each partition's active slot. A merge writes the affected partitions once, to their inactive
    slots, then commits a new manifest. A run that fails before the commit leaves the table unchanged, and the next
    run overwrites its output. Inactive slots contain stale rows, so use ``read`` or ``read_incremental`` instead
    of reading the files directly.

    Concurrent writers are not supported. Partition values must be numbers, dates or strings that need no escaping.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._shelf = (
            col(partition_by).cast("string")
            if partition_by
            else lit(_DEFAULT_PARTITION)
        )
        self._is_partitioned = partition_by is not None

    def read(self, partitions_of: str | None = None) -> DataFrame:
        """Read the whole table, or only the partitions covered by the batch named ``partitions_of``."""
        manifest = _read_latest_manifest(self.spark, self.root)
        partitions = (
            manifest["slots"]
            if partitions_of is None
            else manifest["deliveries"][partitions_of]["shelves"]
        )
        return self._read(
            {partition: manifest["slots"].get(partition) for partition in partitions}
        )

    def deliveries(self) -> dict[str, str]:
        """Return the version of each committed batch, keyed by batch name."""
        return {
            name: entry["version"]
            for name, entry in _read_latest_manifest(self.spark, self.root)[
                "deliveries"
            ].items()
        }

    def merge(
        self,
        delivery: str,
        df: DataFrame,
        combine: Combine,
        version: str = "",
        *,
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``combine(existing_df, df)``.

        Other partitions are not read. The merge is a no-op if ``delivery`` is already committed at this ``version``.
        If another version was committed, its partitions are included too, and ``combine`` must retract its rows.
        To avoid a scan, pass all partition values of ``df`` as strings in ``partitions``.
        """
        manifest = _read_latest_manifest(self.spark, self.root)
        slots, previous = manifest["slots"], manifest["deliveries"].get(
            delivery, {"version": None, "shelves": []}
        )
        if previous["version"] == version:
            _log.info("%s already holds delivery %s as it is", self.root, delivery)
            return

        if slots:
            partition_values = self._shelves_of(df, partitions)
            affected_slots = {
                value: slots.pop(value, None)
                for value in {*partition_values, *previous["shelves"]}
            }
            slots |= self._rewrite(
                combine(self._read(affected_slots), df), affected_slots
            )
        else:
            self._write(combine(self._read({}), df), lit(0), "static")
            partition_dirs = filesystem.list_names(
                self.spark, f"{self.root}/versions/slot=0"
            )
            partition_values = [name.removeprefix("shelf=") for name in partition_dirs]
            slots |= dict.fromkeys(partition_values, 0)

        manifest["deliveries"][delivery] = {
            "version": version,
            "shelves": partition_values,
        }
        manifest |= {
            "number": manifest["number"] + 1,
            "schema": self.schema.jsonValue(),
        }
        filesystem.replace_text(
            self.spark,
            f"{self.root}/manifest-{manifest['number'] % 2}.json",
            json.dumps(manifest),
        )

    def _shelves_of(
        self, df: DataFrame, known_partitions: Sequence[str] | None
    ) -> list[str]:
        if not self._is_partitioned:
            return [_DEFAULT_PARTITION]
        if known_partitions is not None:
            return list(known_partitions)
        # Safe to collect: one value per partition is no larger than Spark's own file listing for the table.
        return [
            partition for (partition,) in df.select(self._shelf).distinct().collect()
        ]

    def _read(self, slots: Mapping[str, int | None]) -> DataFrame:
        if not {0, 1} & set(slots.values()):
            return empty_dataframe(self.spark, self.schema)
        schema = (
            StructType([*self.schema]).add("slot", "integer").add("shelf", "string")
        )
        is_active = [
            (col("slot") == slot) & col("shelf").isin(_partitions_in_slot(slots, slot))
            for slot in (0, 1)
        ]
        versions_df = self.spark.read.schema(schema).parquet(f"{self.root}/versions")
        return versions_df.filter(is_active[0] | is_active[1]).select(
            *self.schema.names
        )

    def _rewrite(
        self, df: DataFrame, slots: Mapping[str, int | None]
    ) -> dict[str, int]:
        """Write to the given partitions' inactive slots and return the new slot of each non-empty partition."""
        new_slots = {partition: int(slot == 0) for partition, slot in slots.items()}

        def get_first_file(partition: str) -> str | None:
            return filesystem.get_first_entry_name(
                self.spark,
                f"{self.root}/versions/slot={new_slots[partition]}/shelf={partition}",
            )

        old_files = {partition: get_first_file(partition) for partition in new_slots}
        self._write(
            df,
            self._shelf.isin(_partitions_in_slot(new_slots, 1)).cast("int"),
            "dynamic",
        )
        return {
            partition: slot
            for partition, slot in new_slots.items()
            if get_first_file(partition) != old_files[partition]
        }

    def _write(self, df: DataFrame, slot: Column, overwrite_mode: str) -> None:
        typed_df = df.selectExpr(
            *(
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )
        writer = typed_df.withColumns(
            {"slot": slot, "shelf": self._shelf}
        ).write.partitionBy("slot", "shelf")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            f"{self.root}/versions", "overwrite"
        )


def read_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Read the incremental table at ``root``."""
    manifest = _read_latest_manifest(spark, root)
    if not manifest["number"]:
        raise FileNotFoundError(f"{root} holds no incremental table")
    return IncrementalTable(spark, root, StructType.fromJson(manifest["schema"])).read()


def make_sum_combiner(keys: Sequence[str]) -> Combine:
    """Return a combiner that groups by ``keys`` and sums the other columns. A sum is null if all its inputs are."""

    def sum_by_key(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in existing_df.columns if name not in keys
        )
        return (
            existing_df.unionByName(batch_df.select(*existing_df.columns))
            .groupBy(*keys)
            .agg(*sums)
        )

    return sum_by_key


def _read_latest_manifest(spark: SparkSession, root: str) -> dict:
    """Read the latest manifest. Commits alternate between two files, so a crash always leaves one intact."""
    texts = (
        filesystem.read_text(spark, f"{root}/manifest-{index}.json") for index in (0, 1)
    )
    empty = {"number": 0, "slots": {}, "deliveries": {}}
    return max(
        (json.loads(text) for text in texts if text),
        key=lambda manifest: manifest["number"],
        default=empty,
    )


def _partitions_in_slot(slots: Mapping[str, int | None], slot: int) -> list[str]:
    return [partition for partition in slots if slots[partition] == slot]
