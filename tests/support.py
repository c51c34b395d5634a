"""Help with small DataFrames, session options, query plans, written files and simulated stops."""

from __future__ import annotations

import csv
import itertools
import pkgutil
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session options, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at(target: str, call: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure at call number ``call`` of ``target`` and assert that the block raises it.

    The failure occurs before the original function runs, or after it returns if ``after`` is true.
    """
    original = pkgutil.resolve_name(target)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with patch(target, inject_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""

    def walk_plan(node) -> Iterator[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def count_shuffle_rows_read(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run an action and return the shuffle read row counts for (stages that write files, all stages)."""
    stages = _run_and_get_stages(spark, action)
    write_stages = [stage for stage in stages if stage.outputRecords()]
    return sum(stage.shuffleReadRecords() for stage in write_stages), sum(
        stage.shuffleReadRecords() for stage in stages
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def csv_records(output_dir: Path) -> list[list[str]]:
    """Read a CSV output directory with Python's csv module and return the header followed by all records."""
    headers, records = [], []
    for path in sorted(output_dir.glob("*.csv")):
        assert path.read_bytes().startswith(
            b"\xef\xbb\xbf"
        ), f"{path} has no byte-order mark"
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        headers.append(header)
        records += rows
    assert all(header == headers[0] for header in headers)
    return [headers[0], *records]


def data_files(data_dir: Path) -> set[Path]:
    """Return all part files under a directory, recursively. Spark assigns new file names on every rewrite."""
    return set(data_dir.rglob("part-*"))
