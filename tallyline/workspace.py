"""Manage the locations of intermediate tables and job outputs, always in storage that survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyline.filesystem import create_temp_dir, staging_folder
from tallyline.session import is_local
from tallyline.settings import Settings

_log = logging.getLogger(__name__)
_scratch_parent: ContextVar[str | None] = ContextVar("scratch_parent", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without one; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, settings: Settings) -> str:
    """Return the configured output directory, defaulting to a new one under the shared directory."""
    return (
        settings.output_dir.rstrip("/")
        if settings.output_dir
        else new_output_folder(spark)
    )


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path under the shared directory that is kept after the application exits."""
    output_dir = f"{shared_folder(spark)}/tallyline/output-{uuid.uuid4().hex}"
    _log.info("No output folder was given; writing to %s", output_dir)
    return output_dir


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory that is deleted when the application exits."""
    return create_temp_dir(spark, f"{shared_folder(spark)}/tallyline")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is kept until the application exits.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows downstream column
    pruning, and has a known size that Spark can use to choose join strategies.
    """
    return _write_and_read_back(rows, _new_table_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate tables it materialized."""
    path = _new_table_path(spark)
    with short_lived_scratch(spark):
        return _write_and_read_back(build_df(), path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block when it exits, rather than at application exit."""
    with staging_folder(spark, f"{shared_folder(spark)}/tallyline") as scratch_dir:
        token = _scratch_parent.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_parent.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def cached_summary(summary_df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Coalesce and cache a small aggregate, since Spark would not coalesce its near-empty partitions once cached."""
    return cached(
        summary_df.coalesce(summary_df.sparkSession.sparkContext.defaultParallelism)
    )


def _new_table_path(spark: SparkSession) -> str:
    parent_dir = _scratch_parent.get()
    return (
        create_temp_dir(spark, parent_dir) if parent_dir else new_scratch_folder(spark)
    ) + "/rows"


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
