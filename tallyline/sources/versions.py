"""Fingerprints for detecting changes to input tables between runs."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    lit,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)


class FileState(NamedTuple):
    """A digest of a table's file paths, sizes and modification times, plus the latest such time in microseconds."""

    digest: str
    newest: int


def file_modification_time() -> Column:
    """Return the source file's modification time in microseconds. Filtering on it skips whole files."""
    return unix_micros("_metadata.file_modification_time")


def file_state(df: DataFrame) -> FileState:
    """Return the file state of a DataFrame read directly from files. No Parquet column data is scanned."""
    files_df = df.select(
        "_metadata.file_path",
        "_metadata.file_size",
        file_modification_time().alias("written"),
    ).distinct()
    return FileState(
        *files_df.agg(_digest(), coalesce(F.max("written"), lit(-1))).first()
    )


def content_version(df: DataFrame) -> str:
    """Compute a content digest in one scan. It is sensitive to values and duplicate rows, but not to row order."""
    return df.agg(_digest()).first()[0]


def combined_version(*parts: object) -> str:
    """Hash several versions and settings into one short digest."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def _digest() -> Column:
    return concat_ws(
        "/", count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28, 0)"))
    )
