"""The CSV dialect shared by all readers and writers: UTF-8, a header row, and quotes escaped by doubling."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# An unquoted empty field is null and a quoted one ("") is an empty string. Spark only distinguishes them when
# nullValue is non-empty, so use a random sentinel that will not appear in the data.
READ_OPTIONS = {**DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}

# An explicit line separator disables auto-detection and stops the reader from normalizing newlines inside values.
LINE_END = "\n"


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by this library, preserving values exactly. Fails on malformed records."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS, lineSep=LINE_END, mode="FAILFAST")
        .csv(path)
    )
