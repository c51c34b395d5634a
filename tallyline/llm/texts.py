"""Helpers for applying a Python function to a DataFrame's text column in Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyline.filesystem import get_qualified_uri, write_bytes
from tallyline.workspace import new_scratch_folder

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Results are yielded in slices so that a worker never holds a whole batch of them as Python objects.
SLICE_ROWS = 256

_ARCHIVE_NAME = "tallyline-modules.zip"
_ship_modules_lock = Lock()

Batches = Iterator[pa.RecordBatch]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def iter_texts(batch: pa.RecordBatch | pa.Table) -> Iterator[str]:
    """Yield each text in the batch. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    for value in batch["text"].cast(pa.large_binary()):
        yield (value.as_py() or b"").decode(errors="replace")


def slice_batches_by_bytes(batches: Batches, target_bytes: int) -> Batches:
    """Split batches into slices of about ``target_bytes`` of text. A single long text can exceed the target."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(lengths) // target_bytes, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[..., tuple], schema: str, given: Sequence[str] = ()
) -> DataFrame:
    """Apply ``func`` to each text, replacing the ``text`` column with the columns in ``schema``.

    ``func`` receives the text followed by the row's values for the ``given`` columns, and returns the new values.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    new_fields = StructType.fromDDL(schema)
    output_schema = StructType([*passthrough_fields, *new_fields])
    arrow_type = to_arrow_type(new_fields)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                chunk = batch.slice(start, SLICE_ROWS)
                extra_args = (chunk[name].to_pylist() for name in given)
                values = pa.array(
                    list(map(func, iter_texts(chunk), *extra_args)), arrow_type
                )
                yield pa.record_batch(
                    [*chunk.drop_columns("text").columns, *values.flatten()],
                    names=output_schema.names,
                )

    return map_batches(df, process_batches, output_schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` after shipping this library to the executors so that ``func`` can use it."""
    ship_modules(df.sparkSession)
    return df.mapInArrow(func, schema)


def ship_modules(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they can import it without installing it."""
    with _ship_modules_lock:
        if not any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            path = f"{new_scratch_folder(spark)}/{_ARCHIVE_NAME}"
            write_bytes(spark, path, _zip_modules())
            spark.sparkContext.addPyFile(get_qualified_uri(spark, path))


def _zip_modules() -> bytes:
    package_dir = Path(__file__).parent.parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
