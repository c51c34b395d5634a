"""Read and write a tokenised corpus as flat files that a training loop can memory-map.

Each shard holds a range of documents, and all numbers are little-endian::

    shard-000000.tokens    concatenated token ids, as uint16, or uint32 for a larger vocabulary
    shard-000000.offsets   uint64: each document's start offset in the tokens file, plus the final end offset
    shard-000000.doc_ids   Parquet: the document ids in the same order
    manifest/              Parquet, written last: shard, id_type, n_documents, n_tokens and base

``base`` is the total token count of all earlier shards, so ``base + offset`` is a global position in the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, xxhash64

from tallyline.filesystem import exists, get_qualified_uri
from tallyline.llm.texts import (
    SLICE_ROWS,
    Batches,
    map_batches,
    slice_batches_by_bytes,
    iter_texts,
    text_or_empty,
)
from tallyline.llm.tokenizing import SLICE_BYTES, CachingEncoder, SharedTokenizer


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """Encode each text, append ``end_id``, write the shards in ascending ``doc_id`` order, and return the manifest.

    The executors write the files, so ``folder`` must be on shared storage that PyArrow can open. Raises
    ``FileExistsError`` if it holds a complete corpus. ``shards`` defaults to the session's shuffle partition count.

    A null or empty text is encoded as just ``end_id``. Every row is written, including duplicates. Null ids sort
    last, and ties on ``doc_id`` are broken by a hash of the text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds a tokenised corpus")
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    uri = get_qualified_uri(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        if (first := next(batches, None)) is not None:
            yield _write_shard(
                uri,
                TaskContext.get().partitionId(),
                chain([first], batches),
                tokenizer.encoder,
                end_id,
            )

    sort_keys = [asc_nulls_last("doc_id"), asc("tie")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty()).withColumn(
        "tie", xxhash64("text")
    )
    partitioned = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    schema = "shard long, id_type string, n_documents long, n_tokens long"
    shard_stats = map_batches(
        partitioned.sortWithinPartitions(*sort_keys), write_partition, schema
    )

    # The unpartitioned window is safe because there is only one row per shard.
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("base", base_offset).write.mode("overwrite").parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens``, and ``ids`` packed as 32-bit integers."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    uri = get_qualified_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(uri, entry)

    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        partitioned_manifest,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    folder: str, shard: int, batches: Batches, encoder: CachingEncoder, end_id: int
) -> pa.RecordBatch:
    fs, prefix = _resolve_shard_path(folder, shard)
    fs.create_dir(prefix.rpartition("/")[0])
    n_documents = n_tokens = 0
    with (
        _open_atomic_writer(fs, f"{prefix}.tokens") as tokens,
        _open_atomic_writer(fs, f"{prefix}.offsets") as offsets,
        _open_atomic_writer(fs, f"{prefix}.doc_ids") as doc_id_file,
        pq.ParquetWriter(doc_id_file, pa.schema({"doc_id": pa.int64()})) as doc_ids,
    ):
        offsets.write(bytes(8))
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            ids, starts = encoder.encode_texts(list(iter_texts(batch)))
            ends = n_tokens + np.cumsum(np.diff(starts) + 1)
            tokens.write(np.insert(ids, starts[1:], end_id))
            offsets.write(ends.astype("<u8"))
            doc_ids.write(pa.record_batch({"doc_id": batch["doc_id"]}))
            n_documents, n_tokens = n_documents + batch.num_rows, int(ends[-1])
    entry = {
        "shard": shard,
        "id_type": encoder.id_type.str,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([entry])


def _read_shard(folder: str, entry: dict) -> Batches:
    (fs, prefix), id_type = _resolve_shard_path(folder, entry["shard"]), np.dtype(
        entry["id_type"]
    )
    # Remote files cannot be memory-mapped, so fall back to range reads.
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with (
        open_file(f"{prefix}.tokens") as tokens,
        open_file(f"{prefix}.offsets") as offsets,
        open_file(f"{prefix}.doc_ids") as doc_ids,
    ):
        if (tokens.size(), offsets.size()) != (
            entry["n_tokens"] * id_type.itemsize,
            (entry["n_documents"] + 1) * 8,
        ):
            raise ValueError(
                f"the files of {prefix} do not have the sizes that the manifest records"
            )
        for batch in pq.ParquetFile(doc_ids).iter_batches(SLICE_ROWS):
            bounds = np.frombuffer(
                offsets.read_buffer((batch.num_rows + 1) * 8), "<u8"
            ).astype(np.int64)
            offsets.seek(-8, 1)
            ids = np.frombuffer(
                tokens.read_buffer((bounds[-1] - bounds[0]) * id_type.itemsize), id_type
            )
            packed_ids = [
                part.tobytes()
                for part in np.split(ids.astype("<u4"), bounds[1:-1] - bounds[0])
            ]
            starts = entry["base"] + bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch[0],
                    "start": starts,
                    "n_tokens": np.diff(bounds),
                    "ids": packed_ids,
                }
            )


def _resolve_shard_path(folder: str, shard: int) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs, f"{path}/shard-{shard:06d}"


@contextmanager
def _open_atomic_writer(system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a unique temp file, then rename it, so a failed or retried task never leaves ``path`` incomplete."""
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)
