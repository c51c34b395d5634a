"""Helpers for sampling labelled documents and excluding those rejected by an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, shiftrightunsigned, struct, xxhash64

from tallyline.operators.prefilter import split_candidates
from tallyline.workspace import materialize

# New keys must match the stored key type exactly, or joins would add a cast and trigger another shuffle.
ROW_KEY_TYPE = "struct<doc_id: long, content: long>"


def row_key(*content_cols: Column | str) -> Column:
    """Build a non-null key that sorts by ``doc_id``. A content hash distinguishes rows with the same id."""
    return struct("doc_id", xxhash64(*content_cols)).cast(ROW_KEY_TYPE)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number strictly between 0 and 1 that is stable across retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls, non-binary values and ids with conflicting labels."""
    valid = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    consistent = (
        valid.groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .filter(col("label").isin(0, 1))
    )
    return consistent.withColumn("label", col("label").cast("int"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``limit`` labelled documents, sampled by a hash of the id."""
    matched_labels = materialize(
        clean_labels(labels, label_col).join(docs.select("doc_id"), "doc_id", "semi")
    )
    count = matched_labels.count()
    if count <= limit:
        return matched_labels
    # Downsample first so the final sort's input stays near the limit, regardless of the number of partitions.
    downsampled = matched_labels.filter(
        deterministic_uniform("doc_id") < 2 * (limit + 100) / count
    )
    return materialize(
        downsampled.orderBy(deterministic_uniform("doc_id"), "doc_id").limit(limit)
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, preserving all columns. Rows with a null id are kept.

    Only rows that match a Bloom filter of the rejected ids are shuffled.
    """
    ids = materialize(rejected.select("doc_id"))
    candidates, unmatched = split_candidates(
        docs.select("doc_id", struct("*").alias("row")), ids, ["doc_id"]
    )
    return unmatched.unionByName(
        candidates.join(ids.hint("merge"), "doc_id", "anti")
    ).select("row.*")
