"""Queries that run each corpus operator with production settings on a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from tallyline.llm.chats import format_chats
from tallyline.llm.decontamination import flag_contamination
from tallyline.llm.mixing import assign_cyclic_weights, plan_mix
from tallyline.llm.near_duplicates import find_near_duplicates
from tallyline.llm.quality_rules import apply_quality_rules
from tallyline.llm.resampling import resample_by_quality
from tallyline.llm.secret_scan import PATTERNS, find_secrets
from tallyline.llm.similarity import Similarity
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.token_files import read_token_files, write_token_files
from tallyline.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyline.workspace import new_output_folder

CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (1, 2, 3)
FOLDS = 5


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and quality verdict, using thresholds calibrated per language."""
    return apply_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def contamination_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    return flag_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and return an index of their contents."""
    return export_tokens(read_table(spark, sf_dir, "documents"))


def export_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files, by default to a new shared folder, and read back each document's offset and checksum."""
    folder = folder or new_output_folder(docs.sparkSession)
    write_token_files(docs, folder)
    stored_tokens = read_token_files(docs.sparkSession, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality target set, and whether it is sampled."""
    return resample_by_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard similarity threshold on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), Similarity(shingle_words=3, percent=85)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = expr(f"crc32(string(doc_id)) % {FOLDS} = 0")
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that are a prefix of a longer conversation."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix the size of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
