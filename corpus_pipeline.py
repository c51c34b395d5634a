"""From raw documents to token files: filter by quality, deduplicate, decontaminate, mix and tokenise.

Each stage takes the previous stage's output and the input directory, which also contains ``labels`` and
``benchmark``. See the operators' docstrings for how nulls, ties and duplicate rows are handled. Extra columns pass
through all stages except the last, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.mixing import assign_cyclic_weights, plan_mix
from tallyline.llm.near_duplicates import drop_near_duplicates
from tallyline.llm.queries import SOURCE_WEIGHTS, export_tokens, read_table
from tallyline.llm.resampling import drop_low_quality
from tallyline.session import build_session
from tallyline.workspace import new_scratch_folder, short_lived_scratch

# Spark config key for the token output directory. If unset, the files are written to a new shared directory.
TOKENS_DIR_CONF_KEY = "spark.tallyline.tokens.dir"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to those labelled high quality, using importance resampling."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (80% five-word shingle similarity), keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's target share of words. Copies keep the original id."""
    mixed = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
    return mixed.withColumn("n_chars", length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return a manifest of their contents."""
    return export_tokens(docs, spark.conf.get(TOKENS_DIR_CONF_KEY, None))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark)
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("tokens", help="new folder for the token files")
    args = parser.parse_args()
    manifest = run(
        build_session(options={TOKENS_DIR_CONF_KEY: args.tokens}), args.input
    )
    manifest.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
