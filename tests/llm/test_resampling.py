"""Test importance weights against a direct computation, and document selection against held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, log

from tallyline.llm import queries
from tallyline.llm.resampling import (
    ResamplingOptions,
    drop_low_quality,
    gumbel_top_k,
    ngram_buckets,
    resample_by_quality,
)
from tallyline.llm.selection import sample_labelled_docs, deterministic_uniform
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    sorted_tuples,
    documents,
    edge_case_documents,
    prose,
)
from tests.support import create_df


def test_selection_agrees_with_held_out_labels(spark, sample):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    result_df = resample_by_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out_by_quality = result_df.join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    ).groupBy("quality")
    retention_rates = dict(
        sorted_tuples(held_out_by_quality.agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[1] >= 0.98
    assert retention_rates[0] <= 0.15


def test_weights_match_likelihood_ratio_and_top_gumbel_keys_are_selected(spark):
    # Every third text is deliberately corrupted for the test.
    texts = [
        prose(seed, 5 + 7 * seed).replace(" ", " | " if seed % 3 == 0 else " ")
        for seed in range(30)
    ]
    target_ids = [1, 2, 4, 5, 7, 28]
    labels = create_df(spark, LABELS_SCHEMA, [(doc_id, 1, 0) for doc_id in target_ids])
    options = ResamplingOptions(buckets=64, size=12)
    result = (
        resample_by_quality(documents(spark, texts), labels, options)
        .orderBy("doc_id")
        .collect()
    )

    counts = np.array(
        [np.bincount(ngram_buckets(text, 64), minlength=64) for text in texts]
    )
    raw_probs = (counts.sum(axis=0) + 1) / (counts.sum() + 64)
    leave_one_out_counts = np.array(
        [
            counts[[target_id for target_id in target_ids if target_id != doc_id]].sum(
                axis=0
            )
            for doc_id in range(30)
        ]
    )
    target_probs = (leave_one_out_counts + 64 * raw_probs) / (
        leave_one_out_counts.sum(axis=1, keepdims=True) + 64
    )
    log_weights = (counts * np.log(target_probs / raw_probs)).sum(axis=1) * np.minimum(
        256 / counts.sum(axis=1), 1
    )
    assert [row.log_weight for row in result] == pytest.approx(log_weights.tolist())
    assert [row.kept for row in sorted(result, key=lambda row: -row.gumbel_key)] == [
        True
    ] * 12 + [False] * 18
    assert sorted_tuples(
        resample_by_quality(documents(spark, texts).repartition(5), labels, options)
    ) == sorted_tuples(result)


def test_gumbel_top_k_samples_in_proportion_to_weight(spark):
    weighted_df = spark.range(100_000).withColumn("weight", 1 + col("id") % 2 * 2)
    sampled_df = gumbel_top_k(
        weighted_df, log("weight"), deterministic_uniform("id"), 2000
    ).filter("kept")
    counts = dict(sorted_tuples(sampled_df.groupBy("weight").count()))
    assert counts[1] + counts[3] == 2000
    assert counts[3] == pytest.approx(1500, abs=70)


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 1, 0), (4, 1, 0), (6, 0, 0), (6, 1, 0), (None, 0, 0), (7, None, None)]],
)
def test_drops_only_blank_texts_from_edge_case_rows(spark, labels):
    docs = edge_case_documents(spark)
    labels = create_df(spark, LABELS_SCHEMA, labels)
    result_df = resample_by_quality(docs, labels).select("doc_id", "kept")
    assert sorted_tuples(result_df) == sorted_tuples(
        (row[0], row[0] not in (1, 2, 3)) for row in EDGE_CASE_ROWS
    )
    assert sorted_tuples(drop_low_quality(docs, labels)) == sorted_tuples(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3)")
    )


def test_keeps_duplicate_rows_tied_at_cutoff(spark):
    duplicate_docs = documents(spark, ["a text"]).union(documents(spark, ["a text"]))
    assert (
        resample_by_quality(
            duplicate_docs,
            create_df(spark, LABELS_SCHEMA, []),
            ResamplingOptions(size=1),
        )
        .filter("kept")
        .count()
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert resample_by_quality(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [(1, 1, 0)])
    ).isEmpty()


def test_labelled_sample_respects_limit_and_excludes_missing_documents(spark):
    labels = spark.range(5000).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    sampled_rows = sample_labelled_docs(
        spark.range(2000).toDF("doc_id"), labels, "quality", 50
    ).collect()
    assert len(sampled_rows) == 50
    assert all(
        row.doc_id < 2000 and row.label == row.doc_id % 2 for row in sampled_rows
    )
