"""End-to-end pipeline tests on synthetic documents with known expected outcomes."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    sorted_tuples,
    prose,
    replace_words,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import create_df

BENCHMARK_ITEM = prose(999, 30)


def write_tables(spark, data_dir, rows, labels):
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    create_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {doc_id: prose(doc_id, 300) for doc_id in range(60)}
    texts |= {
        doc_id: prose(doc_id, 300).replace(" ", "$$$ ") for doc_id in range(100, 110)
    }
    texts |= {
        200: texts[0],
        201: replace_words(texts[1], [50, 150]),
        300: f"{prose(300, 200)} {replace_words(BENCHMARK_ITEM, [9])}",
    }
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3], len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id < 100), 0)
        for doc_id in texts
        if doc_id < 200 and doc_id % 2
    ]
    data_dir = write_tables(spark, tmp_path, rows, labels)

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        results.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(result.schema == results[0].schema for result in results[1:-1])

    filtered, deduplicated, decontaminated, mixed, tokens = (
        result.collect() for result in results[1:]
    )
    assert sorted(row.doc_id for row in filtered) == [*range(60), 200, 201, 300]
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 300]
    assert sorted(row.doc_id for row in decontaminated) == [*range(60)]
    assert Counter(
        row.source for row in mixed for _ in split_on_whitespace(row.text)
    ) == {"a": 3000, "b": 6000, "c": 9000}
    assert all(row.n_chars == len(row.text) for row in mixed)
    expected_lengths = [
        (row.doc_id, len(reference_token_ids(row.text)) + 1) for row in mixed
    ]
    assert sorted_tuples((row.doc_id, row.n_tokens) for row in tokens) == sorted_tuples(
        expected_lengths
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    output_rows = (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, []))
        .orderBy("start")
        .collect()
    )
    assert {row.doc_id for row in output_rows} == {
        row[0] for row in rows if split_on_whitespace(row[1])
    }
    assert all(
        previous.start + previous.n_tokens == current.start
        for previous, current in zip(output_rows, output_rows[1:])
    )
