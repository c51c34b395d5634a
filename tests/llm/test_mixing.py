"""Test source mixing against hand-computed targets, and the output blocks against the input documents."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyline.llm import queries
from tallyline.llm.expressions import permute_index
from tallyline.llm.mixing import MixOptions, assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    sorted_tuples,
    documents,
    edge_case_documents,
    split_on_whitespace,
)
from tests.support import (
    LARGE_TABLE_CONF,
    create_df,
    get_physical_plan,
    session_options,
)

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, source_sizes):
    """Create documents in which each word encodes its source and its offset within that source."""
    rng, rows = random.Random(0), []
    for source, size in source_sizes.items():
        boundaries = [0, *sorted(rng.choices(range(size), k=8)), size]
        for start, end in zip(boundaries, boundaries[1:]):
            rows.append(
                (
                    len(rows),
                    " ".join(f"{source}:{i}" for i in range(start, end)),
                    "en",
                    source,
                    0,
                )
            )
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order, the sources get weights 1, 2, 3 and 1. "b" exceeds its cap first, "a" only after redistribution.
    docs_df = make_corpus(spark, {"Z": 500, "a": 100, "b": 10, None: 390})
    usage_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), MixOptions(block_words=16)
    ).usage()
    actual_df = usage_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    expected = [
        ("Z", 500, 335.0, 335),
        ("a", 100, 300.0, 300),
        ("b", 10, 30.0, 30),
        (None, 390, 335.0, 335),
    ]
    assert sorted_tuples(actual_df) == sorted_tuples(expected)


def test_blocks_documents_and_usage_are_consistent_regardless_of_partitioning(spark):
    docs_df = make_corpus(spark, {"a": 1003, "b": 205, "c": 50})
    options = MixOptions(1000, block_words=10, shard_blocks=16)
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 0.5), ("a", 0.5), ("b", 1.0), ("c", None), ("absent", 9.0)],
    )
    mix = plan_mix(docs_df, weights_df, options)
    blocks = mix.blocks().orderBy("shard", "slot").collect()

    assert [16 * row.shard + row.slot for row in blocks] == list(range(len(blocks)))
    assert sum(len(row.words) != 10 for row in blocks) == 2
    for row in blocks:
        start = int(row.words[0].split(":")[1])
        assert start % 10 == 0
        assert row.words == [f"{row.source}:{start + i}" for i in range(len(row.words))]
    word_counts = Counter(word for row in blocks for word in row.words)
    assert Counter((word[0], count) for word, count in word_counts.items()) == {
        ("a", 1): 500,
        ("b", 2): 115,
        ("b", 3): 90,
    }

    assert (
        Counter(word for row in mix.documents().collect() for word in row.text.split())
        == word_counts
    )
    assert "hashpartitioning(cast(" not in get_physical_plan(
        mix.documents()
    ), "the texts would be shuffled a second time"
    expected_usage = [
        (row.doc_id, sum(word_counts[word] for word in row.text.split()))
        for row in docs_df.collect()
    ]
    assert sorted_tuples(mix.usage().select("doc_id", "taken")) == sorted_tuples(
        expected_usage
    )
    with session_options(spark, LARGE_TABLE_CONF):
        assert sorted_tuples(
            plan_mix(docs_df.repartition(7), weights_df, options).blocks()
        ) == sorted_tuples(blocks)


def test_shard_counts_have_multinomial_mean_and_variance(spark):
    docs_df = make_corpus(spark, {"a": 10_000, "b": 30_000})
    mix = plan_mix(
        docs_df,
        create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 3.0)]),
        MixOptions(block_words=1, shard_blocks=100),
    )
    counts = [
        row["count"]
        for row in mix.spans.filter("origin.source = 'a'")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert statistics.mean(counts) == 25
    assert statistics.variance(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.25)


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_indexes_are_permuted(spark, size):
    permuted_rows = (
        spark.range(size)
        .select(*(permute_index(col("id"), lit(size), lit(key)) for key in (1, 2)))
        .collect()
    )
    first, second = map(list, zip(*permuted_rows))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or sorted(first) != first != second


def test_sample_meets_targets_without_python_udfs(spark, sample):
    usage_df = queries.source_mix(spark, sample)
    doc_rows = queries.read_table(spark, sample, "documents").collect()
    assert sorted_tuples(usage_df.select("doc_id", "size")) == sorted_tuples(
        (row.doc_id, len(split_on_whitespace(row.text))) for row in doc_rows
    )
    source_totals = (
        usage_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        sum(row.source_size for row in source_totals)
    )
    assert all(abs(row.taken - row.target) <= 0.5 for row in source_totals)
    assert usage_df.filter("taken > 3 * size").isEmpty()
    assert not any(
        operator in get_physical_plan(usage_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_handles_edge_case_rows_when_target_exceeds_available_words(spark):
    docs_df = edge_case_documents(spark)
    mix = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, (1, 2, 3)),
        MixOptions(total_words=10**9),
    )
    sizes = [(row[0], len(split_on_whitespace(row[1]))) for row in EDGE_CASE_ROWS]
    assert sorted_tuples(
        mix.usage().select("doc_id", "size", "taken")
    ) == sorted_tuples((*row, 3 * row[1]) for row in sizes)
    assert sorted_tuples(mix.documents()) == sorted_tuples(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS))
        for row in EDGE_CASE_ROWS * 3
        if split_on_whitespace(row[1])
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs_df = documents(spark, texts)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    assert sorted_tuples(mix.usage().select("target", "taken")) == [(0.0, 0)] * len(
        texts
    )
    assert mix.documents().isEmpty()
