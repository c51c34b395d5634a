"""Test near-duplicate grouping against a brute-force pairwise comparison, and check set sketch properties."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from tallyline.llm import near_duplicates, queries, set_sketch
from tallyline.llm.components import find_connected_components
from tallyline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyline.llm.selection import row_key
from tallyline.llm.similarity import Similarity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    VOCABULARY,
    sorted_tuples,
    documents,
    prose,
    replace_words,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, create_df, session_options

STRICT_SIMILARITY = Similarity(shingle_words=3, percent=85)


def brute_force(texts, similarity):
    shingles = {}
    for doc_id, text in texts:
        words, width = (text or "").encode().lower().split(), similarity.shingle_words
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            left
            and components[left_id] != components[right_id]
            and 0.7 * len(left) <= len(right) <= len(left) / 0.7
        ):
            overlap = len(left & right)
            if 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap):
                low, high = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return sorted_tuples(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingles
    )


def make_near_duplicates(size):
    """Generate successively mutated copies of one text, some truncated, so many pairs are near the threshold."""
    rng, texts = random.Random(size), [prose(0, 150)]
    while len(texts) < size:
        parent = " ".join(rng.choice(texts).split()[rng.choice([0, 0, 4]) :])
        texts.append(
            replace_words(
                parent, rng.sample(range(100), rng.randint(0, 6)), f"v{len(texts)}x"
            )
        )
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_on_sample(spark, sample):
    texts = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_tuples(queries.near_duplicate_groups(spark, sample)) == brute_force(
        texts, STRICT_SIMILARITY
    )


@pytest.mark.parametrize(
    ("similarity", "block_size", "options"),
    [(Similarity(), 1000, {}), (STRICT_SIMILARITY, 12, LARGE_TABLE_CONF)],
)
def test_large_cluster_matches_brute_force_for_any_block_size(
    spark, similarity, block_size, options
):
    shared_prefix_texts = [
        f"{prose(9, 100)} {prose(seed, seed % 40)}" for seed in range(100, 180)
    ]
    texts = make_near_duplicates(250) + shared_prefix_texts
    expected = brute_force(enumerate(texts), similarity)
    assert 20 < sum(row[3] for row in expected) < 250
    with session_options(spark, options):
        assert (
            sorted_tuples(
                find_near_duplicates(documents(spark, texts), similarity, block_size)
            )
            == expected
        )


def test_finds_all_cross_block_edges_within_single_cell(spark):
    texts = make_near_duplicates(120)
    nodes = documents(spark, texts).select(row_key("text").alias("node"), "text")
    doc_id, content = nodes.first().node
    leader_expr = f"named_struct('doc_id', {doc_id}L, 'content', {content}L) AS leader"
    edges = near_duplicates._build_similarity_edges(
        nodes.selectExpr(leader_expr, "node", "148L AS n_shingles"),
        nodes,
        STRICT_SIMILARITY,
        block_size=8,
    )
    components = find_connected_components(edges).select(
        "node.doc_id", "smallest.doc_id"
    )
    assert sorted_tuples(components) == sorted_tuples(
        (row[0], row[2])
        for row in brute_force(enumerate(texts), STRICT_SIMILARITY)
        if not row[3]
    )


def test_outliers_are_not_compared_with_entire_large_cluster(spark, monkeypatch):
    rng = random.Random(0)
    texts = []
    comparison_counts = []
    for _ in range(3000):
        words = prose(0, 150).split()
        for position in rng.sample(range(150), rng.randint(0, 8)):
            words[position] = rng.choice(VOCABULARY[:30])
        texts.append(" ".join(words))

    def spy_cross_block_visits(*args, original=near_duplicates.cross_block_visits):
        visits = original(*args)
        comparison_counts.extend(
            visits.groupBy("visit", "block")
            .agg(count_if("asks") * count_if("answers"))
            .collect()
        )
        return visits

    monkeypatch.setattr(near_duplicates, "cross_block_visits", spy_cross_block_visits)
    assert (
        find_near_duplicates(documents(spark, texts), STRICT_SIMILARITY, block_size=100)
        .filter("kept")
        .count()
        > 1000
    )
    assert 0 < sum(row[-1] for row in comparison_counts) < 30 * len(texts)


def test_threshold_boundary_case_folding_and_short_texts(spark):
    words = [f"w{index}" for index in range(22)]
    texts = [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        "Ab C",
        "aB\tc",
        "É",
        "é",
        "",
        "",
        None,
    ]
    groups = (
        find_near_duplicates(documents(spark, texts), STRICT_SIMILARITY)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9]
    assert [row.n_shingles for row in groups] == [20, 17, 16, 1, 1, 1, 1, 0, 0, 0]


def test_deduplicates_edge_case_rows(spark):
    duplicates = [
        (9, replace_words(LONG_TEXT, range(0, 60_000, 100))),
        (10, prose(4, 65)),
        (None, prose(2, 70)),
    ]
    docs = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            EDGE_CASE_ROWS + [(*row, None, None, None) for row in duplicates],
        )
    )
    groups = find_near_duplicates(docs).select("doc_id", "component_id", "kept")
    expected = [(row[0], row[0], True) for row in EDGE_CASE_ROWS] + [
        (9, 4, False),
        (10, 7, False),
        (None, None, True),
    ]
    assert sorted_tuples(groups) == sorted_tuples(expected)
    assert sorted_tuples(drop_near_duplicates(docs)) == sorted_tuples(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (9, 10)").distinct()
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_shuffled_chain_forms_single_component(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = create_df(
        spark,
        "a long, b long",
        [*zip(chain, chain[1:]), (200, 201), (201, 200), (300, 300)],
    )
    assert dict(sorted_tuples(find_connected_components(edges))) == {
        **dict.fromkeys(range(1, 100), 0),
        201: 200,
    }


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    sketches = set_sketch.build_sketch(elements[:2000]), set_sketch.build_sketch(
        elements[1500:]
    )
    assert np.array_equal(
        set_sketch.merge(*sketches), set_sketch.build_sketch(elements)
    )
    assert not set_sketch.build_sketch(elements[:0]).any()


@pytest.mark.parametrize(
    ("first", "second", "similarity"),
    [(900, 100, 0.8), (1000, 500, 0.5), (600, 400, 0.2)],
)
def test_register_matches_are_independent_and_jaccard_estimate_is_accurate(
    first, second, similarity
):
    rng = np.random.default_rng(1)
    match_rates = []
    estimates = []
    for _ in range(300):
        elements = rng.integers(0, 2**64, 1000, np.uint64)
        left = set_sketch.build_sketch(elements[:first])
        right = set_sketch.build_sketch(elements[second:])
        match_rates.append(np.mean(left == right))
        estimates.append(
            set_sketch.JointLikelihood(
                left, first, right[None], np.array([1000 - second])
            ).estimate()[0]
        )
    assert np.mean(match_rates) == pytest.approx(similarity, abs=0.01)
    assert np.var(match_rates) == pytest.approx(
        similarity * (1 - similarity) / set_sketch.NUM_REGISTERS, rel=0.3
    )
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert np.std(estimates) < 1.05 * np.std(match_rates)
