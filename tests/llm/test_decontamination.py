"""Test spaced-seed overlap detection against a brute-force search of all alignments."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tallyline.llm import queries
from tallyline.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sorted_tuples,
    documents,
    edge_case_documents,
    prose,
    replace_words,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, create_df, session_options


def has_overlap(text, item):
    doc_words, item_words = (
        re.findall(r"\w+", value.lower()) for value in (text, item)
    )
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if len(item_words) >= 8 and any(
            sum(matches[i : i + 13]) >= min(len(item_words), 11)
            for i in range(len(item_words))
        ):
            return True
    return False


@pytest.mark.parametrize("options", [{}, LARGE_TABLE_CONF])
def test_overlaps_match_brute_force(spark, options):
    rng = random.Random(0)
    items = [
        prose(100 + length, length) for length in (5, 7, 8, 10, 11, 12, 13, 14, 25, 40)
    ]
    texts = []
    for seed in range(300):
        item = rng.choice(items)
        length = len(item.split())
        passage = replace_words(
            item, rng.sample(range(length), rng.randint(0, length // 3))
        ).split()
        prefix, suffix = (
            prose(seed + 1000 * side, rng.choice([0, 1, 9])) for side in (1, 2)
        )
        texts.append(" ".join([prefix, *passage[rng.choice([0, 0, 2]) :], suffix]))
    expected = [
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if has_overlap(text, item)
    ]
    assert 50 < len(expected) < 250

    with session_options(spark, options):
        overlaps_df = find_benchmark_overlaps(
            documents(spark, texts),
            create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
        )
        assert sorted_tuples(overlaps_df.select("doc_id", "item_id")) == sorted_tuples(
            expected
        )


@pytest.mark.parametrize("options", [{}, LARGE_TABLE_CONF])
def test_templated_items_match_brute_force(spark, options):
    rng = random.Random(1)
    items_per_template = SeedFamily().crowd + 5
    # The shared text is, in order: too short for an overlap, just long enough, much longer, and most of a short item.
    layouts = ((3, 8, 5), (0, 12, 6), (2, 24, 3), (0, 7, 2))
    items = [
        f"{prose(rng.random(), prefix_len)} {prose(shared_len, shared_len)} {prose(rng.random(), suffix_len)}"
        for prefix_len, shared_len, suffix_len in layouts
        for _ in range(items_per_template)
    ]
    rng.shuffle(items)
    texts = []
    for seed, item in enumerate(rng.sample(items, 80)):
        passage = replace_words(
            item, rng.sample(range(len(item.split())), rng.randint(0, 4))
        )
        texts.append(f"{prose(seed + 1000, rng.choice([0, 4]))} {passage}")
    first_matches = [
        next((i for i, item in enumerate(items) if has_overlap(text, item)), None)
        for text in texts
    ]
    assert 10 < first_matches.count(None) < 70 and len(set(first_matches)) > 10

    with session_options(spark, options):
        flags_df = flag_contamination(
            documents(spark, texts),
            create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
        )
        assert sorted_tuples(flags_df) == sorted_tuples(
            (doc_id, item_id is not None, item_id)
            for doc_id, item_id in enumerate(first_matches)
        )


def test_tolerates_two_substitutions_at_any_position_but_not_three(spark):
    item = prose(7, 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = documents(
        spark,
        [
            replace_words(item, positions).upper().replace(" ", ", ")
            for positions in edits
        ],
    )
    flags_df = flag_contamination(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert dict(sorted_tuples(flags_df.select("doc_id", "contaminated"))) == {
        i: len(positions) == 2 for i, positions in enumerate(edits)
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, ""),
        (None, prose(2, 70)),
        (4, "two words"),
        (5, prose(5, 80)),
    ]
    docs_df = edge_case_documents(spark)
    benchmark_df = with_conflicting_columns(create_df(spark, BENCHMARK_SCHEMA, items))
    flags_df = flag_contamination(docs_df, benchmark_df)
    assert sorted_tuples(flags_df) == sorted_tuples(
        (row[0], row[0] in (4, 6), 1 if row[0] == 4 else None) for row in EDGE_CASE_ROWS
    )
    assert sorted_tuples(
        find_benchmark_overlaps(docs_df, benchmark_df).select("doc_id", "item_id")
    ) == sorted_tuples([(4, 1), (6, None), (None, 5)])
    assert sorted_tuples(drop_contaminated(docs_df, benchmark_df)) == sorted_tuples(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (4, 6)")
    )


def test_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, prose(1, 20))])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [prose(1, 20)]), create_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SeedFamily(masks=("1111101",))


def test_flags_all_sample_documents_containing_a_benchmark_item(spark, sample):
    items = [
        row.text for row in queries.read_table(spark, sample, "benchmark").collect()
    ]
    texts = dict(
        sorted_tuples(
            queries.read_table(spark, sample, "documents").select("doc_id", "text")
        )
    )
    flagged_ids = {
        row.doc_id
        for row in queries.contamination_flags(spark, sample)
        .filter("contaminated")
        .collect()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(has_overlap(texts[doc_id], item) for item in items)
        for doc_id in flagged_ids - exact_match_ids
    )
