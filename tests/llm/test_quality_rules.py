"""Test text statistics against a brute-force reference, and calibrated cutoffs on unlabelled documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tallyline.llm import queries
from tallyline.llm.quality_rules import (
    FalseRejectionBound,
    apply_quality_rules,
    binomial_upper_bound,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    sorted_tuples,
    documents,
    edge_case_documents,
    prose,
    split_on_whitespace,
)
from tests.support import create_df

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_statistics(doc_id, text):
    words = split_on_whitespace(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_dup_lines = sum(
        bool(split_on_whitespace(line)) and line in lines[:index]
        for index, line in enumerate(lines)
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def make_text_with_symbols(seed, n_symbols):
    # Deliberately corrupted test data: append a symbol to the first `n_symbols` of 100 words.
    return " ".join(
        word + "#" * (index < n_symbols)
        for index, word in enumerate(prose(seed, 100).split())
    )


def test_statistics_match_brute_force_on_sample(spark, sample):
    texts = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.quality_verdicts(spark, sample)
    assert sorted_tuples(result_df.select(*BASE_COLUMNS)) == sorted_tuples(
        expected_statistics(*row) for row in texts
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_unlabelled_edge_case_rows_use_only_base_rules(spark):
    result_df = apply_quality_rules(
        edge_case_documents(spark),
        create_df(spark, LABELS_SCHEMA, [(None, 1, 0), (4, None, None)]),
    )
    assert sorted_tuples(result_df.select(*BASE_COLUMNS)) == sorted_tuples(
        expected_statistics(*row[:2]) for row in EDGE_CASE_ROWS
    )
    assert result_df.filter("kept = base_failed OR risk_bound IS NOT NULL").isEmpty()


def test_base_rule_boundary_values(spark):
    unique_words = [f"w{index}" for index in range(50)]
    half_repeated_texts = [" ".join(unique_words + ["a"] * count) for count in (50, 51)]
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        *half_repeated_texts,
        "a a a",
        "a a a a",
        "x\nx\r\n \n \nx\n\n",
    ]
    result_df = apply_quality_rules(
        documents(spark, texts), create_df(spark, LABELS_SCHEMA, [])
    )
    assert sorted_tuples(result_df.select(*BASE_COLUMNS)) == sorted_tuples(
        expected_statistics(*row) for row in enumerate(texts)
    )
    assert sorted_tuples(result_df.filter("kept").select("doc_id")) == [(0,), (2,)]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [(1, 1, 0)])
    ).isEmpty()


def test_per_stratum_cutoffs_respect_false_rejection_bound(spark):
    rng, rows, ground_truth = random.Random(0), [], {}
    # Per stratum: size, then symbol count ranges for good and bad texts. No cutoff fully separates them in "mixed".
    strata = {
        "prose": (1200, (0, 4), (20, 30)),
        None: (1200, (20, 40), (70, 90)),
        "mixed": (2400, (0, 50), (40, 55)),
        "rare": (60, (0, 4), (70, 90)),
    }
    for lang, (size, good_range, bad_range) in strata.items():
        for doc_id in range(len(rows), len(rows) + size):
            ground_truth[doc_id] = lang, rng.random() < (
                0.3 if lang == "mixed" else 0.8
            )
            rows.append(
                (
                    doc_id,
                    make_text_with_symbols(
                        doc_id,
                        rng.randint(
                            *good_range if ground_truth[doc_id][1] else bad_range
                        ),
                    ),
                    lang,
                    "",
                    0,
                )
            )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [
            (doc_id, int(is_good), 0)
            for doc_id, (_, is_good) in ground_truth.items()
            if doc_id % 2
        ]
        * 2,
    )

    held_out_rows = (
        apply_quality_rules(create_df(spark, DOCUMENTS_SCHEMA, rows), labels)
        .filter("doc_id % 2 = 0")
        .collect()
    )

    def rejection_rate(lang, is_good):
        rejections = [
            not row.kept
            for row in held_out_rows
            if ground_truth[row.doc_id] == (lang, is_good)
        ]
        return sum(rejections) / len(rejections)

    assert all(
        rejection_rate(lang, True) <= FalseRejectionBound().false_rejection
        for lang in strata
    )
    assert rejection_rate("prose", False) == rejection_rate(None, False) == 1
    assert 0.1 < rejection_rate("mixed", False) < 0.7
    assert rejection_rate("rare", False) == 0
    assert all(
        row.broken_rules and row.risk_bound <= 0.05
        for row in held_out_rows
        if not row.kept
    )


@pytest.mark.parametrize(("failures", "trials"), [(0, 1), (0, 90), (3, 200), (40, 500)])
def test_binomial_upper_bound_is_exact(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.01)
    tail = sum(
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(failures + 1)
    )
    assert tail == pytest.approx(0.01, rel=1e-5)


def test_binomial_upper_bound_is_one_when_all_trials_fail():
    assert binomial_upper_bound(5, 5, 0.01) == 1
