"""Test secret spans against Python regex matches, and the randomness tests on keys and non-secret strings.

All passwords, tokens and keys in this module are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from tallyline.llm import queries, randomness
from tallyline.llm.secret_scan import ErrorRates, compute_family_cutoffs, find_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sorted_tuples,
    documents,
    edge_case_documents,
    prose,
)
from tests.support import create_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def shaped(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts):
    return [
        list(map(tuple, row.spans))
        for row in find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    ]


def test_findings_match_brute_force_on_sample(spark, sample):
    texts = dict(
        sorted_tuples(
            queries.read_table(spark, sample, "documents").select("doc_id", "text")
        )
    )
    findings = queries.secret_findings(spark, sample).collect()
    assert len(findings) == len(texts) and any(row.spans for row in findings)
    for row in findings:
        spans = shaped(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == pattern[0] for span in spans) for pattern in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans


def test_known_pattern_spans_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"=: \n'\"😀é",
        "Token",
        "API_KEY=",
        "paſſword=",
        "secret: ",
        "AKIA",
        "ABCDEF",
    ]
    fragments += ["0123456789abcdef", "1234567"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        "token:token : abcdefghij",
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
        "a" * 31,
        "a" * 32,
        "f" * 100_000,
    ]
    texts += [f"{LONG_TEXT} passwd=12345678", "😀token=12345678 " * 5000]
    spans_per_doc = collect_secret_spans(spark, texts)
    assert [
        [span for span in spans if span[0] != "random"] for spans in spans_per_doc
    ] == list(map(shaped, texts))


def test_detects_keys_without_known_pattern_among_non_secrets(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=rng.choice([20, 30, 44, 100])))
        for alphabet in randomness.ENCODINGS.values()
        for _ in range(30)
    ]
    phrases = [prose(seed, 4 + seed % 9) for seed in range(300)]
    non_secrets = [
        phrase.replace(" ", separator) for phrase in phrases for separator in "_-/"
    ]
    non_secrets += [
        phrase.title().replace(" ", "") + "2024" * (len(phrase) % 2)
        for phrase in phrases
    ]
    non_secrets += [
        "0123456789abcdef" * 2,
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "deadbeef" * 3,
        "0" * 20 + "a",
    ]
    spans_per_doc = collect_secret_spans(
        spark, [f"é {candidate}." for candidate in keys + non_secrets]
    )

    flagged = [
        ("random", 2, 2 + len(candidate)) in spans
        for candidate, spans in zip(keys + non_secrets, spans_per_doc)
    ]
    assert sum(flagged[: len(keys)]) >= 0.93 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.05 * sum(flagged)
    assert not any(flagged[-4:])


def test_detects_single_key(spark):
    assert collect_secret_spans(spark, ["use q7Xk2LmP9vRt4ZbN8wYc3HdF here"]) == [
        [("random", 4, 28)]
    ]


def test_random_strings_have_nearly_uniform_p_values(spark):
    rng, value_col = random.Random(2), col("value")
    rows = [
        ("".join(rng.choices(randomness.ENCODINGS["base62"], k=200)),)
        for _ in range(1000)
    ]
    p_values_df = create_df(spark, "value string", rows).select(
        randomness.run_randomness_tests(value_col, randomness.infer_encoding(value_col))
    )
    for p_values in zip(*(row[0] for row in p_values_df.collect())):
        assert sum(p_value < 0.1 for p_value in p_values) == pytest.approx(100, abs=35)
        assert sum(p_value < 0.5 for p_value in p_values) == pytest.approx(500, abs=70)


def test_cutoff_increases_only_for_family_dominated_by_non_secrets(spark):
    rng = random.Random(3)
    key_p_values = [rng.random() for _ in range(20_000)]
    non_secret_p_values = [rng.random() ** 3 / 10 for _ in range(60_000)]
    rows = [("pure", p_value) for p_value in key_p_values] + [
        ("crowded", p_value) for p_value in key_p_values + non_secret_p_values
    ]
    cutoffs = dict(
        sorted_tuples(
            compute_family_cutoffs(
                create_df(spark, "family string, p_value double", rows), ErrorRates()
            )
        )
    )
    true_positives, false_positives = (
        sum(p_value > cutoffs["crowded"] for p_value in p_values)
        for p_values in (key_p_values, non_secret_p_values)
    )
    assert cutoffs["pure"] == 0
    assert false_positives / (true_positives + false_positives) < 0.07
    assert true_positives > 0.85 * len(key_p_values)


def test_edge_case_rows_and_empty_input_have_no_secrets(spark):
    assert sorted_tuples(find_secrets(edge_case_documents(spark))) == sorted_tuples(
        (row[0], []) for row in EDGE_CASE_ROWS
    )
    assert collect_secret_spans(spark, []) == []
