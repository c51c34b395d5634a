"""Test lexicon matching against a reference edit distance, and toxicity scores against held-out labels.

The insults and example sentences in this module are synthetic test data.
"""

from __future__ import annotations

import random
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from tallyline.llm import queries
from tallyline.llm.lexicon import Lexicon, max_edit_distance
from tallyline.llm.toxicity import (
    ToxicityModel,
    TrainingOptions,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sorted_tuples,
    documents,
    edge_case_documents,
    prose,
)
from tests.support import create_df

WORDS = st.text("ab", min_size=1, max_size=11)


@cache
def distance(first, second):
    if not first or not second:
        return len(first + second)
    cost = distance(first[1:], second[1:]) + (first[0] != second[0])
    if min(len(first), len(second)) > 1 and first[:2] == second[1::-1]:
        cost = min(cost, distance(first[2:], second[2:]) + 1)
    return min(cost, distance(first[1:], second) + 1, distance(first, second[1:]) + 1)


def scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(WORDS, max_size=12),
    st.lists(st.text("ab", min_size=4, max_size=6), max_size=2),
    st.lists(WORDS),
)
def test_automaton_matches_brute_force_search(terms, stems, words):
    lexicon = Lexicon([*terms, *(f"{stem}*" for stem in stems)])
    for word in words:
        candidates = [(distance(word, term), term) for term in terms]
        matches = [
            (edits, term)
            for edits, term in candidates
            if edits <= max_edit_distance(term, word[0] == term[0])
        ]
        matches += [(0, f"{stem}*") for stem in stems if word.startswith(stem)]
        assert lexicon.match(word) == min(matches, default=None)


def test_edit_distance_limit_applies_to_all_variants_within_two_edits():
    def generate_single_edits(word):
        for position in range(len(word) + 1):
            head, tail = word[:position], word[position:]
            yield from (
                head + tail[1:],
                f"{head}x{tail}",
                f"{head}x{tail[1:]}",
                head + tail[1::-1] + tail[2:],
            )

    for term in ("grob", "grobn", "grobnik", "snagglewort"):
        lexicon = Lexicon([term])
        for word in {
            second_edit
            for first_edit in generate_single_edits(term)
            for second_edit in generate_single_edits(first_edit)
        }:
            edits = distance(word, term)
            assert lexicon.match(word) == (
                (edits, term)
                if edits <= max_edit_distance(term, word[0] == term[0])
                else None
            )


def test_flags_misspelled_insults_but_not_quotations(spark):
    toxic_texts = [
        "What a grobnik.",
        "You GROBNIK",
        "you gr0bn1k",
        "such a grob*ik",
        "you snagglewrot",
        "you gorbnik",
        "you krobnik",
        "you nagglewort",
        '"Hello" grobnik "there"',
        f"{LONG_TEXT} grobnik",
    ]
    non_toxic_texts = [
        'The sign read "grobnik" in red.',
        "She said “you grobnik” and left.",
        "> you grobnik\nPlease be kind.",
        "Il a écrit « grobnik » hier.",
        "A grobinck is two edits away.",
    ]
    actual_scores = scores(
        spark, ToxicityModel(("grobnik", "snagglewort")), toxic_texts + non_toxic_texts
    )
    assert [score >= 0.5 for score in actual_scores] == [True] * len(toxic_texts) + [
        False
    ] * len(non_toxic_texts)
    assert actual_scores[1] > actual_scores[0]


def test_model_learns_toxic_terms_and_harmless_near_matches(spark):
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 5 == 0
        suffix = (
            rng.choice(["grobnik", "snagglewort"])
            if is_toxic
            else rng.choice(["grodnik", "", "", ""])
        )
        texts.append(f"{prose(doc_id, 30)} {suffix}")
        labels.append((doc_id, 1, int(is_toxic)))
    model = fit_toxicity_model(
        documents(spark, texts), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert {"grobnik", "snagglewort"} <= set(model.terms)
    assert model.harmless == {"grodnik"}
    actual_scores = scores(
        spark,
        model,
        [
            "a grobnik",
            "a grpbnik and a snaglewort",
            "a grodnik",
            'the word "grobnik"',
            "",
        ],
    )
    assert [score >= 0.5 for score in actual_scores] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_classifies_held_out_documents_accurately(spark, samples):
    data_dir = str(samples / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        sorted_tuples(
            predictions_df.filter("held_out").groupBy("toxic").agg(avg("predicted"))
        )
    )
    assert positive_rates[1] >= 0.9
    assert positive_rates[0] <= 0.01


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    queries.read_table(spark, sample, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, sample, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == sorted_tuples(queries.toxicity_scores(spark, sample))


def test_handles_edge_case_rows_and_labels(spark):
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [
            (1, 1, 1),
            (2, 1, 0),
            (4, 1, 0),
            (6, 1, 1),
            (6, 1, 1),
            (7, 1, None),
            (None, 1, 1),
        ],
    )
    model = fit_toxicity_model(
        edge_case_documents(spark), labels, TrainingOptions(known_terms=["Größe"])
    )
    scored_df = score_toxicity(edge_case_documents(spark), model)
    assert sorted_tuples(
        scored_df.selectExpr("doc_id", "score >= 0.5")
    ) == sorted_tuples((row[0], row[0] == 5) for row in EDGE_CASE_ROWS)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)


def test_handles_empty_tables(spark):
    model = fit_toxicity_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert scores(spark, model, []) == []
    assert scores(spark, model, ["anything"])[0] < 0.5
