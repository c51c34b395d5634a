"""Test token counts and token files against the reference tokenizer applied to full texts."""

from __future__ import annotations

import os
import sys
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyline.llm import queries, tokenizing
from tallyline.llm.hashing import hash_words
from tallyline.llm.token_counts import count_tokens, build_token_count_table
from tallyline.llm.token_files import read_token_files, write_token_files
from tallyline.llm.tokenizing import (
    DEFAULT_TOKENIZER_FILE,
    CachingEncoder,
    SharedTokenizer,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_tuples,
    documents,
    edge_case_documents,
    prose,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003aZé中²7_.!'\u0301😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def tokenizer_file(name=DEFAULT_TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name=DEFAULT_TOKENIZER_FILE):
    return Tokenizer.from_file(str(tokenizer_file(name)))


@cache
def encoder():
    return CachingEncoder(tokenizer_file().read_text(encoding="utf-8"))


def reference_token_ids(text, name=DEFAULT_TOKENIZER_FILE):
    return library(name).encode(text or "", add_special_tokens=False).ids


def reference_pre_tokenize(text):
    return [
        pre_token for pre_token, _ in library().pre_tokenizer.pre_tokenize_str(text)
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_pre_token_encoding_matches_full_text_encoding(texts):
    pre_tokens, pre_token_offsets = encoder().pre_tokens(texts)
    ids, id_offsets = encoder().encode_texts(texts)
    for index, text in enumerate(texts):
        text_pre_tokens = pre_tokens[
            pre_token_offsets[index] : pre_token_offsets[index + 1]
        ].to_pylist()
        assert "".join(text_pre_tokens) == text
        assert ids[
            id_offsets[index] : id_offsets[index + 1]
        ].tolist() == reference_token_ids(text)
        if "<|endoftext|>" not in text:
            assert [
                part
                for pre_token in text_pre_tokens
                for part in reference_pre_tokenize(pre_token)
            ] == reference_pre_tokenize(text)


def test_pre_token_boundaries_are_subset_of_reference_across_unicode():
    characters = [
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if character.isalnum() or character.isspace()
    ]
    text = "".join(f"{character}!" for character in characters)
    actual = encoder().pre_tokens([text])[0].to_pylist()
    reference = reference_pre_tokenize(text)
    assert set(accumulate(len(pre_token.encode()) for pre_token in actual)) <= set(
        accumulate(map(len, reference))
    )


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 1000)
    for text in (prose(seed, 50) for seed in range(5)):
        assert encoder().encode_texts([text])[0].tolist() == reference_token_ids(text)


def test_counts_match_reference_on_sample_without_shuffle(spark, sample):
    texts = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = queries.token_lengths(spark, sample)
    expected_lengths = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in texts
    ]
    assert sorted_tuples(counts) == sorted_tuples(
        (*row, row[2] > 1024) for row in expected_lengths
    )
    assert "Exchange" not in get_physical_plan(counts)


@pytest.mark.parametrize(
    ("name", "entries"),
    [
        (DEFAULT_TOKENIZER_FILE, 0),
        (DEFAULT_TOKENIZER_FILE, 50),
        ("word_bpe_49k.json", 2**16),
    ],
)
def test_edge_case_counts_are_independent_of_lookup_table_size(spark, name, entries):
    counts = count_tokens(
        edge_case_documents(spark), str(tokenizer_file(name)), table_entries=entries
    )
    assert sorted_tuples(counts) == sorted_tuples(
        (row[0], len((row[1] or "").encode()), len(reference_token_ids(row[1], name)))
        for row in EDGE_CASE_ROWS
    )


def test_lookup_table_contains_frequent_pre_tokens(spark):
    sample_df = documents(
        spark, [" bakeli" * 9 + f" rare{index}" for index in range(20)]
    ).select("text")
    lookup_table = build_token_count_table(sample_df, SharedTokenizer(spark), entries=1)
    assert lookup_table.lengths(hash_words([" bakeli", " rare1"])).tolist() == [
        len(reference_token_ids(" bakeli")),
        0,
    ]


def test_token_file_index_matches_reference_on_sample(spark, sample):
    expected, offset = [], 0
    for doc_id, text in sorted(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted_tuples(queries.token_file_index(spark, sample)) == sorted_tuples(
        expected
    )


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_edge_case_rows_round_trip_for_any_shard_count(spark, tmp_path, shards):
    output_dir = tmp_path / "token files"
    manifest = write_token_files(
        edge_case_documents(spark), str(output_dir), end_id=50256, shards=shards
    ).orderBy("shard")
    output_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    assert [row.doc_id for row in output_rows] == [
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
        None,
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in output_rows
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (row[0], [*reference_token_ids(row[1]), 50256]) for row in EDGE_CASE_ROWS
    )

    # A training loop must be able to read the shards using only NumPy.
    tokens, offsets = [], []
    for entry in manifest.collect():
        shard_prefix = output_dir / f"shard-{entry.shard:06d}"
        assert entry.base == len(tokens)
        offsets += (
            entry.base + np.memmap(f"{shard_prefix}.offsets", "<u8", "r")[:-1]
        ).tolist()
        tokens += np.memmap(f"{shard_prefix}.tokens", entry.id_type, "r").tolist()
    assert tokens == [token for _, ids in actual for token in ids]
    assert offsets == [row.start for row in output_rows]


def test_overwriting_completed_corpus_or_reading_corrupt_corpus_raises(spark, tmp_path):
    docs = documents(spark, ["some words"])
    write_token_files(docs, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path))
    next(tmp_path.glob("*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(Exception, match="do not have the sizes"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_tokens(spark):
    assert count_tokens(documents(spark, [])).isEmpty()
    assert queries.export_tokens(documents(spark, [])).isEmpty()
