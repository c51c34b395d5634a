"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

_SYLLABLES = "ba ke li mo nu ra se ti vo zu".split()
VOCABULARY = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ["", *_SYLLABLES]
]

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = "kept node row key size score label part position stratum origin spans n_words _candidate _word".split()


def prose(seed: int, num_words: int) -> str:
    """Generate a reproducible text of ``num_words`` synthetic words."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at ``positions`` with unique out-of-vocabulary tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split ``text`` into tokens on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = prose(1, 60_000)

# Covers nulls in every column; empty, blank and very long texts; special characters; a duplicate row; a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, "web", 0),
    (3, " \t\r\n\x0b\x0c", "en", None, 6),
    (4, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (5, "Größe zählt 😀 中文\x1cx\x00y İ", "de", "web", 1),
    (6, prose(2, 70), "en", "web", 1),
    (6, prose(2, 70), "en", "web", 1),
    (7, prose(3, 60), "en", "", 1),
    (7, prose(4, 65), "en", None, 1),
    (None, prose(5, 80), None, None, None),
    (-8, "one", "en", "web", 3),
    (2**62, "two words", "en", "web", 9),
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str = "en"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (index, text, lang, "web", len(text or ""))
            for index, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with the conflicting columns added."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


def sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
