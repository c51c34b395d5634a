"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Spark mines the lexicon from labelled documents. Each hit is then scored from its context window: second-person
words make abuse more likely, while quotation marks and reported speech suggest the term is only mentioned. A
small logistic regression model converts the summed hit scores into a probability for the document.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    xxhash64,
)

from tallyline.llm.expressions import array_sum
from tallyline.llm.lexicon import STEM_WILDCARD, Lexicon
from tallyline.llm.selection import sample_labelled_docs
from tallyline.llm.texts import map_texts, text_or_empty
from tallyline.operators.joins import lookup_join
from tallyline.operators.running import top_per_group
from tallyline.workspace import materialize

# Words may be obfuscated with symbols in place of letters.
_WORD_PATTERN = re.compile(r"\w++(?:[*@$!]\w++)*+")
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,400}"|[“„][^“”\n]{1,400}[”“]|«[^«»\n]{1,400}»|^>.*', re.MULTILINE
)

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself du dich dir dein deine tu toi vous votre tú usted ustedes".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes called quoted word term insult slur sagte schrieb nannte wort beleidigung "
    "dit écrit traité mot insulte dijo escribió llamó palabra insulto".split()
)

# Context window size in words per side, the baseline log-odds that a hit is abusive, and each cue's adjustment.
CONTEXT_WORDS = 5
PLAIN = 2.5
ADDRESSED = 1.5
QUOTED = -4.5
REPORTED = -2.5

# Prior weights for the intercept, exact hits, misspelled hits and length.
PRIOR_WEIGHTS = (-3.0, 6.0, 5.0, 0.0)

# Labelled data has few deliberate misspellings, so each toxic example gets a fully misspelled copy with this weight.
OBFUSCATED_SHARE = 0.05

# Per text, a word counts once, and a stem once per distinct word with that prefix, up to MAX_OCCURRENCES_PER_TEXT.
STEM_LENGTHS = (4, 5, 6)
MAX_OCCURRENCES_PER_TEXT = 3
MAX_CANDIDATES_PER_TEXT = 4

_HITS_SCHEMA = "n_words long, hits array<struct<word: string, term: string, edits: int, position: long, abuse: double>>"


@dataclass(frozen=True)
class TrainingOptions:
    """Size limits for the labelled sample and the model, and thresholds for adding a term to the lexicon.

    At least ``min_precision`` of a term's occurrences must be in toxic texts, with a log-likelihood ratio of at
    least ``min_evidence`` against the base rate. ``known_terms`` are always included.
    """

    max_labelled: int = 20_000
    max_terms: int = 5_000
    max_harmless: int = 50_000
    min_precision: float = 0.6
    min_evidence: float = 9.0
    known_terms: Sequence[str] = ()


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon ``terms``, an allowlist of ``harmless`` near-matches, and logistic regression ``weights``."""

    terms: tuple[str, ...]
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(self.terms)

    def hits(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and a (word, term, edits, word index, abuse probability) tuple for each hit."""
        lowered = text.lower()
        words = _WORD_PATTERN.findall(lowered)
        matched_words = set(filter(self._lexicon.match, set(words))) - self.harmless
        if not matched_words:
            return len(words), []
        quote_bounds = [
            bound
            for quotation in _QUOTATION_PATTERN.finditer(lowered)
            for bound in quotation.span()
        ]
        word_starts = (
            [word.start() for word in _WORD_PATTERN.finditer(lowered)]
            if quote_bounds
            else None
        )
        hits = []
        for index in (
            index for index, word in enumerate(words) if word in matched_words
        ):
            window = words[max(index - CONTEXT_WORDS, 0) : index + CONTEXT_WORDS + 1]
            logit = PLAIN + (
                QUOTED
                if word_starts and bisect(quote_bounds, word_starts[index]) % 2
                else 0
            )
            logit += ADDRESSED * (
                not SECOND_PERSON_WORDS.isdisjoint(window)
            ) + REPORTED * (not REPORTED_SPEECH_WORDS.isdisjoint(window))
            edits, term = self._lexicon.match(words[index])
            hits.append((words[index], term, edits, index, 1 / (1 + math.exp(-logit))))
        return len(words), hits


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``hits`` for each row. The score is in [0, 1] and depends only on the text.

    Null and empty texts are scored as having no hits. Rows with a null or duplicate id are scored as usual.
    """
    logit = sum(
        weight * feature for weight, feature in zip(model.weights, _feature_columns())
    )
    doc_hits = _find_hits(docs.select("doc_id", "text"), model)
    return doc_hits.select("doc_id", (1 / (1 + exp(-logit))).alias("score"), "hits")


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, options: TrainingOptions = TrainingOptions()
) -> ToxicityModel:
    """Fit a model using ``labels``, which has ``doc_id`` and ``toxic`` columns.

    Texts are deduplicated, and null or conflicting labels are ignored. Unless both classes are present, the
    model has only the known terms and the prior weights.
    """
    # Safe to broadcast because the sample size is capped.
    sample = broadcast(
        sample_labelled_docs(docs, labels, "toxic", options.max_labelled)
    )
    texts = (
        docs.select("doc_id", text_or_empty())
        .join(sample, "doc_id")
        .groupBy("doc_id", "label")
    )
    examples = materialize(
        texts.agg(F.min("text").alias("text")).select("label", "text").distinct()
    )
    model = ToxicityModel(tuple(term.lower() for term in options.known_terms))
    toxic_rate = examples.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return model

    model = replace(
        model,
        terms=tuple(
            sorted({*model.terms, *_mine_terms(examples, toxic_rate, options)})
        ),
    )
    model = replace(
        model,
        harmless=frozenset(_find_harmless_words(_find_hits(examples, model), options)),
    )
    feature_table = (
        _find_hits(examples, model).select("label", *_feature_columns()).toArrow()
    )
    targets, *features = (column.to_numpy() for column in feature_table.columns)
    return replace(model, weights=_fit_weights(np.column_stack(features), targets))


def _find_hits(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    # Workers cache broadcast values, so the lexicon's memoized transitions are reused across tasks.
    broadcast_model = texts.sparkSession.sparkContext.broadcast(replace(model))
    return map_texts(texts, lambda text: broadcast_model.value.hits(text), _HITS_SCHEMA)


def _feature_columns() -> list[Column]:
    def log_abuse_sum(misspelled: bool) -> Column:
        return log1p(
            array_sum(
                F.filter("hits", lambda hit: (hit["edits"] > 0) == misspelled)["abuse"]
            )
        )

    features = {
        "constant": lit(1.0),
        "exact": log_abuse_sum(False),
        "misspelled": log_abuse_sum(True),
    }
    return [
        *(value.alias(name) for name, value in features.items()),
        log1p(col("n_words") / 1000).alias("length"),
    ]


def _mine_terms(
    examples: DataFrame, toxic_rate: float, options: TrainingOptions
) -> list[str]:
    """Return the words and stems that are predictive of toxic texts.

    Each toxic text contributes only its top candidates, which excludes ordinary words from heavily duplicated texts.
    """

    def extract_terms(text: str) -> tuple[list[str]]:
        words = set(_WORD_PATTERN.findall(text.lower()))
        stems = Counter(
            word[:length] + STEM_WILDCARD
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        )
        return (
            [
                *words,
                *(
                    stem
                    for stem, count in stems.items()
                    for _ in range(min(count, MAX_OCCURRENCES_PER_TEXT))
                ),
            ],
        )

    occurrences = map_texts(examples, extract_terms, "terms array<string>").select(
        "label", explode("terms").alias("term")
    )
    term_stats = occurrences.groupBy("term").agg(
        F.count("*").alias("uses"), avg("label").alias("precision")
    )
    rates = (col("precision"), toxic_rate), (1 - col("precision"), 1 - toxic_rate)
    llr = col("uses") * sum(
        coalesce(observed * log(observed / expected), lit(0.0))
        for observed, expected in rates
    )
    high_precision = term_stats.filter(
        col("precision") >= max(options.min_precision, toxic_rate)
    )
    significant = materialize(
        high_precision.filter(llr >= options.min_evidence).select(
            "term", llr.alias("evidence")
        )
    )

    toxic_examples = examples.filter("label = 1").select(
        xxhash64("text").alias("example"), "text"
    )
    toxic_terms = map_texts(toxic_examples, extract_terms, "terms array<string>")
    matched = lookup_join(
        toxic_terms.selectExpr("example", "explode(array_distinct(terms)) AS term"),
        significant,
        ["term"],
        "inner",
    )
    sort_keys = [desc("evidence"), desc(F.length("term")), "term"]
    candidates = matched.withColumn("is_stem", col("term").endswith(STEM_WILDCARD))
    top_terms = top_per_group(
        candidates, ["example", "is_stem"], sort_keys, MAX_CANDIDATES_PER_TEXT
    ).select("term", "evidence")
    return [
        row.term
        for row in top_terms.distinct().orderBy(*sort_keys).take(options.max_terms)
    ]


def _find_harmless_words(doc_hits: DataFrame, options: TrainingOptions) -> list[str]:
    """Return words that match a term inexactly and occur in multiple texts, most of them non-toxic.

    Words found in only one text are not allowlisted, so the weights account for false positives in unseen texts.
    """
    inexact_matches = F.filter("hits", lambda hit: hit["word"] != hit["term"])["word"]
    by_word = doc_hits.select(
        "label", explode(array_distinct(inexact_matches)).alias("word")
    ).groupBy("word")
    word_stats = by_word.agg(
        F.count("*").alias("texts"), avg("label").alias("precision")
    )
    harmless = word_stats.filter("texts > 1 AND precision < 0.5").orderBy(
        desc("texts"), "word"
    )
    return [row.word for row in harmless.take(options.max_harmless)]


def _fit_weights(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a unit-variance normal prior around ``PRIOR_WEIGHTS``."""
    obfuscated = features[targets == 1]
    obfuscated[:, 2] = np.log1p(np.expm1(obfuscated[:, 1:3]).sum(axis=1))
    obfuscated[:, 1] = 0
    sample_weight = np.concatenate(
        [np.ones(len(features)), np.full(len(obfuscated), OBFUSCATED_SHARE)]
    )
    features, targets = np.vstack([features, obfuscated]), np.concatenate(
        [targets, np.ones(len(obfuscated))]
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weight @ (np.logaddexp(0, logits) - targets * logits)
            + np.square(weights - PRIOR_WEIGHTS).sum() / 2
        )

    weights, step = np.array(PRIOR_WEIGHTS), np.ones(len(PRIOR_WEIGHTS))
    while np.abs(step).max() > 1e-8:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (sample_weight * (probs - targets)) + weights - PRIOR_WEIGHTS
        )
        hessian = (
            features.T * sample_weight * probs * (1 - probs)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    # Round for reproducibility, since the last digits depend on row order.
    return tuple(weights.round(4).tolist())
