"""Convert chat logs into training texts, dropping conversations that are a prefix of a longer one.

A service that logs the full history on every request stores each conversation many times, a little longer each
time. Every prefix of turns gets a rolling hash, and an anti-join removes any conversation whose final hash matches
a proper prefix of another. Deduplication needs only the hashes, so the texts are shuffled just once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    expr,
    isnull,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyline.llm.expressions import prefix_sums
from tallyline.llm.texts import text_or_empty
from tallyline.operators.joins import lookup_join
from tallyline.operators.prefilter import split_candidates
from tallyline.operators.running import running_totals
from tallyline.workspace import materialize

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 4096

# Each message has two independent hashes, which together give 128-bit prefix hashes.
_HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, a newline, the text, ``closing`` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, content: Column) -> Column:
        """Escape template markers in the content by inserting a space, so that a message cannot inject a turn."""
        for marker in (self.opening, self.closing):
            content = regexp_replace(
                content, f"{re.escape(marker[0])}(?={re.escape(marker[1:])})", "$0 "
            )
        return content


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to each conversation that is not a proper prefix of another.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``, ``part``, ``n_turns``,
    ``n_copies``, ``text`` and ``trained_spans``: the offsets of the trained role's messages, including the closing
    marker, in code points with exclusive ends. Each conversation is one row, unless it exceeds ``turns_per_part``
    turns and is split into multiple parts. See ``drop_prefix_conversations`` for null and duplicate handling.
    """

    def render_turn(message: Column) -> Column:
        header = concat(
            lit(template.opening), template.defuse(message["role"]), lit("\n")
        )
        return struct(
            concat(
                header, template.defuse(message["text"]), lit(f"{template.closing}\n")
            ).alias("text"),
            when(message["role"] == template.trained_role, length(header)).alias(
                "trained_from"
            ),
        )

    def get_trained_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["text"]) + turn["trained_from"]
        return when(
            start.isNotNull(), struct(start.alias("start"), (end - 1).alias("end"))
        )

    rendered = drop_prefix_conversations(turns, turns_per_part).withColumn(
        "turns", transform("messages", render_turn)
    )
    end_offsets = prefix_sums(transform("turns.text", lambda text: length(text)))
    return rendered.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        array_join("turns.text", "").alias("text"),
        array_compact(zip_with("turns", end_offsets, get_trained_span)).alias(
            "trained_spans"
        ),
    )


def drop_prefix_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ordered ``messages`` for each ``part`` of every conversation that is not a proper prefix of another.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbers. Among duplicates, the
    smallest ``conv_id`` is kept and ``n_copies`` holds the count. Null text becomes empty and a null role becomes
    ``unknown``. Duplicate rows count once, null turn numbers sort last, and ties on turn number are broken by
    content hash. Rows with a null ``conv_id`` are dropped.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    valid_turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", role, text_or_empty()
    )
    hashes = (xxhash64(lit(lane), "role", "text").alias(lane) for lane in _HASH_LANES)
    sort_key = struct(isnull("turn").alias("unnumbered"), "turn", *hashes)
    messages = _assign_parts(valid_turns.withColumn("place", sort_key), turns_per_part)

    prefixes = _compute_prefix_hashes(messages, turns_per_part)
    dedup_aggs = (
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_copies"),
        F.max("part").alias("last_part"),
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select("prefix").distinct()
    maximal = (
        prefixes.filter("is_whole")
        .groupBy("prefix")
        .agg(*dedup_aggs)
        .join(proper_prefixes, "prefix", "anti")
    )
    retained = materialize(
        maximal.selectExpr(
            "conv_id", "explode(sequence(0, last_part)) AS part", "n_copies"
        )
    )

    candidates, _ = split_candidates(messages, retained, ["conv_id"])
    sorted_messages = sort_array(collect_set(struct("place", "role", "text")))
    messages_col = transform(
        sorted_messages, lambda message: message.dropFields("place")
    ).alias("messages")
    return (
        candidates.groupBy("conv_id", "part")
        .agg(messages_col)
        .join(retained.hint("merge"), ["conv_id", "part"])
    )


def _assign_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``. Turns are numbered only for conversations exceeding ``turns_per_part``, using range partitions."""
    oversized = materialize(
        messages.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    if oversized.isEmpty():
        return messages.withColumn("part", lit(0).cast("long"))
    keys = ["conv_id", "place"]
    candidates, single_part = split_candidates(messages, oversized, ["conv_id"])
    numbered = running_totals(
        candidates.select(*keys).distinct(), ["conv_id"], ["place"], {"turns": lit(1)}
    )
    parts = materialize(
        numbered.selectExpr(*keys, f"(running_turns - 1) div {turns_per_part} AS part")
    )
    return lookup_join(candidates, parts, keys, "inner").unionByName(
        single_part.withColumn("part", lit(0))
    )


def _compute_prefix_hashes(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Hash every ``prefix`` of every conversation, with ``is_whole`` marking the full conversation.

    A prefix hash is the cumulative XOR of the hashes of each turn's position and content. Parts can therefore be
    hashed independently, with only each part's final value carried over to later parts.
    """
    part_window = Window.partitionBy("conv_id").orderBy("part")

    def hash_within_part(lane: str) -> Column:
        offset = col("part") * turns_per_part
        turn_hashes = transform(
            "places", lambda sort_key, index: xxhash64(offset + index, sort_key[lane])
        )
        return prefix_sums(
            turn_hashes, lambda left, right: left.bitwiseXOR(right)
        ).alias(lane)

    def compute_carry(lane: str) -> Column:
        preceding_xor = bit_xor(element_at(lane, -1)).over(
            part_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(preceding_xor, lit(0)).alias(f"carried_{lane}")

    keys_by_part = messages.groupBy("conv_id", "part").agg(
        sort_array(collect_set("place")).alias("places")
    )
    hashed = keys_by_part.select("conv_id", "part", *map(hash_within_part, _HASH_LANES))
    final_index = when(lead("part").over(part_window).isNull(), size("low") - 1).alias(
        "final_index"
    )
    parts = materialize(
        hashed.select("*", *map(compute_carry, _HASH_LANES), final_index)
    )
    return parts.select(
        "*", posexplode(arrays_zip(*_HASH_LANES)).alias("index", "own")
    ).select(
        "conv_id",
        "part",
        expr("index <=> final_index").alias("is_whole"),
        struct(
            *(expr(f"own.{lane} ^ carried_{lane}").alias(lane) for lane in _HASH_LANES)
        ).alias("prefix"),
    )
