"""Mix sources to target weights in fixed-length blocks, using only built-in Spark functions.

1. Concatenate each source's documents in id order and split them into blocks of words.
2. Sample the number of slots each source fills in each output shard. The counts are multinomial, conditioned on
   the source totals, so shards vary as in a random mix while the overall mix meets its targets.
3. Number each source's draws consecutively across shards. A pseudorandom permutation per source and epoch maps
   each number to a block, so blocks are sampled without replacement within an epoch.
4. Join slots to blocks on the block index.

Planning uses only word counts. Texts are read again only when the mixed content is requested.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyline.functions.measures import total
from tallyline.llm.expressions import let, permute_index
from tallyline.llm.selection import row_key
from tallyline.llm.texts import WHITESPACE_CHARS, WORD_PATTERN, text_or_empty
from tallyline.operators.joins import lookup_join, shuffle_partitions
from tallyline.operators.running import running_totals
from tallyline.workspace import materialize

# Generate each source's draws in chunks of this size to spread large sources across many tasks.
_RUN = 2**14


@dataclass(frozen=True)
class MixOptions:
    """Options for planning a mix.

    ``total_words`` is the output size and defaults to the corpus size. Each source is used at most
    ``max_epochs`` times.
    """

    total_words: int | None = None
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A mixing plan for the documents in ``docs``.

    Each row of ``spans`` maps ``n_words`` words of a document, starting at ``first_word``, to an ``offset``
    within a ``slot`` of a ``shard``, for one ``epoch`` of the source. All indices are zero-based.
    """

    docs: DataFrame
    packed: DataFrame
    targets: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return word usage for each input row.

        Columns are ``doc_id``, ``size``, ``source_size``, the source's ``target``, words ``taken`` and ``source``.
        """
        sampled_counts = self.spans.groupBy("origin", "ordinal").agg(
            F.sum("n_words").alias("taken")
        )
        doc_usage = lookup_join(self.packed, self.targets, ["origin"]).join(
            sampled_counts.hint("merge"), ["origin", "ordinal"], "left"
        )
        return doc_usage.fillna({"taken": 0}).select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return each document once per epoch that uses it, with all columns and text trimmed to the sampled words."""
        ranges = sort_array(collect_list(struct("first_word", "n_words"))).alias(
            "ranges"
        )
        by_doc_epoch = self.spans.groupBy("origin", "ordinal", "epoch", "key", "size")
        joined = self._with_rows(
            by_doc_epoch.agg(ranges, expr("sum(n_words) = size").alias("is_whole"))
        )

        def extract_ranges(words: Column) -> Column:
            return flatten(transform("ranges", lambda span: _slice_words(words, span)))

        spaced_words = regexp_extract_all(
            "row.text", lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
        )
        text = when(col("is_whole"), col("row.text")).otherwise(
            array_join(let(spaced_words, extract_ranges), "")
        )
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with its ``source`` and ``words``."""
        span_struct = struct("shard", "slot", "offset", "first_word", "n_words")
        doc_spans = self.spans.groupBy("origin", "ordinal", "key").agg(
            collect_list(span_struct).alias("places")
        )

        def attach_words(words: Column) -> Column:
            return transform(
                "places",
                lambda span: span.withField("words", _slice_words(words, span)),
            )

        spans_with_words = let(
            regexp_extract_all("row.text", lit(WORD_PATTERN), 0), attach_words
        )
        segments = self._with_rows(doc_spans).select(
            "origin.source", inline(spans_with_words)
        )
        sorted_segments = sort_array(collect_list(struct("offset", "words")))
        return segments.groupBy("shard", "slot", "source").agg(
            flatten(sorted_segments["words"]).alias("words")
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        keyed_docs = self.docs.select(
            _document_key(), struct("*").alias("row")
        ).dropDuplicates(["key"])
        return doc_spans.join(keyed_docs.hint("merge"), "key")


def plan_mix(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> Mix:
    """Plan a mix of ``docs`` by their ``source`` column, using a table of ``source`` and ``weight``.

    Each source contributes its target, rounded to whole words. All blocks are full except the last of an epoch
    and the last one drawn. The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple
    weights for one source are summed. Null and empty texts have size 0 and are never sampled. Every row counts as
    a document, even if its id is null or duplicated.
    """
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        docs.select(_document_key(), _null_safe_source_key(), word_count)
    )
    cumulative = running_totals(
        doc_sizes, ["origin"], ["key"], {"words": "size", "rows": lit(1)}
    )
    packed = materialize(
        cumulative.selectExpr(
            "origin",
            "running_rows AS ordinal",
            "key",
            "size",
            "running_words - size AS start",
        )
    )
    targets = _allocate_word_targets(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
        weights,
        options,
    )
    slots = _slots(_allocate_shard_slots(targets, options), options)
    spans = slots.join(
        _split_into_block_spans(packed, options).hint("merge"), ["origin", "block"]
    )
    return Mix(docs, packed, targets, _trim_to_quota(spans))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources in code point order and null last."""
    ranked = running_totals(
        docs.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        {"rank": lit(1)},
    )
    pattern_index = ((col("running_rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in pattern]), pattern_index).alias("weight"),
    )


def _document_key() -> Column:
    return row_key(isnull("source"), "source", "text").alias("key")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null sources match in joins."""
    return struct("source").alias("origin")


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(words, span["first_word"] + 1, span["n_words"])


def _allocate_word_targets(
    source_sizes: DataFrame, weights: DataFrame, options: MixOptions
) -> DataFrame:
    """Allocate words to sources by weight, redistributing the excess until no source exceeds its epoch limit."""
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        source_sizes.join(positive_weights, "origin", "left").fillna({"weight": 0.0})
    )
    max_words = col("source_size") * options.max_epochs

    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        totals = sources.agg(
            total("source_size"),
            count_if(is_capped),
            total(max_words, is_capped),
            total("weight", ~is_capped),
        )
        corpus_words, n_capped, capped_words, uncapped_weight = totals.first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        target_words = (
            corpus_words if options.total_words is None else options.total_words
        )
        words_per_weight = (target_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped
    return sources.select(
        "origin",
        "source_size",
        least(col("weight") * words_per_weight, max_words).alias("target"),
    )


def _allocate_shard_slots(targets: DataFrame, options: MixOptions) -> DataFrame:
    """Return the number of slots allocated to each source in each shard.

    Each block a source must contribute gets a global index, ``ticket``. Permuting these indices over all slots is
    equivalent to sampling multinomial counts per shard, conditioned on the source totals.
    """
    block_words = options.block_words
    quotas = targets.selectExpr(
        "origin", "source_size", "bigint(round(target)) AS quota"
    ).filter("quota > 0")
    n_blocks = expr(
        f"(quota div source_size) * ceil(source_size / {block_words}) + ceil(quota % source_size / {block_words})"
    )
    ranges = running_totals(
        quotas.withColumn("blocks", n_blocks), [], ["origin"], {"tickets": "blocks"}
    )

    chunks = ranges.withColumn(
        "run",
        expr(
            f"explode(sequence(running_tickets - blocks, running_tickets - 1, {_RUN}))"
        ),
    )
    repartitioned = chunks.repartition(shuffle_partitions(chunks), "run")
    draws = repartitioned.withColumn(
        "ticket",
        expr(f"explode(sequence(run, least(run + {_RUN}, running_tickets) - 1))"),
    )
    assignments = draws.withColumn(
        "slot", permute_index(col("ticket"), col("overall_tickets"), lit(options.seed))
    )
    shard = expr(f"slot div {options.shard_blocks}").alias("shard")
    return assignments.groupBy("origin", "source_size", "quota", shard).count()


def _slots(slot_counts: DataFrame, options: MixOptions) -> DataFrame:
    """Assign a source, epoch and block to each slot, with the source's remaining word quota as ``room``."""
    block_words = options.block_words
    cumulative = running_totals(
        materialize(slot_counts), ["origin"], ["shard"], {"draws": "count"}
    )
    by_shard = cumulative.repartition(shuffle_partitions(slot_counts), "shard")
    draws = by_shard.withColumn(
        "draw", expr("explode(sequence(running_draws - count, running_draws - 1))")
    )
    blocks_per_epoch = f"ceil(source_size / {block_words})"
    epoch_draws = draws.withColumns(
        {
            "epoch": expr(f"draw div {blocks_per_epoch}"),
            "index": expr(f"draw % {blocks_per_epoch}"),
        }
    )

    # Keep a source's trailing partial block last in every epoch, so the word count before each draw is known.
    index = col("index")
    full_blocks = expr(f"source_size div {block_words}")
    permuted_index = permute_index(
        index, full_blocks, xxhash64(lit(options.seed), "origin", "epoch")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(options.seed), "origin", "draw"), "origin"
    )
    return epoch_draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "origin",
        "epoch",
        when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
        expr(f"quota - epoch * source_size - index * {block_words}").alias("room"),
    )


def _split_into_block_spans(packed: DataFrame, options: MixOptions) -> DataFrame:
    """Split each document into spans at its source's block boundaries."""
    block_words = options.block_words
    block_ids = expr(
        f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words}))"
    )
    doc_blocks = packed.filter("size > 0").withColumn("block", block_ids)
    return doc_blocks.withColumn(
        "first", expr(f"greatest(start, block * {block_words})")
    ).selectExpr(
        "origin",
        "block",
        "ordinal",
        "key",
        "size",
        f"int(first % {block_words}) AS offset",
        "int(first - start) AS first_word",
        f"least(start + size, (block + 1) * {block_words}) - first AS n_words",
    )


def _trim_to_quota(spans: DataFrame) -> DataFrame:
    """Truncate each source's last block to fit its word quota."""
    trimmed = spans.withColumn("n_words", expr("int(least(n_words, room - offset))"))
    return trimmed.filter("n_words > 0").drop("room")
