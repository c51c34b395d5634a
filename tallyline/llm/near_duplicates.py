"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded SetSketch registers.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Bucket the sets that agree on a band of registers. Each bucket's most connected member is its leader, and all
   buckets with the same leader form a cell, so a text is shuffled once per cell rather than once per band or pair.
3. Process each cell that fits in one size-limited block in a single task: filter candidates by estimated
   similarity, then verify them against their full shingle sets.
4. Split larger cells into blocks and compare their members with the leader only. An exact filter then groups
   the members that did not match the leader with their candidate matches in additional blocks.
5. Compute connected components over the resulting edges, of which there is at most one per member and block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyline.llm import set_sketch
from tallyline.llm.blocks import BLOCK_SIZE, cross_block_visits, assign_blocks
from tallyline.llm.components import find_connected_components
from tallyline.llm.selection import ROW_KEY_TYPE, row_key
from tallyline.llm.similarity import Similarity
from tallyline.llm.texts import map_texts, iter_texts
from tallyline.operators.joins import lookup_join
from tallyline.operators.prefilter import split_candidates
from tallyline.workspace import materialize, materialize_with_cleanup

_COMPARISON_SCHEMA = f"leader {ROW_KEY_TYPE}, node {ROW_KEY_TYPE}, blocks long, root {ROW_KEY_TYPE}, n_shingles long, extra array<long>"
_LEADER_GROUP_ID = -1


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. Rows
    with no words or a null id are never linked and always kept. Rows sharing an id are each evaluated on their own
    text, and duplicate rows get the same result. ``block_size`` affects only how the work is partitioned.
    """
    components = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_components(docs, similarity, block_size)
    )
    result = components.select(
        "node.doc_id", "n_shingles", col("smallest.doc_id").alias("component_id")
    )
    return result.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated to one.
    """
    components = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_components(docs, similarity, block_size)
    )
    duplicates = materialize(
        components.groupBy("node", "smallest")
        .count()
        .filter("node != smallest OR count > 1")
    )
    keyed_docs = docs.select(row_key("text").alias("node"), struct("*").alias("row"))
    candidates, non_candidates = split_candidates(keyed_docs, duplicates, ["node"])
    deduplicated = candidates.dropDuplicates(["node"]).join(
        duplicates.filter("node != smallest").hint("merge"), "node", "anti"
    )
    return non_candidates.unionByName(deduplicated).select("row.*")


def _assign_components(
    docs: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return each row's ``node``, ``n_shingles`` and the ``smallest`` node in its connected component."""

    def sketch_text(text: str) -> tuple:
        shingles = similarity.shingles(text)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            set_sketch.build_sketch(shingles).tobytes(),
        )

    texts = docs.select(row_key("text").alias("node"), "text")
    sketches = materialize(
        map_texts(
            texts, sketch_text, "n_shingles long, set_hash binary, registers binary"
        )
    )
    is_linkable = expr("n_shingles > 0 AND node.doc_id IS NOT NULL")
    min_aggs = (F.min(name).alias(name) for name in ("node", "n_shingles", "registers"))
    distinct_sets = materialize(
        sketches.filter(is_linkable).groupBy("set_hash").agg(*min_aggs)
    )

    components = find_connected_components(
        _build_similarity_edges(
            _build_lsh_cells(distinct_sets, similarity), texts, similarity, block_size
        )
    )
    labelled = distinct_sets.join(components.hint("merge"), "node", "left")
    set_components = labelled.select(
        "set_hash", coalesce("smallest", "node").alias("smallest")
    )
    doc_components = lookup_join(
        sketches.drop("registers"),
        materialize(set_components),
        ["set_hash"],
        where=is_linkable,
    )
    return doc_components.select(
        "node", "n_shingles", coalesce("smallest", "node").alias("smallest")
    )


def _build_lsh_cells(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``leader``, ``node`` and ``n_shingles`` rows such that any two sets sharing a band share a leader."""
    band_bytes = similarity.band_width * set_sketch.REGISTER_DTYPE.itemsize
    band_starts = range(1, similarity.bands * band_bytes, band_bytes)
    band_hashes = (
        xxhash64(lit(start), substring("registers", start, band_bytes))
        for start in band_starts
    )
    banded = sketches.select(
        "node", "n_shingles", explode(array(*band_hashes)).alias("bucket")
    )
    shared_buckets = materialize(banded.groupBy("bucket").count().filter("count > 1"))

    collisions = lookup_join(
        split_candidates(banded, shared_buckets, ["bucket"])[0],
        shared_buckets,
        ["bucket"],
        "inner",
    )
    connectivity_aggs = F.sum("count").alias("reach"), collect_list("bucket").alias(
        "buckets"
    )
    node_stats = materialize(
        collisions.groupBy("node", "n_shingles").agg(*connectivity_aggs)
    )
    members = node_stats.select(
        "node", "n_shingles", "reach", explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("reach", "node"))["node"].alias("leader")
    )
    return materialize(
        lookup_join(members, leaders, ["bucket"], "inner")
        .select("leader", "node", "n_shingles")
        .distinct()
    )


def _build_similarity_edges(
    cells: DataFrame, texts: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return edges that preserve the connectivity of the verified matches within each cell."""
    candidates, _ = split_candidates(texts, cells, ["node"])
    member_texts = materialize(
        candidates.dropDuplicates(["node"]).join(cells.hint("merge"), "node", "semi")
    )
    non_leaders = assign_blocks(cells.filter("node != leader"), block_size).drop(
        "n_shingles"
    )
    block_members = non_leaders.unionByName(
        non_leaders.withColumn("node", col("leader")).distinct()
    )
    role_exprs = (
        "node = leader AS attached",
        "node = leader OR blocks = 1 AS asks",
        "true AS answers",
        "0 AS visit",
    )
    block_results = materialize(
        _compare_within_blocks(
            materialize(block_members).selectExpr("*", *role_exprs),
            member_texts,
            similarity,
        )
    )

    edges = block_results.select("node", "root")
    if block_results.filter("blocks > 1 AND root != leader").isEmpty():
        return edges
    cross_block_members = cross_block_visits(
        block_results, similarity.percent, block_size
    ).withColumn("blocks", lit(1).cast("long"))
    return edges.unionByName(
        _compare_within_blocks(cross_block_members, member_texts, similarity).select(
            "node", "root"
        )
    )


def _compare_within_blocks(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Cluster each block's members and assign a ``root`` to those not already ``attached`` to the leader.

    The root is either the leader or a representative of the member's group. In cells with multiple blocks,
    ``extra`` lists the member's shingles that are missing from the leader.
    """

    def cluster_block(block: pa.Table) -> pa.Table:
        shingle_sets = [similarity.shingles(text) for text in iter_texts(block)]
        is_attached, is_query, is_target = (
            block[name].to_numpy() for name in ("attached", "asks", "answers")
        )
        group_ids = similarity.link(
            shingle_sets,
            np.where(is_attached, _LEADER_GROUP_ID, np.arange(len(shingle_sets))),
            is_query,
            is_target,
        )
        roots = pa.chunked_array(
            block["leader"][:1].chunks + block["node"].chunks
        ).take(group_ids - _LEADER_GROUP_ID)
        extra_shingles = [None] * len(shingle_sets)
        if block["blocks"][0].as_py() > 1:
            extra_shingles = [
                np.setdiff1d(
                    shingles, shingle_sets[is_attached.argmax()], assume_unique=True
                ).view(np.int64)
                for shingles in shingle_sets
            ]
        result_columns = {
            "root": roots,
            "n_shingles": list(map(len, shingle_sets)),
            "extra": pa.array(extra_shingles, pa.list_(pa.int64())),
        }
        return pa.table(
            {name: block[name] for name in ("leader", "node", "blocks")}
            | result_columns
        ).filter(~is_attached)

    return (
        lookup_join(members, texts, ["node"], "inner")
        .groupBy("leader", "block", "visit")
        .applyInArrow(cluster_block, _COMPARISON_SCHEMA)
    )
