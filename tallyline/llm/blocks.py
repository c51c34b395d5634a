"""Split large cells of similar texts into bounded blocks, and generate candidates for cross-block comparison.

Most members of a large cell are linked directly to its leader. For the rest, a prefix filter with length
bounds (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008) finds every possible match.
A member's shingles are ordered by ascending frequency in its cell, with all of the leader's as one final token. Two
members are paired in the bucket of their first shared token, and the shingles from there on bound their overlap. A text
too dissimilar to the leader is thus compared only with the few that share its extra shingles, not the whole cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyline.functions.measures import total
from tallyline.operators.joins import lookup_join
from tallyline.operators.running import top_per_group
from tallyline.workspace import materialize

# Approximate number of slots per block. Each text takes one slot, plus one for every SHINGLES_PER_SLOT shingles.
BLOCK_SIZE = 1000
SHINGLES_PER_SLOT = 2000


def assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each leader's members, adding the block index ``block`` and the block count ``blocks``."""
    large_cells = (
        members.groupBy("leader")
        .agg(_block_count(block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    with_counts = lookup_join(members, materialize(large_cells), ["leader"]).fillna(
        {"blocks": 1}
    )
    return with_counts.withColumn("block", pmod(xxhash64("leader", "node"), "blocks"))


def cross_block_visits(compared: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Build additional blocks, keyed by ``visit`` and ``block``, that co-locate every pair that may still add a link.

    ``compared`` holds the within-block comparison results. In each bucket, the members of one group are ``attached``
    to its ``leader`` and appear only on the build side (``answers``). The others form the probe side (``asks``) and
    are replicated to every build-side block.
    """
    entries = materialize(_build_prefix_index(compared, percent))
    candidates = lookup_join(
        entries, materialize(_find_candidate_buckets(entries)), ["meeting"], "inner"
    ).filter("reach >= shortest")
    side_flags = "home = leader AS attached", "n_shingles <= farthest AS is_host"
    members = materialize(
        candidates.selectExpr("meeting", "leader", "node", "n_shingles", *side_flags)
    )

    is_probe = ~col("attached")
    is_build = col("is_host")
    counts = _block_count(block_size, is_probe).alias("visits"), _block_count(
        block_size, is_build
    ).alias("stops")
    with_counts = lookup_join(
        members,
        members.groupBy("meeting").agg(*counts).filter("visits * stops > 0"),
        ["meeting"],
        "inner",
    )

    def salt_side(
        condition: Column, count_col: str, other_count_col: str, probe: bool
    ) -> DataFrame:
        salt = pmod(xxhash64("meeting", "node"), count_col)
        other_salts = explode(sequence(lit(0), col(other_count_col) - 1))
        salt_cols = (
            {"visit": salt, "block": other_salts}
            if probe
            else {"visit": other_salts, "block": salt}
        )
        return with_counts.filter(condition).withColumns(
            salt_cols | {"asks": lit(probe), "answers": lit(not probe)}
        )

    salted = salt_side(is_probe, "visits", "stops", probe=True).unionByName(
        salt_side(is_build, "stops", "visits", probe=False)
    )
    visit_key = xxhash64("meeting", "visit").alias("visit")
    return materialize(
        salted.select(
            "leader", "node", visit_key, "block", "attached", "asks", "answers"
        )
    )


def _block_count(block_size: int, where: Column | None = None) -> Column:
    return ceil(
        total(col("n_shingles") + SHINGLES_PER_SLOT, where)
        / (SHINGLES_PER_SLOT * block_size)
    )


def _build_prefix_index(compared: DataFrame, percent: int) -> DataFrame:
    """Index the members of multi-block cells by each token bucket (``meeting``) in which a link is possible.

    ``reach`` is the maximum shingle count of a match first found in that bucket. ``home`` is a node the member is
    known to be linked to: where possible, the leader of the largest cell in which it is connected to the leader.
    """
    split_members = compared.filter("blocks > 1")
    member_key = ["leader", "node"]
    extra_shingles = split_members.select(
        *member_key, explode("extra").alias("shingle")
    )
    tokens = extra_shingles.select(
        *member_key, xxhash64("leader", "shingle").alias("meeting")
    )
    shared = lookup_join(
        tokens,
        materialize(tokens.groupBy("meeting").count().filter("count > 1")),
        ["meeting"],
        "inner",
    )
    buckets_desc = sort_array(collect_list(struct("count", "meeting")), asc=False)[
        "meeting"
    ].alias("meetings")
    representative = F.max(struct("blocks", "leader"))["leader"].alias("home")
    members = split_members.join(
        shared.groupBy(*member_key).agg(buckets_desc).hint("merge"), member_key, "left"
    ).join(
        compared.filter("root = leader")
        .groupBy("node")
        .agg(representative)
        .hint("merge"),
        "node",
        "left",
    )

    buckets = array_prepend(coalesce("meetings", array()), xxhash64("leader"))
    with_overlap = members.withColumn(
        "from_leader", expr("n_shingles - size(extra)")
    ).drop("extra")
    entries = with_overlap.select(
        "*", posexplode(buckets).alias("extras_left", "meeting")
    )
    return entries.filter(
        f"100 * (from_leader + extras_left) >= {percent} * n_shingles"
    ).selectExpr(
        "meeting",
        "node",
        "n_shingles",
        "coalesce(home, root) AS home",
        f"{100 + percent} * (from_leader + extras_left) div {percent} - n_shingles AS reach",
    )


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets in which two groups, each identified by its ``home``, could be linked.

    ``leader`` is the group with the largest ``reach``, which usually covers most of the cell. ``farthest`` is the
    largest ``reach`` of any other group, and ``shortest`` is the minimum shingle count in the bucket.
    """
    groups = entries.groupBy("meeting", "home").agg(
        F.max("reach").alias("reach"), count("*").alias("members")
    )
    top_two = top_per_group(
        groups, ["meeting"], [desc("reach"), desc("members"), "home"], 2
    )
    bucket_leaders = top_two.groupBy("meeting").agg(
        min_by("home", "place").alias("leader"),
        F.max(expr("if(place = 2, reach, NULL)")).alias("farthest"),
    )
    min_lengths = entries.groupBy("meeting").agg(F.min("n_shingles").alias("shortest"))
    return bucket_leaders.join(min_lengths.hint("merge"), "meeting").filter(
        "farthest >= shortest"
    )
