"""Recommend SKUs for each store to list, based on what similar stores sell profitably.

Stores are clustered by assortment into a few peer groups, and SKUs are ranked once per group.
This avoids both pairwise store comparisons and scoring every store against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyline.functions.lines import is_sale
from tallyline.functions.measures import coalesce_zero, total
from tallyline.models.clustering import assign_clusters
from tallyline.operators.joins import lookup_join
from tallyline.operators.running import running_totals, top_per_group
from tallyline.plans.ledger import OrderViews
from tallyline.schemas import STORE_KEY
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.vocabulary import PRODUCT_WARNINGS
from tallyline.workspace import materialize

# Vector size for signed feature hashing of assortments, which approximately preserves cosine similarity.
PROFILE_DIMENSIONS = 256

# Weight of the company-wide average, in stores, used to smooth scores so that small peer groups are stable.
PRIOR_STORE_COUNT = 30


def account_sku_recommendations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    count: int = 10,
    peer_groups: int = 6,
    max_iterations: int = 100,
    partitions: int = 4,
) -> DataFrame:
    """Recommend to each store its peer group's top ``count`` catalogue SKUs for which it has no order lines.

    A store's ``success`` for a SKU is ``log1p`` of its sale count, or 0 if the SKU is unprofitable after refunds.
    ``score`` is the peer group's smoothed mean success, and ``peer_sellers`` counts peers with positive success.
    Products flagged as infringing or hazardous are excluded. Clustering uses ``partitions`` tasks and runs for
    at most ``max_iterations`` iterations.
    """
    views = OrderViews(spark, source, settings)
    success = when(total("profit") > 0, log1p(count_if(is_sale()))).otherwise(0.0)
    store_skus = materialize(
        views.typed()
        .dropna(subset=["account", "sku"])
        .groupBy(*STORE_KEY, "sku")
        .agg(success.alias("success"))
    )
    fit_options = {"max_iterations": max_iterations, "partitions": partitions}
    clustered = assign_clusters(
        materialize(_build_store_profiles(store_skus)),
        STORE_KEY,
        col("profile"),
        peer_groups,
        "peer_group",
        **fit_options,
    )
    stores = materialize(clustered.drop("profile"))
    store_skus = lookup_join(store_skus, stores, STORE_KEY, "inner")

    scored = _score_skus_by_peer_group(store_skus, stores).join(
        _get_eligible_skus(views), "sku"
    )
    ranked = running_totals(
        scored, ["peer_group"], [desc("score"), "sku"], {"skus": lit(1)}
    )
    ranking = materialize(ranked.withColumn("position", col("running_skus") - 1))

    sold = lookup_join(
        store_skus,
        ranking.select("peer_group", "sku", "position"),
        ["peer_group", "sku"],
        "inner",
    )
    recommended = lookup_join(
        _get_top_unsold_ranks(stores, sold, count),
        ranking,
        ["peer_group", "position"],
        "inner",
    )
    return recommended.select(
        *STORE_KEY, "place", "sku", "product_title", "score", "peer_sellers"
    )


def _get_eligible_skus(views: OrderViews) -> DataFrame:
    owners = array(*views.settings.site_owner_columns.values())
    warning_count = count_if(arrays_overlap(owners, lit(list(PRODUCT_WARNINGS)))).alias(
        "warnings"
    )
    skus = (
        views.table("products")
        .groupBy("sku")
        .agg(F.min("product_title").alias("product_title"), warning_count)
    )
    return skus.filter("warnings = 0").drop("warnings")


def _build_store_profiles(store_skus: DataFrame) -> DataFrame:
    """Hash each store's per-SKU ``success`` values into an L2-normalised feature vector."""
    signed_success = col("success") * signum(xxhash64("sku"))
    buckets = store_skus.groupBy(
        *STORE_KEY, pmod(F.hash("sku"), PROFILE_DIMENSIONS).alias("slot")
    )
    stores = (
        buckets.agg(F.round(F.sum(signed_success), 9).alias("value"))
        .groupBy(*STORE_KEY)
        .agg(
            map_from_entries(collect_list(struct("slot", "value"))).alias("values"),
            sqrt(F.sum(F.pow("value", 2))).alias("length"),
        )
    )
    indices = sequence(lit(0), lit(PROFILE_DIMENSIONS - 1))
    profile = transform(
        indices,
        lambda i: coalesce_zero(try_divide(try_element_at("values", i), "length")),
    )
    return stores.select(*STORE_KEY, profile.alias("profile"))


def _score_skus_by_peer_group(store_skus: DataFrame, stores: DataFrame) -> DataFrame:
    """Score every SKU that any store sells profitably, once per peer group. Assumes a small number of groups."""
    group_sizes = dict(stores.groupBy("peer_group").count().collect()) or {1: 1}
    prior = PRIOR_STORE_COUNT * total("success") / sum(group_sizes.values())
    scores = []
    for group, size in group_sizes.items():
        in_group = col("peer_group") == group
        # Round so that floating-point summation order does not affect ties.
        score = F.round(
            (total("success", in_group) + prior) / (size + PRIOR_STORE_COUNT), 9
        )
        scores.append(struct(lit(group), score, count_if(in_group)))
    sku_scores = (
        store_skus.filter("success > 0")
        .groupBy("sku")
        .agg(array(*scores).alias("scores"))
    )
    return sku_scores.select(
        "sku", inline("scores").alias("peer_group", "score", "peer_sellers")
    )


def _get_top_unsold_ranks(stores: DataFrame, sold: DataFrame, count: int) -> DataFrame:
    """Return each store's top ``count`` positions in its peer group's ranking, excluding SKUs it already sells.

    The ranking is split into pages of size ``count``. Results can only be on the first page, a partly sold page,
    or the page after one with sold SKUs. Only those pages are exploded, regardless of how many SKUs a store sells.
    """
    store_key = [*STORE_KEY, "peer_group"]
    sold_pages = sold.groupBy(
        *store_key, expr(f"position div {count:d}").alias("page")
    ).agg(F.count("*").alias("taken"))
    next_pages = sold_pages.select(*store_key, col("page") + 1, lit(0))
    pages = sold_pages.union(next_pages).union(
        stores.select(*store_key, lit(0), lit(0))
    )
    candidates = (
        pages.groupBy(*store_key, "page")
        .agg(F.sum("taken").alias("taken"))
        .filter(col("taken") < count)
    )

    start = col("page") * count
    first_pages = top_per_group(candidates, store_key, ["page"], count)
    positions = first_pages.select(
        *store_key, explode(sequence(start, start + count - 1)).alias("position")
    )
    return top_per_group(
        positions.join(sold, [*store_key, "position"], "anti"),
        store_key,
        ["position"],
        count,
    )
