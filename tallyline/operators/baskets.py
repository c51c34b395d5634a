"""Market basket analysis: exact SKU co-occurrence counts for baskets of any size."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from tallyline.functions.lines import is_non_empty, global_order_key
from tallyline.operators.joins import lookup_join, shuffle_partitions
from tallyline.operators.running import top_per_group
from tallyline.workspace import materialize

# Baskets with more SKUs than this are considered large and are split into blocks of roughly this size.
BLOCK_SIZE = 32


class Baskets(NamedTuple):
    """Materialized basket tables. A basket is the set of SKUs sold under one order code on one platform.

    Attributes:
        items: The distinct pairs of ``basket`` and ``sku``.
        sizes: The multi-SKU baskets with their ``size``.
        mixed: The items of the multi-SKU baskets, each with its basket's ``size``.
    """

    items: DataFrame
    sizes: DataFrame
    mixed: DataFrame

    def number(self) -> int:
        """Return the total basket count, including single-SKU baskets."""
        return self.items.count() - self.mixed.count() + self.sizes.count()


def build_baskets(sales: DataFrame) -> Baskets:
    """Build baskets from sales that have both an order code and a SKU."""
    valid_sales = sales.filter(is_non_empty("order_code") & is_non_empty("sku"))
    items = materialize(
        valid_sales.select(global_order_key().alias("basket"), "sku").distinct()
    )
    sizes = materialize(
        items.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    return Baskets(
        items, sizes, materialize(lookup_join(items, sizes, ["basket"], "inner"))
    )


def find_frequent_pairs(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return SKU pairs that co-occur in at least ``min_orders`` baskets, with each SKU's own basket count.

    Generating all pairs in a wholesale order would be quadratic. However, a pair that shares k baskets must
    share one that is not among the k - 1 largest of either SKU. Each SKU is therefore excluded from its largest
    baskets during candidate generation, and those baskets are then checked for the candidates only. This is
    prefix filtering, as used in set-similarity joins, and has no false negatives.
    """
    large_baskets = baskets.mixed.filter(col("size") > BLOCK_SIZE)
    deferred_baskets = top_per_group(
        large_baskets, ["sku"], [desc("size"), "basket"], min_orders - 1
    )
    skus = materialize(
        baskets.items.groupBy("sku")
        .agg(count("*").alias("orders"))
        .filter(col("orders") >= min_orders)
        .join(
            deferred_baskets.groupBy("sku").agg(
                collect_list("basket").alias("deferred")
            ),
            "sku",
            "left",
        )
        .withColumn("deferred", coalesce("deferred", array()))
    )

    prefix_items = lookup_join(baskets.mixed, skus, ["sku"], "inner").filter(
        "NOT array_contains(deferred, basket)"
    )
    candidates = materialize(
        _count_candidates(
            prefix_items.select("basket", "size", struct(*skus.columns).alias("item"))
        )
        .selectExpr(
            "counted",
            *(
                f"{side}.{name} AS {name}_{side}"
                for side in "ab"
                for name in skus.columns
            ),
        )
        .withColumn("deferred", array_union("deferred_a", "deferred_b"))
        .filter(col("counted") + size("deferred") >= min_orders)
    )
    other_sku = expr("if(array_contains(deferred_a, basket), sku_b, sku_a)")
    to_verify = candidates.withColumn("basket", explode_outer("deferred")).withColumn(
        "sku", other_sku
    )
    return (
        lookup_join(
            to_verify,
            large_baskets.select("basket", "sku", lit(True).alias("shared")),
            ["basket", "sku"],
        )
        .groupBy("sku_a", "sku_b", "orders_a", "orders_b")
        .agg((F.max("counted") + count("shared")).alias("pair_orders"))
        .filter(col("pair_orders") >= min_orders)
    )


def _count_candidates(items: DataFrame) -> DataFrame:
    """Count co-occurrences by pairs of blocks within each basket, so no task holds an entire large basket."""
    num_blocks = ceil(col("size") / BLOCK_SIZE)
    replicated_items = items.select(
        "basket",
        "item",
        pmod(xxhash64("item.sku"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    block_pairs = replicated_items.groupBy(
        "basket",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    ).agg(
        expr("collect_list(item) FILTER (WHERE block <= partner)").alias("lows"),
        expr("collect_list(item) FILTER (WHERE block >= partner)").alias("highs"),
    )
    return (
        block_pairs.withColumn("one", explode("lows"))
        .withColumn("other", explode("highs"))
        .filter("low < high OR one.sku < other.sku")
        .groupBy(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
        .agg(count("*").alias("counted"))
    )


def find_frequent_itemsets(
    baskets: Baskets, min_orders: int, min_support: float
) -> DataFrame:
    """Return frequent itemsets of two or more sorted ``skus``, with ``order_count`` and ``support``.

    Support is relative to the multi-SKU baskets. Baskets are first pruned to the frequent SKUs, which number at
    most the mean basket size divided by ``min_support``. This bounds the cost of very large orders. Parallel
    FP-growth then mines itemsets of all sizes in one shuffle, partitioned by each itemset's least frequent SKU.
    """
    basket_count = baskets.sizes.count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * basket_count))

    frequent_skus = (
        baskets.mixed.groupBy("sku").count().filter(col("count") >= min_count)
    )
    transactions = materialize(
        lookup_join(baskets.mixed, materialize(frequent_skus), ["sku"], "semi")
        .groupBy("basket")
        .agg(collect_list("sku").alias("items"))
        .filter(size("items") > 1)
    )
    transaction_count = transactions.count()
    if transaction_count < min_count:
        itemsets = transactions.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # FPGrowth rounds minSupport up to a whole basket count; subtracting 0.5 makes that exactly min_count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / transaction_count,
            numPartitions=shuffle_partitions(transactions),
        )
        itemsets = fp_growth.fit(transactions).freqItemsets
    return itemsets.filter(size("items") > 1).select(
        sort_array("items").alias("skus"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )
