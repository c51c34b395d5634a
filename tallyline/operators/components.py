"""Connected components by randomised contraction.

The method is that of Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Every node merges into its first neighbour in a pseudo-random order. Each iteration removes a constant fraction
of the nodes in expectation, so even a long chain needs only a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize, materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with its ``component``, a representative node."""
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(input_edges: DataFrame) -> DataFrame:
    edges = _deduplicate_edges(input_edges.toDF("node", "other"))
    mappings = [_merge_targets(edges, seed=0)]
    while True:
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "node", mappings[-1]), "other", mappings[-1])
        )
        if edges.isEmpty():
            break
        mappings.append(_merge_targets(edges, seed=len(mappings)))

    # Compose the mappings in reverse order so that the largest table is joined only once.
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(ordered.filter("node != other").distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash among itself and its neighbours."""
    min_node = least(
        *(
            struct(xxhash64(lit(seed), col), F.col(col).alias("name"))
            for col in ("node", "other")
        )
    )
    endpoints = edges.select(
        min_node.alias("first"), explode(array("node", "other")).alias("node")
    )
    return endpoints.groupBy("node").agg(
        F.min("first").getField("name").alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, labels.select("node", "component").toDF(column, "_label"), [column]
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
