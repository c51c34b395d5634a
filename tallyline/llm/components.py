"""Connected components, each labelled by its smallest node.

Large-star and small-star steps alternate (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
Graphs of duplicates are already nearly star-shaped, so they converge in two or three iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, greatest, least, posexplode

from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``smallest`` node in its component, omitting self-mappings."""
    endpoint_cols = edge_list.columns
    oriented = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = materialize(oriented.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges.withColumnRenamed("parent", "smallest")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    joined = lookup_join(edges, _get_min_parents(edges), ["node"], "inner")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    joined = lookup_join(
        edges, _get_min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(expr("max(is_child) = 1 AND count(*) > 1 AS deep"))
        .filter("deep")
        .isEmpty()
    )
