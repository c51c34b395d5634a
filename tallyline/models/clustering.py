"""K-means that gives the same groups whatever the cluster's size or the order of the rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit

from tallyline.workspace import cached

_log = logging.getLogger(__name__)


def assign_clusters(
    rows: DataFrame,
    keys: Sequence[str],
    point: Column,
    count: int,
    name: str,
    *,
    max_iterations: int,
    partitions: int,
) -> DataFrame:
    """Add column ``name``: the row's cluster from 1 to at most ``count``, by ascending first coordinate.

    ``rows`` should be a stored table with unique ``keys``; ``point`` is an array of doubles. The fit runs on
    ``partitions`` tasks. Starting centres are drawn task by task, so that number is part of the seed. Centres
    that still move after ``max_iterations`` are used as they are, with a warning.
    """
    if count < 2 or rows.isEmpty():
        return rows.withColumn(name, lit(1))
    located = rows.withColumn("features", array_to_vector(point))
    with cached(
        located.repartition(partitions, *keys)
        .sortWithinPartitions(*keys)
        .select("features")
    ) as points:
        # Unlike the block solver, the row solver copes with finding fewer centres than were asked for.
        model = KMeans(
            k=count, seed=0, maxIter=max_iterations, tol=0.005, solver="row"
        ).fit(points)
    if model.summary.numIter >= max_iterations:
        _log.warning(
            "The centres of %s had not settled after %d iterations",
            name,
            max_iterations,
        )

    centres = [tuple(centre) for centre in model.clusterCenters()]
    numbers = [sorted(centres).index(centre) + 1 for centre in centres]
    numbered = model.transform(located).withColumn(
        name, get(lit(numbers), "prediction")
    )
    return numbered.drop("features", "prediction")
