"""Segment SKUs by sales behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from tallyline.functions.measures import safe_divide
from tallyline.models.clustering import assign_clusters
from tallyline.plans.ledger import OrderViews
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import Source
from tallyline.workspace import materialize

# A standard deviation up to this value is floating-point noise, so the feature is treated as constant.
MIN_DEVIATION = 1e-12


def sku_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    segments: int = 5,
    min_sales: int = 5,
    max_iterations: int = 100,
    partitions: int = 4,
) -> DataFrame:
    """Cluster SKUs by sale count, mean revenue and margin. Higher-numbered segments sell more often.

    Fitting stops with a warning at ``max_iterations``. Set ``partitions`` to roughly one per million SKUs.
    """
    sku_metrics = materialize(
        OrderViews(spark, source, settings)
        .sales()
        .filter("sku IS NOT NULL AND profit IS NOT NULL AND revenue > 0")
        .groupBy("sku")
        .agg(
            count("*").alias("sale_lines"),
            safe_divide(F.sum("revenue"), count("*")).alias("mean_revenue"),
            safe_divide(F.sum("profit"), F.sum("revenue")).alias("margin"),
        )
        .filter(col("sale_lines") >= min_sales)
    )
    features = _standardise_features(
        sku_metrics, [log("sale_lines"), log("mean_revenue"), col("margin")]
    )
    fit_options = {"max_iterations": max_iterations, "partitions": partitions}
    return assign_clusters(
        sku_metrics, ["sku"], features, segments, "segment", **fit_options
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> Column:
    stats = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    z_scores = (
        (feature - mean) / stddev if stddev and stddev > MIN_DEVIATION else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    )
    return array(*z_scores)
