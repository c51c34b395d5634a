"""Hierarchical models that refine an estimate from coarse to fine groups, stored as one table per layer.

There may be as many parameters as SKUs, so they stay distributed: fitting a layer is an aggregation, and
applying it is a join. Groups that a layer did not see in training fall back to the coarser estimate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit

from tallyline.functions.measures import coalesce_zero
from tallyline.operators.joins import lookup_join
from tallyline.sinks.tables import replace_table
from tallyline.workspace import materialize


@dataclass(frozen=True)
class LayeredModel:
    """An additive model in which each parameter is the sum of one correction per layer.

    Attributes:
        layers: The grouping columns of each layer, coarsest first. An empty list means a single global group.
        parameters: The parameter names. Each parameter is initialised to 0.
        corrections: Returns one aggregate expression per parameter, which computes the correction for a
            group of training rows given the current parameter values.
    """

    layers: Mapping[str, Sequence[str]]
    parameters: Sequence[str]
    corrections: Callable[[], Sequence[Column]]

    def fit(self, df: DataFrame, path: str) -> None:
        """Fit the layers in order and save them under ``path``, overwriting any existing model."""
        df = self._start(materialize(df))
        correction = array(*self.corrections()).alias("_correction")
        for layer, keys in self.layers.items():
            replace_table(df.groupBy(*keys).agg(correction), f"{path}/{layer}")
            df = self._correct(df, path, layer)

    def apply(self, df: DataFrame, path: str) -> DataFrame:
        """Add a column for each parameter of the model saved under ``path``."""
        df = self._start(df)
        for layer in self.layers:
            df = self._correct(df, path, layer)
        return df

    def _start(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict.fromkeys(self.parameters, lit(0.0)))

    def _correct(self, df: DataFrame, path: str, layer: str) -> DataFrame:
        keys = self.layers[layer]
        schema = ", ".join(
            [*(f"{key} string" for key in keys), "_correction array<double>"]
        )
        layer_df = df.sparkSession.read.schema(schema).parquet(f"{path}/{layer}")
        df = (
            lookup_join(df, layer_df, keys)
            if keys
            else df.withColumn("_correction", lit(layer_df.first()[0]))
        )
        corrected = {
            name: col(name) + coalesce_zero(get("_correction", i))
            for i, name in enumerate(self.parameters)
        }
        return df.withColumns(corrected).drop("_correction")
