"""Views of the product catalogue, in which a SKU may have any number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup_join


def catalogue_skus(products: DataFrame) -> DataFrame:
    """Return the distinct non-null SKUs in the catalogue."""
    return products.select("sku").dropna().distinct()


def product_titles(products: DataFrame) -> DataFrame:
    """Return the SKU and title of every catalogue row."""
    return products.select("sku", "product_title")


def numbered_titles(products: DataFrame) -> DataFrame:
    """Return titles with a per-SKU ``title_number``, used to identify lines duplicated by the title join."""
    row_number = F.row_number().over(Window.partitionBy("sku").orderBy("product_title"))
    return (
        product_titles(products)
        .dropna(subset="sku")
        .withColumn("title_number", row_number)
    )


def min_title_per_sku(products: DataFrame) -> DataFrame:
    """Return the minimum title per SKU, for reports where the join must not duplicate rows."""
    return products.groupBy("sku").agg(F.min("product_title").alias("product_title"))


def attach_titles(lines: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``product_title``. A line appears once per matching catalogue row, or once with null if unmatched."""
    return lookup_join(lines, titles, ["sku"])
