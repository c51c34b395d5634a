"""As-of join that avoids pairing each row with every earlier event for its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, struct, to_date, when

from tallyline.operators.joins import lookup_join
from tallyline.workspace import materialize


def as_of_join(
    df: DataFrame, events: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``match``: the latest event at or before the row's ``time_col``, as a struct of its non-key columns.

    Ties are broken by the event's remaining columns in order, descending with nulls last. Null keys
    and timestamps never match.

    Both sides are reduced to one row per key and timestamp, and the resulting timeline is windowed by key and day.
    With whole-second timestamps, no window partition exceeds 86,400 rows, regardless of key skew.
    """
    join_keys = [*on, time_col]
    queries = df.select(*join_keys).dropna()
    value_cols = [name for name in events.columns if name not in join_keys]
    filtered = lookup_join(events, queries.select(*on).distinct(), on, "semi")
    candidates = filtered.select(
        *join_keys,
        when(isnotnull(time_col), struct(time_col, *value_cols)).alias("match"),
    )
    timeline = materialize(
        candidates.unionByName(
            queries.withColumn("_asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(F.max("match").alias("match"), F.max("_asked").alias("_asked"))
        .withColumn("_day", to_date(time_col))
    )

    prior_days_window = (
        Window.partitionBy(*on)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_latest = timeline.groupBy(*on, "_day").agg(F.max("match").alias("match"))
    carried_forward = daily_latest.select(
        *on, "_day", F.max("match").over(prior_days_window).alias("_carried")
    )

    intraday_window = (
        Window.partitionBy(*on, "_day")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_event = coalesce(F.max("match").over(intraday_window), "_carried")
    matches = (
        timeline.join(carried_forward, [*on, "_day"])
        .withColumn("match", latest_event)
        .filter("_asked")
    )
    return lookup_join(df, matches.select(*join_keys, "match"), join_keys)
