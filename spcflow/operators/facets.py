"""Distinct values of chosen columns, for filter facets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, columns: dict[str, str], where=None) -> DataFrame:
    """One row per facet and distinct non-NULL value with its row count.

    ``columns`` maps a facet label to a column of ``df``. All facets of one table
    come from a single scan: the columns are unpivoted and aggregated together, so
    the aggregation is partial (map-side) before its one shuffle.
    """
    if where is not None:
        df = df.filter(where)
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(label).alias("facet"), F.col(c).cast("string").alias("value"))
                             for label, c in columns.items()])).alias("f")
    ).select("f.facet", "f.value")
    return stacked.filter(F.col("value").isNotNull()).groupBy("facet", "value").agg(F.count(F.lit(1)).alias("rows"))


def union_facets(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
