"""Number the rows of a sorted table without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spcflow.operators.keys import null_safe_join
from spcflow.session import materialize

# monotonically_increasing_id holds the partition above these bits and the row's place below.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[Column], within: list[str] | None = None, name: str = "position") -> DataFrame:
    """Add each row's place by ``order``, counted from 1, in the whole table or in each group
    of the columns ``within`` (few groups; each may hold any share of the rows).

    The table is sorted by ranges and written once. A row's number is its place in its
    partition plus the sizes of the partitions before it. ``order`` must end in a unique key.
    """
    groups = within or []
    placed = materialize(df.orderBy(*groups, *order).withColumn("__place", F.monotonically_increasing_id()), "numbered")
    partition = F.shiftright("__place", PLACE_BITS)
    # One row per partition from here on.
    sizes = placed.groupBy(partition.alias("__partition")).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__partition", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    place = F.col("__start") + F.col("__place").bitwiseAND((1 << PLACE_BITS) - 1) + 1
    numbered = placed.withColumn("__partition", partition).join(F.broadcast(starts), "__partition").withColumn(name, place)
    if groups:
        first = numbered.groupBy(*groups).agg(F.min(name).alias("__first"))
        numbered = null_safe_join(numbered, F.broadcast(first), groups, "inner", ["__first"]) \
            .withColumn(name, F.col(name) - F.col("__first") + 1)
    return numbered.select(*df.columns, name)
