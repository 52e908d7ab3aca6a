"""Broadcast only what is proven small.

``broadcast_if_small`` counts at most ``max_rows + 1`` rows of a side (a bounded
job on a dimension table) and marks it for broadcast only below the bound; above
it the planner keeps its shuffle join (and adaptive execution may still convert
it at runtime from real sizes).

Use it for stored dimension and catalog tables, whose count is a cheap scan. For
tables derived inside a plan, leave the choice to adaptive execution, which
measures the shuffled size at runtime against ``spark.sql.autoBroadcastJoinThreshold``;
counting them up front would run their whole upstream plan an extra time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side above this many rows takes the shuffle path instead.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
