"""Cut long series into time chunks sized by their data.

A chunk is a (series, day) by default; a series-day holding more than
``target_rows`` readings (a hot machine) is cut into hours instead. The decision
comes from an exact partial aggregate per (series, hour), so it is the same on
every run; only the hot series-days (few by construction) are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DEFAULT_TARGET_ROWS = 1_000_000


class Chunker:
    def __init__(self, df: DataFrame, keys: list[str], ts: str, target_rows: int = DEFAULT_TARGET_ROWS):
        self.keys = keys
        per_day = df.groupBy(*keys, F.date_trunc("day", F.col(ts)).alias("__day")).agg(
            F.count(F.lit(1)).alias("__n"))
        hot = per_day.filter(F.col("__n") > target_rows).select(*keys, "__day", F.lit(True).alias("__hot"))
        # Size bound by construction: every hot series-day holds more than
        # target_rows readings, so there are at most rows / target_rows of them
        # (a million rows of keys for 10^12 readings at the default target).
        self.hot = F.broadcast(hot)

    def assign(self, df: DataFrame, ts: str, name: str = "__chunk") -> DataFrame:
        """Add the chunk start as ``name`` (hour for hot series-days, else day)."""
        t = F.col(ts)
        x = df.withColumn("__day", F.date_trunc("day", t)).join(self.hot, [*self.keys, "__day"], "left")
        chunk: Column = F.when(F.col("__hot"), F.date_trunc("hour", t)).otherwise(F.col("__day"))
        return x.withColumn(name, chunk).drop("__day", "__hot")
