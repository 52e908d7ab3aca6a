"""As-of join: attach to each left row the latest right row of the same key at or
before its time.

Spark has no as-of join. A window over the union of both sides per key would put a
hot key (one machine with a third of the readings) into one task, so the work is
cut into (key, day) chunks, hours for hot key-days (see ``Chunker``):

1. Within a chunk, left and right rows are merged in time order (right rows first
   on equal times, then by the tie-break column) and ``last(..., ignorenulls)``
   carries the latest right row forward.
2. For rows whose chunk has no earlier right row, the carry-in is the latest right
   row of an earlier chunk of the key, found by a window over the small table of
   chunk keys (one row per chunk, not per reading).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spcflow.operators.chunking import DEFAULT_TARGET_ROWS, Chunker


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                right_tiebreak: str, payload: list[str], target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """``left`` with a struct column ``asof`` holding ``right_time``,
    ``right_tiebreak`` and ``payload`` of the latest matching right row (NULL when
    none). Right rows with equal times are ordered by ``right_tiebreak``; the
    greatest wins."""
    fields = [right_time, right_tiebreak, *[p for p in payload if p not in (right_time, right_tiebreak)]]
    lcols = left.columns
    chunker = Chunker(left, [key], left_time, target_rows)
    left_c = chunker.assign(left, left_time)
    right_c = chunker.assign(right, right_time)
    l = left_c.select(
        *[F.col(c) for c in lcols],
        F.col(key).alias("__key"),
        "__chunk",
        F.col(left_time).alias("__t"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast("long").alias("__tb"),
        F.lit(None).cast(right.select(F.struct(*fields).alias("s")).schema["s"].dataType).alias("__r"),
    )
    r = right_c.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols],
        F.col(key).alias("__key"),
        "__chunk",
        F.col(right_time).alias("__t"),
        F.lit(0).alias("__kind"),
        F.col(right_tiebreak).cast("long").alias("__tb"),
        F.struct(*fields).alias("__r"),
    )
    merged = l.unionByName(r)
    w = (
        Window.partitionBy("__key", "__chunk")
        .orderBy("__t", "__kind", "__tb")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = merged.withColumn("__in", F.last("__r", ignorenulls=True).over(w))
    lefts = merged.filter(F.col("__kind") == 1)

    # Carry-in: the latest right row in an earlier chunk of the same key.
    rchunks = right_c.groupBy(F.col(key).alias("__key"), "__chunk").agg(
        F.max_by(F.struct(*fields), F.struct(right_time, right_tiebreak)).alias("__r"))
    lchunks = left_c.select(F.col(key).alias("__key"), "__chunk").distinct()
    chunks = lchunks.select("__key", "__chunk", F.lit(0).alias("__k"), F.lit(None).cast(rchunks.schema["__r"].dataType)
                            .alias("__r")).unionByName(rchunks.withColumn("__k", F.lit(1)))
    wc = Window.partitionBy("__key").orderBy("__chunk", "__k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (
        chunks.withColumn("__carry", F.last("__r", ignorenulls=True).over(wc))
        .filter(F.col("__k") == 0)
        .select("__key", "__chunk", "__carry")
    )
    out = lefts.join(carry, ["__key", "__chunk"], "left")
    return out.select(*lcols, F.coalesce("__in", "__carry").alias("asof"))
