"""Row-count windows over long, skewed series without one task per series.

A window over "the w readings before this one" is usually written as
``Window.partitionBy(series).orderBy(ts).rowsBetween(-w, -1)``. That puts a whole
series in one task, and one machine may hold a third of all readings. Here hot
series (more than a target number of rows, found by one partial aggregate) are
handled apart from the rest:

- Cold series use the plain sliding frame: each fits in one task by definition.
- Hot series are cut into chunks (series, day; hour for hot days). Within a chunk
  a running window gives the local row number and running sums of v and v²; a
  small table of chunk totals gives each chunk's offset (rows and sums before it)
  by a window over chunks only. A window that stays inside its chunk takes its
  start from a ``lag`` of the running sums; a window that crosses a chunk edge
  (only the first w + 1 rows of a chunk) joins the last w + 1 rows of earlier
  chunks on (series, index).

Sums are exact decimals, so results do not depend on where series are cut, and a
window of identical values has variance exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow.operators.chunking import DEFAULT_TARGET_ROWS, Chunker
from spcflow.session import materialize as materialize_frame

VALUE_TYPE = T.DecimalType(18, 6)


def hot_series(df: DataFrame, keys: list[str], target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Series with more than ``target_rows`` rows. Bounded by construction: at
    most rows / target_rows of them, so the result is safe to broadcast."""
    return F.broadcast(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
                       .filter(F.col("__n") > target_rows).select(*keys))


def plain_moments(df: DataFrame, keys: list[str], order: list[str], value: str, w: int,
                   include_current: bool) -> DataFrame:
    """Sliding row frame per series (one shuffle on the series key), for series
    small enough to sit in one task. The frame moments are exact decimal sums, as
    on the chunked path."""
    lo, hi = (-(w - 1), 0) if include_current else (-w, -1)
    frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(lo, hi)
    v = F.col(value).cast(VALUE_TYPE)
    x = df.withColumn("__v", v)
    x = (x.withColumn("__n", F.count(F.lit(1)).over(frame))
         .withColumn("__s", F.sum("__v").over(frame))
         .withColumn("__s2", F.sum(F.col("__v") * F.col("__v")).over(frame)))
    x = x.filter(F.col("__n") == w)
    wsum = F.col("__s").cast(T.DecimalType(20, 6))
    wsum2 = F.col("__s2").cast(T.DecimalType(30, 12))
    num = wsum2 * F.lit(w) - wsum * wsum
    var = (num / F.lit(w * (w - 1))).cast(T.DoubleType())
    return (
        x.withColumn("window_n", F.lit(w))
        .withColumn("window_sum", wsum)
        .withColumn("window_mean", (wsum / F.lit(w)).cast(T.DoubleType()))
        .withColumn("window_var", F.when(num <= 0, F.lit(0.0)).otherwise(var))
        .drop("__v", "__n", "__s", "__s2")
    )


def chunked_moments_by_row(df: DataFrame, keys: list[str], order: list[str], value: str, w_col: str,
                           sizes: list[int], include_current: bool, chunk: Column | None = None,
                           target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Window moments for hot series from per-chunk running sums; each row's
    window size is ``w_col``, one of ``sizes`` (a short list, one ``lag`` column
    per size).

    A window ending at row e starts after row j = e - w (e = gi, or gi - 1 when
    the row itself is excluded). When j lies in the row's own chunk, P(j) is a
    ``lag`` of the running sums. Otherwise (the first ``back`` rows of a chunk)
    row j is among the last ``back`` rows of its own chunk, so only chunk heads
    join chunk tails; both are at most ``max(back)`` rows per chunk.
    """
    extra = 0 if include_current else 1
    backs = sorted({int(w) + extra for w in sizes})
    back_max = backs[-1]
    v = F.col(value).cast(VALUE_TYPE)
    x = df.withColumn("__v", v).withColumn("__v2", v * v).withColumn("__back", F.col(w_col) + F.lit(extra))
    x = Chunker(x, keys, order[0], target_rows).assign(x, order[0]) if chunk is None else x.withColumn("__chunk", chunk)
    totals = x.groupBy(*keys, "__chunk").agg(
        F.count(F.lit(1)).alias("__cn"), F.sum("__v").alias("__cs"), F.sum("__v2").alias("__cs2"))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "__chunk", "__cn",
        F.coalesce(F.sum("__cn").over(before), F.lit(0)).alias("__on"),
        F.coalesce(F.sum("__cs").over(before), F.lit(0)).alias("__os"),
        F.coalesce(F.sum("__cs2").over(before), F.lit(0)).alias("__os2"),
    )
    wc = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    running = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = (
        x.withColumn("__lrn", F.row_number().over(wc))
        .withColumn("__lcs", F.sum("__v").over(running))
        .withColumn("__lcs2", F.sum("__v2").over(running))
    )
    lag1 = lag2 = None
    for bk in backs:
        c1, c2 = F.lag("__lcs", bk).over(wc), F.lag("__lcs2", bk).over(wc)
        lag1 = F.when(F.col("__back") == bk, c1) if lag1 is None else lag1.when(F.col("__back") == bk, c1)
        lag2 = F.when(F.col("__back") == bk, c2) if lag2 is None else lag2.when(F.col("__back") == bk, c2)
    x = x.withColumn("__lag", lag1).withColumn("__lag2", lag2)
    y = x.join(offsets, [*keys, "__chunk"], "inner").withColumn("__gi", F.col("__on") + F.col("__lrn")) \
        .withColumn("__p", F.col("__os") + F.col("__lcs")).withColumn("__p2", F.col("__os2") + F.col("__lcs2"))
    y = materialize_frame(y, "chunk-running-sums")
    inner = y.filter(F.col("__lrn") > F.col("__back")).withColumn("__pj", F.col("__os") + F.col("__lag")) \
        .withColumn("__p2j", F.col("__os2") + F.col("__lag2"))
    heads = y.filter((F.col("__lrn") <= F.col("__back")) & (F.col("__gi") >= F.col("__back"))) \
        .withColumn("__j", F.col("__gi") - F.col("__back"))
    # Tail rows carry the series' prefix sums, the same for every rule a reading
    # meets, so they are de-duplicated to one row per (series, index).
    tails = y.filter(F.col("__cn") - F.col("__lrn") < back_max).select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], F.col("__gi").alias("__r_gi"),
        F.col("__p").alias("__tp"), F.col("__p2").alias("__tp2")).dropDuplicates([f"__r_{k}" for k in keys] + ["__r_gi"])
    cond = [heads[k] == tails[f"__r_{k}"] for k in keys] + [heads["__j"] == tails["__r_gi"]]
    heads = heads.join(tails, cond, "left").withColumn(
        "__pj", F.when(F.col("__j") == 0, F.lit(0)).otherwise(F.col("__tp"))).withColumn(
        "__p2j", F.when(F.col("__j") == 0, F.lit(0)).otherwise(F.col("__tp2")))
    cols = [*df.columns, "__v", "__p", "__p2", "__pj", "__p2j"]
    joined = inner.select(*cols).unionByName(heads.select(*cols))
    w = F.col(w_col)
    pj, p2j = F.col("__pj"), F.col("__p2j")
    if include_current:
        pe, p2e = F.col("__p"), F.col("__p2")
    else:
        pe, p2e = F.col("__p") - F.col("__v"), F.col("__p2") - F.col("__v") * F.col("__v")
    wsum = (pe - pj).cast(T.DecimalType(20, 6))
    wsum2 = (p2e - p2j).cast(T.DecimalType(30, 12))
    num = wsum2 * w - wsum * wsum
    var = (num / (w * (w - F.lit(1)))).cast(T.DoubleType())
    return (
        joined.withColumn("window_n", w)
        .withColumn("window_sum", wsum)
        .withColumn("window_mean", (wsum / w).cast(T.DoubleType()))
        .withColumn("window_var", F.when(num <= 0, F.lit(0.0)).otherwise(var))
        .drop("__pj", "__p2j", "__p", "__p2", "__v")
    )


def _chunked_moments(df: DataFrame, keys: list[str], order: list[str], value: str, w: int,
                     include_current: bool, chunk: Column | None, target_rows: int) -> DataFrame:
    """Fixed-size windows for hot series (see ``chunked_moments_by_row``)."""
    x = df.withColumn("__w", F.lit(w))
    out = chunked_moments_by_row(x, keys, order, value, "__w", [w], include_current, chunk, target_rows)
    return out.drop("__w")


def rolling_moments(df: DataFrame, keys: list[str], order: list[str], value: str, w: int,
                    include_current: bool, chunk: Column | None = None,
                    target_rows: int = DEFAULT_TARGET_ROWS, hot: DataFrame | None = None,
                    any_hot: bool | None = None) -> DataFrame:
    """Per row with a complete window: ``window_n``, ``window_sum``, ``window_mean``
    and ``window_var`` (sample variance, divisor w - 1) of the window.

    ``include_current`` False: the w rows before the row (needs w earlier rows).
    True: the row and the w - 1 rows before it (needs w - 1 earlier rows).
    Rows with a NULL value must be removed by the caller.

    Hot series (more than ``target_rows`` rows) take the chunked prefix-sum path;
    all others a plain sliding frame per series. When no series is hot, only the
    plain path is planned. Callers running several windows over one table may pass
    its ``hot`` series (and whether ``any_hot``) to classify them once; results do
    not depend on the classification.
    """
    hot = hot_series(df, keys, target_rows) if hot is None else hot
    any_hot = hot.limit(1).count() > 0 if any_hot is None else any_hot
    plain = plain_moments(df.join(hot, keys, "left_anti"), keys, order, value, w, include_current)
    if not any_hot:
        return plain
    big = df.join(hot, keys, "left_semi")
    return plain.unionByName(_chunked_moments(big, keys, order, value, w, include_current, chunk, target_rows))


def with_previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, name: str = "prev_value",
                        target_rows: int = DEFAULT_TARGET_ROWS, hot: DataFrame | None = None,
                        any_hot: bool | None = None) -> DataFrame:
    """Add the previous row's ``value`` in each series (NULL for the first row).

    Cold series use ``lag`` over the series; hot series are cut into chunks,
    lagged within each chunk, and the first row of a chunk takes the last value
    of the chunk before it from a per-chunk table (one row per chunk)."""
    hot = hot_series(df, keys, target_rows) if hot is None else hot
    any_hot = hot.limit(1).count() > 0 if any_hot is None else any_hot
    cold = df.join(hot, keys, "left_anti")
    out = cold.withColumn(name, F.lag(value, 1).over(Window.partitionBy(*keys).orderBy(*order)))
    if not any_hot:
        return out
    big = df.join(hot, keys, "left_semi")
    x = Chunker(big, keys, order[0], target_rows).assign(big, order[0])
    lagged = x.withColumn("__lag", F.lag(value, 1).over(Window.partitionBy(*keys, "__chunk").orderBy(*order))) \
        .withColumn("__first", F.row_number().over(Window.partitionBy(*keys, "__chunk").orderBy(*order)) == 1)
    last = x.groupBy(*keys, "__chunk").agg(F.max_by(F.col(value), F.struct(*order)).alias("__last"))
    carry = last.withColumn("__carry", F.lag("__last", 1).over(Window.partitionBy(*keys).orderBy("__chunk"))) \
        .select(*keys, "__chunk", "__carry")
    j = lagged.join(carry, [*keys, "__chunk"], "left")
    hot_out = j.withColumn(name, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag"))) \
        .drop("__chunk", "__lag", "__first", "__carry")
    return out.unionByName(hot_out)
