"""Natural keys: resolution of references, conflicts, first rows and guarded inserts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spcflow.operators.sizing import broadcast_if_small


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str,
                   right_cols: list[str] | None = None) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL. The right side's columns are
    renamed first, so both sides may come from the same table."""
    extra = [c for c in (right_cols or []) if c not in keys]
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *extra)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    return out if how in ("left_anti", "left_semi") else out.drop(*[f"__r_{k}" for k in keys])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key by ``order``.

    Spark plans ``row_number() == 1`` as a window with a partial
    ``WindowGroupLimit`` before the shuffle, so each task forwards at most one row
    per key and a hot key does not move all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def on_days_of(stored: DataFrame, column: str, batch: DataFrame, batch_column: str) -> DataFrame:
    """Stored rows from the first to the last UTC day of a batch. The two days are
    literals, so they reach the scan and skip all other files and row groups."""
    first, last = batch.agg(F.to_date(F.min(batch_column)), F.to_date(F.max(batch_column))).first()
    if first is None:
        return stored.where(F.lit(False))
    return stored.where((F.col(column) >= F.lit(first).cast("timestamp"))
                        & (F.col(column) < F.lit(last + dt.timedelta(days=1)).cast("timestamp")))


def not_stored(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key no row of ``stored`` has; NULL keys equal each other.

    A batch is small next to the table it is loaded into, but an anti-join would move the
    table. So the table is first cut down to the batch's keys: they are broadcast if few,
    and the table is scanned in place.
    """
    wanted = broadcast_if_small(batch.select(*keys).distinct())
    known = null_safe_join(stored.select(*keys), wanted, keys, "left_semi").distinct()
    return null_safe_join(batch, known, keys, "left_anti")


def insert_new(target: DataFrame, batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target``; the first batch row per key
    (by ``order``) wins and stored rows win over the batch. Keys compare NULL-safe,
    so a NULL key does not reload. Returns only the rows to append."""
    return not_stored(first_per_key(batch, keys, order), target, keys)


def resolve_keys(refs: DataFrame, dimension: DataFrame, ref_col: str, id_col: str, name_col: str) -> DataFrame:
    """Resolve references given as ids (all ASCII digits) or names.

    A digit reference resolves when that id exists; a name resolves to the lowest id
    with exactly that name. NULL or empty references do not resolve. Adds
    ``id_col`` (NULL when unresolved) and ``resolved``.
    """
    r = refs.withColumn("__is_id", F.coalesce(F.col(ref_col).rlike(r"^[0-9]+\z"), F.lit(False)))
    r = r.withColumn("__as_id", F.when(F.col("__is_id"), F.col(ref_col).try_cast("bigint")))
    r = r.withColumn("__as_name", F.when(~F.col("__is_id") & (F.length(F.col(ref_col)) > 0), F.col(ref_col)))
    ids = dimension.select(F.col(id_col).alias("__id_hit")).distinct()
    names = dimension.groupBy(F.col(name_col).alias("__name")).agg(F.min(id_col).alias("__name_hit"))
    out = (
        r.join(ids, r["__as_id"] == ids["__id_hit"], "left")
        .join(names, r["__as_name"] == names["__name"], "left")
        .withColumn(id_col, F.coalesce(F.col("__id_hit"), F.col("__name_hit")))
        .withColumn("resolved", F.col(id_col).isNotNull())
    )
    return out.drop("__is_id", "__as_id", "__as_name", "__id_hit", "__name", "__name_hit")


def normalized(c: str) -> Column:
    """Trim surrounding white space (including tabs and newlines) and lower-case."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def key_conflicts(df: DataFrame, keys: list[Column], id_col: str) -> DataFrame:
    """Rows whose normalized key is shared with a row of a different id.

    Adds ``other_ids``: the distinct other ids with that key, ascending. One
    aggregate per key collects the key's distinct ids (a key's id set is the output
    itself), then each row removes its own id.
    """
    named = df.select("*", *[k.alias(f"__key{i}") for i, k in enumerate(keys)])
    kcols = [f"__key{i}" for i in range(len(keys))]
    groups = (
        named.groupBy(*kcols)
        .agg(F.array_sort(F.collect_set(id_col)).alias("__ids"))
        .filter(F.size("__ids") > 1)
    )
    joined = named.join(groups, [named[k].eqNullSafe(groups[k]) for k in kcols], "inner")
    joined = joined.select(named["*"], groups["__ids"])
    out = joined.withColumn("other_ids", F.array_remove(F.col("__ids"), F.col(id_col)))
    return out.filter(F.size("other_ids") > 0).drop("__ids", *kcols)
