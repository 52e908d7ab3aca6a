"""Partial updates, toggles and deletes as new snapshots.

Plain Parquet tables have no UPDATE or MERGE, so each operator returns the whole
new table; callers write it to a new path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def patch_rows(target: DataFrame, patches: DataFrame, key: str, seq: str, fields: list[str]) -> DataFrame:
    """Set only the supplied fields: per key and field the non-NULL value with the
    highest ``seq`` wins (NULL means "not supplied"); other fields keep their
    stored value. A field may be a nested path (``settings.theme``): the patch
    table holds the same nesting and only that struct field is replaced. A
    whole-value field (for example a JSON config) is replaced, not merged. Patches
    for unknown keys change nothing."""
    alias = {f: "__p_" + f.replace(".", "__") for f in fields}
    last = patches.groupBy(key).agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(seq))).alias(alias[f]) for f in fields]
    )
    joined = target.join(last, key, "left")
    cols = []
    for c in target.columns:
        if c in fields:
            cols.append(F.coalesce(F.col(alias[c]), F.col(c)).alias(c))
            continue
        expr = F.col(c)
        for f in fields:
            top, _, rest = f.partition(".")
            if top == c and rest:
                expr = expr.withField(rest, F.coalesce(F.col(alias[f]), F.col(f)))
        cols.append(expr.alias(c))
    return joined.select(*cols)


def toggle_flags(target: DataFrame, toggles: DataFrame, key: str, flag: str) -> DataFrame:
    """Negate ``flag`` for keys toggled an odd number of times (NULL stays NULL)."""
    counts = toggles.groupBy(key).agg(F.count(F.lit(1)).alias("__t"))
    joined = target.join(counts, key, "left")
    odd = F.coalesce(F.col("__t"), F.lit(0)) % 2 == 1
    cols = [F.when(odd, ~F.col(c)).otherwise(F.col(c)).alias(c) if c == flag else F.col(c) for c in target.columns]
    return joined.select(*cols)


def delete_keys(target: DataFrame, ids: DataFrame, key: str, id_col: str | None = None) -> DataFrame:
    """Rows of ``target`` whose ``key`` is not listed in ``ids``."""
    id_col = id_col or key
    listed = ids.select(F.col(id_col).alias("__del")).filter(F.col("__del").isNotNull()).distinct()
    return target.join(listed, target[key] == listed["__del"], "left_anti")
