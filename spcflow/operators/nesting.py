"""Nest rows into ordered arrays and fold key/value rows into maps.

Arrays are built with ``collect_list`` of structs whose leading fields are the
sort keys, then sorted with ``array_sort``; ``collect_list`` alone has no order.
One group's array must fit in one task, so callers bound the group (for example
by a time range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(c: Column | str, descending: bool = False, nulls_last: bool = True) -> list[Column]:
    """Struct fields that make ``array_sort`` order by ``c`` with the chosen NULL
    placement: a NULL flag first, then the value (negated when descending)."""
    col = F.col(c) if isinstance(c, str) else c
    flag = col.isNull() if nulls_last else col.isNotNull()
    return [flag, (-col) if descending else col]


def nest_rows(df: DataFrame, by: list[str], order: list[Column], fields: dict[str, Column], name: str,
              stats: dict[str, Column] | None = None) -> DataFrame:
    """One ordered array of structs per group.

    ``order`` are ascending sort columns (use ``sort_key`` for NULL placement and
    descending numeric keys); ``fields`` are the struct fields kept in the output;
    ``stats`` are further aggregates of the same groups.
    """
    keys = [o.alias(f"__k{i}") for i, o in enumerate(order)]
    payload = F.struct(*[v.alias(k) for k, v in fields.items()]).alias("__v")
    collected = df.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(*keys, payload))).alias("__arr"),
                                       *[v.alias(k) for k, v in (stats or {}).items()])
    return collected.select(*by, *(stats or {}), F.transform("__arr", lambda e: e["__v"]).alias(name))


def numbered(arr: Column, value_field: str = "name") -> Column:
    """Turn an array of values into structs ``(id, <value_field>)`` numbered from 1."""
    return F.transform(arr, lambda x, i: F.struct((i + 1).cast("int").alias("id"), x.alias(value_field)))


def entries_to_map(df: DataFrame, by: list[str], key: str, value: str, order: list[Column],
                   name: str = "entries_map") -> DataFrame:
    """Fold key/value rows into one map per group; per key the row greatest in
    ``order`` wins. ``entries`` counts distinct keys and ``rows`` counts input rows.

    Duplicate keys are reduced with ``max_by`` before ``map_from_entries`` (which
    rejects duplicates).
    """
    ord_struct = F.struct(*order)
    per_key = df.groupBy(*by, key).agg(
        F.max_by(F.col(value), ord_struct).alias("__v"), F.count(F.lit(1)).alias("__n")
    )
    return per_key.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col("__v")))).alias(name),
        F.count(F.lit(1)).alias("entries"),
        F.sum("__n").alias("rows"),
    )
