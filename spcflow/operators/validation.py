"""Split rows into valid rows and rejects, with every failed check named.

A check is ``(reason, condition)`` where the condition is true for a valid row;
a NULL condition counts as failed. All checks are evaluated in one projection, so
validation is a single narrow pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def validate_rows(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons`` (failed checks in the given order) and ``valid``."""
    failed = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in checks]
    reasons = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def length_between(c: str, lo: int, hi: int) -> Column:
    n = F.char_length(F.col(c))
    return (n >= lo) & (n <= hi)


def is_json_object(c: str) -> Column:
    """True when the whole text is one JSON object; arrays, scalars, malformed text and text
    after the object are not."""
    # As the only element of an array, an object with anything after it does not parse.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(c), F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(F.col(c)).isNotNull() & alone, F.lit(False))
