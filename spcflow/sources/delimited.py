"""Typed scans of delimited-text exports with unparsable lines set aside.

The CSV reader runs in PERMISSIVE mode under the declared schema plus a corrupt
record column: a line whose field count or any value does not parse lands there
with its raw text, and no type is ever inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, required: list[str],
                   timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", sep: str = ",",
                   header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Returns ``(rows, rejects)``; rejects hold ``raw`` lines that did not parse
    or lack a required field.

    Every column is referenced by the rejection test: the CSV source parses only
    the columns a query needs, so otherwise whether a line is rejected would
    depend on the projection (a ``count`` would keep a line whose value does not
    parse).
    """
    full = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    df = (
        spark.read.schema(full)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampFormat", timestamp_format)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .csv(path)
    )
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    every = F.concat_ws("\u0001", *[F.col(f.name).cast("string") for f in schema.fields])
    bad = F.col(CORRUPT).isNotNull() | missing | (F.length(every) < 0)
    raw = F.coalesce(F.col(CORRUPT), F.concat_ws(sep, *[F.coalesce(F.col(f.name).cast("string"), F.lit(""))
                                                      for f in schema.fields]))
    rows = df.filter(~bad).select(*[f.name for f in schema.fields])
    rejects = df.filter(bad).select(raw.alias("raw"))
    return rows, rejects
