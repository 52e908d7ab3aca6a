"""Typed scans of relational entities and snapshot writes.

A table lives at ``<root>/<entity>.parquet`` (a file or a folder of part files).
Scans always apply the declared schema, so Parquet column pruning and filter
pushdown reach the files and no type is ever inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spcflow import schemas
from spcflow.session import ensure_utc


def table_path(root: str, entity: str) -> str:
    return os.path.join(root, f"{entity}.parquet")


def _in_store(spark: SparkSession, path: str):
    """File system and path, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    store, target = _in_store(spark, path)
    return store.exists(target)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    store, target = _in_store(spark, pattern)
    return [str(found.getPath()) for found in store.globStatus(target) or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    store, target = _in_store(spark, path)
    store.delete(target, True)


def scan_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Scan one entity stored at ``path`` in ``fmt`` under a declared schema.

    ``fmt`` may be parquet, csv, json or orc; ``options`` pass to the reader
    (for example ``header`` for CSV). For JDBC sources use ``scan_jdbc``.
    """
    reader = spark.read.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType, **options) -> DataFrame:
    """Scan a relational table over JDBC, cast to the declared schema.

    Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    for a parallel read of a large table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Typed scan of ``<root>/<entity>.parquet`` with the entity's declared schema.

    Reports bucket by UTC dates, so the session time zone is pinned to UTC."""
    ensure_utc(spark)
    return scan_table(spark, table_path(root, entity), schemas.TABLES[entity])


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new snapshot of a table to a fresh path (never over an input).

    ``mode("errorifexists")`` guards against overwriting a previous snapshot; a
    task retried after an executor loss rewrites only its own files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
