"""Shared helpers for file-sourced streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of a table: ``path`` may be a folder of part files
    (each new file is new input) or a single file, read through its folder with a
    name filter."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path) or ".")
    return reader.load(path)


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has consumed all input, and surface
    its failure if it had one."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
