"""Helpers for code that runs inside Python workers: state kept between tasks, and
files and tables in the shared folder."""

from __future__ import annotations

import os
import sys
import types
import uuid
from collections.abc import Callable, Iterator

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from spcflow.session import run_folder


def worker_state(name: str, make: Callable[[], object]) -> object:
    """A value built once per Python worker process and reused by its later tasks."""
    holder = sys.modules.setdefault("spcflow_worker_state", types.ModuleType("spcflow_worker_state"))
    if name not in holder.__dict__:
        holder.__dict__[name] = make()
    return holder.__dict__[name]


def bound_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Hand texts to Python in batches of bounded size, however long single texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def spare_names(table: DataFrame, *names: str) -> list[str]:
    """Names like the given ones that no column of a table has."""
    taken = {c.lower() for c in table.columns}
    return [next(n for n in (name + "_" * i for i in range(len(taken) + 1)) if n.lower() not in taken) for name in names]


class Shared:
    """An object of bounded size that is broadcast, for use inside tasks through ``get``.
    It travels by value, so workers need not import its class."""

    def __init__(self, spark: SparkSession, value: object):
        bound_batches(spark)
        self.data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self.loaded: list = []

    def get(self):
        if not self.loaded:
            self.loaded.append(cloudpickle.loads(self.data.value))
        return self.loaded[0]


class Steps:
    """Tables between the steps of one job. They are written to the shared folder, so a lost
    executor costs no earlier step, and removed once a later table holds what is needed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.written: list[tuple[DataFrame, str]] = []

    def write(self, table: DataFrame, purpose: str, done: list[DataFrame] = ()) -> DataFrame:
        """Write a table and continue from the copy; tables in ``done`` aren't needed after it."""
        path = run_folder(self.spark, purpose)
        table.write.mode("errorifexists").parquet(path)
        copy = self.spark.read.schema(table.schema).parquet(path)
        self.written.append((copy, path))
        self.remove(*done)
        return copy

    def remove(self, *tables: DataFrame) -> None:
        """Remove tables that this object wrote."""
        for copy, path in [w for w in self.written if any(w[0] is t for t in tables)]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.written = [w for w in self.written if not any(w[0] is t for t in tables)]


def shared_file(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or absolute path; local files are memory-mapped."""
    system, path = fs.FileSystem.from_uri(uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


class AttemptFile:
    """An output file that appears under its final name only once it is complete, so a
    retried or speculative task leaves one whole file."""

    def __init__(self, uri: str):
        self.system, self.path = shared_file(uri)
        self.system.create_dir(os.path.dirname(self.path), recursive=True)
        self.attempt = f"{self.path}.{uuid.uuid4().hex}"
        self.stream = self.system.open_output_stream(self.attempt)

    def write(self, data) -> None:
        self.stream.write(data)

    def commit(self) -> None:
        self.stream.close()
        self.system.move(self.attempt, self.path)


def by_size(frame, column: str, limit: int) -> Iterator:
    """Slices of a pandas frame whose texts in ``column`` hold about ``limit`` characters;
    one longer text is a slice of its own."""
    sizes = frame[column].map(lambda x: len(x) if x is not None else 0).to_numpy()
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > limit:
            yield frame.iloc[start:i]
            start, held = i, 0
        held += n
    if start < len(frame):
        yield frame.iloc[start:]
