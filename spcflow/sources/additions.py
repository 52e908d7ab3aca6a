"""Tables that grow by loads, where one load may add rows to several tables.

A store is a folder that holds what loads added to the tables of a root folder:

- ``<store>/<table>/load_id=<load>/`` has the rows that one load adds to a table;
- ``<store>/finished_load/`` has one row per load, written after all of its tables.

Readers take the root table and the additions of finished loads. So all tables of a load
appear at the same moment, when its row does, and what a stopped load left behind is never
seen; running the load again writes a new folder. One load at a time may write to a store.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow import schemas
from spcflow.sources.tables import path_exists, read_table, write_snapshot

FINISHED = "finished_load"
FINISHED_SCHEMA = "load_id string, finished_at timestamp"


class Load:
    """What one load adds to the tables of a store. Nothing shows before ``finish``."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store, self.load_id = spark, store, f"load-{uuid.uuid4().hex[:12]}"

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows of one table and return them as written. Columns that the table doesn't
        have are kept in the files, but its readers don't see them."""
        path = os.path.join(self.store, name, f"load_id={self.load_id}")
        write_snapshot(rows, path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self) -> None:
        done = self.spark.range(1).select(F.lit(self.load_id).alias("load_id"), F.current_timestamp().alias("finished_at"))
        # A single file: it appears as a whole or not at all.
        done.coalesce(1).write.mode("append").parquet(os.path.join(self.store, FINISHED))


def add_rows(spark: SparkSession, store: str, name: str, rows: DataFrame) -> DataFrame:
    """A load of a single table; returns its rows as written."""
    load = Load(spark, store)
    written = load.add(name, rows)
    load.finish()
    return written


def read_grown(spark: SparkSession, root: str, store: str, name: str) -> DataFrame:
    """A table with the additions of all finished loads."""
    table, folder = read_table(spark, root, name), os.path.join(store, name)
    if not (path_exists(spark, os.path.join(store, FINISHED)) and path_exists(spark, folder)):
        return table
    schema = T.StructType([*schemas.TABLES[name].fields, T.StructField("load_id", T.StringType())])
    finished = spark.read.schema(FINISHED_SCHEMA).parquet(os.path.join(store, FINISHED)).select("load_id")
    # One row per load; the semi-join prunes the folders of loads that didn't finish.
    added = spark.read.schema(schema).parquet(folder).join(F.broadcast(finished), "load_id", "left_semi")
    return table.unionByName(added.drop("load_id"))
