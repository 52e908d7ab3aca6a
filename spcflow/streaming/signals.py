"""Signal streams: quarantining, de-duplicating ingest into the date-partitioned
signal table, and the latest two readings per series kept up to date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow import schemas
from spcflow.session import run_folder
from spcflow.sources.partitioned import PARTITION_COLUMN
from spcflow.sources.tables import matching_paths, path_exists, remove_folder, table_path
from spcflow.streaming.common import file_stream, run_to_end

REQUIRED = ["signal_id", "machine_id", "ts", "name"]
COPY_KEY = ["machine_id", "ts", "name", "value_num"]
SIGNAL_COLUMNS = [f.name for f in schemas.MACHINE_SIGNAL.fields]


class SignalIngest:
    """``foreachBatch`` handler of the ingest stream.

    The table is partitioned by ``(batch_id, ts_date)``: each micro-batch owns its
    folder and overwrites it on replay, so a batch retried after a failure is
    written once. A good row is dropped when a row with the same copy key and a
    lower signal_id is already stored (looked up only in the dates of the batch,
    by partition pruning) or is in the same batch.
    """

    def __init__(self, table: str, quarantine: str):
        self.table = table
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bad = F.greatest(*[F.col(c).isNull() for c in REQUIRED])
        batch.filter(bad).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(self.quarantine, f"batch_id={batch_id}"))
        good = batch.filter(~bad)
        first = good.groupBy(*COPY_KEY).agg(F.min(F.struct("signal_id", "unit")).alias("__k")).select(
            F.col("__k.signal_id").alias("signal_id"), "machine_id", "ts", "name", "value_num",
            F.col("__k.unit").alias("unit"))
        fresh = first
        if path_exists(spark, self.table):
            stored = spark.read.parquet(self.table).filter(F.col("batch_id") < batch_id)
            # The dates a micro-batch touches (a few values), for partition pruning.
            days = [r[0] for r in first.select(F.to_date("ts")).distinct().collect()]
            stored = stored.filter(F.col(PARTITION_COLUMN).isin(days)).select(*COPY_KEY, "signal_id")
            s = stored.select(*[F.col(c).alias(f"__s_{c}") for c in [*COPY_KEY, "signal_id"]])
            cond = [first[c].eqNullSafe(s[f"__s_{c}"]) for c in COPY_KEY] + [s["__s_signal_id"] < first["signal_id"]]
            fresh = first.join(s, cond, "left_anti")
        out = fresh.withColumn(PARTITION_COLUMN, F.to_date("ts"))
        out.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(
            os.path.join(self.table, f"batch_id={batch_id}"))


def signal_stream_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    stream = file_stream(spark, source, schemas.MACHINE_SIGNAL, max_files_per_trigger=max_files_per_trigger)
    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        SignalIngest(table, quarantine)).trigger(availableNow=True).start()
    run_to_end(q)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    fields = list(schemas.MACHINE_SIGNAL.fields) + [T.StructField("batch_id", T.LongType()),
                                                    T.StructField(PARTITION_COLUMN, T.DateType())]
    return spark.read.schema(T.StructType(fields)).parquet(table).select(*SIGNAL_COLUMNS, PARTITION_COLUMN)


def signal_stream_ingest_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "signal_stream_ingest")
    table = os.path.join(work, "machine_signal")
    signal_stream_ingest(spark, table_path(root, "machine_signal"), table, os.path.join(work, "quarantine"),
                         os.path.join(work, "checkpoint"))
    return read_ingested(spark, table)


# --- latest two readings per series ----------------------------------------------------

RECENT = "array<struct<ts:timestamp,signal_id:bigint,value_num:decimal(18,6)>>"
STATE_SCHEMA = f"machine_id long, name string, recent {RECENT}, readings long"
# Versions of the state that stay for readers that opened one of them.
KEPT_VERSIONS = 5


def latest_two(signals: DataFrame) -> DataFrame:
    """Per series its two latest readings (by ts, then signal_id), latest first, and its number
    of readings. Each task forwards two readings and a count per series at most."""
    series = signals.where(F.greatest(*[F.col(c).isNull() for c in REQUIRED]) == F.lit(False))
    order = Window.partitionBy("machine_id", "name").orderBy(F.col("ts").desc(), F.col("signal_id").desc())
    top = series.withColumn("__n", F.row_number().over(order)).where("__n <= 2")
    counts = series.groupBy("machine_id", "name").agg(F.count(F.lit(1)).alias("readings"))
    recent = top.groupBy("machine_id", "name").agg(
        F.sort_array(F.collect_list(F.struct("ts", "signal_id", "value_num")), False).alias("recent"))
    return recent.join(counts, ["machine_id", "name"]).select("machine_id", "name", "recent", "readings")


def merge_latest(states: DataFrame) -> DataFrame:
    """Merge several states of the same series. Merging in any order or grouping gives the same."""
    both = F.sort_array(F.flatten(F.collect_list("recent")), False)
    return states.groupBy("machine_id", "name").agg(F.slice(both, 1, 2).alias("recent"), F.sum("readings").alias("readings"))


class LatestReadings:
    """``foreachBatch`` handler that keeps the state of all series as a table.

    Micro-batch n merges its own readings, reduced to two per series, into version n - 1 and
    writes version n; a batch that is run again writes the same version again. The table has
    a row per series, few next to the readings.
    """

    def __init__(self, folder: str):
        self.folder, self.written = folder, []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = latest_two(batch)
        if batch_id:
            state = merge_latest(state.unionByName(read_version(batch.sparkSession, self.folder, batch_id - 1)))
        state.write.mode("overwrite").parquet(version_path(self.folder, batch_id))
        self.written.append(batch_id)
        if len(self.written) > KEPT_VERSIONS:
            remove_folder(batch.sparkSession, version_path(self.folder, self.written.pop(0)))


def version_path(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"version-{batch_id:012d}")


def read_version(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(version_path(folder, batch_id))


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest and previous reading of every series, as of the last finished micro-batch."""
    finished = matching_paths(spark, os.path.join(folder, "version-*", "_SUCCESS"))
    recent, previous = F.col("recent")[0], F.get("recent", F.lit(1))
    return spark.read.schema(STATE_SCHEMA).parquet(os.path.dirname(max(finished))).select(
        "machine_id", "name", recent["signal_id"].alias("latest_signal_id"), recent["ts"].alias("latest_ts"),
        recent["value_num"].alias("latest_value"), previous["value_num"].alias("previous_value"), "readings")


def signal_stream_latest(spark: SparkSession, source: str, folder: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    stream = file_stream(spark, source, schemas.MACHINE_SIGNAL, max_files_per_trigger=max_files_per_trigger)
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(LatestReadings(folder))
               .trigger(availableNow=True).start())


def signal_stream_latest_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "signal_stream_latest")
    signal_stream_latest(spark, table_path(root, "machine_signal"), os.path.join(work, "latest"),
                         os.path.join(work, "checkpoint"))
    return read_latest(spark, os.path.join(work, "latest"))


SIGNAL_STREAM_LATEST_SQL = """
SELECT machine_id, name, arg_max(signal_id, (ts, signal_id)) AS latest_signal_id, max(ts) AS latest_ts,
       list(value_num ORDER BY ts DESC, signal_id DESC)[1] AS latest_value,
       list(value_num ORDER BY ts DESC, signal_id DESC)[2] AS previous_value, count(*) AS readings
FROM machine_signal WHERE machine_id IS NOT NULL AND name IS NOT NULL AND ts IS NOT NULL AND signal_id IS NOT NULL
GROUP BY machine_id, name"""
