"""Date-partitioned signal tables and reads under a widened schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "ts_date"


def write_partitioned_signals(signals: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write signals partitioned by the UTC date of ``ts``.

    Rows are range-partitioned on (date, signal_id) before the write: a date's
    rows land in consecutive tasks sized by a sample of the data, so a busy date
    is spread over many tasks instead of one, and each task writes one file for
    each of the few dates it holds. Re-running the load on a new path gives the
    same rows (file boundaries may differ).
    """
    out = signals.withColumn(PARTITION_COLUMN, F.to_date("ts"))
    out = out.repartitionByRange(F.col(PARTITION_COLUMN), F.col("signal_id")).sortWithinPartitions(
        PARTITION_COLUMN, "signal_id")
    out.write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     added: list[T.StructField] | None = None) -> DataFrame:
    """Read a date-partitioned table under ``schema`` plus added nullable columns;
    files written before a column existed read it as NULL. The partition column
    is declared too, so partition pruning applies to filters on it."""
    fields = list(schema.fields) + list(added or []) + [T.StructField(PARTITION_COLUMN, T.DateType(), True)]
    return spark.read.schema(T.StructType(fields)).parquet(path)
