"""Document exports (JSON lines) read into typed tables.

Absent fields arrive as NULL under the declared schema and take the document
model's defaults; repeated identical documents collapse to one row per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow import schemas
from spcflow.operators.validation import validate_rows

# Defaults of the notification document model for absent fields.
NOTIFICATION_DEFAULTS = {"type": "info", "read": False}
NOTIFICATION_TYPES = ["info", "warning", "critical", "system"]


def scan_documents(spark: SparkSession, path: str, schema: T.StructType, defaults: dict | None = None,
                   id_col: str = "id") -> DataFrame:
    """Typed scan of a JSON-lines export with schema defaults, one row per id.

    A line that does not parse keeps its text in ``raw``, which is NULL for all others.
    Only rows with an id are de-duplicated, so every such line stays.
    """
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField("raw", T.StringType())])) \
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "raw").json(path)
    for name, value in (defaults or {}).items():
        df = df.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    named = F.col(id_col).isNotNull()
    return df.filter(named).dropDuplicates([id_col]).unionByName(df.filter(~named))


def notification_checks() -> list[tuple[str, Column]]:
    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (F.length(F.col(c)) > 0)

    return [
        ("json", F.col("raw").isNull()),
        ("id", filled("id")),
        ("user_id", filled("user_id")),
        ("title", filled("title")),
        ("message", filled("message")),
        ("type", F.col("type").isin(*NOTIFICATION_TYPES)),
    ]


def scan_notifications(spark: SparkSession, path: str) -> DataFrame:
    """Notification export with defaults and a ``valid`` flag (and ``reasons``)."""
    docs = scan_documents(spark, path, schemas.NOTIFICATION, NOTIFICATION_DEFAULTS)
    return validate_rows(docs, notification_checks())
