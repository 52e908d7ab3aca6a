"""Alert and recommendation change feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow import schemas
from spcflow.session import run_folder
from spcflow.sources.tables import table_path
from spcflow.streaming.common import file_stream, run_to_end

ALERT_CHANGED = "alert:changed"
RECOMMENDATIONS_CHANGED = "recommendations:changed"
MESSAGE_COLUMNS = ["type", "id", "name", "severity", "active", "ts"]


def alert_messages_from_documents(docs: DataFrame) -> DataFrame:
    """Each inserted alert document becomes one ``alert:changed`` message stamped
    with the document's own creation time."""
    return docs.select(F.lit(ALERT_CHANGED).alias("type"), "id", "name", "severity", "active",
                       F.col("created_at").alias("ts"))


def alert_messages_from_changes(changes: DataFrame, alert_docs: DataFrame | None = None) -> DataFrame:
    """Inserts and updates become ``alert:changed`` messages; replaces and
    deletes are dropped. A change without its full document takes the fields
    from the static alert table (stream-static left join)."""
    c = changes.filter(F.col("operation").isin("insert", "update"))
    if alert_docs is not None:
        d = alert_docs.select(F.col("id").alias("__id"), F.col("name").alias("__n"),
                              F.col("severity").alias("__s"), F.col("active").alias("__a"))
        c = c.join(d, c["id"] == d["__id"], "left")
        name, sev, act = (F.coalesce("document.name", "__n"), F.coalesce("document.severity", "__s"),
                          F.when(F.col("document").isNotNull(), F.col("document.active")).otherwise(F.col("__a")))
    else:
        name, sev, act = F.col("document.name"), F.col("document.severity"), F.col("document.active")
    return c.select(F.lit(ALERT_CHANGED).alias("type"), "id", name.alias("name"), sev.alias("severity"),
                    act.alias("active"), "ts")


def recommendation_messages(events: DataFrame) -> DataFrame:
    """Every recommendation change, deletes included, becomes a payload-free
    ``recommendations:changed`` message: its type and the time of the change."""
    return events.filter(F.col("kind") == "recommendation").select(
        F.lit(RECOMMENDATIONS_CHANGED).alias("type"), F.col("created_at").alias("timestamp"))


def append_to_files(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append messages to a Parquet file sink; its commit log plus the checkpoint
    make the output exactly-once across restarts."""
    w = messages.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(sink)


def alert_change_feed(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Run the alert feed over ``source`` (alert documents as inserted) to ``sink``."""
    docs = file_stream(spark, source, schemas.ALERT_DOC, max_files_per_trigger=max_files_per_trigger)
    run_to_end(append_to_files(alert_messages_from_documents(docs), sink, checkpoint))


def alert_change_feed_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the alert table through the feed into a fresh folder and return the
    messages written."""
    work = work or run_folder(spark, "alert_change_feed")
    sink = os.path.join(work, "messages")
    alert_change_feed(spark, table_path(root, "alert_doc"), sink, os.path.join(work, "checkpoint"))
    return spark.read.parquet(sink).select(*MESSAGE_COLUMNS)


def recommendation_change_feed(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> None:
    events = file_stream(spark, source, schemas.LIVE_EVENT, max_files_per_trigger=max_files_per_trigger)
    run_to_end(append_to_files(recommendation_messages(events), sink, checkpoint))


def recommendation_change_feed_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """A message for every change to a recommendation on the live channel."""
    work = work or run_folder(spark, "recommendation_change_feed")
    sink = os.path.join(work, "messages")
    recommendation_change_feed(spark, table_path(root, "live_event"), sink, os.path.join(work, "checkpoint"))
    return spark.read.parquet(sink)


RECOMMENDATION_CHANGE_FEED_SQL = """
SELECT 'recommendations:changed' AS type, created_at AS "timestamp" FROM live_event WHERE kind = 'recommendation'"""
