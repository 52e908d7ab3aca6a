"""Running unread counts per user and routing of outbound events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow import schemas
from spcflow.plans.notifications import route_events
from spcflow.session import run_folder
from spcflow.sources.tables import read_table, table_path
from spcflow.streaming.alerts import append_to_files
from spcflow.streaming.common import file_stream, run_to_end

NOTIFICATIONS_COUNT = "notifications:count"


def unread_counts_stream(notifications: DataFrame) -> DataFrame:
    """Streaming unread count per user. Repeated ids are dropped by a stateful
    de-duplication (across micro-batches, whatever the arrival order), then a
    stateful aggregate keeps one counter per user; counts only grow with new ids,
    so order and lateness do not matter."""
    unread = ~F.coalesce(F.col("read"), F.lit(False))
    return notifications.dropDuplicates(["id"]).groupBy("user_id").agg(
        F.count_if(unread).alias("unread")
    ).select("user_id", F.lit(NOTIFICATIONS_COUNT).alias("type"), "unread")


def unread_counts_from_changes(changes: DataFrame) -> DataFrame:
    """Running unread count per user from change records (``read_before`` and
    ``read_after``; NULL means the notification did not exist on that side).
    Each change adds unread-after minus unread-before; the deltas commute, so
    order and lateness do not matter and no watermark is needed. The source
    must hold each change once."""
    before = F.when(F.col("read_before").isNull(), 0).when(F.col("read_before"), 0).otherwise(1)
    after = F.when(F.col("read_after").isNull(), 0).when(F.col("read_after"), 0).otherwise(1)
    return changes.groupBy("user_id").agg(F.sum(after - before).alias("unread")).select(
        "user_id", F.lit(NOTIFICATIONS_COUNT).alias("type"), "unread")


def batch_folder_writer(sink: str):
    """``foreachBatch`` sink writing each micro-batch's updated rows to its own
    folder, overwritten on replay, so a retried batch is written exactly once."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(sink, f"batch_id={batch_id}"))

    return write


def latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current value per key from an update log written by ``batch_folder_writer``."""
    log = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn", "batch_id")


def unread_count_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    stream = file_stream(spark, source, schemas.NOTIFICATION, max_files_per_trigger=max_files_per_trigger)
    q = (
        unread_counts_stream(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_writer(sink))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def unread_count_stream_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "unread_count_stream")
    sink = os.path.join(work, "counts")
    unread_count_stream(spark, table_path(root, "notification"), sink, os.path.join(work, "checkpoint"))
    return latest_per_key(spark, sink, ["user_id"]).select("user_id", "type", "unread")


def event_routing_stream(spark: SparkSession, source: str, subscriptions: DataFrame, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Route the messages of the live channel against the table of its subscriptions."""
    events = file_stream(spark, source, schemas.LIVE_EVENT, max_files_per_trigger=max_files_per_trigger)
    messages = events.filter(F.col("kind") == "message")
    run_to_end(append_to_files(route_events(messages, subscriptions), sink, checkpoint))


def event_routing_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every delivery of the live channel's messages."""
    work = work or run_folder(spark, "event_routing")
    sink = os.path.join(work, "deliveries")
    subscriptions = read_table(spark, root, "live_event").filter(F.col("kind") == "subscription")
    event_routing_stream(spark, table_path(root, "live_event"), subscriptions, sink, os.path.join(work, "checkpoint"))
    return spark.read.parquet(sink)


EVENT_ROUTING_SQL = """
WITH s AS (SELECT user_id, org_id FROM live_event WHERE kind = 'subscription' AND user_id IS NOT NULL)
SELECT DISTINCT m.event_id, s.user_id, m.type, m.payload, m.created_at
FROM live_event m JOIN s ON CASE m.audience WHEN 'user' THEN s.user_id = m.user_id WHEN 'org' THEN s.org_id = m.org_id
                                            WHEN 'all' THEN true ELSE false END
WHERE m.kind = 'message'"""
