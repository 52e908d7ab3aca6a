"""Notifications: recent per user, unread counts, mark-read receipts, backfill of
templates and routing of outbound events to subscribers.

Rows sharing a notification id are identical copies; each report reduces them to
one row by id first (a shuffle on the id spreads evenly even when one user holds
a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow.functions import as_of_literal
from spcflow.operators.sizing import broadcast_if_small
from spcflow.sources import read_table

NOTIFICATION_COLUMNS = ["id", "user_id", "title", "message", "type", "read", "created_at"]


def distinct_notifications(notifications: DataFrame) -> DataFrame:
    return notifications.dropDuplicates(["id"])


def recent_notifications(notifications: DataFrame, k: int = 20) -> DataFrame:
    """Each user's k newest notifications (created_at, then id, descending).

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit`` before the
    shuffle, so a user with many rows sends at most k rows per task."""
    n = distinct_notifications(notifications)
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    ranked = n.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast(T.IntegerType()).alias("rank"), "id", "title", "message",
                         F.coalesce("type", F.lit("info")).alias("type"), "read", "created_at")


def recent_notifications_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return recent_notifications(read_table(spark, root, "notification"), k)


RECENT_NOTIFICATIONS_SQL = """
WITH n AS (SELECT DISTINCT * FROM notification),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank FROM n)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, title, message, coalesce(type, 'info') AS type, read, created_at
FROM r WHERE rank <= 20"""


def unread_counts(notifications: DataFrame, subscribers: DataFrame | None = None) -> DataFrame:
    """Distinct unread notification ids per user (read false or NULL); 0 when
    none. With ``subscribers``, every subscriber gets a row, 0 when they have no
    notification."""
    n = distinct_notifications(notifications)
    counts = n.groupBy("user_id").agg(F.count_if(~F.coalesce(F.col("read"), F.lit(False))).alias("unread"))
    if subscribers is None:
        return counts
    users = subscribers.select("user_id").distinct()
    return users.join(counts, "user_id", "left").select("user_id", F.coalesce("unread", F.lit(0)).alias("unread"))


def unread_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return unread_counts(read_table(spark, root, "notification"))


UNREAD_COUNTS_SQL = """
SELECT user_id, count(DISTINCT id) FILTER (WHERE NOT coalesce(read, false)) AS unread
FROM notification GROUP BY user_id"""


def mark_notifications_read(notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every notification once, read when a receipt covers it: a receipt with an id
    covers that notification only if its user matches; a receipt without an id
    covers all of the user's notifications. Receipts commute."""
    n = distinct_notifications(notifications)
    one = receipts.filter(F.col("id").isNotNull()).select(F.col("user_id").alias("__u"), F.col("id").alias("__i")) \
        .distinct().withColumn("__one", F.lit(True))
    every = receipts.filter(F.col("id").isNull()).select(F.col("user_id").alias("__ua")).distinct() \
        .withColumn("__all", F.lit(True))
    j = n.join(one, (n["id"] == one["__i"]) & (n["user_id"] == one["__u"]), "left")
    j = j.join(every, j["user_id"] == every["__ua"], "left")
    covered = F.coalesce(F.col("__one"), F.lit(False)) | F.coalesce(F.col("__all"), F.lit(False))
    return j.select(*[F.when(covered, F.lit(True)).otherwise(F.coalesce(F.col("read"), F.lit(False))).alias("read")
                      if c == "read" else F.col(c) for c in NOTIFICATION_COLUMNS])


def backfill_notifications(notifications: DataFrame, subscribers: DataFrame, templates: DataFrame, as_of,
                           spacing_minutes: int = 60) -> DataFrame:
    """Every template, unread and back-dated before ``as_of`` (template i by i
    spacings), for each subscriber with no notification yet. The template table
    is small and broadcast; each missing user meets it through an equi-join on a
    constant key. Ids are ``<user_id>-<template key>``."""
    have = notifications.select("user_id").distinct()
    missing = subscribers.select("user_id").distinct().join(have, "user_id", "left_anti")
    t = templates.withColumn("__k", F.lit(0))
    m = missing.withColumn("__k", F.lit(0))
    j = m.join(F.broadcast(t), "__k", "inner").drop("__k")
    back = F.make_dt_interval(F.lit(0), F.lit(0), F.col("position").cast("int") * F.lit(spacing_minutes))
    return j.select(
        F.concat_ws("-", F.col("user_id"), F.col("template_key")).alias("id"), "user_id", "title", "message",
        F.coalesce("type", F.lit("info")).alias("type"), F.lit(False).alias("read"),
        (as_of_literal(as_of) - back).alias("created_at"),
    )


# Messages to everyone meet the subscribers in so many parts.
EVERYONE_PARTS = 64


def route_events(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One delivery per message and recipient: event_id, user_id, type, payload, created_at.

    Audience 'user' reaches the message's user if subscribed, 'org' every user with a
    subscription of that organisation, 'all' every subscribed user. However many
    subscriptions a user has, the message arrives once. ``messages`` may be a stream.
    """
    s = subscriptions.filter(F.col("user_id").isNotNull())
    part = F.pmod(F.xxhash64("user_id"), F.lit(EVERYONE_PARTS)).cast("string")
    reached = s.select(F.explode(F.array(
        F.struct(F.lit("user").alias("audience"), F.col("user_id").alias("target")),
        F.struct(F.lit("org").alias("audience"), F.col("org_id").alias("target")),
        F.struct(F.lit("all").alias("audience"), part.alias("target")))).alias("x"), "user_id") \
        .select("x.*", "user_id").filter(F.col("target").isNotNull()).distinct()
    targets = F.when(F.col("audience") == "user", F.array("user_id")).when(F.col("audience") == "org", F.array("org_id")) \
        .when(F.col("audience") == "all", F.array(*[F.lit(str(i)) for i in range(EVERYONE_PARTS)]))
    sent = messages.select("event_id", "audience", F.explode(targets).alias("target"), "type", "payload", "created_at")
    return sent.join(reached, ["audience", "target"]).select("event_id", "user_id", "type", "payload", "created_at")
