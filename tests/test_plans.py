"""Physical plan properties of the main reports."""

import datetime as dt

import pytest

from spcflow import schemas
from spcflow.plans import machine_health, notifications
from spcflow.streaming.alerts import alert_messages_from_changes
from spcflow.testing import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_machine_health_pushes_range_and_scans_signals_once(spark, sf0001):
    df = machine_health.machine_health_job(spark, sf0001)
    plan = _plan(df)
    assert plan.count("machine_signal.parquet") == 1
    assert "GreaterThanOrEqual(ts," in plan


def test_recent_notifications_limits_per_task(spark, sf0001):
    plan = notifications.recent_notifications_job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(machine_health.machine_health_job(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(machine_health.machine_health_job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_change_records_drop_replace_and_delete(spark):
    t = dt.datetime(2024, 1, 1)
    docs = spark.createDataFrame([("a1", "temp", "critical", True, t)], schemas.ALERT_DOC)
    changes = spark.createDataFrame(
        [(1, t, "insert", "a2", ("flow", "warning", None)), (2, t, "update", "a1", None),
         (3, t, "replace", "a1", ("temp", "warning", True)), (4, t, "delete", "a1", None)],
        schemas.ALERT_CHANGE,
    )
    got = sorted(tuple(r) for r in alert_messages_from_changes(changes, docs).collect())
    assert got == [("alert:changed", "a1", "temp", "critical", True, t),
                   ("alert:changed", "a2", "flow", "warning", None, t)]


def test_machine_health_limit_joins_are_broadcast(spark, sf0001):
    plan = _plan(machine_health.machine_health_job(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
