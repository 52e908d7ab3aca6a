"""Maintenance reports: event listing, schedule drift and calibration status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow.functions import as_of_literal
from spcflow.operators.ranges import DAYS_BACK, within_range
from spcflow.operators.sizing import broadcast_if_small
from spcflow.plans.machine_health import JOB_AS_OF
from spcflow.sources import read_table

def maintenance_order():
    return [F.col("started_at").desc(), F.col("pm_id").desc()]


def maintenance_listing(maintenance: DataFrame, machines: DataFrame, as_of=None, machine_id: int | None = None,
                        event_type: str | None = None, days: int | None = None) -> DataFrame:
    """Events of known machines with the machine name, filtered; unsorted (sort
    with ``maintenance_order()`` or page it)."""
    r = maintenance
    if machine_id is not None:
        r = r.filter(F.col("machine_id") == F.lit(machine_id))
    if event_type is not None:
        r = r.filter(F.col("event_type") == F.lit(event_type))
    if as_of is not None:
        r = within_range(r, "started_at", as_of, days, DAYS_BACK)
    names = broadcast_if_small(machines.select("machine_id", F.col("name").alias("machine_name")))
    return r.join(names, "machine_id", "inner").select(
        "pm_id", "machine_id", "machine_name", "event_type", "started_at", "ended_at", "delta_scheduled_days",
        "performed_by", "notes",
    )


def maintenance_listing_job(spark: SparkSession, root: str, as_of=JOB_AS_OF, machine_id=None, event_type=None,
                            days=None) -> DataFrame:
    return maintenance_listing(read_table(spark, root, "maintenance_event"), read_table(spark, root, "machine"),
                               as_of, machine_id, event_type, days).orderBy(*maintenance_order())


MAINTENANCE_LISTING_SQL = """
SELECT e.pm_id, e.machine_id, m.name AS machine_name, e.event_type, e.started_at, e.ended_at,
       e.delta_scheduled_days, e.performed_by, e.notes
FROM maintenance_event e JOIN machine m USING (machine_id)"""


def pm_schedule_drift(maintenance: DataFrame) -> DataFrame:
    """Per machine and event type: early, on-time and late counts, mean drift and
    worst lateness."""
    d = F.col("delta_scheduled_days")
    return maintenance.groupBy("machine_id", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(d < 0).alias("early"),
        F.count_if(d == 0).alias("on_time"),
        F.count_if(d > 0).alias("late"),
        F.avg(d).cast(T.DoubleType()).alias("mean_drift"),
        F.max(d).alias("worst_late"),
    )


def pm_schedule_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return pm_schedule_drift(read_table(spark, root, "maintenance_event"))


PM_SCHEDULE_DRIFT_SQL = """
SELECT machine_id, event_type, count(*) AS events,
       count(*) FILTER (WHERE delta_scheduled_days < 0) AS early,
       count(*) FILTER (WHERE delta_scheduled_days = 0) AS on_time,
       count(*) FILTER (WHERE delta_scheduled_days > 0) AS late,
       avg(delta_scheduled_days) AS mean_drift, max(delta_scheduled_days) AS worst_late
FROM maintenance_event GROUP BY 1, 2"""


CALIBRATION_INTERVAL_DAYS = 30


def calibration_overdue(machines: DataFrame, maintenance: DataFrame, as_of,
                        interval_days: float = CALIBRATION_INTERVAL_DAYS) -> DataFrame:
    """Per machine: latest maintenance start at or before ``as_of``, days since it,
    and whether the calibration interval has passed (or there is none)."""
    t = as_of_literal(as_of)
    last = maintenance.filter(F.col("started_at") <= t).groupBy("machine_id").agg(
        F.max("started_at").alias("last_pm_at")
    )
    days = (F.unix_micros(t) - F.unix_micros("last_pm_at")).cast(T.DoubleType()) / F.lit(86_400_000_000.0)
    out = machines.select("machine_id").join(last, "machine_id", "left").withColumn("days_since", days)
    return out.withColumn(
        "overdue", F.col("last_pm_at").isNull() | (F.col("days_since") > F.lit(float(interval_days)))
    )


def calibration_overdue_job(spark: SparkSession, root: str, as_of=JOB_AS_OF) -> DataFrame:
    return calibration_overdue(read_table(spark, root, "machine"), read_table(spark, root, "maintenance_event"), as_of)


CALIBRATION_OVERDUE_SQL = f"""
WITH l AS (
  SELECT machine_id, max(started_at) AS last_pm_at FROM maintenance_event
  WHERE started_at <= TIMESTAMPTZ '{JOB_AS_OF}+00' GROUP BY 1
)
SELECT m.machine_id, l.last_pm_at,
       (epoch_us(TIMESTAMPTZ '{JOB_AS_OF}+00') - epoch_us(l.last_pm_at)) / 86400000000.0 AS days_since,
       l.last_pm_at IS NULL OR (epoch_us(TIMESTAMPTZ '{JOB_AS_OF}+00') - epoch_us(l.last_pm_at)) / 86400000000.0 > 30
         AS overdue
FROM machine m LEFT JOIN l USING (machine_id)"""
