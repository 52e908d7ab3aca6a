"""Reports for containment and process review: what a lot was exposed to, what
maintenance changed, and how well a process fits its limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow.operators.limits import attach_matched, current_specs
from spcflow.operators.sizing import broadcast_if_small
from spcflow.plans.signals import with_breaches
from spcflow.session import materialize
from spcflow.sources import read_table

MICROS_PER_HOUR = 3_600_000_000
# Stands for the end of a lot that is still running; later than any reading.
OPEN_END = "9999-12-31 00:00:00"


# --- lots ---------------------------------------------------------------------------

def _breaches_from(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """For each (site_id, ts) in ``marks``: how many readings of the site came at or after
    ``ts``, how many of them were critical or warning, and when the first critical one came.

    Running sums are taken from the latest row to the earliest inside a (site, hour), so
    that a site with a large share of all readings is spread over tasks; a small table of
    hourly totals supplies the hours after it.
    """
    counts = ["readings", "critical", "warning"]
    hour = F.date_trunc("hour", "ts").alias("hour")
    points = readings.select(
        "site_id", "ts", hour, F.lit(1).alias("kind"), F.lit(1).alias("readings"), F.col("critical").cast("int").alias("critical"),
        F.col("warning").cast("int").alias("warning"), F.when(F.col("critical"), F.col("ts")).alias("critical_at"))
    rows = points.unionByName(marks.select("site_id", "ts", hour, F.lit(0).alias("kind"), *[F.lit(0).alias(c) for c in counts]),
                              allowMissingColumns=True)

    # Going back in time, a mark comes after readings of the same instant: they count for it.
    in_hour = Window.partitionBy("site_id", "hour").orderBy(F.desc("ts"), F.desc("kind")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.select("site_id", "ts", "hour", "kind", *[F.sum(c).over(in_hour).alias(c) for c in counts],
                         F.min("critical_at").over(in_hour).alias("critical_at")).where("kind = 0").drop("kind")

    hours = rows.groupBy("site_id", "hour").agg(*[F.sum(c).alias(c) for c in counts],
                                                F.min("critical_at").alias("critical_at"))
    later = Window.partitionBy("site_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    outside = hours.select("site_id", "hour", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in counts],
                           F.min("critical_at").over(later).alias("critical_at_later"))
    return inside.join(outside, ["site_id", "hour"]).select(
        "site_id", "ts", *[(F.col(c) + F.col(f"{c}_later")).alias(c) for c in counts],
        F.coalesce("critical_at", "critical_at_later").alias("next_critical_at"))


def lot_exposure(lots: DataFrame, machines: DataFrame, signals: DataFrame, spec_limit: DataFrame,
                 baseline: DataFrame) -> DataFrame:
    """Per lot: readings taken on its site's machines while it ran, how many of them were
    critical or warning, and the first critical one.

    A lot runs from ``started_at`` up to but not including ``ended_at``; a lot without an
    end is still running. Counts are differences of running counts at the lot's start
    and end, so lots that run side by side don't multiply the readings.
    """
    sites = broadcast_if_small(machines.select("machine_id", "site_id").dropDuplicates(["machine_id"]))
    readings = with_breaches(signals.select("machine_id", "name", "ts", "value_num"), spec_limit, baseline) \
        .where(F.col("ts").isNotNull()).join(sites, "machine_id")
    span = lots.select("lot_id", "site_id", "started_at",
                       F.coalesce("ended_at", F.lit(OPEN_END).cast("timestamp")).alias("until"))
    ran = span.where(F.col("started_at") < F.col("until"))
    marks = ran.select("site_id", F.explode(F.array("started_at", "until")).alias("ts")).distinct()
    # Read at both ends of a lot, computed once.
    running = materialize(_breaches_from(readings, marks), "lot-edges")
    start = running.select("site_id", F.col("ts").alias("started_at"), F.struct(
        "readings", "critical", "warning", "next_critical_at").alias("at_start"))
    end = running.select("site_id", F.col("ts").alias("until"), F.struct(
        "readings", "critical", "warning").alias("at_end"))
    met = span.join(start, ["site_id", "started_at"], "left").join(end, ["site_id", "until"], "left")
    ok = F.col("started_at") < F.col("until")
    first = F.col("at_start.next_critical_at")
    return met.select(
        "lot_id",
        *[F.coalesce(F.when(ok, F.col(f"at_start.{c}") - F.col(f"at_end.{c}")), F.lit(0)).alias(c)
          for c in ("readings", "critical", "warning")],
        F.when(ok & (first < F.col("until")), first).alias("first_critical_at"))


def lot_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    return lot_exposure(*[read_table(spark, root, t) for t in
                          ("production_lot", "machine", "machine_signal", "spec_limit", "baseline")])


_JUDGED_SQL = """
judged AS (
  SELECT s.*,
    EXISTS (SELECT 1 FROM spec_limit l WHERE l.parameter_name = s.name AND l.effective_to IS NULL
            AND (l.machine_id = s.machine_id OR l.machine_id IS NULL)
            AND (s.value_num < l.lsl OR s.value_num > l.usl)) AS critical,
    EXISTS (SELECT 1 FROM baseline b WHERE b.parameter_name = s.name
            AND (b.machine_id = s.machine_id OR b.machine_id IS NULL)
            AND (s.value_num < b.lcl OR s.value_num > b.ucl)) AS outside_control
  FROM machine_signal s
)"""

LOT_EXPOSURE_SQL = f"""
WITH {_JUDGED_SQL}, placed AS (SELECT j.*, m.site_id FROM judged j JOIN machine m USING (machine_id))
SELECT l.lot_id, count(p.signal_id) AS readings, count(*) FILTER (WHERE p.critical) AS critical,
       count(*) FILTER (WHERE p.outside_control AND NOT p.critical) AS warning,
       min(p.ts) FILTER (WHERE p.critical) AS first_critical_at
FROM production_lot l LEFT JOIN placed p
  ON p.site_id = l.site_id AND p.ts >= l.started_at AND (p.ts < l.ended_at OR l.ended_at IS NULL)
GROUP BY l.lot_id"""


# --- maintenance --------------------------------------------------------------------

def maintenance_effect(maintenance: DataFrame, signals: DataFrame, spec_limit: DataFrame, baseline: DataFrame,
                       hours: int = 24) -> DataFrame:
    """Level and limit breaches of a machine's signals in the ``hours`` before a
    maintenance event began and after it ended.

    One row per event and signal with readings on both sides. An event without an end
    ended when it began. Time is cut into slots of ``hours``, so a window reaches from a
    point in one slot to a point in the next. Both points take their part from running
    sums inside (machine, signal, slot): windows that overlap don't multiply the readings,
    and a busy machine is spread over its slots.
    """
    width = hours * MICROS_PER_HOUR
    sums = ["n", "total", "out"]
    r = with_breaches(signals.select("machine_id", "name", "ts", "value_num")
                      .where(F.col("value_num").isNotNull() & F.col("ts").isNotNull()), spec_limit, baseline)
    r = r.select("machine_id", "name", F.unix_micros("ts").alias("at"), F.lit(1).alias("n"), F.col("value_num").alias("total"),
                 (F.col("critical") | F.col("warning")).cast("int").alias("out"))

    begin = F.unix_micros("started_at")
    end = F.coalesce(F.unix_micros("ended_at"), begin)
    edges = F.explode(F.array(*[
        F.struct(at.alias("at"), F.lit(after).alias("after"), F.lit(opens).alias("opens"))
        for at, after, opens in ((begin - F.lit(width), False, True), (begin, False, False),
                                 (end, True, True), (end + F.lit(width), True, False))]))
    series = signals.where(F.col("value_num").isNotNull()).select("machine_id", "name").distinct()
    marks = maintenance.select("pm_id", "machine_id", "started_at", "ended_at").join(series, "machine_id") \
        .select("pm_id", "machine_id", "name", edges.alias("edge")).select("pm_id", "machine_id", "name", "edge.*") \
        .where(F.col("at").isNotNull())

    # A mark sorts before readings of the same instant: they count as after it.
    rows = r.withColumn("kind", F.lit(1)).unionByName(marks.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    slot = Window.partitionBy("machine_id", "name", F.floor(F.col("at") / F.lit(width))).orderBy("at", "kind")
    so_far = slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = slot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = rows.select("pm_id", "name", "after", "opens", "kind", *[F.sum(c).over(so_far).alias(c) for c in sums],
                      *[F.sum(c).over(whole).alias(f"{c}_whole") for c in sums]).where("kind = 0 AND n_whole > 0")
    # A window takes what follows its opening edge in that slot and what precedes its closing edge in the next.
    before = {c: F.coalesce(c, F.lit(0)) for c in sums}
    parts = met.select("pm_id", "name", "after", *[
        F.when(F.col("opens"), F.col(f"{c}_whole") - before[c]).otherwise(before[c]).alias(c) for c in sums]).where("n > 0")

    sides = []
    for side, here in (("before", ~F.col("after")), ("after", F.col("after"))):
        n, total, out = [F.coalesce(F.sum(F.when(here, F.col(c))), F.lit(0)) for c in sums]
        sides += [n.alias(f"n_{side}"), F.try_divide(total.cast("double"), n).alias(f"mean_{side}"), out.alias(f"out_{side}")]
    return parts.groupBy("pm_id", "name").agg(*sides).where((F.col("n_before") > 0) & (F.col("n_after") > 0))


def maintenance_effect_job(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    return maintenance_effect(*[read_table(spark, root, t) for t in
                                ("maintenance_event", "machine_signal", "spec_limit", "baseline")], hours=hours)


MAINTENANCE_EFFECT_SQL = f"""
WITH {_JUDGED_SQL}, met AS (
  SELECT e.pm_id, j.name, j.value_num, j.critical OR j.outside_control AS out, w.after
  FROM maintenance_event e CROSS JOIN (VALUES (false), (true)) w(after)
  JOIN judged j ON j.machine_id = e.machine_id AND j.value_num IS NOT NULL
   AND j.ts >= CASE WHEN w.after THEN coalesce(e.ended_at, e.started_at) ELSE e.started_at - INTERVAL 24 HOUR END
   AND j.ts < CASE WHEN w.after THEN coalesce(e.ended_at, e.started_at) + INTERVAL 24 HOUR ELSE e.started_at END
)
SELECT pm_id, name, count(*) FILTER (WHERE NOT after) AS n_before, avg(value_num) FILTER (WHERE NOT after) AS mean_before,
       count(*) FILTER (WHERE out AND NOT after) AS out_before, count(*) FILTER (WHERE after) AS n_after,
       avg(value_num) FILTER (WHERE after) AS mean_after, count(*) FILTER (WHERE out AND after) AS out_after
FROM met GROUP BY pm_id, name HAVING n_before > 0 AND n_after > 0"""


# --- capability ---------------------------------------------------------------------

def process_capability(signals: DataFrame, results: DataFrame, inspections: DataFrame, spec_limit: DataFrame,
                       from_ts=None, to_ts=None) -> DataFrame:
    """Cp and Cpk of every machine and parameter, for signals and inspection results.

    One row per series of two or more values and each distinct current pair of
    specification limits that applies to it. Without a spread both indices are NULL;
    with one limit only Cpk is given.
    """
    tests = results.select("qc_id", F.col("parameter_name").alias("parameter"), "value_num") \
        .join(inspections.select("qc_id", "machine_id", F.col("inspected_at").alias("ts")), "qc_id")
    values = signals.select(F.lit("SIGNAL").alias("scope"), "machine_id", F.col("name").alias("parameter"), "ts",
                            "value_num") \
        .unionByName(tests.select(F.lit("QC").alias("scope"), "machine_id", "parameter", "ts", "value_num")) \
        .where(F.col("value_num").isNotNull())
    if from_ts is not None:
        values = values.where(F.col("ts") >= F.lit(from_ts).cast("timestamp"))
    if to_ts is not None:
        values = values.where(F.col("ts") < F.lit(to_ts).cast("timestamp"))
    n = F.count(F.lit(1))
    # Equal values have no spread, whatever floating-point sums say.
    spread = F.when(F.min("value_num") == F.max("value_num"), 0.0).otherwise(F.stddev_samp("value_num"))
    groups = values.groupBy("scope", "machine_id", "parameter").agg(
        n.alias("n"), (F.sum("value_num").cast("double") / n).alias("mean"), spread.alias("sd")).where("n >= 2")
    limits = current_specs(spec_limit).where(F.col("lsl").isNotNull() | F.col("usl").isNotNull())
    g = attach_matched(groups, limits, ["lsl", "usl"], name_col="parameter") \
        .where(F.col("lsl").isNotNull() | F.col("usl").isNotNull())
    lsl, usl, mean, sd = F.col("lsl").cast("double"), F.col("usl").cast("double"), F.col("mean"), F.col("sd")
    return g.select("scope", "machine_id", "parameter", "lsl", "usl", "n", "mean", "sd",
                    F.try_divide((F.col("usl") - F.col("lsl")).cast("double"), sd * 6).alias("cp"),
                    F.least(F.try_divide(usl - mean, sd * 3), F.try_divide(mean - lsl, sd * 3)).alias("cpk"))


def process_capability_job(spark: SparkSession, root: str, from_ts=None, to_ts=None) -> DataFrame:
    return process_capability(*[read_table(spark, root, t) for t in
                                ("machine_signal", "qc_test_result", "qc_inspection", "spec_limit")],
                              from_ts=from_ts, to_ts=to_ts)


PROCESS_CAPABILITY_SQL = """
WITH v AS (
  SELECT 'SIGNAL' AS scope, machine_id, name AS parameter, value_num FROM machine_signal
  UNION ALL
  SELECT 'QC', i.machine_id, t.parameter_name, t.value_num FROM qc_test_result t JOIN qc_inspection i USING (qc_id)
), g AS (
  SELECT scope, machine_id, parameter, count(*) AS n, avg(value_num) AS mean, stddev_samp(value_num) AS sd
  FROM v WHERE value_num IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
), m AS (
  SELECT DISTINCT g.*, l.lsl, l.usl
  FROM g JOIN spec_limit l ON l.parameter_name = g.parameter AND (l.machine_id = g.machine_id OR l.machine_id IS NULL)
  WHERE l.effective_to IS NULL AND (l.lsl IS NOT NULL OR l.usl IS NOT NULL)
)
SELECT scope, machine_id, parameter, lsl, usl, n, mean, sd, (usl - lsl) / nullif(6 * sd, 0) AS cp,
       least((usl - mean) / nullif(3 * sd, 0), (mean - lsl) / nullif(3 * sd, 0)) AS cpk
FROM m"""
