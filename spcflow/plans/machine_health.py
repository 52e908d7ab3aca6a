"""Machine health: latest reading per machine signal, its change, limits, status and trend.

Plan: the look-back filter is a literal pushed to the Parquet scan; one hash
aggregate per series (machine_id, name) collects the in-range readings, sorted by
(ts, signal_id), from which the latest two readings and the trend are read; the
series then meet the catalog-sized limit tables through broadcast joins. The
signal table is shuffled once, on the series key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow.functions import limit_status, percent_change
from spcflow.operators.limits import attach_limit_combos
from spcflow.operators.ranges import HOURS, within_range
from spcflow.sources import read_table

DEFAULT_HOURS = 6

# Report instant and look-back used by the scheduled weekly health job.
JOB_AS_OF = "2024-04-01 00:00:00"
JOB_HOURS = 168


def series_in_range(signals: DataFrame, as_of, hours: int = DEFAULT_HOURS, machine_id: int | None = None,
                    with_trend: bool = True) -> DataFrame:
    """Per series with at least two readings in range: latest row's unit, the two
    latest values and (optionally) the trend, oldest first. Later means later ts,
    then higher signal_id."""
    hours = hours or DEFAULT_HOURS
    s = within_range(signals, "ts", as_of, hours, HOURS)
    if machine_id is not None:
        s = s.filter(F.col("machine_id") == F.lit(machine_id))
    if not with_trend:
        return _latest_two(s)
    point = F.struct("ts", "signal_id", F.col("value_num").alias("value"), "unit")
    agg = s.groupBy("machine_id", "name").agg(
        F.array_sort(F.collect_list(point)).alias("__pts"), F.count(F.lit(1)).alias("__n")
    )
    agg = agg.filter(F.col("__n") >= 2)
    latest = F.element_at("__pts", -1)
    prev = F.element_at("__pts", -2)
    out = agg.select(
        "machine_id",
        "name",
        F.coalesce(latest["unit"], F.lit("")).alias("unit"),
        latest["value"].alias("current_value"),
        prev["value"].alias("previous_value"),
        *([F.transform("__pts", lambda p: F.struct(p["ts"].alias("ts"), p["signal_id"].alias("signal_id"),
                                                  p["value"].alias("value"))).alias("trend")] if with_trend else []),
    )
    return out


def latest_signal_change(signals: DataFrame, as_of, hours: int = DEFAULT_HOURS,
                         machine_id: int | None = None) -> DataFrame:
    """Latest and previous reading per series in range with the percent change
    (rounded to 2 places), without limits or trend."""
    s = series_in_range(signals, as_of, hours, machine_id, with_trend=False)
    return s.withColumn("percent_change", percent_change("current_value", "previous_value", 2))


def _latest_two(s: DataFrame) -> DataFrame:
    """The two latest readings per series without collecting the series:
    ``row_number() <= 2`` is limited per task before the shuffle, so a hot series
    moves two rows per task."""
    w = Window.partitionBy("machine_id", "name").orderBy(F.col("ts").desc(), F.col("signal_id").desc())
    top = s.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= 2)
    agg = top.groupBy("machine_id", "name").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.when(F.col("__rn") == 1, F.struct("unit"))).alias("__u"),
        F.max(F.when(F.col("__rn") == 1, F.col("value_num"))).alias("current_value"),
        F.max(F.when(F.col("__rn") == 2, F.col("value_num"))).alias("previous_value"),
    ).filter(F.col("__n") == 2)
    return agg.select("machine_id", "name", F.coalesce(F.col("__u.unit"), F.lit("")).alias("unit"),
                      "current_value", "previous_value")


def machine_health(signals: DataFrame, spec_limit: DataFrame, baseline: DataFrame, as_of,
                   hours: int = DEFAULT_HOURS, machine_id: int | None = None, with_trend: bool = True) -> DataFrame:
    """One row per series and distinct limit combination (see ``attach_limit_combos``)."""
    series = series_in_range(signals, as_of, hours, machine_id, with_trend)
    joined = attach_limit_combos(series, spec_limit, baseline)
    cols = [
        "machine_id",
        F.col("name").alias("parameter"),
        "unit",
        "current_value",
        "previous_value",
        percent_change("current_value", "previous_value", 2).alias("percent_change"),
        "lsl",
        "usl",
        "lcl",
        "ucl",
        limit_status("current_value", "lsl", "usl", "lcl", "ucl").alias("status"),
    ]
    if with_trend:
        cols.append("trend")
    return joined.select(*cols)


def machine_health_job(spark: SparkSession, root: str, as_of=JOB_AS_OF, hours: int = JOB_HOURS,
                       machine_id: int | None = None) -> DataFrame:
    return machine_health(
        read_table(spark, root, "machine_signal"),
        read_table(spark, root, "spec_limit"),
        read_table(spark, root, "baseline"),
        as_of,
        hours,
        machine_id,
    )


WORST_STATUS_RANK = {"critical": 3, "warning": 2, "normal": 1}


def fleet_status_by_site(health: DataFrame, machines: DataFrame) -> DataFrame:
    """Per site and worst series status: series and distinct machine counts."""
    rank = F.when(F.col("status") == "critical", 3).when(F.col("status") == "warning", 2).otherwise(1)
    worst = health.groupBy("machine_id", "parameter").agg(F.max(rank).alias("__r"))
    m = machines.select("machine_id", "site_id").dropDuplicates(["machine_id"])
    rows = worst.join(m, "machine_id", "inner")
    status = F.when(F.col("__r") == 3, "critical").when(F.col("__r") == 2, "warning").otherwise("normal")
    return rows.groupBy("site_id", status.alias("status")).agg(
        F.count(F.lit(1)).alias("series"), F.countDistinct("machine_id").alias("machines")
    )


def fleet_status_by_site_job(spark: SparkSession, root: str, as_of=JOB_AS_OF, hours: int = JOB_HOURS) -> DataFrame:
    health = machine_health(
        read_table(spark, root, "machine_signal"),
        read_table(spark, root, "spec_limit"),
        read_table(spark, root, "baseline"),
        as_of,
        hours,
        with_trend=False,
    )
    return fleet_status_by_site(health, read_table(spark, root, "machine"))


# Reference SQL (DuckDB) for the weekly job: the same report written as plain
# window functions and joins. Percent change uses scaled integers so that
# rounding is exact, half away from zero.
_HEALTH_CTE = f"""
s AS (
  SELECT * FROM machine_signal
  WHERE ts >= TIMESTAMPTZ '{JOB_AS_OF}+00' - INTERVAL {JOB_HOURS} HOUR
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, name ORDER BY ts DESC, signal_id DESC) AS rn FROM s
),
cur AS (SELECT * FROM ranked WHERE rn = 1),
prev AS (SELECT * FROM ranked WHERE rn = 2),
trend AS (
  SELECT machine_id, name,
         list(struct_pack(ts := ts, signal_id := signal_id, value := value_num) ORDER BY ts, signal_id) AS trend
  FROM s GROUP BY machine_id, name
),
specs AS (
  SELECT DISTINCT c.machine_id, c.name, l.lsl, l.usl FROM cur c JOIN spec_limit l
    ON l.parameter_name = c.name AND (l.machine_id = c.machine_id OR l.machine_id IS NULL)
  WHERE l.effective_to IS NULL
),
bases AS (
  SELECT DISTINCT c.machine_id, c.name, b.lcl, b.ucl FROM cur c JOIN baseline b
    ON b.parameter_name = c.name AND (b.machine_id = c.machine_id OR b.machine_id IS NULL)
),
health AS (
  SELECT c.machine_id, c.name AS parameter, coalesce(c.unit, '') AS unit,
         c.value_num AS current_value, p.value_num AS previous_value,
         CASE WHEN c.value_num IS NULL OR p.value_num IS NULL OR p.value_num = 0 THEN 0.0
              ELSE (sign(10000 * (CAST(c.value_num * 1000000 AS HUGEINT) - CAST(p.value_num * 1000000 AS HUGEINT)))
                    * ((2 * abs(10000 * (CAST(c.value_num * 1000000 AS HUGEINT) - CAST(p.value_num * 1000000 AS HUGEINT)))
                        + abs(CAST(p.value_num * 1000000 AS HUGEINT)))
                       // (2 * abs(CAST(p.value_num * 1000000 AS HUGEINT))))) / 100.0
         END AS percent_change,
         sp.lsl, sp.usl, b.lcl, b.ucl,
         CASE WHEN c.value_num < sp.lsl OR c.value_num > sp.usl THEN 'critical'
              WHEN c.value_num < b.lcl OR c.value_num > b.ucl THEN 'warning'
              ELSE 'normal' END AS status,
         t.trend
  FROM cur c JOIN prev p USING (machine_id, name)
  JOIN trend t USING (machine_id, name)
  LEFT JOIN specs sp USING (machine_id, name)
  LEFT JOIN bases b USING (machine_id, name)
)"""

MACHINE_HEALTH_SQL = f"WITH {_HEALTH_CTE}\nSELECT * FROM health"

FLEET_STATUS_BY_SITE_SQL = f"""WITH {_HEALTH_CTE},
worst AS (
  SELECT h.machine_id, h.parameter,
         max(CASE h.status WHEN 'critical' THEN 3 WHEN 'warning' THEN 2 ELSE 1 END) AS r
  FROM health h GROUP BY h.machine_id, h.parameter
),
m AS (SELECT machine_id, any_value(site_id) AS site_id FROM machine GROUP BY machine_id)
SELECT m.site_id, CASE w.r WHEN 3 THEN 'critical' WHEN 2 THEN 'warning' ELSE 'normal' END AS status,
       count(*) AS series, count(DISTINCT w.machine_id) AS machines
FROM worst w JOIN m USING (machine_id)
GROUP BY 1, 2"""


def latest_signal_change_job(spark: SparkSession, root: str, as_of=JOB_AS_OF, hours: int = JOB_HOURS,
                             machine_id: int | None = None) -> DataFrame:
    """Latest and previous reading per series over the look-back, with the change."""
    return latest_signal_change(read_table(spark, root, "machine_signal"), as_of, hours, machine_id)


LATEST_SIGNAL_CHANGE_SQL = f"""WITH {_HEALTH_CTE}
SELECT DISTINCT machine_id, parameter AS name, unit, current_value, previous_value, percent_change FROM health"""
