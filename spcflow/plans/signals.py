"""Signal reports: recent readings, daily limit breaches, fleet quantiles and
series counts, unit maps, re-import clean-up, control limits, SPC checks
(sigma excursions, rolling variance, humidity band, target deviation) and the
as-of link from each reading to the latest maintenance event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow import schemas
from spcflow.functions import as_of_literal, hours_between
from spcflow.operators.asof import asof_latest
from spcflow.operators.facets import distinct_values, union_facets
from spcflow.operators.limits import attach_limit_envelope
from spcflow.operators.nesting import entries_to_map
from spcflow.operators.ranges import DAYS_BACK, within_range
from spcflow.operators.rolling import rolling_moments
from spcflow.operators.sizing import broadcast_if_small
from spcflow.plans.machine_health import JOB_AS_OF
from spcflow.session import run_folder
from spcflow.sources import read_table, write_snapshot

SERIES = ["machine_id", "name"]
READING_ORDER = ["ts", "signal_id"]


# --- recent readings ---------------------------------------------------------

def recent_signals(signals: DataFrame, machines: DataFrame, as_of=None, machine_id: int | None = None,
                   days: int | None = None, k: int = 500) -> DataFrame:
    """The k newest readings (ts, then signal_id) of known machines, with names: one scan
    with a per-task top-k behind the join to the machine table."""
    s = within_range(signals, "ts", as_of, days, DAYS_BACK) if as_of is not None else signals
    if machine_id is not None:
        s = s.filter(F.col("machine_id") == F.lit(machine_id))
    names = machines.select("machine_id", F.col("name").alias("machine_name"))
    return s.join(broadcast_if_small(names), "machine_id").orderBy(F.desc("ts"), F.desc("signal_id")).limit(k).select(
        "signal_id", "machine_id", "machine_name", "ts", "name", "value_num", "unit")


def recent_signals_job(spark: SparkSession, root: str, as_of=JOB_AS_OF, machine_id=None, days=None, k=500):
    return recent_signals(read_table(spark, root, "machine_signal"), read_table(spark, root, "machine"), as_of,
                          machine_id, days, k)


RECENT_SIGNALS_SQL = """
SELECT s.signal_id, s.machine_id, m.name AS machine_name, s.ts, s.name, s.value_num, s.unit
FROM machine_signal s JOIN machine m USING (machine_id)
ORDER BY s.ts DESC, s.signal_id DESC LIMIT 500"""


# --- limit breaches per day --------------------------------------------------

def with_breaches(readings: DataFrame, spec_limit: DataFrame, baseline: DataFrame) -> DataFrame:
    """``readings`` with flags ``critical`` (outside a matched specification limit) and
    ``warning`` (not critical, but outside a matched control limit); never NULL."""
    r = attach_limit_envelope(readings, spec_limit, baseline)
    v = F.col("value_num")
    crit = F.coalesce((v < F.col("env_lsl")) | (v > F.col("env_usl")), F.lit(False))
    warn = ~crit & F.coalesce((v < F.col("env_lcl")) | (v > F.col("env_ucl")), F.lit(False))
    return r.select(*readings.columns, crit.alias("critical"), warn.alias("warning"))


def signal_limit_breaches_daily(signals: DataFrame, spec_limit: DataFrame, baseline: DataFrame) -> DataFrame:
    """Daily counts of readings outside any matched spec (critical) or control
    (warning) limit, per machine and signal. Each reading meets the strictest
    matched bounds through broadcast joins, so it is counted once and the big
    table is shuffled only by the (partial) daily aggregate."""
    r = with_breaches(signals.select("machine_id", "name", "ts", "value_num"), spec_limit, baseline)
    return r.groupBy("machine_id", "name", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("critical").alias("critical"),
        F.count_if("warning").alias("warning"),
    )


def signal_limit_breaches_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return signal_limit_breaches_daily(read_table(spark, root, "machine_signal"),
                                       read_table(spark, root, "spec_limit"), read_table(spark, root, "baseline"))


SIGNAL_LIMIT_BREACHES_DAILY_SQL = """
WITH r AS (
  SELECT s.signal_id, s.machine_id, s.name, s.ts, s.value_num,
    coalesce(bool_or(s.value_num < l.lsl OR s.value_num > l.usl), false) AS crit
  FROM machine_signal s LEFT JOIN spec_limit l
    ON l.parameter_name = s.name AND (l.machine_id = s.machine_id OR l.machine_id IS NULL) AND l.effective_to IS NULL
  GROUP BY ALL
), r2 AS (
  SELECT r.signal_id, r.machine_id, r.name, r.ts, r.crit,
    coalesce(bool_or(r.value_num < b.lcl OR r.value_num > b.ucl), false) AS warn
  FROM r LEFT JOIN baseline b
    ON b.parameter_name = r.name AND (b.machine_id = r.machine_id OR b.machine_id IS NULL)
  GROUP BY ALL
)
SELECT machine_id, name, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE crit) AS critical, count(*) FILTER (WHERE warn AND NOT crit) AS warning
FROM r2 GROUP BY ALL"""


# --- fleet-wide approximate statistics ---------------------------------------

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000, well inside 1 %


def signal_quantiles_approx(signals: DataFrame, machines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p95 and p99 per machine type and signal.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate is
    partial on each task and only sketches are shuffled; a hot group costs no
    more than a cold one.
    """
    types = broadcast_if_small(machines.select("machine_id", "machine_type").dropDuplicates(["machine_id"]))
    r = signals.filter(F.col("value_num").isNotNull()).join(types, "machine_id", "inner")
    q = F.percentile_approx(F.col("value_num").cast(T.DoubleType()), [0.5, 0.95, 0.99], accuracy)
    agg = r.groupBy("machine_type", "name").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("machine_type", "name", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"),
                      F.col("__q")[2].alias("p99"))


def signal_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return signal_quantiles_approx(read_table(spark, root, "machine_signal"), read_table(spark, root, "machine"))


def active_series_approx(signals: DataFrame, machines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per site and UTC day: exact reading count and approximate distinct series
    (HyperLogLog++, relative standard deviation ``rsd``), partial per task."""
    sites = broadcast_if_small(machines.select("machine_id", "site_id").dropDuplicates(["machine_id"]))
    r = signals.select("machine_id", "name", "ts").join(sites, "machine_id", "inner")
    return r.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(F.xxhash64("machine_id", "name"), rsd).alias("series"),
    )


def active_series_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return active_series_approx(read_table(spark, root, "machine_signal"), read_table(spark, root, "machine"))


ACTIVE_SERIES_APPROX_SQL = """
WITH m AS (SELECT machine_id, any_value(site_id) AS site_id FROM machine GROUP BY machine_id)
SELECT m.site_id, CAST(timezone('UTC', s.ts) AS DATE) AS day, count(*) AS readings,
       count(DISTINCT (s.machine_id, s.name)) AS series
FROM machine_signal s JOIN m USING (machine_id) GROUP BY ALL"""


# --- unit map ------------------------------------------------------------------

def signal_unit_map(signals: DataFrame) -> DataFrame:
    """Per machine, a map from signal name to the unit of its latest row (highest
    signal_id), with distinct-name and row counts."""
    return entries_to_map(signals, ["machine_id"], "name", "unit", [F.col("signal_id")], name="units")


def signal_unit_map_job(spark: SparkSession, root: str) -> DataFrame:
    return signal_unit_map(read_table(spark, root, "machine_signal"))


SIGNAL_UNIT_MAP_SQL = """
WITH per AS (
  SELECT machine_id, name, (list(unit ORDER BY signal_id DESC))[1] AS unit, count(*) AS n
  FROM machine_signal GROUP BY machine_id, name
)
SELECT machine_id, map_from_entries(list(struct_pack(k := name, v := unit))) AS units,
       count(*) AS entries, sum(n) AS rows
FROM per GROUP BY machine_id"""


# --- re-import clean-up --------------------------------------------------------

def signal_reimport_dedup(signals: DataFrame) -> DataFrame:
    """Keep the lowest signal_id of each set of copies (equal machine, ts, name and
    value, NULLs equal). Grouping is NULL-safe and ``min`` of a struct is a partial
    aggregate, so copies collapse on each task before the shuffle."""
    keep = signals.groupBy("machine_id", "ts", "name", "value_num").agg(
        F.min(F.struct("signal_id", "unit")).alias("__k")
    )
    return keep.select(F.col("__k.signal_id").alias("signal_id"), "machine_id", "ts", "name", "value_num",
                       F.col("__k.unit").alias("unit"))


def signal_reimport_dedup_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned table as a new snapshot and return it as read back."""
    path = out_path or run_folder(spark, "machine_signal-dedup")
    write_snapshot(signal_reimport_dedup(read_table(spark, root, "machine_signal")), path)

    return spark.read.schema(schemas.MACHINE_SIGNAL).parquet(path)


SIGNAL_REIMPORT_DEDUP_SQL = """
SELECT * FROM machine_signal s
WHERE NOT EXISTS (
  SELECT 1 FROM machine_signal o
  WHERE o.machine_id IS NOT DISTINCT FROM s.machine_id AND o.ts IS NOT DISTINCT FROM s.ts
    AND o.name IS NOT DISTINCT FROM s.name AND o.value_num IS NOT DISTINCT FROM s.value_num
    AND o.signal_id < s.signal_id)"""


# --- control limits ------------------------------------------------------------

def control_limits(signals: DataFrame, from_ts=None, to_ts=None, k: float = 3.0) -> DataFrame:
    """Mean +/- k sample standard deviations per series over [from_ts, to_ts)."""
    s = signals.filter(F.col("value_num").isNotNull())
    if from_ts is not None:
        s = s.filter(F.col("ts") >= as_of_literal(from_ts))
    if to_ts is not None:
        s = s.filter(F.col("ts") < as_of_literal(to_ts))
    agg = s.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value_num").cast(T.DoubleType()).alias("mean"),
        F.stddev_samp(F.col("value_num").cast(T.DoubleType())).alias("sd"),
    ).filter(F.col("n") >= 2)
    return agg.select(*SERIES, "n", "mean", "sd", (F.col("mean") - F.lit(k) * F.col("sd")).alias("lcl"),
                      (F.col("mean") + F.lit(k) * F.col("sd")).alias("ucl"))


def control_limits_job(spark: SparkSession, root: str) -> DataFrame:
    return control_limits(read_table(spark, root, "machine_signal"))


CONTROL_LIMITS_SQL = """
SELECT machine_id, name, count(*) AS n, avg(value_num) AS mean, stddev_samp(value_num::DOUBLE) AS sd,
       avg(value_num) - 3 * stddev_samp(value_num::DOUBLE) AS lcl, avg(value_num) + 3 * stddev_samp(value_num::DOUBLE) AS ucl
FROM machine_signal WHERE value_num IS NOT NULL GROUP BY machine_id, name HAVING count(*) >= 2"""


# --- SPC checks ------------------------------------------------------------------

def sigma_excursions(signals: DataFrame, w: int = 20, k: float = 3.0) -> DataFrame:
    """Readings more than k sample standard deviations from the mean of the w
    readings before them in their series (skew-safe rolling sums)."""
    s = signals.filter(F.col("value_num").isNotNull()).select("signal_id", "machine_id", "name", "ts", "value_num")
    m = rolling_moments(s, SERIES, READING_ORDER, "value_num", w, include_current=False)
    sd = F.sqrt(F.col("window_var"))
    value = F.col("value_num").cast(T.DoubleType())
    out = m.select("signal_id", "machine_id", "name", "ts", value.alias("value"),
                   F.col("window_mean"), sd.alias("window_sd"))
    out = out.filter((F.col("window_sd") > 0) & (F.abs(F.col("value") - F.col("window_mean")) > F.lit(k) * F.col("window_sd")))
    return out.withColumn("z", (F.col("value") - F.col("window_mean")) / F.col("window_sd"))


def sigma_excursions_job(spark: SparkSession, root: str) -> DataFrame:
    return sigma_excursions(read_table(spark, root, "machine_signal"))


SIGMA_EXCURSIONS_SQL = """
WITH s AS (SELECT * FROM machine_signal WHERE value_num IS NOT NULL),
w AS (
  SELECT signal_id, machine_id, name, ts, value_num::DOUBLE AS value,
         avg(value_num::DOUBLE) OVER win AS m, stddev_samp(value_num::DOUBLE) OVER win AS sd,
         count(*) OVER win AS n
  FROM s WINDOW win AS (PARTITION BY machine_id, name ORDER BY ts, signal_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT signal_id, machine_id, name, ts, value, m AS window_mean, sd AS window_sd, (value - m) / sd AS z
FROM w WHERE n = 20 AND sd > 1e-9 AND abs(value - m) > 3 * sd"""


def rolling_variance_alarms(signals: DataFrame, signal: str = "feed_rate", w: int = 10, v: float = 0.05) -> DataFrame:
    """Windows of w readings (the reading and the w - 1 before it) of one signal
    whose sample variance exceeds v, identified by the window's last reading."""
    s = signals.filter((F.col("name") == F.lit(signal)) & F.col("value_num").isNotNull()).select(
        "signal_id", "machine_id", "name", "ts", "value_num"
    )
    m = rolling_moments(s, SERIES, READING_ORDER, "value_num", w, include_current=True)
    return m.filter(F.col("window_var") > F.lit(v)).select("signal_id", "machine_id", "ts",
                                                           F.col("window_var").alias("window_variance"))


def rolling_variance_alarms_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_variance_alarms(read_table(spark, root, "machine_signal"))


ROLLING_VARIANCE_ALARMS_SQL = """
WITH s AS (SELECT * FROM machine_signal WHERE name = 'feed_rate' AND value_num IS NOT NULL),
w AS (
  SELECT signal_id, machine_id, ts, var_samp(value_num::DOUBLE) OVER win AS v, count(*) OVER win AS n
  FROM s WINDOW win AS (PARTITION BY machine_id, name ORDER BY ts, signal_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT signal_id, machine_id, ts, v AS window_variance FROM w WHERE n = 10 AND v > 0.05"""


def humidity_band_violations(signals: DataFrame, lower: float = 30, upper: float = 65,
                             signal: str = "humidity") -> DataFrame:
    """Readings of a signal (name trimmed and lower-cased) outside [lower, upper]."""
    name = F.lower(F.regexp_replace(F.col("name"), r"^\s+|\s+$", ""))
    v = F.col("value_num")
    s = signals.filter((name == F.lit(signal.strip().lower())) & v.isNotNull())
    side = F.when(v < F.lit(lower), F.lit("low")).when(v > F.lit(upper), F.lit("high"))
    return s.select("signal_id", "machine_id", "ts", "value_num", side.alias("side")).filter(F.col("side").isNotNull())


def humidity_band_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return humidity_band_violations(read_table(spark, root, "machine_signal"))


HUMIDITY_BAND_VIOLATIONS_SQL = """
SELECT signal_id, machine_id, ts, value_num, CASE WHEN value_num < 30 THEN 'low' ELSE 'high' END AS side
FROM machine_signal
WHERE lower(trim(name, ' ' || chr(9) || chr(10) || chr(13))) = 'humidity' AND value_num IS NOT NULL
  AND (value_num < 30 OR value_num > 65)"""


WARN_DEVIATION_PCT = 5.0
CRITICAL_DEVIATION_PCT = 10.0


def with_target_deviation(readings: DataFrame, spec_limit: DataFrame) -> DataFrame:
    """``readings`` with ``target`` and ``deviation``, the distance from it in percent.

    The target of a reading is the midpoint of the strictest current specification
    band matched for its machine and signal (both limits present). The deviation is NULL
    without such a band, for a NULL value and for a target of zero.
    """
    no_baseline = spec_limit.sparkSession.createDataFrame([], schemas.BASELINE)
    r = attach_limit_envelope(readings, spec_limit, no_baseline)
    target = ((F.col("env_lsl") + F.col("env_usl")) / F.lit(2)).cast(T.DecimalType(18, 6))
    return r.select(*readings.columns, target.alias("target"),
                    F.try_divide(F.abs(F.col("value_num") - target) * F.lit(100), F.abs(target)).alias("deviation"))


def target_deviation(signals: DataFrame, spec_limit: DataFrame, warn_pct: float = WARN_DEVIATION_PCT,
                     crit_pct: float = CRITICAL_DEVIATION_PCT) -> DataFrame:
    """Readings deviating from their parameter's target by more than ``warn_pct``
    (warning) or ``crit_pct`` (critical) percent."""
    r = with_target_deviation(signals.select("signal_id", "machine_id", "name", "ts", "value_num"), spec_limit)
    dev = F.col("deviation")
    level = F.when(dev > crit_pct, "critical").when(dev > warn_pct, "warning")
    return r.select("signal_id", "machine_id", "name", "ts", "value_num", "target",
                    F.round(dev, 4).cast(T.DoubleType()).alias("deviation_pct"), level.alias("level")) \
        .filter(F.col("level").isNotNull())


def target_deviation_job(spark: SparkSession, root: str) -> DataFrame:
    return target_deviation(read_table(spark, root, "machine_signal"), read_table(spark, root, "spec_limit"))


# --- maintenance as-of -------------------------------------------------------------

def signal_maintenance_asof(signals: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Every reading with the latest maintenance event of its machine started at or
    before it (ties to the greater pm_id) and the hours since that start."""
    left = signals.select("signal_id", "machine_id", "ts")
    right = maintenance.select("machine_id", "started_at", "pm_id", "event_type")
    j = asof_latest(left, right, "machine_id", "ts", "started_at", "pm_id", ["event_type"])
    return j.select(
        "signal_id", "machine_id", "ts", F.col("asof.pm_id").alias("last_pm_id"),
        F.col("asof.event_type").alias("last_pm_type"),
        hours_between(F.col("asof.started_at"), F.col("ts")).alias("hours_since_pm"),
    )


def signal_maintenance_asof_job(spark: SparkSession, root: str) -> DataFrame:
    return signal_maintenance_asof(read_table(spark, root, "machine_signal"),
                                   read_table(spark, root, "maintenance_event"))


SIGNAL_MAINTENANCE_ASOF_SQL = """
WITH j AS (
  SELECT s.signal_id, s.machine_id, s.ts,
         max(CASE WHEN e.pm_id IS NOT NULL THEN struct_pack(st := e.started_at, id := e.pm_id) END) AS k
  FROM machine_signal s LEFT JOIN maintenance_event e ON e.machine_id = s.machine_id AND e.started_at <= s.ts
  GROUP BY ALL
)
SELECT j.signal_id, j.machine_id, j.ts, j.k.id AS last_pm_id, e.event_type AS last_pm_type,
       (epoch_us(j.ts) - epoch_us(j.k.st)) / 3600000000.0 AS hours_since_pm
FROM j LEFT JOIN maintenance_event e ON e.pm_id = j.k.id"""


# --- facets ------------------------------------------------------------------------

def facet_values(signals: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Distinct signal names, units and maintenance event types with row counts."""
    return union_facets([
        distinct_values(signals, {"signal_name": "name", "unit": "unit"}),
        distinct_values(maintenance, {"event_type": "event_type"}),
    ])


def facet_values_job(spark: SparkSession, root: str) -> DataFrame:
    return facet_values(read_table(spark, root, "machine_signal"), read_table(spark, root, "maintenance_event"))


FACET_VALUES_SQL = """
SELECT 'signal_name' AS facet, name AS value, count(*) AS rows FROM machine_signal WHERE name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'unit', unit, count(*) FROM machine_signal WHERE unit IS NOT NULL GROUP BY 2
UNION ALL SELECT 'event_type', event_type, count(*) FROM maintenance_event WHERE event_type IS NOT NULL GROUP BY 2"""


# --- partitioned persistence ------------------------------------------------------------

def partitioned_signal_write_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Persist the signal table partitioned by UTC date and read it back under
    the declared schema widened by a nullable ``quality_flag``."""
    from spcflow.sources.partitioned import read_partitioned, write_partitioned_signals

    path = out_path or run_folder(spark, "machine_signal-by-date")
    write_partitioned_signals(read_table(spark, root, "machine_signal"), path)
    back = read_partitioned(spark, path, schemas.MACHINE_SIGNAL, [T.StructField("quality_flag", T.IntegerType())])
    return back.select("signal_id", "machine_id", "ts", "name", "value_num", "unit", "ts_date", "quality_flag")


PARTITIONED_SIGNAL_WRITE_SQL = """
SELECT signal_id, machine_id, ts, name, value_num, unit, CAST(timezone('UTC', ts) AS DATE) AS ts_date,
       CAST(NULL AS INTEGER) AS quality_flag
FROM machine_signal"""
