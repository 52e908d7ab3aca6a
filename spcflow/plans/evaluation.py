"""Evaluate SPC rule instances against signals, inspections and maintenance.

Stored rules carry a definition code, a scope (signals or inspection results), a parameter
and a JSON config (``window``, ``sigma_threshold``). Each code has one meaning:

- ``SIGMA_EXCURSION``: reading beyond k sigma of the preceding ``window`` readings.
- ``FEED_VARIANCE``: sample variance of the last ``window`` readings above 0.05.
- ``RUN_OF_SEVEN``: seven consecutive readings on one side of the series mean.
- ``TREND_SIX``: six readings in a row each above (or each below) the one before.
- ``HUMIDITY_BAND``: reading outside 30..65.
- ``TARGET_DEVIATION``: reading more than 5 % from the middle of its specification band.
- ``INSPECTOR_BIAS``: an inspector's mean drifting from the parameter mean.
- ``CAL_INTERVAL``: machine past its maintenance interval.

Every enabled rule is either evaluated or listed by ``rejected_rules`` with the reason.

Signals and inspection results form one table of series. Its running sums are computed once
per series, whatever the number of rules; each reading then gets the moments of the distinct
windows that rules ask of its parameter, and rules are joined last.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow.operators.chunking import DEFAULT_TARGET_ROWS, Chunker
from spcflow.operators.rolling import hot_series
from spcflow.operators.sizing import broadcast_if_small
from spcflow.plans import alerts, maintenance, metrology, signals
from spcflow.plans.machine_health import JOB_AS_OF
from spcflow.plans.rules import SCOPES, rule_validation
from spcflow.session import materialize, run_folder
from spcflow.sources import read_table
from spcflow.sources.tables import write_snapshot

DETECTION_SCHEMA = ("rule_instance_id long, code string, parameter_name string, machine_id long, "
                    "subject string, detected_at timestamp, value double, score double, severity int")
CONFIG_SCHEMA = "window int, sigma_threshold double"
# Scopes in which a code has a meaning: signals have no inspector.
SCOPES_BY_CODE = {
    "SIGMA_EXCURSION": ["SIGNAL", "QC"],
    "FEED_VARIANCE": ["SIGNAL", "QC"],
    "RUN_OF_SEVEN": ["SIGNAL", "QC"],
    "TREND_SIX": ["SIGNAL", "QC"],
    "HUMIDITY_BAND": ["SIGNAL", "QC"],
    "TARGET_DEVIATION": ["SIGNAL", "QC"],
    "INSPECTOR_BIAS": ["QC"],
    "CAL_INTERVAL": ["SIGNAL", "QC"],
}
DEFAULT_SIGMA_WINDOW = 20
DEFAULT_VARIANCE_WINDOW = 10
DEFAULT_SIGMA = 3.0
FEED_VARIANCE_LIMIT = Decimal("0.05")
RUN_LENGTH = 7
TREND_STEPS = 5  # six readings make five rising (or falling) steps
HUMIDITY_BAND = (30, 65)
SUMMED = ["SIGMA_EXCURSION", "FEED_VARIANCE"]  # codes that compare with sums over a window

# A series by numbers: readings are dealt, sorted and copied faster without text.
SERIES = ["machine_id", "parameter"]
ORDER = signals.READING_ORDER
MOMENTS = ["frame", "machine_id", "scope", "name", "signal_id", "ts", "value_num", "code", "window", "steps", "window_sum",
           "window_var"]


# --- rules --------------------------------------------------------------------------

def enabled_rules(instances: DataFrame, definitions: DataFrame) -> DataFrame:
    """Enabled instances with their code, window and threshold (defaults applied), and the
    ``reasons`` for which a rule can't be evaluated (none: it is)."""
    v = rule_validation(instances, definitions).where("is_enabled")
    code, scope = F.col("code"), F.col("scope")
    known = reduce(lambda a, b: a | b, [(code == c) & scope.isin(s) for c, s in SCOPES_BY_CODE.items()])
    reasons = F.when((F.size("reasons") == 0) & ~F.coalesce(known, F.lit(False)),
                     F.array(F.lit("no evaluation for code and scope"))).otherwise(F.col("reasons"))
    config = F.from_json("config_json", CONFIG_SCHEMA)
    window = F.when(code == "SIGMA_EXCURSION", F.greatest(F.coalesce(config["window"], F.lit(DEFAULT_SIGMA_WINDOW)), F.lit(2))) \
        .when(code == "FEED_VARIANCE", F.greatest(F.coalesce(config["window"], F.lit(DEFAULT_VARIANCE_WINDOW)), F.lit(2))) \
        .when(code == "RUN_OF_SEVEN", RUN_LENGTH).when(code == "TREND_SIX", TREND_STEPS)
    return v.select("rule_instance_id", "code", "scope", F.col("parameter_name").alias("name"), "severity",
                    window.alias("window"), F.coalesce(config["sigma_threshold"], F.lit(DEFAULT_SIGMA)).alias("sigma"),
                    reasons.alias("reasons"))


def rejected_rules(instances: DataFrame, definitions: DataFrame) -> DataFrame:
    """Enabled rules that are not evaluated, and why."""
    return enabled_rules(instances, definitions).where(F.size("reasons") > 0).select("rule_instance_id", "code", "scope",
                                                                                  "reasons")


# --- readings -----------------------------------------------------------------------

def all_readings(signals_df: DataFrame, inspections: DataFrame, results: DataFrame) -> DataFrame:
    """Signals and inspection results as series in one layout. An inspection series is one
    tool and parameter, ordered by inspection time, then result id."""
    tests = results.select(F.col("qc_test_id").alias("signal_id"), "qc_id", F.col("parameter_name").alias("name"),
                           "value_num").join(
        inspections.select("qc_id", "machine_id", F.col("inspected_at").alias("ts")), "qc_id")
    columns = ["signal_id", "machine_id", "ts", "name", "value_num"]
    return signals_df.select(F.lit("SIGNAL").alias("scope"), *columns).unionByName(
        tests.select(F.lit("QC").alias("scope"), *columns)).where(F.col("value_num").isNotNull())


def join_watching(readings: DataFrame, watching: DataFrame) -> DataFrame:
    """Readings with the rows of ``watching``, rules or what comes of them, for their scope and
    name. Each scope is joined for itself, so that its scan drops unwatched readings at once."""
    return reduce(DataFrame.unionByName, [
        readings.where(F.col("scope") == scope).join(watching.where(F.col("scope") == scope).drop("scope"), "name")
        for scope in SCOPES])


def _reach(code: Column, window: Column) -> Column:
    """How many rows back a window's running sums start: a sigma window excludes the reading."""
    return window + F.when(code == "SIGMA_EXCURSION", 1).otherwise(0)


def with_frames(rules: DataFrame) -> DataFrame:
    """Rules on a reading's neighbours, with numbers for the ``parameter`` (scope and name) they
    watch and for the ``frame`` (code and window) they ask of it. The catalog is small."""
    def number(*columns: str) -> Column:
        return F.dense_rank().over(Window.orderBy(*columns))

    return rules.where(F.col("window").isNotNull()).withColumns(
        {"parameter": number("scope", "name"), "frame": number("scope", "name", "code", "window")})


def _stretch_moments(readings: DataFrame, keys: list[str], centre: Column, frames: DataFrame, reaches: list[int]) -> DataFrame:
    """Moments of each reading's windows inside its stretch, named by ``keys``, from one shuffle
    and sort. ``centre`` is the mean of a reading's whole series; only readings that are
    ``summed`` get running sums."""
    stretch = Window.partitionBy(*keys).orderBy(*ORDER)
    so_far = stretch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col("value_num")
    summed = F.when(F.col("summed"), v)
    x = readings.withColumns({
        "n": F.row_number().over(stretch),
        "total": F.sum(summed).over(so_far),
        "squares": F.sum((summed * summed).cast("decimal(30,12)")).over(so_far),
        "centre": centre,
        "before": F.lag(v).over(stretch),
    })
    # Running sums travel as one value, and only to windows that start there.
    sums = F.struct("total", "squares")
    asked = frames.groupBy("parameter").agg(F.collect_set(F.when(F.col("code").isin(SUMMED), F.col("reach"))).alias("reaches"))
    x = x.join(F.broadcast(asked), "parameter").withColumns({
        "side": F.signum(v - F.col("centre")),
        "step": F.coalesce(F.signum(v - F.col("before")), F.lit(0.0)),
    }).withColumns({
        "run": F.sum("side").over(stretch.rowsBetween(1 - RUN_LENGTH, 0)) / RUN_LENGTH,
        "trend": F.sum("step").over(stretch.rowsBetween(1 - TREND_STEPS, 0)) / TREND_STEPS,
        **{f"sums_{r}": F.lag(F.when(F.array_contains("reaches", r), sums), r).over(stretch) for r in reaches},
    })
    code, w = F.col("code"), F.col("window")
    x = x.join(frames, "parameter")
    x = x.withColumn("steps", F.when(code == "RUN_OF_SEVEN", F.col("run")).when(code == "TREND_SIX", F.col("trend")))
    x = x.where(F.col("n") >= F.col("reach")).where(F.col("steps").isNull() | (F.abs("steps") == 1))
    x = x.withColumn("start", F.coalesce(*[F.when(F.col("reach") == r, F.col(f"sums_{r}")) for r in reaches]))

    def inside(column: str, own: Column, kind: str) -> Column:
        # The start is NULL before the first reading, where running sums are zero.
        own = F.when(code == "SIGMA_EXCURSION", own).otherwise(0)
        return F.when(F.col("steps").isNull(), (F.col(column) - own - F.coalesce(F.col("start")[column], F.lit(0))).cast(kind))

    # One column after the other: each wide decimal is computed once.
    x = x.withColumns({"window_sum": inside("total", v, "decimal(20,6)"),
                       "window_squares": inside("squares", v * v, "decimal(30,12)")})
    x = x.withColumn("spread", F.col("window_squares") * w - F.col("window_sum") * F.col("window_sum"))
    return x.withColumn("window_var", F.col("spread") / (w * (w - 1))).select(
        *MOMENTS, *[c for c in ("n", "place") if c in x.columns])


def _series_moments(readings: DataFrame, frames: DataFrame, reaches: list[int]) -> DataFrame:
    """Moments of series that fit one task each."""
    whole = Window.partitionBy(*SERIES).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return _stretch_moments(readings, SERIES, F.avg("value_num").over(whole), frames, reaches).select(*MOMENTS)


def _long_series_moments(readings: DataFrame, frames: DataFrame, reaches: list[int], target_rows: int) -> DataFrame:
    """The same for series too long for one task, cut into stretches of time. Windows that
    start in an earlier stretch are taken from the ends of all stretches, put together."""
    # One mean for each long series, of which there are few.
    means = F.broadcast(readings.groupBy(*SERIES).agg(F.avg("value_num").alias("mean")))
    cut = Chunker(readings, SERIES, ORDER[0], target_rows).assign(readings, ORDER[0], "stretch").join(means, SERIES)
    keys, back, mean = [*SERIES, "stretch"], max(*reaches, RUN_LENGTH, TREND_STEPS + 1), F.col("mean")
    inside = Window.partitionBy(*keys).orderBy(*ORDER)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = cut.withColumns({"place": F.row_number().over(inside), "size": F.count(F.lit(1)).over(whole)})
    ends = placed.where((F.col("place") <= back) | (F.col("size") - F.col("place") < back))
    return _stretch_moments(cut, keys, mean, frames, reaches).where(F.col("n") > back).select(*MOMENTS).unionByName(
        _stretch_moments(ends, SERIES, mean, frames, reaches).where(F.col("place") <= back).select(*MOMENTS))


def window_moments(readings: DataFrame, rules: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Sum and variance of every distinct window that rules (see ``with_frames``) ask of a
    reading's parameter. Runs and trends have ``steps`` instead, 1 (above, rising) or -1, and
    only complete ones appear."""
    frames = rules.select("parameter", "frame", "scope", "name", "code", "window",
                          _reach(F.col("code"), F.col("window")).alias("reach")).distinct()
    # Distinct window sizes in the rule catalog: a short list of integers.
    reaches = sorted(r[0] for r in frames.select("reach").distinct().collect())
    if not reaches:
        empty = readings.withColumns({"frame": F.lit(0), "code": F.lit(""), "window": F.lit(0), "steps": F.lit(0.0),
                                      "window_sum": F.col("value_num"), "window_var": F.col("value_num")})
        return empty.select(*MOMENTS).where(F.lit(False))
    watching = frames.groupBy("scope", "name", "parameter").agg(
        F.bool_or(F.col("code").isin(SUMMED)).alias("summed"))
    frames = broadcast_if_small(frames)
    watched = join_watching(readings, broadcast_if_small(watching)).select(*SERIES, *ORDER, "value_num", "summed")
    hot = materialize(hot_series(watched, SERIES, target_rows), "hot-series")
    if hot.isEmpty():
        return _series_moments(watched, frames, reaches)
    hot = F.broadcast(hot)
    # Cutting a series into stretches reads it several times; stored, that leaves out all other readings.
    long = materialize(watched.join(hot, SERIES, "left_semi"), "long-series")
    return _series_moments(watched.join(hot, SERIES, "left_anti"), frames, reaches).unionByName(
        _long_series_moments(long, frames, reaches, target_rows))


# --- detections ---------------------------------------------------------------------

def _detections(hits: DataFrame, subject, detected_at, value, score) -> DataFrame:
    """Detections of ``hits``, which carry their rule, in the declared types."""
    columns = {"rule_instance_id": F.col("rule_instance_id"), "code": F.col("code"), "parameter_name": F.col("name"),
               "machine_id": F.col("machine_id"), "subject": subject, "detected_at": detected_at, "value": value,
               "score": score, "severity": F.col("severity")}
    return hits.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(DETECTION_SCHEMA)])


def _reading_detections(hits: DataFrame, score: Column) -> DataFrame:
    number = F.col("signal_id").cast("string")
    subject = F.when(F.col("scope") == "QC", F.concat(F.lit("qc_test:"), number)).otherwise(number)
    return _detections(hits, subject, F.col("ts"), F.col("value_num"), score)


def window_detections(readings: DataFrame, rules: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Detections of the rules on a reading's neighbours: sigma, variance, run and trend."""
    rules = with_frames(rules)
    m = window_moments(readings, rules, target_rows).join(
        broadcast_if_small(rules.select("frame", "rule_instance_id", "severity", "sigma")), "frame")
    code, var = F.col("code"), F.col("window_var")
    # Turning wide decimals into doubles is slow: only what a code compares is.
    off = F.col("value_num").cast("double") - (F.col("window_sum") / F.col("window")).cast("double")
    deviation = F.sqrt(var.cast("double"))
    hit = F.when(code == "SIGMA_EXCURSION", (var > 0) & (F.abs(off) > F.col("sigma") * deviation)) \
        .when(code == "FEED_VARIANCE", var > FEED_VARIANCE_LIMIT).otherwise(True)
    score = F.when(code == "SIGMA_EXCURSION", F.try_divide(off, deviation)) \
        .when(code == "FEED_VARIANCE", var.cast("double")).otherwise(F.col("steps"))
    return _reading_detections(m.where(hit), score)


def band_detections(readings: DataFrame, rules: DataFrame, spec_limit: DataFrame) -> DataFrame:
    """Detections of the rules on a reading alone: humidity band and distance from target."""
    low, high = HUMIDITY_BAND
    v = F.col("value_num")
    band = join_watching(readings.where((v < low) | (v > high)), rules.where(F.col("code") == "HUMIDITY_BAND"))
    target = join_watching(readings, rules.where(F.col("code") == "TARGET_DEVIATION"))
    off = signals.with_target_deviation(target, spec_limit).where(F.col("deviation") > signals.WARN_DEVIATION_PCT)
    return _reading_detections(band, F.when(v < low, -1.0).otherwise(1.0)).unionByName(
        _reading_detections(off, F.round("deviation", 4)))


def inspector_detections(inspections: DataFrame, results: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    drifting = metrology.inspector_drift(inspections, results).where("drifting").withColumnRenamed("parameter_name", "name")
    hits = drifting.join(rules.where(F.col("code") == "INSPECTOR_BIAS"), "name").withColumn("machine_id", F.lit(None))
    return _detections(hits, F.col("inspector"), F.lit(str(as_of)), F.col("mean"), F.col("z"))


def calibration_detections(machines: DataFrame, maint: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Each calibration rule watches every machine, whatever the machine reports."""
    overdue = maintenance.calibration_overdue(machines, maint, as_of).where("overdue").withColumn(
        "code", F.lit("CAL_INTERVAL"))
    return _detections(overdue.select("code", "machine_id", "days_since").join(rules, "code"), F.col("machine_id"),
                       F.lit(str(as_of)), F.col("days_since"), F.col("days_since"))


def rule_evaluation(instances: DataFrame, definitions: DataFrame, signals_df: DataFrame, inspections: DataFrame,
                    results: DataFrame, spec_limit: DataFrame, machines: DataFrame, maint: DataFrame,
                    as_of, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """All detections of all enabled rules that can be evaluated (see ``rejected_rules``)."""
    rules = enabled_rules(instances, definitions).where(F.size("reasons") == 0).drop("reasons")
    rules = broadcast_if_small(materialize(rules, "enabled-rules"))
    readings = all_readings(signals_df, inspections, results)
    return reduce(DataFrame.unionByName, [
        window_detections(readings, rules, target_rows),
        band_detections(readings, rules, spec_limit),
        inspector_detections(inspections, results, rules, as_of),
        calibration_detections(machines, maint, rules, as_of),
    ])


def open_alerts(detections: DataFrame) -> DataFrame:
    """One open alert per detection. Its id spells out the detection's identity: rule,
    subject and time."""
    alert_id = F.concat_ws("/", "rule_instance_id", F.unix_micros("detected_at"), "subject")
    return detections.select(
        alert_id.alias("alert_id"), F.lit("OPEN").alias("status"), "rule_instance_id", "parameter_name", "severity",
        F.concat_ws(" ", "code", "parameter_name", "subject").alias("message"), F.col("detected_at").alias("created_at"))


# --- jobs ---------------------------------------------------------------------------

def rule_evaluation_job(spark: SparkSession, root: str, as_of=JOB_AS_OF, rejects_path: str | None = None) -> DataFrame:
    """Detections of all rules; enabled rules that can't be evaluated go to a rejects table."""
    t = {n: read_table(spark, root, n) for n in ("rule_instance", "rule_definition", "machine_signal",
                                                  "qc_inspection", "qc_test_result", "spec_limit", "machine",
                                                  "maintenance_event")}
    write_snapshot(rejected_rules(t["rule_instance"], t["rule_definition"]),
                   rejects_path or run_folder(spark, "rule_evaluation-rejects"))
    return rule_evaluation(t["rule_instance"], t["rule_definition"], t["machine_signal"], t["qc_inspection"],
                           t["qc_test_result"], t["spec_limit"], t["machine"], t["maintenance_event"], as_of)


def _stored_or_new(spark: SparkSession, root: str, as_of, detections_path: str | None) -> DataFrame:
    if detections_path:
        return spark.read.schema(DETECTION_SCHEMA).parquet(detections_path)
    return rule_evaluation_job(spark, root, as_of)


def rule_evaluation_alerts_job(spark: SparkSession, root: str, as_of=JOB_AS_OF,
                               detections_path: str | None = None) -> DataFrame:
    """Open alerts raised by the rule evaluation, one per detection. Reads detections stored
    at ``detections_path``, or evaluates the rules."""
    return open_alerts(_stored_or_new(spark, root, as_of, detections_path))


def newest_by_rule(raised: DataFrame) -> DataFrame:
    """The time of the newest alert that each rule raised for a parameter. Fixed-size values
    only, so that no task sorts its alerts. An alert's id starts with its rule, which alone
    puts alerts of different rules in order: here the id ends after the rule."""
    newest = raised.groupBy("parameter_name", "rule_instance_id", "severity").agg(F.max("created_at").alias("created_at"))
    return newest.withColumn("alert_id", F.concat(F.col("rule_instance_id").cast("string"), F.lit("/")))


def relational_alert_overview_job(spark: SparkSession, root: str, as_of=JOB_AS_OF,
                                  detections_path: str | None = None) -> DataFrame:
    """Parameters with open alerts from the rule evaluation, by tier: the newest alert of a
    parameter decides. Takes detections as ``rule_evaluation_alerts_job`` does."""
    raised = open_alerts(_stored_or_new(spark, root, as_of, detections_path))
    return alerts.alert_overview(alerts.latest_open_alerts(newest_by_rule(raised)))
