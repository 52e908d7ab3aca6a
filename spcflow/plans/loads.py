"""Re-runnable loads. Each ``import_*`` returns the rows to append (and rejects); a second
run with the same batch adds nothing. Each ``load_*`` writes them into a store of additions
(see ``sources.additions``) and returns them as written.

Guards differ per load:

- lots: the lot code; the first batch row (lowest ``seq``) per code wins.
- maintenance events: machine, start **date** and type; first row wins.
- signals from maintenance records: machine, exact ts, name and value; all
  batch rows are kept.
- CD readings: the session (lot, tool, inspected_at, inspector); a stored session
  skips all of its readings.

Keys compare NULL-safe, so a NULL never reloads. New ids are the current
maximum plus the batch's ``seq`` (unique in a batch), so they follow input order
and need no global numbering window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow.operators.keys import first_per_key, insert_new, not_stored, null_safe_join, on_days_of, resolve_keys
from spcflow.operators.paging import attach_single_row
from spcflow.sources import read_table
from spcflow.sources.additions import Load, add_rows, read_grown

LOT_COLUMNS = ["lot_id", "site_id", "product_id", "lot_code", "started_at", "ended_at", "status"]
EVENT_COLUMNS = ["pm_id", "machine_id", "event_type", "started_at", "ended_at", "delta_scheduled_days",
                 "performed_by", "notes"]
SIGNAL_COLUMNS = ["signal_id", "machine_id", "ts", "name", "value_num", "unit"]

# Readings carried by a maintenance record: column, signal name, unit.
PM_RECORD_SIGNALS = [("temperature_c", "temperature", "°C"), ("flow_speed", "flow_speed", "L/min")]


def base_id(target: DataFrame, id_col: str) -> DataFrame:
    """One row with ``__base``: the highest id of a table, 0 if it has none."""
    return target.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("__base"))


def import_lots(lots: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch lots (with ``seq``) whose code is not stored; ids come from the batch
    when given, else follow the current maximum."""
    new = insert_new(lots, batch, ["lot_code"], [F.col("seq")])
    new = attach_single_row(new, base_id(lots, "lot_id"))
    new = new.withColumn("lot_id", F.coalesce(F.col("lot_id"), F.col("__base") + F.col("seq")))
    return new.select(*LOT_COLUMNS)


def load_lots(spark: SparkSession, root: str, store: str, batch: DataFrame) -> DataFrame:
    return add_rows(spark, store, "production_lot", import_lots(read_grown(spark, root, store, "production_lot"), batch))


def resolve_machines(records: DataFrame, machines: DataFrame, ref_col: str = "machine") -> tuple[DataFrame, DataFrame]:
    """Resolve machine references (ids or names); returns (resolved, rejects)."""
    r = resolve_keys(records, machines, ref_col, "machine_id", "name")
    return r.filter(F.col("resolved")).drop("resolved"), r.filter(~F.col("resolved")).drop("resolved", "machine_id") \
        .withColumn("reason", F.lit("unknown machine"))


def import_pm_events(events: DataFrame, records: DataFrame, machines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One event per machine, start date and type from maintenance records;
    imported events have no end. Returns (new events, rejects)."""
    r, rejects = resolve_machines(records, machines)
    r = r.withColumn("__day", F.to_date("ts"))
    firsts = first_per_key(r, ["machine_id", "__day", "event_type"], [F.col("seq")])
    stored = on_days_of(events, "started_at", firsts, "ts").select(
        "machine_id", F.to_date("started_at").alias("__day"), "event_type")
    new = not_stored(firsts, stored, ["machine_id", "__day", "event_type"])
    new = attach_single_row(new, base_id(events, "pm_id"))
    out = new.select(
        (F.col("__base") + F.col("seq")).alias("pm_id"), "machine_id", "event_type", F.col("ts").alias("started_at"),
        F.lit(None).cast(T.TimestampType()).alias("ended_at"), "delta_scheduled_days",
        F.lit(None).cast("string").alias("performed_by"), F.lit(None).cast("string").alias("notes"),
    )
    return out, rejects


def load_pm_events(spark: SparkSession, root: str, store: str, records: DataFrame) -> DataFrame:
    """New events as written; records of unknown machines go to ``pm_reject``."""
    new, rejects = import_pm_events(read_grown(spark, root, store, "maintenance_event"), records,
                                    read_table(spark, root, "machine"))
    return _load_with_rejects(spark, store, "maintenance_event", new, rejects)


def load_pm_signals(spark: SparkSession, root: str, store: str, records: DataFrame) -> DataFrame:
    """New readings as written; records of unknown machines go to ``pm_reject``."""
    new, rejects = import_pm_signals(read_grown(spark, root, store, "machine_signal"), records,
                                     read_table(spark, root, "machine"))
    return _load_with_rejects(spark, store, "machine_signal", new, rejects)


def _load_with_rejects(spark: SparkSession, store: str, name: str, new: DataFrame, rejects: DataFrame) -> DataFrame:
    load = Load(spark, store)
    written = load.add(name, new)
    load.add("pm_reject", rejects)
    load.finish()
    return written


def import_pm_signals(signals: DataFrame, records: DataFrame, machines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each record's temperature and flow readings, unless the same reading
    (machine, ts, name, value) is stored. Returns (new signals, rejects)."""
    r, rejects = resolve_machines(records, machines)
    return readings_of_records(signals, r, "seq").drop("seq"), rejects


def readings_of_records(signals: DataFrame, records: DataFrame, id_col: str) -> DataFrame:
    """The readings that maintenance records carry and ``signals`` lacks, with the record's
    ``id_col``. Repeats within the batch stay."""
    stacked = records.select(
        id_col, "machine_id", "ts",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("k"), F.lit(name).alias("name"), F.col(col).cast("decimal(18,6)").alias("value_num"),
                     F.lit(unit).alias("unit"))
            for i, (col, name, unit) in enumerate(PM_RECORD_SIGNALS)
        ])).alias("s"),
    ).select(id_col, "machine_id", "ts", "s.*").filter(F.col("value_num").isNotNull())
    new = not_stored(stacked, on_days_of(signals, "ts", stacked, "ts"), ["machine_id", "ts", "name", "value_num"])
    new = attach_single_row(new, base_id(signals, "signal_id"))
    sid = F.col("__base") + 1 + F.col(id_col) * len(PM_RECORD_SIGNALS) + F.col("k")
    return new.select(id_col, sid.alias("signal_id"), "machine_id", "ts", "name", "value_num", "unit")


def import_cd_readings(inspections: DataFrame, results: DataFrame, lots: DataFrame, machines: DataFrame,
                       readings: DataFrame, checkpoint_id: int = 1, test_type_id: int = 1
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split flat CD readings into one inspection per session and one result per
    reading. A session already stored skips all its readings. Returns (new
    inspections, new results, rejects). The caller writes results first, then
    inspections, so an interrupted load finishes on retry."""
    lot_ids = lots.select(F.col("lot_code").alias("__lc"), "lot_id")
    r = readings.join(lot_ids, readings["lot_code"] == lot_ids["__lc"], "left").drop("__lc")
    r, rej_tool = resolve_machines(r, machines, "tool")
    rej_lot = r.filter(F.col("lot_id").isNull()).drop("machine_id").withColumn("reason", F.lit("unknown lot"))
    r = r.filter(F.col("lot_id").isNotNull())
    key = ["lot_id", "machine_id", "inspected_at", "inspector"]
    sessions = r.groupBy(*key).agg(F.min("seq").alias("__first"))
    fresh = not_stored(sessions, on_days_of(inspections, "inspected_at", sessions, "inspected_at"), key)
    fresh = attach_single_row(fresh, base_id(inspections, "qc_id")).withColumn(
        "qc_id", F.col("__base") + F.col("__first")).drop("__base")
    new_insp = fresh.select("qc_id", "lot_id", F.lit(checkpoint_id).cast("long").alias("checkpoint_id"),
                            "machine_id", "inspected_at", "inspector",
                            F.lit(None).cast("string").alias("overall_result"))
    rr = null_safe_join(r, fresh, key, "inner", ["qc_id"]).select("seq", "qc_id", "measure_number", "value_nm")
    rr = attach_single_row(rr, base_id(results, "qc_test_id"))
    new_res = rr.select(
        (F.col("__base") + F.col("seq")).alias("qc_test_id"), "qc_id",
        F.lit(test_type_id).cast("long").alias("test_type_id"), F.lit("cd_width_nm").alias("parameter_name"),
        F.col("value_nm").cast("decimal(18,6)").alias("value_num"), F.lit("nm").alias("unit"),
        F.to_json(F.struct("measure_number")).alias("evidence_json"),
    )
    rejects = rej_tool.select("seq", "reason").unionByName(rej_lot.select("seq", "reason"))
    return new_insp, new_res, rejects
