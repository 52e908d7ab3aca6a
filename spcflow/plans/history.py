"""Historical import: lots, maintenance records and critical-dimension readings in one job.

All records come in one table and share one fate: either every stored table shows its new
rows or none does (see ``sources.additions``). Each record gets an outcome, ``inserted``,
``skipped`` (already there) or ``rejected``, so the sender can tell what became of it. A
record may rely on others of the same run: readings may belong to a lot that is new too.

Running the job again on the grown tables adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.operators.keys import not_stored, null_safe_join, on_days_of
from spcflow.operators.paging import attach_single_row
from spcflow.operators.sizing import broadcast_if_small
from spcflow.plans.loads import base_id, readings_of_records
from spcflow.session import materialize, run_folder
from spcflow.sources import read_table
from spcflow.sources.additions import Load, read_grown

STORED = ["production_lot", "maintenance_event", "machine_signal", "qc_inspection", "qc_test_result"]
SESSION_KEY = ["lot_id", "machine_id", "inspected_at", "inspector"]


def with_machines(records: DataFrame, machines: DataFrame) -> DataFrame:
    """Add ``machine_id``: the lowest id with the record's site and machine name."""
    known = machines.groupBy("site_id", F.col("name").alias("machine_name")).agg(F.min("machine_id").alias("machine_id"))
    return null_safe_join(records, broadcast_if_small(known), ["site_id", "machine_name"], "left", ["machine_id"])


def reject_reason(lot: Column | None = None) -> Column:
    """Why a record can't be loaded, NULL if it can. ``lot`` is the lot id found for a reading."""
    kind, machine_missing = F.col("kind"), F.col("machine_id").isNull()
    lot_incomplete = F.col("lot_code").isNull() | F.col("product_id").isNull() | F.col("status").isNull()
    return (F.when(kind.isNull() | ~kind.isin("lot", "pm", "cd"), "unknown kind")
            .when((kind == "lot") & lot_incomplete, "lot without code, product or status")
            .when((kind != "lot") & machine_missing, "unknown machine")
            .when((kind == "pm") & F.col("event_type").isNull(), "maintenance without type")
            .when((kind == "cd") & (F.lit(False) if lot is None else lot.isNull()), "unknown lot"))


def first_records(records: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The lowest ``record_id`` of each key that isn't stored. Keys are counted down before
    they are shuffled, so one key may hold any share of the records."""
    return not_stored(records.groupBy(*keys).agg(F.min("record_id").alias("record_id")), stored, keys)


def new_lots(records: DataFrame, lots: DataFrame) -> DataFrame:
    valid = records.where((F.col("kind") == "lot") & reject_reason().isNull())
    new = valid.join(first_records(valid, lots, ["lot_code"]).select("record_id"), "record_id", "left_semi")
    return attach_single_row(new, base_id(lots, "lot_id")).select(
        "record_id", (F.col("__base") + 1 + F.col("record_id")).alias("lot_id"), "site_id", "product_id", "lot_code",
        F.col("recorded_at").alias("started_at"), "ended_at", "status")


def new_events(records: DataFrame, events: DataFrame) -> DataFrame:
    valid = records.where((F.col("kind") == "pm") & reject_reason().isNull()).withColumn("day", F.to_date("recorded_at"))
    stored = on_days_of(events, "started_at", valid, "recorded_at").withColumn("day", F.to_date("started_at"))
    first = first_records(valid, stored, ["machine_id", "day", "event_type"]).select("record_id")
    return attach_single_row(valid.join(first, "record_id", "left_semi"), base_id(events, "pm_id")).select(
        "record_id", (F.col("__base") + 1 + F.col("record_id")).alias("pm_id"), "machine_id", "event_type",
        F.col("recorded_at").alias("started_at"), F.lit(None).cast("timestamp").alias("ended_at"), "delta_scheduled_days",
        F.lit(None).cast("string").alias("performed_by"), F.lit(None).cast("string").alias("notes"))


def new_readings(records: DataFrame, signals: DataFrame) -> DataFrame:
    """Readings that maintenance records carry, also those of events that are stored already."""
    valid = records.where((F.col("kind") == "pm") & reject_reason().isNull())
    return readings_of_records(signals, valid.withColumn("ts", F.col("recorded_at")), "record_id")


def with_lots(records: DataFrame, lots: DataFrame, added: DataFrame) -> DataFrame:
    """Critical-dimension readings with ``lot_id`` from stored lots or those of this run."""
    readings = records.where(F.col("kind") == "cd").withColumnsRenamed(
        {"recorded_at": "inspected_at", "operator": "inspector"})
    codes = broadcast_if_small(readings.select("lot_code").where(F.col("lot_code").isNotNull()).distinct())
    known = lots.join(codes, "lot_code", "left_semi").select("lot_code", "lot_id") \
        .unionByName(added.select("lot_code", "lot_id")).groupBy("lot_code").agg(F.min("lot_id").alias("lot_id"))
    return readings.join(known, "lot_code", "left")


def new_sessions(readings: DataFrame, inspections: DataFrame, checkpoint_id: int, result: str) -> DataFrame:
    valid = readings.where(reject_reason(F.col("lot_id")).isNull())
    stored = on_days_of(inspections, "inspected_at", valid, "inspected_at")
    return attach_single_row(first_records(valid, stored, SESSION_KEY), base_id(inspections, "qc_id")).select(
        "record_id", (F.col("__base") + 1 + F.col("record_id")).alias("qc_id"), "lot_id",
        F.lit(checkpoint_id).cast("long").alias("checkpoint_id"), "machine_id", "inspected_at", "inspector",
        F.lit(result).alias("overall_result"))


def new_results(readings: DataFrame, sessions: DataFrame, results: DataFrame, test_type_id: int) -> DataFrame:
    """The readings of new sessions. Rejected ones lack a lot or machine, so they match none."""
    of_new = null_safe_join(readings, sessions, SESSION_KEY, "inner", ["qc_id"])
    return attach_single_row(of_new, base_id(results, "qc_test_id")).select(
        "record_id", (F.col("__base") + 1 + F.col("record_id")).alias("qc_test_id"), "qc_id",
        F.lit(test_type_id).cast("long").alias("test_type_id"), F.lit("cd_width_nm").alias("parameter_name"),
        F.col("cd_width_nm").alias("value_num"), F.lit("nm").alias("unit"),
        F.to_json(F.struct("measure_number")).alias("evidence_json"))


def import_history(spark: SparkSession, root: str, store: str, records: DataFrame, checkpoint_id: int = 1,
                   test_type_id: int = 1, overall_result: str = "PASS") -> DataFrame:
    """Load ``records`` into the tables of ``root`` as grown by ``store``, and return one row
    per record: record_id, kind, outcome and signals_added.

    Rejected records are kept in the load's ``import_reject`` with a reason. Record ids are
    unique and not negative; new rows take their ids from them. New inspections get
    ``overall_result`` until their readings are judged.
    """
    stored = {name: read_grown(spark, root, store, name) for name in STORED}
    load = Load(spark, store)
    records = materialize(with_machines(records, read_table(spark, root, "machine")), "import-records")
    lots = load.add("production_lot", new_lots(records, stored["production_lot"]))
    events = load.add("maintenance_event", new_events(records, stored["maintenance_event"]))
    signals = load.add("machine_signal", new_readings(records, stored["machine_signal"]))
    readings = materialize(with_lots(records, stored["production_lot"], lots), "import-readings")
    sessions = load.add("qc_inspection", new_sessions(readings, stored["qc_inspection"], checkpoint_id, overall_result))
    results = load.add("qc_test_result", new_results(readings, sessions, stored["qc_test_result"], test_type_id))

    judged = records.where(F.coalesce(F.col("kind") != "cd", F.lit(True))).withColumn("reason", reject_reason()) \
        .unionByName(readings.withColumn("reason", reject_reason(F.col("lot_id"))).drop("lot_id")
                     .withColumnsRenamed({"inspected_at": "recorded_at", "inspector": "operator"}))
    load.add("import_reject", judged.where(F.col("reason").isNotNull()).drop("machine_id"))
    inserted = lots.select("record_id").unionByName(events.select("record_id")).unionByName(results.select("record_id"))
    added = signals.groupBy("record_id").agg(F.count(F.lit(1)).cast("int").alias("signals_added"))
    outcomes = load.add("import_outcome", judged.join(inserted.withColumn("is_new", F.lit(True)), "record_id", "left")
                        .join(added, "record_id", "left").select(
                            "record_id", "kind",
                            F.when(F.col("reason").isNotNull(), "rejected").when(F.col("is_new"), "inserted")
                            .otherwise("skipped").alias("outcome"),
                            F.coalesce("signals_added", F.lit(0)).alias("signals_added")))
    load.finish()
    return outcomes


def historical_import_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Import the records of ``import_record``; ``store`` keeps what this and earlier runs
    added, by default a fresh folder."""
    return import_history(spark, root, store or run_folder(spark, "historical-import"),
                          read_table(spark, root, "import_record"))


HISTORICAL_IMPORT_SQL = """
WITH tool AS (SELECT site_id, name, min(machine_id) AS machine_id FROM machine GROUP BY ALL),
r AS (
  SELECT i.*, t.machine_id FROM import_record i
  LEFT JOIN tool t ON t.site_id IS NOT DISTINCT FROM i.site_id AND t.name IS NOT DISTINCT FROM i.machine_name
), lot AS (
  SELECT *, lot_code IS NULL OR product_id IS NULL OR status IS NULL AS bad FROM r WHERE kind = 'lot'
), new_lot AS (
  SELECT min(record_id) AS record_id, lot_code FROM lot
  WHERE NOT bad AND NOT EXISTS (SELECT 1 FROM production_lot p WHERE p.lot_code = lot.lot_code) GROUP BY lot_code
), pm AS (
  SELECT *, machine_id IS NULL OR event_type IS NULL AS bad,
         row_number() OVER (PARTITION BY machine_id, CAST(recorded_at AS DATE), event_type ORDER BY record_id) > 1
         OR EXISTS (SELECT 1 FROM maintenance_event e WHERE e.machine_id = r.machine_id AND e.event_type = r.event_type
                    AND CAST(e.started_at AS DATE) = CAST(r.recorded_at AS DATE)) AS known
  FROM r WHERE kind = 'pm'
), carried AS (
  SELECT record_id, machine_id, recorded_at, 'temperature' AS name, temperature_c AS v FROM pm WHERE NOT bad
  UNION ALL SELECT record_id, machine_id, recorded_at, 'flow_speed', flow_speed FROM pm WHERE NOT bad
), added AS (
  SELECT record_id, count(*) AS n FROM carried c WHERE v IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM machine_signal s WHERE s.machine_id = c.machine_id AND s.ts = c.recorded_at AND s.name = c.name
    AND s.value_num = c.v) GROUP BY record_id
), cd AS (
  SELECT r.*, p.lot_id, r.machine_id IS NULL OR (p.lot_id IS NULL AND n.record_id IS NULL) AS bad
  FROM r LEFT JOIN (SELECT lot_code, min(lot_id) AS lot_id FROM production_lot GROUP BY 1) p USING (lot_code)
  LEFT JOIN new_lot n USING (lot_code) WHERE kind = 'cd'
)
SELECT record_id, kind, CASE WHEN bad THEN 'rejected' WHEN record_id IN (SELECT record_id FROM new_lot) THEN 'inserted'
       ELSE 'skipped' END AS outcome, 0 AS signals_added FROM lot
UNION ALL
SELECT record_id, kind, CASE WHEN bad THEN 'rejected' WHEN known THEN 'skipped' ELSE 'inserted' END,
       CAST(coalesce(n, 0) AS INTEGER) FROM pm LEFT JOIN added USING (record_id)
UNION ALL
SELECT record_id, kind, CASE WHEN bad THEN 'rejected' WHEN EXISTS (
    SELECT 1 FROM qc_inspection q WHERE q.lot_id = cd.lot_id AND q.machine_id = cd.machine_id
    AND q.inspected_at = cd.recorded_at AND q.inspector IS NOT DISTINCT FROM cd.operator) THEN 'skipped'
  ELSE 'inserted' END, 0 FROM cd
UNION ALL
SELECT record_id, kind, 'rejected', 0 FROM r WHERE kind IS NULL OR kind NOT IN ('lot', 'pm', 'cd')"""
