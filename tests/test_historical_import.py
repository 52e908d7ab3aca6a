"""The historical import on made-up records: fates, lots of the same run, all or nothing."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from spcflow import schemas
from spcflow.operators.keys import not_stored, on_days_of
from spcflow.plans import history, loads
from spcflow.sources import additions, read_table
from spcflow.testing import diff_rows, duck_connection, duck_rows, spark_rows

T0 = dt.datetime(2024, 4, 1, 8, 0)
FIELDS = [f.name for f in schemas.IMPORT_RECORD.fields]


def record(record_id, kind, **values):
    values = {"record_id": record_id, "kind": kind, "site_id": 1, "recorded_at": T0, **values}
    return tuple(values.get(f) for f in FIELDS)


@pytest.fixture()
def root(spark, scratch_dir):
    tables = {
        "machine": [(7, 1, "Tool", "metrology"), (9, 1, "Tool", "coater")],
        "production_lot": [(5, 1, 1, "OLD", T0, None, "DONE")],
        "maintenance_event": [(3, 7, "PM_TYPE_1", T0.replace(hour=1), None, 0, None, None)],
        "machine_signal": [(1, 7, T0, "temperature", D("170"), "°C")],
        "qc_inspection": [(4, 5, 1, 7, T0, None, "PASS")],
        "qc_test_result": [(6, 4, 1, "cd_width_nm", D("65"), "nm", "{}")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


RECORDS = [
    record(1, "lot", lot_code="OLD", product_id=1, status="DONE"),
    record(2, "lot", lot_code="NEW", product_id=1, status="DONE"),
    record(3, "lot", lot_code="NEW", product_id=2, status="RUNNING"),
    record(4, "lot", lot_code="BARE", product_id=1),
    record(5, "pm", machine_name="Tool", event_type="PM_TYPE_1", temperature_c=D("170"), flow_speed=D("12")),
    record(6, "pm", machine_name="Tool", event_type="PM_TYPE_2", temperature_c=D("171")),
    record(7, "pm", machine_name="Tool", event_type="PM_TYPE_2", temperature_c=D("171")),
    record(8, "pm", machine_name="tool", event_type="PM_TYPE_2", temperature_c=D("171")),
    record(9, "pm", machine_name="Tool", temperature_c=D("171")),
    record(10, "cd", machine_name="Tool", lot_code="OLD", measure_number=1, cd_width_nm=D("64")),
    record(11, "cd", machine_name="Tool", lot_code="NEW", measure_number=2, cd_width_nm=D("64")),
    record(12, "cd", machine_name="Tool", lot_code="NEW", measure_number=1, operator="Noa"),
    record(13, "cd", machine_name="Tool", lot_code="BARE", measure_number=1, cd_width_nm=D("64")),
    record(14, "cd", machine_name="Tool", measure_number=1),
    record(15, None),
    record(16, "Lot", lot_code="X", product_id=1, status="DONE"),
]
FATES = {1: ("skipped", 0), 2: ("inserted", 0), 3: ("skipped", 0), 4: ("rejected", 0), 5: ("skipped", 1), 6: ("inserted", 1),
         7: ("skipped", 1), 8: ("rejected", 0), 9: ("rejected", 0), 10: ("skipped", 0), 11: ("inserted", 0),
         12: ("inserted", 0), 13: ("rejected", 0), 14: ("rejected", 0), 15: ("rejected", 0), 16: ("rejected", 0)}


def sizes(spark, root, store):
    return {name: additions.read_grown(spark, root, store, name).count() for name in history.STORED}


def test_every_record_has_a_fate_and_a_second_run_adds_nothing(spark, root):
    store = os.path.join(root, "store")
    batch = spark.createDataFrame(RECORDS, schemas.IMPORT_RECORD)
    out = history.import_history(spark, root, store, batch).collect()
    assert {r.record_id: (r.outcome, r.signals_added) for r in out} == FATES
    grown = sizes(spark, root, store)
    assert grown == {"production_lot": 2, "maintenance_event": 2, "machine_signal": 4, "qc_inspection": 3, "qc_test_result": 3}
    lot = additions.read_grown(spark, root, store, "production_lot").where("lot_code = 'NEW'").first()
    sessions = additions.read_grown(spark, root, store, "qc_inspection").where(f"lot_id = {lot.lot_id}")
    results = additions.read_grown(spark, root, store, "qc_test_result").join(sessions, "qc_id")
    assert sorted((r.inspector or "", r.evidence_json) for r in results.collect()) == [
        ("", '{"measure_number":2}'), ("Noa", '{"measure_number":1}')]
    again = history.import_history(spark, root, store, batch).collect()
    assert {r.outcome for r in again} == {"skipped", "rejected"} and not any(r.signals_added for r in again)
    assert sizes(spark, root, store) == grown


def test_a_stopped_run_shows_no_rows_and_can_be_repeated(spark, root, monkeypatch):
    store = os.path.join(root, "store")
    batch = spark.createDataFrame(RECORDS, schemas.IMPORT_RECORD)
    before = sizes(spark, root, store)
    add = additions.Load.add

    def stops(load, name, rows):
        if name == "qc_inspection":
            raise RuntimeError("stopped")
        return add(load, name, rows)
    monkeypatch.setattr(additions.Load, "add", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        history.import_history(spark, root, store, batch)
    assert sizes(spark, root, store) == before
    monkeypatch.undo()
    out = history.import_history(spark, root, store, batch).collect()
    assert {r.record_id: (r.outcome, r.signals_added) for r in out} == FATES


def test_import_equals_reference_sql(spark, sf0001):
    got = history.historical_import_job(spark, sf0001)
    assert diff_rows(spark_rows(got), duck_rows(duck_connection(sf0001), history.HISTORICAL_IMPORT_SQL)) is None


def test_the_stored_table_is_not_moved_for_a_small_batch(spark, sf001):
    signals = read_table(spark, sf001, "machine_signal")
    batch = spark.createDataFrame([(1001, T0, "temperature", D("1"))],
                                  "machine_id long, ts timestamp, name string, value_num decimal(18,6)")
    new = not_stored(batch, on_days_of(signals, "ts", batch, "ts"), batch.columns)
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    semi = plan[plan.index("LeftSemi"):]
    # The batch's keys are the broadcast side of the semi-join over the stored table.
    assert "rightHint=(strategy=broadcast)" in semi.splitlines()[0]
    scan = new._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts,2024-04-01" in scan
    assert new.count() == 1


def test_stored_loads_repeat_without_new_rows(spark, root):
    store = os.path.join(root, "store")
    batch = spark.createDataFrame([(1, None, 1, 1, "A", T0, None, "DONE"), (2, None, 1, 1, None, T0, None, "DONE")],
                                  "seq long, lot_id long, site_id long, product_id long, lot_code string, "
                                  "started_at timestamp, ended_at timestamp, status string")
    assert loads.load_lots(spark, root, store, batch).count() == 2
    assert loads.load_lots(spark, root, store, batch).count() == 0
    records = spark.createDataFrame([(1, "Tool", T0, "PM_TYPE_9", 0, D("1"), D("2")), (2, "None", T0, "PM_TYPE_9", 0, None, None)],
                                    schemas.PM_RECORD)
    for load, rows in ((loads.load_pm_events, 1), (loads.load_pm_signals, 2)):
        assert load(spark, root, store, records).count() == rows
        assert load(spark, root, store, records).count() == 0
