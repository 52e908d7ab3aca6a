import datetime as dt
import os
from decimal import Decimal


from spcflow import schemas
from spcflow.plans import loads
from spcflow.sources.delimited import scan_delimited
from spcflow.sources.documents import scan_notifications
from spcflow.sources.partitioned import read_partitioned, write_partitioned_signals
from pyspark.sql import types as T

T0 = dt.datetime(2024, 1, 1, 8, 0)
D = Decimal


def _machines(spark):
    return spark.createDataFrame([(1001, 1, "Coater-01", "coater"), (1004, 12, "Coater-01", "coater"),
                                  (2000, 3, "Etch-02", "etcher")], schemas.MACHINE)


def _records(spark):
    return spark.createDataFrame(
        [
            (1, "Coater-01", T0, "PM_TYPE_1", -2, D("178.39"), D("14.44")),
            (2, "Coater-01", T0 + dt.timedelta(hours=3), "PM_TYPE_1", 0, D("180.84"), None),  # same day and type
            (3, "2000", T0, "PM_TYPE_2", 1, D("170.00"), D("12.01")),
            (4, "Nope-9", T0, "PM_TYPE_2", 1, D("1"), D("1")),
            (5, "Etch-02", T0, "PM_TYPE_2", 3, D("170.00"), D("12.01")),  # same reading as seq 3
        ],
        schemas.PM_RECORD,
    )


def test_pm_event_import_guards_and_reruns(spark):
    events = spark.createDataFrame([], schemas.MAINTENANCE_EVENT)
    new, rejects = loads.import_pm_events(events, _records(spark), _machines(spark))
    rows = sorted((r.machine_id, r.event_type, r.delta_scheduled_days, r.ended_at) for r in new.collect())
    # the lowest id wins for a repeated name; first row per machine, day and type wins
    assert rows == [(1001, "PM_TYPE_1", -2, None), (2000, "PM_TYPE_2", 1, None)]
    assert [r.machine for r in rejects.collect()] == ["Nope-9"]
    again, _ = loads.import_pm_events(events.unionByName(new), _records(spark), _machines(spark))
    assert again.count() == 0


def test_pm_signal_import_keeps_batch_copies_and_reruns(spark):
    signals = spark.createDataFrame([(1, 1001, T0, "temperature", D("178.39"), "°C")], schemas.MACHINE_SIGNAL)
    new, _ = loads.import_pm_signals(signals, _records(spark), _machines(spark))
    got = sorted((r.machine_id, r.name, str(r.value_num)) for r in new.collect())
    assert ("1001", "temperature") not in {(str(m), n) for m, n, v in got if v == "178.390000"}
    # seq 3 and seq 5 carry the same readings: both are kept within one batch
    assert sum(1 for g in got if g[0] == 2000) == 4
    assert len({r.signal_id for r in new.collect()}) == new.count()
    again, _ = loads.import_pm_signals(signals.unionByName(new), _records(spark), _machines(spark))
    assert again.count() == 0


def test_cd_import_skips_stored_sessions(spark):
    lots = spark.createDataFrame([(1, 1, 1, "LOT-A", T0, None, "RUNNING")], schemas.PRODUCTION_LOT)
    m = _machines(spark)
    insp = spark.createDataFrame([(10, 1, 1, 2000, T0, "Rina", "PASS")], schemas.QC_INSPECTION)
    res = spark.createDataFrame([(100, 10, 1, "cd_width_nm", D("65"), "nm", '{"measure_number": 1}')],
                                schemas.QC_TEST_RESULT)
    readings = spark.createDataFrame(
        [
            (1, T0, "LOT-A", "Etch-02", "Rina", 1, D("63.05")),  # stored session: skipped
            (2, T0, "LOT-A", "Etch-02", "Rina", 2, D("64.40")),
            (3, T0 + dt.timedelta(minutes=6), "LOT-A", "Etch-02", None, 1, D("65.40")),
            (4, T0 + dt.timedelta(minutes=6), "LOT-A", "Etch-02", None, 2, D("67.91")),
            (5, T0, "LOT-X", "Etch-02", "Rina", 1, D("60")),
        ],
        schemas.CD_READING,
    )
    new_i, new_r, rejects = loads.import_cd_readings(insp, res, lots, m, readings)
    assert new_i.count() == 1 and new_r.count() == 2
    assert sorted(r.evidence_json for r in new_r.collect()) == ['{"measure_number":1}', '{"measure_number":2}']
    assert [r.reason for r in rejects.collect()] == ["unknown lot"]
    i2, r2, _ = loads.import_cd_readings(insp.unionByName(new_i), res.unionByName(new_r), lots, m, readings)
    assert i2.count() == 0 and r2.count() == 0


def test_lot_import_first_row_wins(spark):
    lots = spark.createDataFrame([(1, 1, 1, "LOT-A", T0, None, "RUNNING")], schemas.PRODUCTION_LOT)
    batch = spark.createDataFrame(
        [(2, None, 1, 1, "LOT-B", T0, None, "DONE"), (1, None, 1, 1, "LOT-B", T0, None, "ON_HOLD"),
         (3, None, 1, 1, "LOT-A", T0, None, "DONE")],
        "seq long, lot_id long, site_id long, product_id long, lot_code string, started_at timestamp, "
        "ended_at timestamp, status string",
    )
    new = loads.import_lots(lots, batch).collect()
    assert [(r.lot_code, r.status, r.lot_id) for r in new] == [("LOT-B", "ON_HOLD", 2)]


def test_notification_export_defaults_and_rejects(spark, scratch_dir):
    path = os.path.join(scratch_dir, "docs.json")
    # made-up documents for the test
    lines = [
        '{"id": "a", "user_id": "u1", "title": "t", "message": " hi ", "created_at": "2024-01-01T00:00:00Z"}',
        '{"id": "a", "user_id": "u1", "title": "t", "message": " hi ", "created_at": "2024-01-01T00:00:00Z"}',
        '{"id": "b", "user_id": "u2", "title": "", "message": "m", "type": "alarm", "read": true}',
        'not json',
        '{"id": ',
    ]
    with open(path, "w") as f:
        f.write("\n".join(lines))
    rows = scan_notifications(spark, path).collect()
    assert sorted(r.raw.strip() for r in rows if r.id is None) == ["not json", '{"id":']
    got = {r.id: r for r in rows}
    assert got["a"].type == "info" and got["a"].read is False and got["a"].message == " hi " and got["a"].valid
    assert not got["b"].valid and got["b"].reasons == ["title", "type"]


def test_delimited_scan_sets_corrupt_lines_aside(spark, scratch_dir):
    path = os.path.join(scratch_dir, "signals.csv")
    # made-up corrupt lines for the test
    lines = ["signal_id,machine_id,ts,name,value_num,unit",
             "1,1001,2024-01-01T00:00:00.000000Z,temperature,1.50,°C",
             "2,1001,2024-01-01T00:00:00.000000Z,temperature,,",
             "x,1001,2024-01-01T00:00:00.000000Z,temperature,1.50,°C",
             "4,1001,yesterday,temperature,1.50,°C",
             "5,1001,2024-01-01T00:00:00.000000Z,temperature,abc,°C",
             "6,1001"]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows, rejects = scan_delimited(spark, path, schemas.MACHINE_SIGNAL, ["signal_id", "machine_id", "ts", "name"],
                                   timestamp_format="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    assert rows.count() == 2 and sorted(r.signal_id for r in rows.collect()) == [1, 2]
    assert rejects.count() == 4


def test_partitioned_write_reads_back_widened(spark, scratch_dir):
    sig = spark.createDataFrame([(1, 1, T0, "t", D("1"), None), (2, 1, T0 + dt.timedelta(days=1), "t", None, "C")],
                                schemas.MACHINE_SIGNAL)
    path = os.path.join(scratch_dir, "by_date")
    write_partitioned_signals(sig, path)
    back = read_partitioned(spark, path, schemas.MACHINE_SIGNAL, [T.StructField("quality_flag", T.IntegerType())])
    got = sorted((r.signal_id, r.ts_date, r.quality_flag) for r in back.collect())
    assert got == [(1, dt.date(2024, 1, 1), None), (2, dt.date(2024, 1, 2), None)]
    assert "ts_date=2024-01-01" in os.listdir(path)


def test_scan_table_applies_declared_schema_to_text_formats(spark, scratch_dir):
    from spcflow.sources.tables import scan_table

    csv_path = os.path.join(scratch_dir, "lots.csv")
    with open(csv_path, "w") as f:
        f.write("lot_id,site_id,product_id,lot_code,started_at,ended_at,status\n"
                "7,1,3,LOT-7,2024-01-01T08:00:00Z,,RUNNING\n")
    lots = scan_table(spark, csv_path, schemas.PRODUCTION_LOT, "csv", header="true").collect()
    assert lots[0].lot_id == 7 and lots[0].ended_at is None and lots[0].started_at == dt.datetime(2024, 1, 1, 8, 0)
    json_path = os.path.join(scratch_dir, "alerts.json")
    with open(json_path, "w") as f:
        f.write('{"id": "a1", "name": "temp", "severity": "critical", "created_at": "2024-01-01T00:00:00Z"}\n')
    docs = scan_table(spark, json_path, schemas.ALERT_DOC, "json").collect()
    assert docs[0].active is None and docs[0].severity == "critical"
